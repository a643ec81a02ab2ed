"""Business jobs, organised as one package per domain.

Each package has builders, which take ``SourceTables`` or DataFrames and return a DataFrame, and entry points, which
take ``(spark, source)`` plus keyword parameters and also write the job's output. Its ``sql`` module provides an
independent reference implementation in DuckDB SQL for the tests.

The entry points share these parameters:

``source``
    The directory containing the source tables, or a ``SourceTables`` instance.
``store``
    The ``Store`` that persists tables between runs. Defaults to a temporary store.
``output``
    The report path; its file extension determines the format. Defaults to a temporary location.
``start``, ``end``, ``as_of``
    Dates. Windows are start-inclusive and end-exclusive, and jobs never read the system clock.
"""
