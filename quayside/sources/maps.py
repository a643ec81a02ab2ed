"""Code maps loaded from a configuration file instead of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.folders import materialize, read_bytes
from quayside.sources.schemas import SCHEMAS
from quayside.sources.tables import SourceTables

try:
    import yaml
except ImportError:
    yaml = None

# Section aliases used in manually maintained files. Any other section name is used as the map name.
MAP_NAME_BY_SECTION = {
    "country_code_to_name": "country",
    "sites_to_names": "site",
    "freight_forwarding": "forwarder",
}


def read_code_maps(spark: SparkSession, path: str) -> DataFrame:
    """Read a YAML file into a DataFrame with the ``code_maps`` schema.

    Each section holds ``code: label`` pairs or a list of entries with ``code`` and ``name``. Scalars are read as strings
    because YAML would parse Norway's code, ``NO``, as a boolean and ``010`` as a number. Missing labels are null.
    """
    return _maps_to_dataframe(spark, _parse_code_maps(spark, path))


def with_code_maps(tables: SourceTables, path: str) -> SourceTables:
    """Return ``tables`` with each code map defined in the YAML file fully overridden. Other maps are unchanged."""
    code_maps = _parse_code_maps(tables.spark, path)
    unchanged_maps_df = tables.read("code_maps").filter(
        ~F.col("map_name").isin(*code_maps)
    )
    return tables.replacing(
        code_maps=unchanged_maps_df.unionByName(
            _maps_to_dataframe(tables.spark, code_maps), allowMissingColumns=True
        )
    )


def _parse_code_maps(
    spark: SparkSession, path: str
) -> dict[str, dict[str, str | None]]:
    if yaml is None:
        raise ImportError("Reading code maps from YAML needs the package PyYAML")

    class StringLoader(yaml.BaseLoader):
        def construct_scalar(self, node: yaml.ScalarNode) -> str | None:
            return node.value if node.value or node.style else None

    code_maps = {}
    for section, entries in (
        yaml.load(read_bytes(spark, str(path)), Loader=StringLoader) or {}
    ).items():
        label_by_code = (
            {entry["code"]: entry.get("name") for entry in entries}
            if isinstance(entries, list)
            else entries
        )
        code_maps[MAP_NAME_BY_SECTION.get(section, section)] = label_by_code or {}
    return code_maps


def _maps_to_dataframe(
    spark: SparkSession, code_maps: dict[str, dict[str, str | None]]
) -> DataFrame:
    rows = [
        (name, code, label, None)
        for name, label_by_code in code_maps.items()
        for code, label in label_by_code.items()
    ]
    # Materialize the maps so that Spark has size statistics and can broadcast them.
    return materialize(spark.createDataFrame(rows, SCHEMAS["code_maps"]))
