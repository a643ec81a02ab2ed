"""A registry table of dataset locations, so that jobs can look up sources by id."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.columns import quoted, union_all
from quayside.sources.files import read_delimited

REGISTRY_SCHEMA = "dataset_id int, source_format string, location string"
_HEALTH_SCHEMA = "dataset_id int, source_format string, status string, row_count bigint, key_count bigint"


class UnknownDatasetError(LookupError):
    """The registry has no entry with the requested id."""
