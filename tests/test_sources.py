"""Tests for source tables, shards, sheets, code maps, the registry and databases."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside import DateWindow, SourceTables, folders
from quayside.plans.orders.archive import import_days, purge_days, shard_coverage
from quayside.sinks.reports import write_delimited
from quayside.sources.files import read_day_partitions, read_sheet
from quayside.sources.maps import read_code_maps
from tests.small_tables import arrow_schema, header
from tests.support import collect_sorted_rows, settings


@pytest.fixture
def sharded(tmp_path):
    """Write three order header shards: live, archive (reversed column order) and 2021 (one column missing)."""
    schema = arrow_schema("order_header")
    columns_by_shard = {
        "live": schema.names,
        "archive": schema.names[::-1],
        "2021": [name for name in schema.names if name != "ship_country_name"],
    }
    for shard, columns in columns_by_shard.items():
        table = pa.Table.from_pylist([header(shard, "2024-03-01", shard=shard)], schema)
        pq.write_table(
            table.select(columns), tmp_path / f"order_header_{shard}.parquet"
        )
    return tmp_path


def test_shards_are_read_as_one_table(spark, sharded):
    headers_df = SourceTables(spark, sharded).read("order_header")
    assert collect_sorted_rows(headers_df, "shard", "ship_country_name") == [
        ("2021", None),
        ("archive", "United States"),
        ("live", "United States"),
    ]
    with pytest.raises(FileNotFoundError, match="order_sku"):
        SourceTables(spark, sharded).read("order_sku")


def test_yearly_shards_are_read_only_for_earlier_years(spark, sharded):
    def get_coverage_since(start):
        return collect_sorted_rows(
            shard_coverage(spark, sharded, start=start, as_of="2024-12-25"),
            "shard",
            "named_rows",
        )

    assert get_coverage_since("2024-01-01") == [("archive", 1), ("live", 1)]
    assert get_coverage_since("2023-12-31") == [
        ("2021", 0),
        ("archive", 1),
        ("live", 1),
    ]


def test_corrupt_shard_fails_job(spark, sharded):
    # Simulate a corrupt Parquet file.
    (sharded / "order_header_2022.parquet").write_bytes(b"no parquet here")
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": True}), pytest.raises(
        Exception, match="2022"
    ):
        shard_coverage(spark, sharded, start="2021-01-01", as_of="2024-12-25").collect()


@pytest.mark.parametrize(
    ("name", "separator"), [("sheet.csv", ","), ("sheet.TXT", "\t")]
)
def test_edge_case_strings_round_trip_through_delimited_files(
    spark, tmp_path, name, separator
):
    values = [
        "007",
        " x ",
        " ",
        "\t",
        "a,b",
        '"',
        '""',
        'a"b',
        '"a"',
        "\\",
        '\\"',
        "\n",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#x",
    ]
    values += ["null", "\\N", "美国\u3000", "\ufeffx", "x" * 100_000, "", None]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    df = spark.createDataFrame(
        [(value, timestamp, value) for value in values],
        "a string, at timestamp_ntz, z string",
    )
    write_delimited(df.coalesce(2), f"{tmp_path}/{name}", separator)
    assert collect_sorted_rows(
        read_sheet(spark, f"{tmp_path}/{name}", df.schema)
    ) == collect_sorted_rows(df.replace("", None))


def test_read_sheet_rejects_schema_mismatch_and_unsupported_extension(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("sku,quantity\n007,many\n")
    assert collect_sorted_rows(read_sheet(spark, f"{tmp_path}/sheet.csv")) == [
        ("007", "many")
    ]
    for schema in ("sku string, quantity int", "quantity string, sku string"):
        with pytest.raises(Exception, match="sheet.csv"):
            read_sheet(spark, f"{tmp_path}/sheet.csv", schema).collect()
    with pytest.raises(ValueError, match="must end in"):
        read_sheet(spark, f"{tmp_path}/sheet.doc")


def test_externally_written_partitions_are_read_imported_and_purged(
    spark, store, tmp_path
):
    data_by_day = {"01": {"order_id": ["A"]}, "02": {"note": ["x"], "order_id": ["B"]}}
    for day in ("01", "02", "03"):
        (tmp_path / f"update_time=2024-01-{day}").mkdir()
    for day, columns in data_by_day.items():
        pq.write_table(
            pa.table(columns), tmp_path / f"update_time=2024-01-{day}/data.parquet"
        )
    # Put a corrupt file outside the window to verify that only partitions in the window are opened.
    (tmp_path / "update_time=2024-01-03/data.parquet").write_bytes(b"no parquet here")
    window = {"start": "2023-12-30", "end": "2024-01-03"}
    df = read_day_partitions(spark, str(tmp_path), DateWindow.parse(**window))
    expected = [("A", None, date(2024, 1, 1)), ("B", "x", date(2024, 1, 2))]
    assert collect_sorted_rows(df, "order_id", "note", "update_time") == expected
    assert (
        import_days(
            spark, str(tmp_path), store=store, dataset="old_order", **window
        ).count()
        == 2
    )
    remaining_df = purge_days(
        store=store, dataset="old_order", start="2024-01-01", end="2024-01-02"
    )
    assert collect_sorted_rows(remaining_df) == [(date(2024, 1, 2), 1, 1)]


def test_yaml_code_maps_are_parsed_as_strings(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "maps.yaml").write_text(
        "country:\n  NO: 挪威\n  XX:\nsite:\n  010: 美东\n", encoding="utf-8"
    )
    tables = SourceTables(
        spark, tmp_path, {"code_maps": read_code_maps(spark, tmp_path / "maps.yaml")}
    )
    assert collect_sorted_rows(tables.code_map("country")) == [("NO", "挪威")]
    assert collect_sorted_rows(tables.code_map("site")) == [("010", "美东")]


def test_materialized_context_deletes_scratch_files_on_exit(spark):
    with folders.materialized(spark.range(3).coalesce(1)) as df:
        (file,) = df.inputFiles()
        assert folders.exists(spark, file)
    assert not folders.exists(spark, file)


def test_source_tables_preserve_session_case_mapping_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.icu.caseMappings.enabled")
    SourceTables(session, tmp_path)
    assert session.conf.get("spark.sql.icu.caseMappings.enabled") == "true"


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(folders.CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    first = folders.scratch_folder(spark)
    second = folders.scratch_folder(spark)
    assert first != second
    assert first.removeprefix("file:").startswith(checkpoint_dir.removeprefix("file:"))
