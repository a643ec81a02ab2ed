"""Tests for the command-line interface."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import quayside
from quayside.cli import parse_arguments, run
from quayside.jobs import JOBS
from quayside.sources.files import read_sheet
from tests.small_tables import code_maps, header, warehouse, make_order_tables
from tests.support import FAST_STARTUP_JVM_OPTIONS, collect_sorted_rows


def test_every_job_prints_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parse_arguments([job.__name__, "--help"])
        assert "--output" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="0"):
        parse_arguments(["--help"])


def test_options_are_parsed_as_job_parameter_types():
    arguments = parse_arguments(
        ["sales_velocity", "tables", "--min-rate", "0.1", "--as-of", "2024-13-01"]
    )
    assert (arguments.source, arguments.min_rate, arguments.as_of) == (
        "tables",
        0.1,
        "2024-13-01",
    )
    assert parse_arguments(
        ["timestamps_to_text", "tables", "--columns", "a", "b"]
    ).columns == ["a", "b"]
    with pytest.raises(SystemExit, match="2"):
        parse_arguments(
            ["purge_days", "--store", "shop", "--dataset", "overseas_order"]
        )


def test_rejects_missing_required_date_option(capsys):
    argv_by_missing_option = {
        "--end": ["overseas_order_fact", "--start", "2024-12-01"],
        "--as-of": ["sales_velocity"],
    }
    for option, argv in {
        **argv_by_missing_option,
        "--year": ["yearly_sku_day_sales"],
    }.items():
        with pytest.raises(SystemExit, match="2"):
            parse_arguments([*argv, "tables"])
        assert f"required: {option}" in capsys.readouterr().err
    assert (
        parse_arguments(
            ["catch_up_orders", "tables", "--store", "shop", "--start", "2024-01-01"]
        ).end
        is None
    )


def test_code_maps_from_file_override_source_table(spark, source, tmp_path):
    pytest.importorskip("yaml")
    maps = code_maps(
        country={"US": "美国"}, site={"1": "美西"}, forwarder={"美国": "kept"}
    )
    folder = source(order_header=[header("A", ship_country="no")] * 2, code_maps=maps)
    maps_yaml = "country_code_to_name:\n  NO: 挪威\nsites_to_names:\n  - code: 010\n    name: null\n"
    (tmp_path / "maps.yaml").write_text(maps_yaml, encoding="utf-8")
    options = [
        "--maps",
        f"{tmp_path}/maps.yaml",
        "--output",
        f"{tmp_path}/usage.parquet",
    ]
    run(spark, parse_arguments(["code_map_usage", folder, *options]))
    assert collect_sorted_rows(read_sheet(spark, f"{tmp_path}/usage.parquet")) == [
        ("country", "NO", "挪威", 2),
        ("forwarder", "美国", "kept", 0),
        ("site", "010", "null", 0),
    ]


def test_reads_list_option_from_file_and_writes_output_file(spark, source, tmp_path):
    folder = source(**make_order_tables(header("A")))
    (tmp_path / "asins.txt").write_text("asin\nB1\n")
    options = ["--asins", f"{tmp_path}/asins.txt", "--output", f"{tmp_path}/sales.csv"]
    options += ["--start", "2024-12-01", "--end", "2025-01-01"]
    run(spark, parse_arguments(["fbm_orders_for_asins", folder, *options]))
    assert collect_sorted_rows(
        read_sheet(spark, f"{tmp_path}/sales.csv"), "order_id", "asin"
    ) == [("A", "B1")]


def test_store_persists_across_processes(spark, source, tmp_path):
    days = {"earlier": "2024-12-01", "later": "2024-12-21"}
    orders = [header(order_id, day, unit="partner") for order_id, day in days.items()]
    folder = source(warehouses=[warehouse(1)], **make_order_tables(*orders))
    root = Path(quayside.__file__).parent.parent
    environment = {
        **os.environ,
        "PYTHONPATH": str(root),
        "JAVA_TOOL_OPTIONS": FAST_STARTUP_JVM_OPTIONS,
    }
    for run_id, start in enumerate(days.values(), start=1):
        options = [
            "--start",
            start,
            "--end",
            "2025-01-10",
            "--run",
            str(run_id),
            "--store",
            "shop",
        ]
        command = [
            sys.executable,
            "-m",
            "quayside",
            "partner_order_fact",
            folder,
            *options,
        ]
        process = subprocess.run(
            command,
            cwd=tmp_path,
            env=environment,
            capture_output=True,
            text=True,
            timeout=300,
        )
        assert process.returncode == 0, process.stderr
    stored_df = spark.read.parquet(f"{tmp_path}/spark-warehouse/shop.db/partner_order")
    assert collect_sorted_rows(stored_df, "order_id", "run") == [
        ("earlier", 1),
        ("later", 2),
    ]
