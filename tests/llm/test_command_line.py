"""Tests for running corpus jobs by name from the CLI."""

from quayside.cli import parse_arguments, run
from quayside.llm.queries import JOBS
from tests.support import get_data_folder


def test_job_writes_ledger_and_report(spark, tmp_path):
    options = [
        "--ledger",
        f"{tmp_path}/ledger",
        "--output",
        f"{tmp_path}/verdicts.parquet",
    ]
    run(
        spark,
        parse_arguments(
            ["quality_verdicts", get_data_folder("sf0.001"), *options], JOBS
        ),
    )
    ledger, verdicts = (spark.read.parquet(path) for path in options[1::2])
    assert ledger.count() == verdicts.count() > verdicts.filter("kept").count() > 0
