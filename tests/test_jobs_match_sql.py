"""Check that every job with a reference SQL query returns the same result as that query."""

import importlib

from quayside.jobs import JOBS
from tests.support import (
    assert_matches_sql,
    check_jobs_concurrently,
    get_data_folder,
    get_physical_plan,
)


def _get_reference_sql(job):
    """Return the constant named after the job in its sibling ``sql`` module, or None if undefined."""
    package = job.__module__.rpartition(".")[0]
    return getattr(
        importlib.import_module(f"{package}.sql"), job.__name__.upper(), None
    )


JOBS_WITH_SQL = [job for job in JOBS if _get_reference_sql(job)]


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    assert {job.__name__ for job in JOBS if not _get_reference_sql(job)} == {
        "approx_active_skus",
        "approx_profit_rate_quantiles",
        "approx_table_rows",
        "catch_up_orders",
        "drifted_days",
        "enrich_sheet",
        "import_days",
        "listing_families",
        "purge_days",
        "refresh_drifted_days",
        "shard_coverage",
        "sku_demand_forecast",
    }


def test_jobs_match_sql_on_typical_data(spark, subtests):
    folder = get_data_folder("sf0.001")
    check_jobs_concurrently(
        subtests,
        JOBS_WITH_SQL,
        lambda job: assert_matches_sql(
            job(spark, folder), folder, _get_reference_sql(job)
        ),
    )


def test_jobs_match_sql_on_dirty_data_with_large_table_plans(
    spark, rough_folder, as_if_large, subtests
):
    def check_job(job):
        result = job(spark, rough_folder)
        plan = get_physical_plan(result)
        assert not [
            node
            for node in ("Cartesian", "NestedLoop", "EvalPython", "SinglePartition")
            if node in plan
        ]
        assert_matches_sql(result, rough_folder, _get_reference_sql(job))

    check_jobs_concurrently(subtests, JOBS_WITH_SQL, check_job)


def test_jobs_match_sql_on_empty_tables(spark, source, subtests):
    folder = source(plan_sheets=[{"sheet": "watch", "seller_sku": "L"}])
    check_jobs_concurrently(
        subtests,
        JOBS_WITH_SQL,
        lambda job: assert_matches_sql(
            job(spark, folder), folder, _get_reference_sql(job)
        ),
    )
