"""Tests for the cleanup of temporary files and databases by scratch scopes."""

import pytest

from quayside import Store, scratch_scope
from quayside.folders import (
    delete_materialized,
    exists,
    materialize,
    materialize_step,
    scratch_folder,
)
from quayside.session import run_concurrently
from tests.support import collect_sorted_rows


def test_scope_deletes_only_its_own_scratch_folders(spark, store):
    preexisting_folder = scratch_folder(spark)
    with scratch_scope():
        retained_folder = scratch_folder(spark, until_exit=True)
        outer_folder = scratch_folder(spark)
        with scratch_scope():
            inner_folders = run_concurrently(spark, [lambda: scratch_folder(spark)] * 2)
        assert exists(spark, outer_folder) and not any(
            exists(spark, folder) for folder in inner_folders
        )
        second_outer_folder = scratch_folder(spark)
        delete_materialized(materialize(spark.range(1)))
        store.replace("kept", materialize(spark.range(2)))
    assert [
        exists(spark, folder)
        for folder in (
            preexisting_folder,
            retained_folder,
            outer_folder,
            second_outer_folder,
        )
    ] == [True, True, False, False]
    assert collect_sorted_rows(store.read("kept")) == [(0,), (1,)]


def test_scope_drops_scratch_database_when_job_fails(spark):
    with pytest.raises(ValueError, match="no columns"), scratch_scope():
        store = Store.scratch(spark)
        store.replace("numbers", spark.range(2))
        folder = store.path("numbers")
        store.append("numbers", spark.range(2).toDF("unknown"))
    assert not spark.catalog.databaseExists(store.database) and not exists(
        spark, folder
    )


def test_materialize_step_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def double_ids():
        ids_df = materialize(spark.range(2))
        intermediate_files.extend(ids_df.inputFiles())
        return ids_df.selectExpr("2 * id AS id")

    assert collect_sorted_rows(materialize_step(spark, double_ids)) == [(0,), (2,)]
    assert intermediate_files and not any(
        exists(spark, file) for file in intermediate_files
    )
