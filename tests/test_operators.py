"""Test the generic operators against plain joins and brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.folders import materialize
from quayside.operators import columns, joins
from quayside.operators.graphs import connected_components, resolve_roots
from quayside.operators.grouping import first_per_key
from quayside.operators.ranges import key_range, tight_key_range
from quayside.operators.skew import SALT_COLUMN, HotKeys
from quayside.operators.spines import expand_days, expand_months
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return 900 rows: a third are duplicates with key 'hot', a ninth have a null key, the rest have unique keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 9 != 1 THEN concat('k', id) END AS key"
    return spark.range(900, numPartitions=12).selectExpr(
        key_expr, "IF(id % 3 = 0, 0, id) AS amount"
    )


@pytest.fixture
def facts(spark):
    return spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k2", 3), ("unused", 4), (None, 5)],
        "key string, fact int",
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, facts, as_if_large, how):
    salted_df = joins.join_lookup(skewed, facts, "key", how)
    assert SALT_COLUMN in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(facts, "key", how)
    )


def test_salting_distributes_exact_duplicates(skewed, as_if_large):
    hot_keys = HotKeys.find(skewed, "key")
    assert list(hot_keys.slices) == ["hot", None]
    assert (
        max(
            size
            for (size,) in collect_sorted_rows(
                hot_keys.spread(skewed).groupBy("key", SALT_COLUMN).count(), "count"
            )
        )
        <= 75
    )


def test_salting_is_deterministic_when_task_retry_reorders_rows(skewed, as_if_large):
    hot_keys = HotKeys.find(skewed, "key")
    assert collect_sorted_rows(hot_keys.spread(skewed)) == collect_sorted_rows(
        hot_keys.spread(skewed.sortWithinPartitions(F.desc("amount")))
    )


def test_null_is_salted_when_it_is_the_only_hot_key(skewed, facts, as_if_large):
    df = skewed.filter("amount > 0")
    assert list(HotKeys.find(df, "key").slices) == [None]
    assert collect_sorted_rows(
        joins.join_lookup(df, facts, "key")
    ) == collect_sorted_rows(df.join(facts, "key", "left"))


def test_hot_key_replication_is_proportional_to_frequency(spark, as_if_large):
    df = spark.range(800).selectExpr("IF(id < 700, 1, 2) AS key")
    hot_keys = HotKeys.find(df, "key")
    assert hot_keys.slices == {1: 28, 2: 4}
    assert collect_sorted_rows(
        hot_keys.copy(spark.range(1, 4).toDF("key")).groupBy("key").count()
    ) == [(1, 28), (2, 4), (3, 1)]


def test_uniformly_distributed_keys_are_not_salted(skewed, facts, as_if_large):
    assert SALT_COLUMN not in get_physical_plan(
        joins.join_lookup(skewed.filter("key != 'hot'"), facts, "key")
    )


def test_salted_child_join_adds_no_default_rows_for_hot_parent(
    skewed, facts, as_if_large
):
    joined_df = joins.join_children_or_defaults(facts, skewed, "key")
    assert SALT_COLUMN in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts.join(skewed, "key", "left").fillna({"amount": 0})
    )


def test_salted_child_join_matches_each_child_once_per_parent(
    skewed, facts, as_if_large
):
    joined_df = joins.join_children(facts, skewed, "key")
    assert SALT_COLUMN in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts.join(skewed, "key")
    )


def test_defaults_fill_missing_children_but_not_nulls_in_matched_children(spark):
    parents_df = spark.createDataFrame([(1,), (2,)], "key int")
    children_df = spark.createDataFrame(
        [(1, None, None, None, 7)],
        "key int, a string, b double, c timestamp_ntz, d int",
    )
    assert collect_sorted_rows(
        joins.join_children_or_defaults(parents_df, children_df, "key", stay_null=["d"])
    ) == [
        (1, None, None, None, 7),
        (2, "", 0.0, datetime(1970, 1, 1), None),
    ]


def test_dimension_is_broadcast_only_when_known_size_is_within_threshold(
    skewed, facts, as_if_large, monkeypatch
):
    materialized_df = materialize(facts)
    assert "Broadcast" in get_physical_plan(
        joins.join_dimension(skewed, materialized_df, "key")
    )
    assert "Broadcast" not in get_physical_plan(
        joins.join_dimension(skewed, facts, "key")
    )
    monkeypatch.setattr(joins, "DIMENSION_BYTES", 10)
    assert "Broadcast" not in get_physical_plan(
        joins.join_dimension(skewed, materialized_df, "key")
    )


@pytest.mark.parametrize("key", ["id", "concat('A', id)"])
def test_outlier_does_not_widen_tight_key_range(spark, key):
    df = spark.range(100_000, 900_000).selectExpr("id", f"{key} AS key")
    assert (
        df.filter(
            tight_key_range(df.filter("id = 100007 OR id > 897500"), "key")
        ).count()
        == 2500
    )
    sparse_df = df.filter("id % 997 = 0")
    assert (
        sparse_df.filter(tight_key_range(sparse_df, "key")).count() == sparse_df.count()
    )


def test_key_range_uses_separate_bounds_per_id_prefix(spark):
    target_ids_df = spark.createDataFrame(
        [("A3",), ("A5",), ("B3",), ("",), (None,)], "id string"
    )
    all_ids_df = spark.createDataFrame(
        [(f"{letter}{digit}",) for letter in "ABC" for digit in range(9)], "id string"
    )
    assert collect_sorted_rows(all_ids_df.filter(key_range(target_ids_df, "id"))) == [
        ("A3",),
        ("A4",),
        ("A5",),
        ("B3",),
    ]
    assert target_ids_df.filter(key_range(target_ids_df, "id")).count() == 4
    assert all_ids_df.filter(key_range(target_ids_df.limit(0), "id")).isEmpty()
    assert collect_sorted_rows(
        spark.range(20).filter(key_range(spark.range(9, 11), "id"))
    ) == [(9,), (10,)]


def test_first_per_key_orders_nulls_last_in_every_sort_column(spark):
    rows = [
        ("a", None, 1),
        ("a", 2, None),
        ("a", 2, 9),
        ("b", None, None),
        (None, 1, 1),
    ]
    df = spark.createDataFrame(rows, "key string, first int, second int")
    assert collect_sorted_rows(first_per_key(df, ["key"], ["first", "second"])) == [
        ("a", 2, 9),
        ("b", None, None),
        (None, 1, 1),
    ]


def test_date_spines_never_generate_descending_sequences(spark):
    february = date(2024, 2, 28)
    march = date(2024, 3, 1)
    ranges = [
        (1, february, march),
        (2, march, february),
        (3, march, march),
        (4, None, march),
        (5, march, None),
    ]
    df = spark.createDataFrame(ranges, "id int, start date, end date")
    bounds = (F.col("start"), F.col("end"))
    assert collect_sorted_rows(expand_days(df, *bounds, "day"), "id", "day") == [
        (1, february),
        (1, date(2024, 2, 29)),
    ]
    months = collect_sorted_rows(expand_months(df, *bounds, "month"), "id", "month")
    assert months == [(1, date(2024, 2, 1)), (2, march), (3, march)]


def test_resolve_roots_handles_long_chains_orphans_and_cycles(spark):
    chain = [(node, max(node - 1, 0)) for node in range(41)]
    rootless_edges = [
        (50, 51),
        (51, 52),
        (52, 50),
        (53, 50),
        (60, None),
        (61, 60),
        (70, 999),
        (80, 81),
        (81, 80),
    ]
    roots_df = resolve_roots(
        spark.createDataFrame(chain + rootless_edges, "id int, parent int")
    )
    assert collect_sorted_rows(roots_df, "node", "root", "depth") == [
        (node, 0, node) for node in range(41)
    ]


def test_connected_components_match_set_merging_reference(spark):
    rng = random.Random(3)
    random_edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    chain = [(node, node + 1) for node in range(1000, 1300)]
    star = [(2000, leaf) for leaf in range(2001, 2200)]
    edges = [*random_edges, *chain, *star, (5000, 5000)]
    expected = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]
    actual = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame([*edges, (1, None)], "a int, b int")
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in actual.items())


def test_clean_column_names_preserves_unicode_alphanumerics(spark):
    df = spark.createDataFrame([(1, 2)], ["体积(cm³)", "a.b  `c`"])
    assert columns.clean_column_names(df).columns == ["体积_cm³_", "a_b___c_"]
    with pytest.raises(ValueError, match="a_b"):
        columns.clean_column_names(df.toDF("a-b", "A b"))


def test_dates_to_text_converts_by_data_type_and_is_idempotent(spark):
    row = (datetime(2024, 1, 2, 23, 59), date(2024, 1, 3), "2024-01-04 10:00")
    converted_df = columns.dates_to_text(
        spark.createDataFrame([row], "`a.b` timestamp_ntz, c date, some_time string")
    )
    assert (
        collect_sorted_rows(converted_df)
        == collect_sorted_rows(columns.dates_to_text(converted_df))
        == [("2024-01-02", "2024-01-03", "2024-01-04 10:00")]
    )


def test_conform_to_schema_parses_numeric_strings_and_adds_missing_columns(spark):
    df = spark.createDataFrame([("1e-5", 1), ("NaN", 2)], "rate string, other int")
    conformed_df = columns.conform_to_schema(
        df, StructType.fromDDL("area string, rate double")
    )
    assert collect_sorted_rows(conformed_df) == [(None, 1e-5), (None, None)]
