"""Compare generic operators with brute-force results, using low thresholds to exercise large-data code paths."""

from __future__ import annotations

from bisect import bisect_left
from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components
from skyledger.operators.frequent import frequent_values
from skyledger.operators.joins import (
    broadcast_if_small,
    find_hot_key_hashes,
    join_skewed,
)
from skyledger.operators.ranking import MAP_SIDE_LIMIT, top_n_per_group, with_rank
from skyledger.operators.rolling import compute_rolling_stats
from skyledger.operators.series import DailySeries
from skyledger.operators.timeline import Timeline
from tests.support import (
    assert_same_rows,
    make_date,
    find_connected_components,
    make_timestamp,
    collect_sorted_values,
)

SLICED_TIMELINE = Timeline(
    ("key",),
    "at",
    tuple(int(make_timestamp(0, n / 4).timestamp() * 1e6) for n in range(400)),
)


def test_broadcast_hint_is_applied_only_within_row_limit(spark):
    lookup_df = spark.range(100)
    assert broadcast_if_small(lookup_df, max_rows=100) is not lookup_df
    assert broadcast_if_small(lookup_df, max_rows=99) is lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    key_expr = (
        "CASE id % 6 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN NULL ELSE id END AS key"
    )
    skewed_df = spark.range(12_000).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS x")
    assert len(find_hot_key_hashes(skewed_df, ["key"])) == 3
    assert_same_rows(
        join_skewed(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    ("kept", "expected"), [(0, []), (3000, [(-1, 3000)]), (90_000, [(-1, 90_000)])]
)
def test_frequent_values_merges_sketches_including_empty_partitions(
    spark, kept, expected
):
    df = spark.range(90_000, numPartitions=300).filter(F.col("id") < kept)
    frequent_df = frequent_values(df, F.expr("if(id % 10 = 0, -1, id)"), min_share=0.05)
    assert collect_sorted_values(frequent_df, "value", "total_rows") == expected


def test_top_n_per_group_above_map_side_limit(spark):
    df = spark.range(5000).withColumn("hot", F.col("id") >= 10)
    top_df = top_n_per_group(df, ["hot"], [F.desc("id")], MAP_SIDE_LIMIT + 1)
    expected = [(n, 10 - n) for n in range(10)] + [
        (n, 5000 - n) for n in range(4999 - MAP_SIDE_LIMIT, 5000)
    ]
    assert collect_sorted_values(top_df, "id", "position") == expected


def test_tied_values_get_same_rank_across_magnitudes(spark):
    rng = Random(0)
    values = sorted(
        [-1e300, 0.0, 1e300, 1e300] + [round(rng.gauss(0, 3), 1) for _ in range(500)]
    )
    ranked_df = with_rank(
        spark.createDataFrame([(value,) for value in values], "x double"), "x", "rank"
    )
    assert collect_sorted_values(ranked_df, "x", "rank") == [
        (value, bisect_left(values, value) + 1) for value in values
    ]


def test_daily_series_supports_custom_key_and_date_columns(spark):
    series = DailySeries(("river", "gauge id"), "read on")
    readings = [
        ("Elbe", 1, make_date(1), 2.0),
        ("Elbe", 1, make_date(3), 4.0),
        ("Elbe", 1, make_date(4), 9.0),
        ("Elbe", 2, make_date(4), 1.0),
    ]
    df = spark.createDataFrame(readings, ["river", "gauge id", "read on", "level m"])
    stats_df = compute_rolling_stats(
        series.fill_gaps(df, "absent"), series, [("level m", 3)]
    )
    expected = [
        (1, make_date(1), 1, 2.0),
        (1, make_date(2), 1, 2.0),
        (1, make_date(3), 2, 3.0),
        (1, make_date(4), 2, 6.5),
        (2, make_date(4), 1, 1.0),
    ]
    assert (
        collect_sorted_values(stats_df, "gauge id", "read on", "value_count", "mean")
        == expected
    )
    with pytest.raises(ValueError, match="days >= 1"):
        series.rolling("sum(x)", 0)


@pytest.mark.parametrize("days", [1, 10, 11, 47, 365])
def test_blockwise_rolling_stats_match_native_sliding_window(spark, days):
    value_expr = "CASE WHEN id % 7 = 0 OR id BETWEEN 100 AND 160 THEN NULL WHEN id > 700 THEN 0.1 ELSE 1e4 + sin(id) END"
    df = spark.range(900).selectExpr(
        "id < 800 AS key", "date_from_unix_date(int(id)) AS date", f"{value_expr} AS x"
    )
    window = Window.partitionBy("key").orderBy("date").rowsBetween(1 - days, 0)
    aggregates = {
        "value_count": F.count,
        "total": F.sum,
        "mean": F.avg,
        "minimum": F.min,
        "maximum": F.max,
    }
    expected = {
        name: agg_fn("x").over(window)
        for name, agg_fn in (aggregates | {"deviation": F.stddev}).items()
    }
    stats_df = compute_rolling_stats(df, DailySeries(("key",)), [("x", days)])
    assert_same_rows(
        stats_df.select("key", "date", *expected), df.withColumns(expected).drop("x")
    )


def test_timeline_slices_only_hot_keys_and_splits_dense_ranges_evenly(spark):
    keyed_df = spark.range(90_000).withColumn("key", F.expr("if(id < 30000, 0, id)"))
    df = keyed_df.withColumn("at", F.expr("timestamp_micros(id + key * 99999)"))
    assert Timeline.measure(df, ["id"], "at").cuts == ()
    boundaries = [
        boundary
        for boundary in Timeline.measure(df, ["key"], "at").cuts
        if boundary < 30_000
    ]
    assert (
        max(end - start for start, end in pairwise([0, *boundaries, 30_000]))
        < 90_000 / 16
    )


def test_previous_and_next_match_lag_and_lead_within_and_across_slices(spark):
    rng = Random(0)
    offsets_by_key = {
        "dense": rng.sample(range(5000), 800),
        "sparse": rng.sample(range(10**6), 200),
        "lone": [0],
    }
    events = [
        (key, make_timestamp(0) + timedelta(seconds=n), n % 3 or None)
        for key, offsets in offsets_by_key.items()
        for n in offsets
    ]
    df = spark.createDataFrame(events, "key string, at timestamp, x int")
    actual_df = SLICED_TIMELINE.with_next(
        SLICED_TIMELINE.with_previous(df, F.col("x"), "before"), F.col("x"), "after"
    )
    window = Window.partitionBy("key").orderBy("at")
    assert_same_rows(
        actual_df,
        df.withColumns(
            {"before": F.lag("x").over(window), "after": F.lead("x").over(window)}
        ),
    )


@pytest.mark.parametrize("timeline", [SLICED_TIMELINE, Timeline(("key",), "at")])
@pytest.mark.parametrize("any_day", [True, False])
def test_as_of_joins_match_brute_force(spark, timeline, any_day):
    rng = Random(0)
    as_of_join = timeline.join_greatest if any_day else timeline.join_latest_earlier_day

    def make_events(keys, days):
        return [
            (
                n,
                rng.choice(keys),
                make_timestamp(0, rng.randrange(90) / 20),
                make_date(rng.choice(days)),
            )
            for n in range(300)
        ]

    facts = make_events("ab", range(20, 90))
    probes = make_events("abc", range(100))
    schema = "id int, key string, at timestamp, date date"
    facts_df = spark.createDataFrame(facts, schema).select(
        "key", "at", F.struct("date", "id").alias("known")
    )
    joined_df = as_of_join(spark.createDataFrame(probes, schema), facts_df, "known")

    def find_expected_fact_id(key, at, date):
        candidates = [
            (d, n)
            for n, k, t, d in facts
            if k == key and t <= at and (any_day or d < date)
        ]
        return max(candidates)[1] if candidates else None

    actual = collect_sorted_values(
        joined_df.withColumn("fact", F.col("known.id")), "id", "fact"
    )
    assert actual == [(n, find_expected_fact_id(*probe)) for n, *probe in probes]


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_of_long_chains_stars_and_random_edges(
    spark, edges_per_task
):
    rng = Random(0)
    chain = rng.sample(range(-300, 0), 300)
    edges = [*zip(chain, chain[1:]), *[(999, leaf) for leaf in range(800, 950)]]
    edges += [tuple(rng.sample(range(400), 2)) for _ in range(200)] * 2
    actual_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task
    )
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_values(actual_df, "node", "component") == sorted(
        (node, min(component)) for component in components for node in component
    )
