"""Test the generic operators against brute-force reference implementations."""

import itertools
import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from gatewind.functions.times import DAY, HOUR, MICROSECOND
from gatewind.operators import graphs, intervals, proximity
from gatewind.operators.changes import with_change_type
from gatewind.operators.guards import require_columns, require_rows
from gatewind.operators.latest import latest_per_key, nulls_first_precedence
from gatewind.operators.reshape import union_batches, to_export_types
from gatewind.operators.timeline import Timeline, asof_join
from tests.rows import BASE_DATE, at
from tests.support import assert_same_rows, create_df, values


def generate_boundary_timestamps(chance, count):
    """Sample timestamps on, just before and just after time bucket boundaries, from days with long gaps between them."""
    grid = itertools.product((-400, 0, 1, 30), range(0, 1440, 30), (-1, 0, 1))
    return chance.sample(
        [
            BASE_DATE + timedelta(days=d, minutes=m, microseconds=us)
            for d, m, us in grid
        ],
        count,
    )


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.fixture
def questions(chance):
    lookups = [
        (chance.choice(["hot", "hot", "cold", "", "unknown", None]), ts)
        for ts in generate_boundary_timestamps(chance, 400)
    ]
    return lookups + lookups[:5] + [("hot", None)]


def test_latest_per_key_keeps_whole_rows_and_treats_null_as_a_key(spark):
    rows = [("a", 1, "old"), ("a", 2, None), (None, 1, "x"), (None, None, "y")]
    df = create_df(spark, "key string, rank int, value string", rows)
    assert_same_rows(latest_per_key(df, ["key"], ["rank"]), [rows[1], rows[2]])
    assert_same_rows(
        latest_per_key(df, ["key"], nulls_first_precedence("rank")), [rows[1], rows[3]]
    )


@pytest.mark.parametrize("slice_length", [HOUR, DAY, 1000 * DAY])
def test_timeline_results_are_independent_of_bucket_size(spark, chance, slice_length):
    expected = []
    for key, count in {"hot": 300, "sparse": 6, "single": 1, None: 3}.items():
        amounts = [chance.randrange(100) for _ in range(count)]
        padded = [None, *amounts, None]
        for index, ts in enumerate(sorted(generate_boundary_timestamps(chance, count))):
            expected.append(
                (
                    key,
                    ts,
                    amounts[index],
                    padded[index],
                    padded[index + 2],
                    sum(amounts[: index + 1]),
                )
            )
    df = create_df(
        spark, "key string, at timestamp_ntz, amount int", [row[:3] for row in expected]
    ).repartition(3)
    timeline = Timeline(["key"], ["at"], slice_length)
    adjacent_df = timeline.with_adjacent(df, ["amount"]).withColumn(
        "total", col("amount")
    )
    result = timeline.running(adjacent_df, {"total": F.sum})
    assert_same_rows(
        result.select("key", "at", "amount", "previous.amount", "next.amount", "total"),
        expected,
    )


def test_asof_join_matches_latest_row_and_preserves_nulls(spark, chance, questions):
    sizes = {"hot": 200, "cold": 2, "": 10, None: 10}
    history = [
        (key, ts, chance.choice([1, 2, None]))
        for key in sizes
        for ts in generate_boundary_timestamps(chance, sizes[key])
    ]

    def get_latest_as_of(key, ts):
        candidates = [
            row[1:]
            for row in history
            if key is not None and ts and row[0] == key and row[1] <= ts
        ]
        return max(candidates, default=(None, None))

    left_df = create_df(spark, "code string, asked timestamp_ntz", questions)
    history_df = create_df(
        spark,
        "place string, seen timestamp_ntz, value int",
        [*history, ("hot", None, 9)],
    )
    joined_df = asof_join(
        left_df, {"found": ("code", "asked")}, history_df, "place", "seen"
    )
    assert_same_rows(
        joined_df.select("code", "asked", "found.*"),
        [(*row, *get_latest_as_of(*row)) for row in questions],
    )


def test_aggregates_over_covering_intervals(spark, chance, questions):
    lengths = [
        timedelta(0),
        MICROSECOND,
        2 * MICROSECOND,
        HOUR / 2,
        HOUR,
        6 * HOUR - MICROSECOND,
        6 * HOUR,
        DAY,
    ]
    interval_rows = [
        (
            chance.choice(["hot", "hot", "cold", "", None]),
            start,
            start + chance.choice(lengths),
            chance.randrange(999),
        )
        for start in generate_boundary_timestamps(chance, 300)
    ]

    def get_covering_values(key, ts):
        return [
            row[3]
            for row in interval_rows
            if key is not None and ts and row[0] == key and row[1] <= ts < row[2]
        ]

    left_df = create_df(spark, "code string, asked timestamp_ntz", questions)
    lookups = {"found": ("code", "asked")}
    intervals_df = create_df(
        spark,
        "key string, since timestamp_ntz, until timestamp_ntz, value int",
        interval_rows,
    )
    sums_df = intervals.sum_covering_intervals(
        left_df, lookups, intervals_df, ["value"]
    )
    assert_same_rows(
        sums_df.selectExpr("code", "asked", "coalesce(found.value, 0)"),
        [(*row, sum(get_covering_values(*row))) for row in questions],
    )
    aggs = {"value": F.max, "count": F.sum}
    agg_df = intervals.aggregate_covering_intervals(
        left_df, lookups, intervals_df.withColumn("count", lit(1)), aggs
    )
    assert_same_rows(
        agg_df.selectExpr("code", "asked", "found.value", "coalesce(found.count, 0)"),
        [
            (
                *row,
                max(get_covering_values(*row), default=None),
                len(get_covering_values(*row)),
            )
            for row in questions
        ],
    )


def test_find_roots_handles_long_chains_missing_parents_and_cycles(spark):
    chain = {node: node - 1 if node else None for node in range(20)}
    parents = chain | {30: 99, 31: 30, 40: 40, 50: 51, 51: 52, 52: 50, 53: 50}
    roots = graphs.find_roots(
        create_df(spark, "node int, parent int", parents.items()), "node", "parent"
    )
    cyclic = [(node, None, None) for node in (40, 50, 51, 52, 53)]
    expected = [(node, 0, node) for node in chain] + [(30, 30, 0), (31, 30, 1), *cyclic]
    assert values(roots, "node", "root.node", "depth") == expected


@pytest.mark.parametrize("dead_ends", [0, 3])
def test_page_rank_matches_power_iteration(spark, dead_ends):
    num_nodes, rng = 9, np.random.default_rng(2)
    weights = rng.integers(0, 4, (num_nodes, num_nodes))
    weights[:dead_ends] = 0
    transitions = np.array(
        [
            row / row.sum() if row.any() else np.full(num_nodes, 1 / num_nodes)
            for row in weights
        ]
    )
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        scores = 0.15 / num_nodes + 0.85 * scores @ transitions
    edges = [
        (str(source), str(target), int(weight))
        for (source, target), weight in np.ndenumerate(weights)
        if weight
    ]
    ranks = graphs.page_rank(
        create_df(spark, "source string, target string, weight int", edges),
        iterations=7,
    )
    assert_same_rows(
        ranks, [(str(node), score) for node, score in enumerate(scores.tolist())]
    )


def test_neighbours_and_clusters_across_antimeridian_and_pole(spark, chance):
    points = {
        f"P{n:03}": (chance.uniform(80, 90), chance.uniform(-180, 180))
        for n in range(25)
    }
    points |= {
        f"E{n:03}": (chance.uniform(-25, 25), (chance.uniform(335, 385) % 360) - 180)
        for n in range(120)
    }

    def distance_km(src, dst):
        (lat1, lon1), (lat2, lon2) = np.radians(points[src]), np.radians(points[dst])
        cosine = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(
            lat2
        ) * math.cos(lon1 - lon2)
        return 6371 * math.acos(cosine)

    edges = [
        (*pair, distance_km(*pair))
        for pair in itertools.permutations(points, 2)
        if distance_km(*pair) <= 500
    ]
    cluster_ids = {name: name for name in points}
    for _ in points:
        for src, dst, _ in edges:
            cluster_ids[src] = min(cluster_ids[src], cluster_ids[dst])

    df = create_df(
        spark,
        "name string, lat double, lon double",
        [(name, *coords) for name, coords in points.items()],
    )
    assert_same_rows(proximity.neighbours(df, df, "name", 500), edges)
    hourly_df = df.withColumn("hour", expr("explode(array(1, 2))"))
    get_cluster_size = list(cluster_ids.values()).count
    expected = [
        (hour, name, cluster_ids[name], get_cluster_size(cluster_ids[name]))
        for name in points
        for hour in (1, 2)
    ]
    assert_same_rows(
        proximity.cluster_by_distance(hourly_df, ["hour"], "name", 500), expected
    )


def test_change_types_treat_nulls_as_equal(spark):
    previous_df = create_df(
        spark, "key string, value int", [("a", None), ("b", 1), (None, None)]
    )
    current_df = create_df(
        spark,
        "key string, value int",
        [("a", None), ("b", None), ("c", None), (None, None)],
    )
    changes = values(
        with_change_type(current_df, previous_df, ["key"]), "key", "change_type"
    )
    assert changes == [
        (None, "unchanged"),
        ("a", "unchanged"),
        ("b", "updated"),
        ("c", "inserted"),
    ]


def test_union_batches_merges_schemas_and_keeps_duplicates(spark):
    batches = [
        create_df(spark, "a int", [(1,), (1,)]),
        create_df(spark, "b string, a int", [("x", 2)]),
    ]
    assert values(union_batches(batches), "a", "b") == [(1, None), (1, None), (2, "x")]


def test_to_export_types_flattens_structs_and_serializes_arrays(spark):
    nested_df = spark.sql(
        """
        SELECT struct(struct(1.50 AS timeZone) AS airport, array('a', NULL) AS quality) AS movement,
               X'0AFF' AS digest, TIMESTAMP '2026-03-08 02:30:00Z' AS instant, parse_json('{"a": 1}') AS document"""
    )
    assert to_export_types(nested_df).first().asDict() == {
        "movement__airport__timeZone": 1.5,
        "movement__quality": '["a",null]',
        "digest": "0aff",
        "instant": at("02:30"),
        "document": '{"a":1}',
    }


def test_guards_report_missing_columns_and_rows(spark):
    empty_df = create_df(spark, "lat double", [])
    with pytest.raises(
        ValueError, match=r"\['airport_code', 'lon'\]; available: \['lat'\]"
    ):
        require_columns(empty_df, ["airport_code", "lat", "lon"], "places")
    with pytest.raises(ValueError, match="no place"):
        require_rows(empty_df, "place")
