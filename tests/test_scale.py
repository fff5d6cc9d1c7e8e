"""Tests for the physical plan properties that jobs need to scale to large and skewed tables."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from gatewind.bronze.feeds import FEEDS
from gatewind.functions.times import time_literal
from gatewind.models import gold
from gatewind.models.history import SilverHistory
from gatewind.operators.hints import (
    BROADCAST_ROW_LIMIT,
    BROADCAST_TEXT_BYTES,
    with_join_hint,
)
from gatewind.operators.timeline import Timeline
from gatewind.queries import QUERIES
from gatewind.sources.inputs import read_input
from tests.rows import BASE_DATE
from tests.support import get_shared_data_dir

# Queries whose joins and windows are part of the plan that they return.
LAZY_QUERIES = (
    "training_rows_by_lead",
    "training_rows_audit",
    "duplicate_key_violations",
    "knock_on_delay_chains",
    "status_transitions",
    "board_as_of",
    "bad_weather_spells",
    "weather_known_at_cutoff",
    "weather_trend_features",
    "recent_delay_features",
    "congestion_features",
    "inbound_aircraft_features",
    "response_shape_check",
    "landed_row_hashes",
)

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def history(spark):
    return SilverHistory(spark, get_shared_data_dir("sf0.001"))


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(spark, plan, name):
    plan_text = plan(QUERIES[name](spark, get_shared_data_dir("sf0.001")))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython|InArrow|InPandas",
        plan_text,
    )


def test_gold_prunes_columns_and_deduplicates_before_shuffle(plan, history):
    plan_text = plan(gold.training_rows(history.snapshots(), history.observations()))
    assert (
        max(schema.count(":") for schema in re.findall("ReadSchema: (.*)", plan_text))
        <= 13
    )
    assert re.search(
        r"PushedFilters: .*IsNotNull\(movement__scheduledtime__utc\)", plan_text
    )
    assert re.search(r"Arguments: \[flight_key.*row_number\(\), 1, Partial", plan_text)
    assert set(re.findall("Join condition: (.*)", plan_text)) == {"None"}


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_type_casting_codegen_stays_under_jit_limit(spark, plan, feed):
    landed_df = read_input(spark, get_shared_data_dir("sf0.001"), feed.landed_input)
    for df in (feed.accepted(landed_df), feed.rejected(landed_df)):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))
        assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_timeline_distributes_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    event_time = time_literal(BASE_DATE) + col("id") * lit(timedelta(seconds=10))
    df = session.range(80_000).select(
        lit("hot").alias("key"), event_time.alias("at"), "id"
    )
    timeline = Timeline(["key"], ["at"])
    for result in (
        timeline.running(df, {"id": F.sum}),
        timeline.with_adjacent(df, ["id"]),
    ):
        # Hash every column so that the optimizer cannot prune any window.
        partition_stats = result.groupBy(spark_partition_id()).agg(
            count("*").alias("rows"), F.max(F.hash(*result.columns))
        )
        assert (
            max(partition.rows for partition in partition_stats.collect()) < 80_000 / 4
        )


@pytest.mark.parametrize(
    "name", ["status_history", "status_transitions", "delay_revisions"]
)
def test_flight_histories_are_partitioned_by_slice_even_on_small_tables(
    spark, plan, name
):
    assert re.search(
        r"hashpartitioning\(flight_key#\d+, _slice#",
        plan(QUERIES[name](spark, get_shared_data_dir("sf0.001"))),
    )


def test_join_hint_broadcasts_only_within_size_limits(spark, plan):
    def get_join_plan(*size_stats):
        return plan(
            spark.range(10).join(with_join_hint(spark.range(10), *size_stats), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(BROADCAST_ROW_LIMIT)
    assert "SortMergeJoin" in get_join_plan(BROADCAST_ROW_LIMIT + 1)
    assert "SortMergeJoin" in get_join_plan(1, BROADCAST_TEXT_BYTES + 1)
