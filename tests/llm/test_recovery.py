"""Test that partition-sensitive operators recover when part of every shuffle's output is lost."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession

from gatewind.llm import bridges, components, exact_dedup, lsh_forest, suffix_dedup
from gatewind.llm.near_dedup import near_duplicates
from gatewind.sources.scratch import materialize
from tests.llm.corpora import documents, generate_text
from tests.support import values

COPIES = 30


def get_shuffle_ids(spark: SparkSession) -> set[int]:
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))


def drop_first_map_outputs(spark: SparkSession, shuffle_ids: set[int]) -> int:
    """Unregister each shuffle's first map output to simulate executor loss. Return the number of outputs lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    num_lost = 0
    for shuffle_id in shuffle_ids:
        num_before = tracker.getNumAvailableOutputs(shuffle_id)
        tracker.unregisterMapOutput(
            shuffle_id, 0, spark_env.blockManager().shuffleServerId()
        )
        num_lost += num_before - tracker.getNumAvailableOutputs(shuffle_id)
    return num_lost


def assert_recovers(df: DataFrame) -> int:
    """Assert that results are unchanged after some map outputs are lost and recomputed. Return the number lost."""
    spark = df.sparkSession
    existing_shuffle_ids = get_shuffle_ids(spark)
    baseline = Counter(map(repr, df.collect()))
    num_lost = drop_first_map_outputs(
        spark, get_shuffle_ids(spark) - existing_shuffle_ids
    )
    assert Counter(map(repr, df.collect())) == baseline
    return num_lost


@pytest.fixture
def docs(spark, fragmented):
    """Return exact duplicates, near duplicates and unrelated texts, in that ID order, stored in multiple files."""
    texts = [generate_text(1, 80)] * COPIES
    texts += [
        f"{generate_text(2, 120)} {generate_text(100 + i, 3)}" for i in range(COPIES)
    ]
    texts += [generate_text(200 + i, 60) for i in range(COPIES)]
    return materialize(
        documents(spark, list(enumerate(texts)))
        .select("doc_id", "text")
        .repartition(3),
        "docs",
    )


def test_exact_dedup_merge_recovers_from_shuffle_loss(docs):
    result_df = exact_dedup.exact_duplicates(docs, fan_in=2)
    assert assert_recovers(result_df) > 1
    assert values(result_df.filter("NOT kept"), "doc_id") == list(range(1, COPIES))


def test_suffix_sort_recovers_from_shuffle_loss(docs):
    deduped_df = suffix_dedup.remove_duplicate_substrings(docs)
    assert assert_recovers(deduped_df) > 1
    modified_doc_ids = sorted(
        row.doc_id for row in deduped_df.collect() if row.n_removed
    )
    assert modified_doc_ids == [*range(1, COPIES), *range(COPIES + 1, 2 * COPIES)]


def test_forest_search_and_components_recover_from_shuffle_loss(docs, monkeypatch):
    lost_outputs = Counter()

    def materialize_after_shuffle_loss(df: DataFrame, label: str) -> DataFrame:
        lost_outputs[label] += assert_recovers(df)
        return materialize(df, label)

    for module in (lsh_forest, bridges, components):
        monkeypatch.setattr(module, "materialize", materialize_after_shuffle_loss)
    assert values(near_duplicates(docs).filter("kept"), "doc_id") == [
        0,
        COPIES,
        *range(2 * COPIES, 3 * COPIES),
    ]
    assert (
        lost_outputs["forest"] and lost_outputs["candidates"] and lost_outputs["stars"]
    )
