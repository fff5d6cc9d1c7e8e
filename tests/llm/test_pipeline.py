"""End-to-end tests for the corpus pipeline, using synthetic documents that target each stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import CLASHING_COLUMNS, generate_text
from tests.support import values

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", *CLASHING_COLUMNS], pa.string()),
    }
)
BENCHMARK_ITEM = generate_text(7_000, 30)


def write_data_dir(data_dir, docs):
    rows = [dict(zip(SCHEMA.names, doc)) for doc in docs]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.fixture
def stage_inputs(monkeypatch):
    inputs_by_stage = {}

    def capture_input(name, stage):
        return name, lambda spark, docs, data_dir: stage(
            spark, inputs_by_stage.setdefault(name, docs), data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [capture_input(*stage) for stage in corpus_pipeline.STAGES],
    )
    return inputs_by_stage


def test_pipeline_filters_at_each_stage_and_tokenizes_remaining_documents(
    spark, tmp_path, stage_inputs
):
    valid_docs = [(doc_id, generate_text(doc_id, 80), "xx") for doc_id in range(200)]
    valid_docs += [
        (200, generate_text(200, 60_000), None),
        (None, generate_text(201, 80), "xx"),
    ]
    # The non-English sentence is synthetic test data.
    docs_to_drop = [
        (300, "Это предложение написано на другом языке. " * 9, None),
        (301, None, "xx"),
        (302, "", None),
    ]
    docs_to_drop += [
        (310, generate_text(1, 80).replace(" ", "\n"), "xx"),
        valid_docs[2],
    ]
    docs_to_drop += [
        (320, generate_text(3, 84), "xx"),
        (330, f"{generate_text(330, 50)} {BENCHMARK_ITEM}", "xx"),
    ]
    tokens_df = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, valid_docs + docs_to_drop)
    )

    assert all(docs.columns == SCHEMA.names for docs in stage_inputs.values())
    assert {
        name: values(docs.filter("doc_id >= 300 OR doc_id = 2"), "doc_id")
        for name, docs in stage_inputs.items()
    } == {
        "language_id": [2, 2, 300, 301, 302, 310, 320, 330],
        "exact_dedup": [2, 2, 310, 320, 330],
        "near_dedup": [2, 320, 330],
        "decontamination": [2, 330],
        "byte_bpe": [2],
    }
    assert set(values(tokens_df, "doc_id", "text")) == {doc[:2] for doc in valid_docs}
    assert values(tokens_df, "n_tokens = size(token_ids) AND n_tokens > 0") == [
        True
    ] * len(valid_docs)


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [])).collect() == []
