"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and byte-level BPE tokenization.

    spark-submit corpus_pipeline.py DATA OUTPUT

DATA contains `documents.parquet` and `benchmark.parquet`, and TOKENIZER_DIR points to the tokenizer directory.

Each stage takes the Spark session, the output of the previous stage, and the data directory. All stages except the
last only filter rows and preserve every input column, including any extra ones. Texts are never truncated,
and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gatewind.llm import bpe, decontamination, exact_dedup, language, near_dedup
from gatewind.llm.queries import byte_bpe, train_language_model, read_table
from gatewind.session import start_session
from gatewind.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the languages in the `lang` column.

    A row's own `lang` label may be null and does not determine whether it is kept. Duplicate rows get the same result.
    """
    return language.drop_rejected(docs, train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the row with the smallest ID. Null is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts with no words are always kept."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and the decoded `text` for each row. Null is treated as empty."""
    encoded = bpe.encode(docs, byte_bpe(), decoded=True)
    return encoded.selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "string(decoded_bytes) AS text",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on a data folder and write the tokens as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data")
    parser.add_argument("output")
    args = parser.parse_args()
    run(start_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
