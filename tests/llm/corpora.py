"""Small corpora for the operator tests. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, get_shared_data_dir

Doc = tuple[int | None, str | None]

# Column names that the operators use internally or in their output.
CLASHING_COLUMNS = (
    "key row rank kept keep_id run node size a b token window start doc copy at words block score labels "
    "verdict host path rule n_chars token_ids component_id rejected some"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate random lowercase words, deterministically for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdkmt")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def make_edge_case_documents(first_id: int = 1_000_000) -> list[Doc]:
    """Build documents with null, empty, blank, very long and unusual text, plus duplicate rows and duplicate or null IDs."""
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "12 345 !?",
        generate_text(901, 200_000),
        "x" * 30_000,
        "naïve Ünïcödé \u00a0 \u2003 \U0001f600\U0001f600 日本語のテキスト \x00 \u212a İ it's  <|endoftext|>  \n\n end ",
    ]
    duplicate_doc = (first_id + 100, generate_text(902, 60))
    duplicate_id_docs = [
        (first_id + 101, generate_text(903, 50)),
        (first_id + 101, generate_text(904, 50)),
    ]
    null_id_docs = [
        (None, generate_text(905, 40)),
        (None, duplicate_doc[1]),
        (None, None),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_doc,
        duplicate_doc,
        *duplicate_id_docs,
        *null_id_docs,
        (-5, generate_text(906, 30)),
    ]


def read_shared_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    """Read the given columns of a shared table as a list of tuples."""
    table = pq.read_table(
        f"{get_shared_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def documents(
    spark: SparkSession, docs: Iterable[Doc], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame of documents, with extra columns to test for name collisions."""
    return with_clashing_columns(
        create_df(spark, "doc_id long, text string", docs).repartition(num_partitions)
    )


def id_order(doc: Doc) -> tuple:
    """Return a sort key that orders documents by ID (nulls last), then by text bytes."""
    return doc[0] is None, doc[0] or 0, (doc[1] or "").encode()


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that calls Python."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("Python", "Pandas", "MapInArrow"))
