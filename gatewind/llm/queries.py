"""Queries that run the corpus operators on the `documents`, `pages` and `benchmark` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from gatewind.llm import (
    bpe,
    decontamination,
    exact_dedup,
    extraction,
    language,
    licenses,
    near_dedup,
    suffix_dedup,
    token_files,
    url_rules,
    urls,
    vocabularies,
)
from gatewind.sources.scratch import scratch_path

# Tokenizer file names, relative to TOKENIZER_DIR.
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"

END_OF_DOCUMENT = 2

# Hold out a quarter of the documents from training to evaluate the language models.
HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"

SITE_RULES = (
    (url_rules.ALLOW, "com/"),
    (url_rules.BLOCK, "example.com/en/"),
    (url_rules.ALLOW, "www.example.com/en/"),
    (url_rules.BLOCK, "net/es/"),
    (url_rules.BLOCK, "net/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory using its stored schema."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def byte_bpe() -> str:
    """Load the byte-level BPE tokenizer definition."""
    return vocabularies.definition_from_ranks(
        vocabularies.resolve_tokenizer_path(BYTE_BPE_RANKS)
    )


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train the language models on labelled documents, excluding the held-out set."""
    return language.train(docs.filter(f"NOT {HELD_OUT}"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses each document references or quotes, with their match positions."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count, with SHA-256 digests of the token ids and decoded bytes."""
    return bpe.encode(
        read_table(spark, data_dir, "documents"), byte_bpe(), decoded=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_language(docs, train_language_model(docs))
    return predictions.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each page's URL is allowed by the site rules, falling back to the default patterns."""
    rules = [
        url_rules.site_rule(*rule) for rule in SITE_RULES
    ] + url_rules.default_patterns()
    return urls.apply_url_rules(
        read_table(spark, data_dir, "pages"), url_rules.rule_table(spark, rules)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a packed token stream, then read it back to get each document's span and checksum."""
    path = scratch_path(spark, "tokens")
    definition = vocabularies.read_definition(
        vocabularies.resolve_tokenizer_path(WORD_BPE)
    )
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"), path, definition, END_OF_DOCUMENT
    )
    stored_tokens = token_files.read_tokens(spark, path, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier substrings of 100+ bytes; return per-document counts and a digest of the kept bytes."""
    deduplicated = suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
