"""License scanning as an exact set-similarity join of text blocks and templates, using only DataFrame operations.

Documents are split into blocks with 50% overlap, so any template-length passage is fully contained in a block.
Template words are sorted by corpus frequency, rarest first. A block containing `needed` of a template's n words
must contain one of the first n - needed + 1, so only those are indexed (prefix filter). A candidate pair from
the index is dropped if the block has too few template words overall (length filter) or too few from the matched
word onward (positional filter). The remaining candidates are verified by computing the exact overlap.

The filters produce no false negatives. Texts are never shuffled, and only the template index is broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
)

from gatewind.llm.license_templates import BASE_PHRASES, NOTICES, Template
from gatewind.llm.rows import literal_table, lower_ascii, null_to_empty, row_key
from gatewind.operators.hints import with_optimizer_barrier

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

_INDEX_SCHEMA = (
    "token: string, template: int, label: string, is_base: boolean, needed: int, "
    "members: array<string>, wording: array<string>"
)


def scan_licenses(
    docs: DataFrame,
    base_phrases: Sequence[Template] = BASE_PHRASES,
    notices: Sequence[Template] = NOTICES,
    stride: int = 48,
) -> DataFrame:
    """Detect the licenses each document names or quotes, ignoring punctuation and ASCII case.

    Returns one row per input row:

    - `doc_id` and `n_words`;
    - `n_base`, the number of occurrences of `base_phrases`, and `first_word` and `last_word`, the
      zero-based word offsets of the first and last occurrence;
    - `base_labels` and `labels`, sorted and comma-separated, where `labels` also includes matching `notices`;
    - `score`, the highest fraction of a matching template's words found in a single block.

    Documents with no match get null offsets, empty labels and a score of 0. Null text is treated as empty, and
    texts are never truncated. Duplicate rows and rows with null ids each get their own result. Empty input returns
    an empty DataFrame. The block size in words is twice the larger of `stride` and the longest template's length.
    """
    base_offset, base_label = (
        when(col("is_base"), col(name)) for name in ("word", "label")
    )
    match_summary = (
        _find_matches(docs, base_phrases, notices, stride)
        .groupBy("key")
        .agg(
            count(base_offset).alias("n_base"),
            F.min(base_offset).alias("first_word"),
            F.max(base_offset).alias("last_word"),
            collect_set(base_label).alias("base_labels"),
            collect_set("label").alias("labels"),
            F.max("containment").alias("score"),
        )
    )
    word_counts = docs.select(
        row_key(),
        regexp_count(null_to_empty("text"), lit(_WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
    )
    return word_counts.join(match_summary, "key", "left").select(
        col("key.id").alias("doc_id"),
        "n_words",
        coalesce("n_base", lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        *(
            concat_ws(",", sort_array(name)).alias(name)
            for name in ("base_labels", "labels")
        ),
        coalesce("score", lit(0.0)).alias("score"),
    )


def find_template_matches(
    docs: DataFrame, templates: Sequence[Template], stride: int = 48
) -> DataFrame:
    """Return one row per match: `doc_id`, `template` (index into `templates`), `label`, `word` and `containment`.

    `word` is the start offset of the match for verbatim templates, and of the matching block otherwise.
    """
    matches = _find_matches(docs, (), templates, stride)
    return matches.selectExpr(
        "key.id AS doc_id", "template", "label", "word", "containment"
    )


def _find_matches(
    docs: DataFrame,
    base_phrases: Sequence[Template],
    other_templates: Sequence[Template],
    stride: int,
) -> DataFrame:
    templates = [*base_phrases, *other_templates]
    if not templates:
        raise ValueError("a scan needs at least one template")
    stride = max(stride, *(len(template.words) for template in templates))
    token_order = _sort_by_frequency(
        docs, {word for template in templates for word in template.words}
    )
    prefix_index = _build_prefix_index(
        docs.sparkSession, templates, len(base_phrases), token_order
    )

    block_tokens = _split_into_blocks(docs, stride).select(
        "*", posexplode_outer("block").alias("offset", "token")
    )
    index_hits = with_optimizer_barrier(
        block_tokens.join(broadcast(prefix_index), "token")
    ).filter("array_position(block, token) = offset + 1")
    # `present` lists the block's template words in global frequency order.
    candidates = index_hits.withColumn(
        "present", array_intersect(lit(token_order), "block")
    )
    position = array_position("present", col("token"))
    shared_tokens = array_intersect("members", "present")
    verified_pairs = (
        with_optimizer_barrier(candidates)
        .filter(size("present") >= col("needed"))
        .filter(size("present") - position + 1 >= col("needed"))
        .filter(
            (size(shared_tokens) >= col("needed"))
            & (get(shared_tokens, 0) == col("token"))
        )
    )
    matches = verified_pairs.select(
        "key",
        "template",
        "label",
        "is_base",
        (size(shared_tokens) / size("members")).alias("containment"),
        explode(
            transform(_find_match_starts(stride), lambda start: col("first") + start)
        ).alias("word"),
    )
    return matches.distinct()


def _words() -> Column:
    return regexp_extract_all(lower_ascii(null_to_empty("text")), lit(_WORD_PATTERN), 0)


def _sort_by_frequency(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template words by corpus frequency, rarest first. Collects one row per word to the driver."""
    tokens = docs.select(explode(_words()).alias("token")).filter(
        col("token").isin(sorted(vocabulary))
    )
    token_counts = dict(tokens.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda word: (token_counts.get(word, 0), word))


def _build_prefix_index(
    spark: SparkSession,
    templates: Sequence[Template],
    n_base: int,
    token_order: Sequence[str],
) -> DataFrame:
    token_rank = {word: position for position, word in enumerate(token_order)}
    entries = []
    for template_id, template in enumerate(templates):
        sorted_tokens = sorted(set(template.words), key=token_rank.__getitem__)
        entry = {
            "template": template_id,
            "label": template.label,
            "is_base": template_id < n_base,
            "needed": template.needed,
            "members": sorted_tokens,
            "wording": template.words if template.verbatim else None,
        }
        entries += [
            {"token": token, **entry}
            for token in sorted_tokens[: len(sorted_tokens) - template.needed + 1]
        ]
    return literal_table(spark, _INDEX_SCHEMA, entries)


def _split_into_blocks(docs: DataFrame, stride: int) -> DataFrame:
    """Split documents into overlapping word blocks, one row per `block`, with its start offset in `first`."""
    blocks_expr = f"""transform(
        sequence(0, greatest(size(words) - 1, 0), {stride}),
        first -> named_struct('first', bigint(first), 'block', slice(words, first + 1, {2 * stride})))"""
    return docs.select(row_key(), _words().alias("words")).select(
        "key", inline(expr(blocks_expr))
    )


def _find_match_starts(stride: int) -> Column:
    """Return a template's start offsets in the first half of a block. The next block covers the second half."""
    verbatim_starts_expr = f"""filter(
        sequence(0, {stride - 1}),
        start -> get(block, start) = wording[0] AND slice(block, start + 1, size(wording)) = wording)"""
    return expr(f"IF(wording IS NULL, array(0), {verbatim_starts_expr})")
