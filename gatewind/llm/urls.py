"""Match URLs against a large rule set without evaluating every rule on every URL.

Each rule is indexed by its literal token that appears in the fewest URLs. Joining a URL's tokens to this index
yields candidate rules, and only their regular expressions are evaluated. The index is broadcast if its row count
is small; otherwise a shuffle join is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    when,
)

from gatewind.llm.rows import broadcast_if_small, lower_ascii, null_to_empty, row_key
from gatewind.llm.url_rules import ALLOW
from gatewind.sources.scratch import materialize

_HOST_AND_PATH_REGEX = r"://([^/?#]*)([^?#]*)"

# Added to every URL's tokens so that rules with no literal tokens are still evaluated.
_WILDCARD_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Allow or block each page's `url` using a rule table, such as one from `url_rules.rule_table`.

    Returns one row per input row: `page_id`, `host`, `path`, `rule` (the longest matching site rule),
    `verdict` and `pattern` (the longest matching pattern rule). Site rules take precedence over patterns, and
    `default` applies if neither matches. Ties on length go to block rules, then to the name that sorts last.

    The host extends from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased. The path
    follows, up to a `?` or `#`. Both are empty if the URL is null or has no `://`, and neither is truncated.
    Duplicate rows and rows with null ids are preserved. Empty input produces empty output.
    """
    urls = pages.select(
        row_key("page_id", "url"),
        lower_ascii(
            regexp_extract(null_to_empty("url"), _HOST_AND_PATH_REGEX, 1)
        ).alias("host"),
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_REGEX, 2).alias("path"),
    )
    tokens = regexp_extract_all(
        concat("host", lower_ascii(col("path"))), lit("[a-z0-9]+"), 0
    )
    url_tokens = urls.withColumn(
        "token", explode(array_union(tokens, lit([_WILDCARD_TOKEN])))
    )

    candidates = url_tokens.join(
        broadcast_if_small(materialize(index_rules(rules, url_tokens), "url_index")),
        "token",
    )
    matches = candidates.filter(
        "regexp_like(host, host_regex) AND regexp_like(path, path_regex)"
    )
    priority = struct(length("name").alias("length"), "verdict", "name")
    best_matches = matches.groupBy("key").agg(
        F.max(when(col("is_site"), priority)).alias("site"),
        F.max(when(~col("is_site"), priority)).alias("other"),
    )
    return urls.join(best_matches, "key", "left").select(
        col("key.id").alias("page_id"),
        "host",
        "path",
        col("site.name").alias("rule"),
        coalesce("site.verdict", "other.verdict", lit(default)).alias("verdict"),
        col("other.name").alias("pattern"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its least frequent `token` in `url_tokens`, which has one row per URL and token."""
    tokens = when(size("tokens") > 0, col("tokens")).otherwise(lit([_WILDCARD_TOKEN]))
    rule_tokens = rules.withColumn("token", explode(tokens))
    distinct_tokens = broadcast_if_small(
        materialize(rule_tokens.select("token").distinct(), "url_literals")
    )
    # Catalyst pushes a broadcast semi join below the aggregation, so tokens that no rule uses are never shuffled.
    # A list too large to broadcast is joined after the aggregation, where frequent tokens no longer cause skew.
    frequencies = (
        url_tokens.groupBy("token").count().join(distinct_tokens, "token", "left_semi")
    )
    sort_key = struct(coalesce("count", lit(0)), "token")
    return (
        rule_tokens.join(frequencies, "token", "left")
        .groupBy("name", "verdict", "is_site", "host_regex", "path_regex")
        .agg(F.min(sort_key)["token"].alias("token"))
    )
