"""URL allow and block rules, defined by regular expressions and the literal tokens required for a match."""

import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    when,
)

from gatewind.llm.rows import literal_table, lower_ascii

ALLOW, BLOCK = "allow", "block"

RULE_SCHEMA = "name: string, verdict: string, is_site: boolean, host_regex: string, path_regex: string, tokens: array<string>"

_MATCH_ALL_REGEX = ""
_NO_TOKEN_BEFORE = "(?<![a-z0-9])"
_NO_TOKEN_AFTER = "(?![a-z0-9])"
_WHOLE_TOKEN_REGEX = "(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])"

# Keywords that identify gambling, pharmacy spam, adult and piracy hosts.
SPAM_HOST_WORDS = (
    "casino",
    "casinos",
    "bets",
    "betting",
    "poker",
    "roulette",
    "jackpot",
    "slots",
    "cheap-pills",
    "viagra",
    "cialis",
    "porn",
    "xxx",
    "escort",
    "escorts",
    "warez",
    "keygen",
)

# Paths of login, admin and shopping cart pages, which contain no prose.
UTILITY_PATHS = (
    "/wp-login.php",
    "/wp-admin/",
    "/xmlrpc.php",
    "/cgi-bin/*.cgi",
    "/cart/add",
)


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches a URL if `host_regex` is found in its lowercased host and `path_regex` in its path."""

    name: str
    verdict: str
    is_site: bool
    host_regex: str
    path_regex: str
    tokens: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"rule {self.name!r} must {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule such as `example.com/en/`: the host and all its subdomains, where the path starts as given."""
    host, slash, rest = site.partition("/")
    host, path = _lower_ascii_str(host), slash + rest
    tokens = (*_extract_required_tokens(host), *_extract_required_tokens(f"{path}*"))
    return UrlRule(
        host + path,
        verdict,
        True,
        rf"(?:\A|\.){re.escape(host)}\z",
        rf"\A{re.escape(path)}",
        tokens,
    )


def host_pattern(verdict: str, pattern: str) -> UrlRule:
    """Build a case-insensitive rule for hosts that contain `pattern` as whole tokens. `*` matches any text."""
    return UrlRule(
        f"host:{pattern}",
        verdict,
        False,
        _pattern_to_regex(pattern),
        _MATCH_ALL_REGEX,
        _extract_required_tokens(pattern),
    )


def path_pattern(verdict: str, pattern: str) -> UrlRule:
    """Build a case-insensitive rule for paths that contain `pattern` as whole tokens. `*` matches any text."""
    return UrlRule(
        f"path:{pattern}",
        verdict,
        False,
        _MATCH_ALL_REGEX,
        _pattern_to_regex(pattern),
        _extract_required_tokens(pattern),
    )


def default_patterns() -> list[UrlRule]:
    """Return the default block rules for hosts and pages that are rarely wanted in a training corpus."""
    host_rules = [host_pattern(BLOCK, word) for word in SPAM_HOST_WORDS]
    return host_rules + [path_pattern(BLOCK, path) for path in UTILITY_PATHS]


def rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Create a DataFrame from a small list of rules. Use `site_rule_table` for large site lists."""
    return literal_table(spark, RULE_SCHEMA, map(asdict, rules))


def site_rule_table(sites: DataFrame) -> DataFrame:
    """Build a `site_rule` from each row's `verdict` and `site`, using Spark expressions to scale to any list size.

    The result can be unioned with a `rule_table`. Null or empty sites are skipped, and duplicate rows behave
    as a single rule. A null or unknown verdict fails the job.
    """
    host = lower_ascii(substring_index("site", "/", 1))
    path = regexp_extract("site", "(?s)/.*", 0)
    tokens = regexp_extract_all(
        format_string("%s/%s*", host, lower_ascii(path)), lit(_WHOLE_TOKEN_REGEX), 0
    )
    verdict_error = raise_error(
        format_string(f"rule '%s' must {ALLOW} or {BLOCK}, not '%s'", "site", "verdict")
    )
    return sites.filter(col("site") != "").select(
        concat(host, path).alias("name"),
        when(col("verdict").isin(ALLOW, BLOCK), col("verdict"))
        .otherwise(verdict_error)
        .alias("verdict"),
        lit(True).alias("is_site"),
        format_string(r"(?:\A|\.)%s\z", _escape_regex(host)).alias("host_regex"),
        format_string(r"\A%s", _escape_regex(path)).alias("path_regex"),
        tokens.alias("tokens"),
    )


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _lower_ascii_str(text: str) -> str:
    return text.encode().lower().decode()


def _extract_required_tokens(pattern: str) -> tuple[str, ...]:
    """Return the tokens every matching URL must contain. Tokens next to a `*` may be partial and are excluded."""
    return tuple(re.findall(_WHOLE_TOKEN_REGEX, _lower_ascii_str(pattern)))


def _pattern_to_regex(pattern: str) -> str:
    pattern = _lower_ascii_str(pattern)
    start = _NO_TOKEN_BEFORE if re.match("[a-z0-9]", pattern) else ""
    end = _NO_TOKEN_AFTER if re.match("[a-z0-9]", pattern[-1:]) else ""
    return f"(?is){start}{'.*'.join(map(re.escape, pattern.split('*')))}{end}"
