"""Brute-force DuckDB versions of the corpus queries expressible in SQL, used in tests to validate the Spark results."""

from gatewind.llm.license_templates import BASE_PHRASES, NOTICES
from gatewind.llm.queries import SITE_RULES
from gatewind.llm.url_rules import SPAM_HOST_WORDS, UTILITY_PATHS


def _lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


_TEXT = "ifnull(text, '')"

_TEMPLATES = ", ".join(
    f"('{template.label}', {template.words}, {template.percent}, {template.verbatim}, {template in BASE_PHRASES})"
    for template in BASE_PHRASES + NOTICES
)

LICENSE_SCAN = rf"""
    WITH templates(label, wording, percentage, verbatim, is_base) AS (VALUES {_TEMPLATES}),
    split AS MATERIALIZED (
        SELECT doc_id, regexp_extract_all({_lower(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
    tokens AS MATERIALIZED (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    phrases AS (SELECT *, unnest(wording) AS word, unnest(range(len(wording))) AS step FROM templates WHERE verbatim),
    blocks AS (
        SELECT doc_id, place // 48 - back AS block, list(DISTINCT word) AS members
        FROM tokens, range(2) AS halves(back)
        WHERE block >= 0
        GROUP BY ALL),
    matches AS (
        SELECT doc_id, label, is_base, place - step AS start, 1.0::DOUBLE AS share
        FROM tokens JOIN phrases USING (word)
        GROUP BY doc_id, label, is_base, wording, start
        HAVING count(*) = len(wording)
        UNION ALL
        SELECT doc_id, label, is_base, NULL, len(list_intersect(members, wording)) / list_unique(wording)
        FROM blocks, templates
        WHERE NOT verbatim AND 100 * len(list_intersect(members, wording)) >= percentage * list_unique(wording))
    SELECT doc_id, len(words) AS n_words, count(*) FILTER (is_base) AS n_base,
           min(start) FILTER (is_base) AS first_word, max(start) FILTER (is_base) AS last_word,
           ifnull(string_agg(DISTINCT label, ',' ORDER BY label) FILTER (is_base), '') AS base_labels,
           ifnull(string_agg(DISTINCT label, ',' ORDER BY label), '') AS labels, ifnull(max(share), 0) AS score
    FROM split LEFT JOIN matches USING (doc_id)
    GROUP BY doc_id, n_words"""

EXACT_DUPLICATES = rf"""
    SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
           sha256(normalised) AS text_sha256
    FROM (SELECT doc_id, regexp_replace({_TEXT}, '[\x20\x09-\x0D]+', ' ', 'g') AS normalised FROM documents)
    WINDOW same AS (PARTITION BY normalised)"""

NEAR_DUPLICATES = rf"""
    WITH RECURSIVE sets AS MATERIALIZED (
        SELECT doc_id, list_distinct([
            array_to_string(words[start:start + 4], ' ')
            FOR start IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
        FROM (SELECT doc_id, regexp_extract_all({_lower(_TEXT)}, '[^\x20\x09-\x0D]+') AS words FROM documents)),
    members AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id AS origin, b.doc_id AS target
        FROM members a JOIN members b USING (shingle)
        WHERE a.doc_id != b.doc_id
        GROUP BY origin, target, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, target FROM reached JOIN links ON other = origin)
    SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sets JOIN reached USING (doc_id)
    GROUP BY doc_id, n_shingles"""

_PATTERNS = [("host", word) for word in SPAM_HOST_WORDS] + [
    ("path", path) for path in UTILITY_PATHS
]

URL_VERDICTS = rf"""
    WITH sites(ruling, site) AS (VALUES {", ".join(map(str, SITE_RULES))}),
    patterns(part, wording) AS (VALUES {", ".join(map(str, _PATTERNS))}),
    urls AS (
        SELECT page_id, {_lower("regexp_extract(ifnull(url, ''), '://([^/?#]*)', 1)")} AS host,
               regexp_extract(ifnull(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages),
    fitted AS (
        SELECT *,
               (SELECT arg_max(site, len(site)) FROM sites
                WHERE ends_with('.' || host, '.' || split_part(site, '/', 1))
                  AND starts_with(path, site[instr(site, '/'):])) AS rule,
               (SELECT max((len(wording), part || ':' || wording))[2] FROM patterns
                WHERE regexp_matches(
                    {_lower("if(part = 'host', host, path)")},
                    if(part = 'host', '(^|[^a-z0-9])', '') || replace(replace(wording, '.', '\.'), '*', '.*')
                        || '($|[^a-z0-9])')) AS pattern
        FROM urls)
    SELECT page_id, host, path, rule, ifnull(ruling, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
    FROM fitted LEFT JOIN sites ON rule = site"""
