"""Test the filtered similarity join against a brute-force comparison of every block with every template."""

import random
import re

import pytest

from gatewind.llm.license_templates import BASE_PHRASES, NOTICES, Template
from gatewind.llm.licenses import scan_licenses, find_template_matches
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    has_python_operator,
    read_shared_rows,
)
from tests.support import assert_same_rows


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def matches(words, template, stride=48):
    template_words = template.words
    word_set = set(template.words)
    if template.verbatim:
        starts = (
            start for start, word in enumerate(words) if word == template_words[0]
        )
        return [
            (start, 1.0)
            for start in starts
            if words[start : start + len(template_words)] == template_words
        ]
    overlaps = (
        (start, len(word_set.intersection(words[start : start + 2 * stride])))
        for start in range(0, len(words), stride)
    )
    return [
        (start, count / len(word_set))
        for start, count in overlaps
        if 100 * count >= template.percent * len(word_set)
    ]


def brute_force_license_scan(doc_id, text):
    words = tokenize(text)
    base_hits, notice_hits = (
        [(t.label, *match) for t in group for match in matches(words, t)]
        for group in (BASE_PHRASES, NOTICES)
    )
    offsets = [start for _, start, _ in base_hits]
    labels = [
        ",".join(sorted({label for label, _, _ in hits}))
        for hits in (base_hits, base_hits + notice_hits)
    ]
    score = max(
        (similarity for _, _, similarity in base_hits + notice_hits), default=0.0
    )
    return (
        doc_id,
        len(words),
        len(offsets),
        min(offsets, default=None),
        max(offsets, default=None),
        *labels,
        score,
    )


def test_license_scan_matches_brute_force(spark):
    texts = [
        "MIT license; mit-LICENSE and CC BY-NC",
        "license MIT, by CC, Apacheé License, GNU Public License",
        "REDISTRIBUTION and use in source and binary shapes, with or without change, are permitted provided that "
        "the following conditions are met",
        *(
            f"{generate_text(offset, offset)} GNU General Public License"
            for offset in (44, 45, 46, 47, 48, 95, 96)
        ),
    ]
    docs = (
        read_shared_rows("documents", "doc_id", "text")
        + make_edge_case_documents()
        + list(enumerate(texts, 500))
    )
    docs += [(None, "cc by cc by")] * 2 + [
        (600, f"{generate_text(1, 50_000)} apache license")
    ]
    scan_df = scan_licenses(documents(spark, docs))
    rows = scan_df.collect()
    assert_same_rows(rows, [brute_force_license_scan(*doc) for doc in docs])
    rows_by_id = {row.doc_id: tuple(row)[1:] for row in rows}
    assert rows_by_id[500] == (8, 3, 0, 5, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0)
    assert rows_by_id[501] == (9, 0, None, None, "", "", 0.0)
    assert rows_by_id[502][-3:] == ("", "bsd", 17 / 19)
    assert not has_python_operator(scan_df)


def test_candidate_filters_have_no_false_negatives_at_any_threshold(spark):
    rng = random.Random(0)
    templates = [
        Template(
            f"t{n}", generate_text(n, rng.randint(1, 10), 25), rng.randint(30, 100)
        )
        for n in range(25)
    ]
    docs = [(n, generate_text(100 + n, rng.randrange(70), 30)) for n in range(60)]
    expected = [
        (doc_id, template_id, template.label, *match)
        for doc_id, text in docs
        for template_id, template in enumerate(templates)
        for match in matches(tokenize(text), template, stride=10)
    ]
    assert_same_rows(
        find_template_matches(documents(spark, docs), templates, stride=10), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_without_words():
    with pytest.raises(ValueError, match="at least one word"):
        Template("none", "...")
