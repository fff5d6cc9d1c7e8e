"""Test language identification accuracy on held-out data, and its character models against reference Kneser-Ney."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from gatewind.llm import language
from gatewind.llm.char_models import (
    ORDER,
    KneserNey,
    strings_to_code_points,
    code_points_to_strings,
    extract_ngrams,
)
from gatewind.llm.queries import HELD_OUT, train_language_model, read_table
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    read_shared_rows,
    with_clashing_columns,
)
from tests.support import create_df, get_shared_data_dir, values


@pytest.fixture(scope="module")
def corpus(spark):
    return read_table(spark, get_shared_data_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus)


def create_labelled_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, "doc_id long, text string, lang string", rows)
    )


def probability(counts, ngram):
    if not ngram:
        return 2**-17
    lower_order_counts = Counter()
    for observed, count in counts.items():
        lower_order_counts[observed[1:]] += (
            count if len(observed) > 2 and observed[1] == " " else 1
        )
    context_counts = {
        observed: count
        for observed, count in counts.items()
        if observed[:-1] == ngram[:-1]
    }
    if not context_counts:
        return probability(lower_order_counts, ngram[1:])
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
        ),
        0.9,
    )
    discounted_count = max(context_counts.get(ngram, 0) - discount, 0)
    return (
        discounted_count
        + discount * len(context_counts) * probability(lower_order_counts, ngram[1:])
    ) / sum(context_counts.values())


def test_held_out_accuracy_and_rejection_rate(corpus, model):
    labels = dict(read_shared_rows("documents", "doc_id", "lang", scale="sf0.01"))
    rows = language.identify_language(
        corpus.filter(HELD_OUT).select("doc_id", "text"), model
    ).collect()
    assert len(rows) > 200 and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in rows]) >= 0.98
    assert np.mean([row.rejected for row in rows]) <= 0.01


def test_rejects_unknown_languages_and_texts_without_letters(spark, model):
    known_lang_text = max(
        (text for (text,) in read_shared_rows("documents", "text", scale="sf0.01")),
        key=len,
    )
    # Synthetic cases: a sentence in another script, and random keystrokes.
    texts = [
        known_lang_text,
        known_lang_text.upper(),
        "Это предложение написано на другом языке. " * 9,
        "qxzj kwvp jjqz xkcv " * 30,
        "1 2 3",
        None,
    ]
    docs_df = documents(spark, enumerate(texts))
    accepted_df = language.drop_rejected(docs_df, model)
    assert accepted_df.dtypes == docs_df.dtypes and values(accepted_df, "doc_id") == [
        0,
        1,
    ]


def test_rejects_unseen_language_but_accepts_mix_of_known_languages(spark, corpus):
    long_texts = {lang: [] for lang in ("en", "de", "fr", "es")}
    for text, lang in read_shared_rows("documents", "text", "lang", scale="sf0.01"):
        long_texts[lang] += [text[:1000]] * (len(text) >= 1000)
    mixed_texts = [
        " ".join(parts)
        for parts in zip(long_texts["en"], long_texts["de"], long_texts["fr"])
    ]
    docs_df = documents(
        spark,
        [
            *((0, text) for text in long_texts["es"]),
            *((1, text) for text in mixed_texts),
        ],
    )
    predictions_df = language.identify_language(
        docs_df, language.train(corpus.filter("lang != 'es'"))
    )
    rejection_rates = dict(
        predictions_df.groupBy("doc_id").agg(expr("avg(int(rejected))")).collect()
    )
    assert rejection_rates[0] >= 0.95 and rejection_rates[1] == 0


def test_returns_result_for_every_edge_case_row(spark, model):
    docs = make_edge_case_documents()
    rows = language.identify_language(documents(spark, docs), model).collect()
    assert Counter((row.doc_id, row.lang_pred == "und") for row in rows) == Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in docs
    )
    assert all(
        row.score == 0 and row.rejected for row in rows if row.lang_pred == "und"
    )


def test_training_excludes_unlabelled_and_held_out_rows_and_ties_break_by_name(spark):
    held_out_id = spark.range(20).toDF("doc_id").filter(HELD_OUT).first().doc_id
    rows = [
        (None, "same", "yy"),
        (None, "same", "xx"),
        (held_out_id, "other", "zz"),
        (0, None, "ww"),
        (0, "text", None),
    ]
    model = train_language_model(create_labelled_df(spark, [*rows, (0, "42", "vv")]))
    assert sorted(model.models) == ["xx", "yy"]
    assert values(
        language.identify_language(documents(spark, [(1, "same")]), model),
        "lang_pred",
        "score",
    ) == [("xx", 0.5)]


def test_empty_model_predicts_undetermined_and_empty_input_returns_no_rows(spark):
    model = language.train(create_labelled_df(spark, []))
    assert values(
        language.identify_language(documents(spark, [(1, "text")]), model),
        "lang_pred",
        "rejected",
    ) == [("und", False)]
    assert language.identify_language(documents(spark, []), model).collect() == []


def test_ngrams_do_not_cross_word_or_piece_boundaries():
    ngrams = extract_ngrams(["Ab-c", "", " 1", "É"])
    ngram_strings = code_points_to_strings(ngrams.distinct)[ngrams.which].tolist()
    assert ngram_strings == ["   a", "  ab", " ab ", "   c", "  c ", "   é", "  é "]
    assert ngrams.piece.tolist() == [0, 0, 0, 0, 0, 3, 3]


def test_probabilities_match_kneser_ney_recursion_and_sum_to_one():
    padded_words = [
        f"{' ' * (ORDER - 1)}{word} "
        for word in "abra cadabra abra bar barb cab a a arc".split()
    ]
    counts = Counter(
        word[start : start + ORDER]
        for word in padded_words
        for start in range(len(word) - ORDER + 1)
    )
    model = KneserNey(
        strings_to_code_points(list(counts)), np.array(list(counts.values()))
    )
    for context in ("   ", "  a", "abr", "cbr", "zzz"):
        ngrams = [context + char for char in "abcdr z"]
        actual = np.exp2(-model.bits(strings_to_code_points(ngrams)))
        assert actual == pytest.approx(
            [probability(counts, ngram) for ngram in ngrams], rel=1e-5
        )
        assert math.isclose(
            actual[:-1].sum() + actual[-1] * (2**17 - 6), 1, rel_tol=1e-5
        )


def test_model_too_large_to_broadcast_matches_broadcast_model(spark, corpus, model):
    stored_model = language.train(corpus.filter(f"NOT {HELD_OUT}"), max_ngrams=4000)
    assert (
        sorted(stored_model.models) == sorted(model.models)
        and stored_model.tolerances == model.tolerances
    )
    assert 0 < stored_model.models.frequent.bits.size <= 4000
    # Synthetic cases: letters absent from the training data, some outside the Basic Multilingual Plane.
    texts = ["Это 𐐀𐐁𐐂 qxzj", "Это 𐐀𐐁𐐂 qxzj", "the", "1 2", "", None]
    docs_df = documents(
        spark,
        enumerate(
            texts + [text for (text,) in read_shared_rows("documents", "text")][:100]
        ),
    )
    actual, expected = (
        sorted(language.identify_language(docs_df, lang_model).collect())
        for lang_model in (stored_model, model)
    )
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row)) for row in expected
    ]


def test_retains_all_languages_when_no_ngrams_are_broadcast(spark):
    model = language.train(
        create_labelled_df(
            spark, [(0, "abra cadabra", "xx"), (1, "hocus pocus", "yy")]
        ),
        max_ngrams=1,
    )
    assert sorted(model.models) == ["xx", "yy"]
    docs_df = documents(spark, [(1, "cadabra"), (2, "pocus"), (3, None)])
    accepted_df = language.drop_rejected(docs_df, model)
    assert accepted_df.dtypes == docs_df.dtypes and values(accepted_df, "doc_id") == [
        1,
        2,
    ]
