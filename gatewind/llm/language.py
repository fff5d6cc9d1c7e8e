"""Language identification using one Kneser-Ney character model per language, with calibrated rejection.

Spark counts n-grams across all labelled documents. Each text is assigned the language whose model gives the lowest
cross-entropy, in bits per predicted symbol. A text is rejected if its cross-entropy is too high even when each
passage is scored with its best-fitting language, so quoting another known language does not cause rejection.
Rejection thresholds are calibrated on a 10% holdout of the labelled texts, using models trained on the rest.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr, median, percentile, struct

from gatewind.llm.batches import (
    BATCH_BYTES,
    WorkerSingleton,
    limit_arrow_batch_size,
    dictionary_encode_bytes,
    flatten_bytes,
    map_batches,
    concat_ranges,
    slice_by_size,
    iter_text_chunks,
)
from gatewind.llm.char_models import (
    NgramCosts,
    KneserNey,
    strings_to_code_points,
    code_points_to_strings,
    extract_ngrams,
)
from gatewind.llm.rows import null_to_empty
from gatewind.llm.stored_models import StoredModels
from gatewind.llm.word_cache import WordCache, piece_offsets
from gatewind.operators.hints import with_optimizer_barrier
from gatewind.sources.scratch import materialize

UNDETERMINED = "und"

# Languages with fewer calibration texts fall back to the pooled tolerance, provided the pool has enough texts.
MIN_CALIBRATION_TEXTS = 10

# Short texts have higher variance. At this length in symbols, the margin is scaled by sqrt(2).
_SHORT_TEXT_LENGTH = 100

# Words and punctuation marks per passage: enough that an unknown language won't match a known one by chance.
_PASSAGE_LENGTH = 16

_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, runner_up double, by_passage double, rejected boolean"


class Tolerance(NamedTuple):
    """A language's typical cross-entropy on its own texts, and the margin by which a long text may exceed it."""

    typical: float = 0.0
    margin: float = np.inf


@dataclass(frozen=True)
class LanguageModel:
    """Per-language character models and rejection tolerances."""

    models: Mapping[str, KneserNey] | StoredModels
    tolerances: Mapping[str, Tolerance] = field(default_factory=dict)


def train(
    labelled_df: DataFrame,
    max_ngrams: int = 2_000_000,
    false_rejection_rate: float = 0.001,
) -> LanguageModel:
    """Train on all rows with non-null `text` and `lang`. Duplicate rows are counted each time they occur.

    Texts are not sampled and n-grams are not pruned. Models with up to `max_ngrams` n-grams in total are collected
    and broadcast. Larger models stay in a table and rarer n-grams are looked up by a join, with identical results.

    Each language's margin is set to reject at most `false_rejection_rate` of its own texts. It extends at least
    halfway to their cross-entropy under the runner-up model, which approximates the score of an unknown language.
    With a single language, the rejection threshold is at least twice the typical cross-entropy.
    """
    valid_df = labelled_df.where("text IS NOT NULL AND lang IS NOT NULL").selectExpr(
        "string(text) AS text",
        "string(lang) AS lang",
        "pmod(xxhash64(text), 10) = 0 AS calibrates",
    )
    partial_counts = map_batches(
        valid_df, _count_ngrams, "lang string, calibrates boolean, gram string, n long"
    )
    total_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), expr("sum(IF(calibrates, 0, n)) AS n_rest")
    )
    calibration_models, models = _models(
        materialize(total_counts, "ngrams"), ["n_rest", "n"], max_ngrams
    )
    tolerances = _calibrate(
        valid_df.where("calibrates"),
        LanguageModel(calibration_models),
        false_rejection_rate,
    )
    pooled_tolerance = tolerances.get(None, Tolerance())
    return LanguageModel(
        models, {lang: tolerances.get(lang, pooled_tolerance) for lang in models}
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its full text, without using any metadata.

    Returns one row per input row: `doc_id`, `lang_pred`, `score` (confidence, 0 to 1), `cross_entropy`
    and `rejected`, which is true if the text does not resemble the known languages.

    Null texts and texts without letters are labelled `und` with score 0 and rejected. An empty model labels
    every text `und` but only rejects those without letters. Ties are broken by language name, ascending.
    Duplicate rows and rows with null ids each get their own result. Empty input returns an empty DataFrame.
    """
    return (
        _with_predictions(docs, model)
        .select("row.doc_id", "verdict.*")
        .drop("runner_up", "by_passage")
    )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows that `identify_language` rejects, preserving all input columns."""
    return _with_predictions(docs, model).where("NOT verdict.rejected").select("row.*")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, BATCH_BYTES):
        groups = (
            chunk.select(["lang", "calibrates"])
            .to_pandas()
            .groupby(["lang", "calibrates"])
            .indices
        )
        for (lang, is_holdout), row_indices in groups.items():
            data, offsets = flatten_bytes(chunk["text"].take(row_indices))
            pieces, piece_indices = dictionary_encode_bytes(
                data, piece_offsets(data, offsets)
            )
            ngrams = extract_ngrams(
                [piece.decode(errors="replace") for piece in pieces]
            )
            counts = np.bincount(
                ngrams.which, np.bincount(piece_indices)[ngrams.piece]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "calibrates": pa.repeat(bool(is_holdout), len(counts)),
                    "gram": pa.array(
                        code_points_to_strings(ngrams.distinct).tolist(), pa.string()
                    ),
                    "n": counts,
                }
            )


def _models(
    counts: DataFrame, count_columns: Sequence[str], max_ngrams: int
) -> list[dict[str, KneserNey] | StoredModels]:
    """Build one set of per-language models for each count column."""
    if counts.count() <= max_ngrams:
        counts_pdf = counts.toArrow().to_pandas()
        return [_build_local_models(counts_pdf, column) for column in count_columns]
    tables = (
        counts.selectExpr("lang", "gram", f"{column} AS n").where("n > 0")
        for column in count_columns
    )
    return [StoredModels(table, max_ngrams) for table in tables]


def _build_local_models(counts_pdf: pd.DataFrame, column: str) -> dict[str, KneserNey]:
    counts_by_lang = counts_pdf[counts_pdf[column] > 0].groupby("lang")
    return {
        lang: KneserNey(
            strings_to_code_points(rows["gram"].tolist()), rows[column].to_numpy()
        )
        for lang, rows in counts_by_lang
    }


def _calibrate(
    holdout_df: DataFrame, model: LanguageModel, false_rejection_rate: float
) -> dict[str | None, Tolerance]:
    """Compute the tolerance for each language with enough texts, plus the pooled tolerance under the key None."""
    scored_df = with_optimizer_barrier(
        _with_predictions(holdout_df, model).select("row.lang", "verdict")
    )
    # Round so that the exact percentile needs at most a few thousand counters.
    entropies = scored_df.where("verdict.lang_pred = lang").selectExpr(
        "lang",
        "round(verdict.by_passage, 2) AS own",
        "round(verdict.runner_up, 2) AS foreign",
    )
    summary = entropies.rollup("lang").agg(
        count("own"),
        median("own"),
        percentile("own", 1 - false_rejection_rate),
        median("foreign"),
    )
    return {
        lang: Tolerance(
            typical,
            max(
                upper_quantile - typical,
                (runner_up - typical) / 2 if runner_up else typical,
            ),
        )
        for lang, n_texts, typical, upper_quantile, runner_up in summary.collect()
        if n_texts >= MIN_CALIBRATION_TEXTS
    }


def _with_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document as a `row` struct, with its prediction in a `verdict` struct."""
    limit_arrow_batch_size(docs.sparkSession)
    input_df = docs.select(struct("*").alias("row"), null_to_empty("text"))
    models = model.models
    if isinstance(models, StoredModels):
        input_df, scorer_cls, broadcast_models = (
            models.with_other_costs(input_df),
            _JoinedScorer,
            models.frequent,
        )
    else:
        scorer_cls, broadcast_models = _Scorer, models
    pickled_args = cloudpickle.dumps(
        (sorted(models), broadcast_models, model.tolerances)
    )
    worker_scorer = WorkerSingleton(
        docs.sparkSession,
        lambda pickled: scorer_cls(*cloudpickle.loads(pickled)),
        pickled_args,
    )

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(*columns: pa.Array) -> pa.Array:
        row_slices = slice_by_size(pc.binary_length(columns[0]).to_numpy())
        return pa.concat_arrays(
            [
                worker_scorer.get().judge(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    return input_df.select(
        "row", predict_language(*input_df.drop("row").columns).alias("verdict")
    )


class _Scorer:
    """Scores texts by summing per-word costs, since n-gram contexts never cross word boundaries."""

    def __init__(
        self,
        languages: Sequence[str],
        models: Mapping[str, KneserNey] | NgramCosts,
        tolerances: Mapping[str, Tolerance],
    ):
        self._languages = languages
        self._models = models
        self._tolerances = np.array(
            [tolerances.get(lang, Tolerance()) for lang in languages]
        )
        self._words = WordCache(
            self._measure, np.dtype([("sums", np.float32, (2 + len(languages),))])
        )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        records, offsets = self._words.apply(texts)
        n_passages = -(-np.diff(offsets) // _PASSAGE_LENGTH)
        text_indices = np.repeat(np.arange(len(texts)), n_passages)
        passage_sums = np.add.reduceat(
            records["sums"],
            offsets[text_indices]
            + _PASSAGE_LENGTH * concat_ranges(np.zeros_like(n_passages), n_passages),
        )
        n_letters, n_symbols, *bits = (
            np.bincount(text_indices, column, len(texts)) for column in passage_sums.T
        )
        n_symbols = np.maximum(n_symbols, 1)
        has_no_letters = n_letters == 0
        if not bits:
            nans = np.full(len(texts), np.nan)
            return _to_prediction_array(
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                *[nans] * 3,
                has_no_letters,
            )

        entropies = np.array(bits) / n_symbols
        best_indices = entropies.argmin(axis=0)
        sorted_entropies = np.where(has_no_letters, np.nan, np.sort(entropies, axis=0))
        # Adjacent characters are highly correlated, so scale the evidence by the square root of the length.
        score = 1 / np.exp2(
            (entropies.min(axis=0) - entropies) * np.sqrt(n_symbols)
        ).sum(axis=0)
        passage_entropy = (
            np.bincount(
                text_indices, passage_sums[:, -len(bits) :].min(axis=1), len(texts)
            )
            / n_symbols
        )
        typical, margin = self._tolerances[best_indices].T
        return _to_prediction_array(
            np.where(
                has_no_letters, UNDETERMINED, np.array(self._languages)[best_indices]
            ),
            np.where(has_no_letters, 0, score),
            sorted_entropies[0],
            (
                sorted_entropies[1]
                if len(sorted_entropies) > 1
                else np.full(len(texts), np.nan)
            ),
            passage_entropy,
            has_no_letters
            | (
                passage_entropy
                > typical + margin * np.sqrt(1 + _SHORT_TEXT_LENGTH / n_symbols)
            ),
        )

    def _measure(self, pieces: Sequence[str]) -> list[bytes]:
        """Return each piece's letter count, predicted symbol count, and cost in bits under each language's model."""
        ngrams = extract_ngrams(pieces)
        weights = [
            ngrams.is_letter,
            None,
            *(bits[ngrams.which] for bits in self._bits(ngrams.distinct)),
        ]
        sums = np.column_stack(
            [np.bincount(ngrams.piece, weight, len(pieces)) for weight in weights]
        )
        return sums.astype(np.float32).view(f"V{4 * len(weights)}").ravel().tolist()

    def _bits(self, ngrams: np.ndarray) -> Iterable[np.ndarray]:
        return (self._models[lang].bits(ngrams) for lang in self._languages)


class _JoinedScorer(_Scorer):
    """Stores only the costs of frequent n-grams. The remaining costs are joined onto each input row."""

    def judge(self, texts: pa.Array, other_costs: pa.Array) -> pa.StructArray:
        self._others = NgramCosts(self._languages, *other_costs.flatten().flatten())
        return super().judge(texts)

    def _bits(self, ngrams: np.ndarray) -> Iterable[np.ndarray]:
        bits = np.full((len(ngrams), len(self._languages)), np.nan)
        for costs in (self._models, self._others):
            indices = costs.places(ngrams)
            bits[indices >= 0] = costs.bits[indices[indices >= 0]]
        return bits.T


def _to_prediction_array(*columns: np.ndarray) -> pa.StructArray:
    """Combine the prediction fields into a struct array, converting NaN to null."""
    names = [field_ddl.split()[0] for field_ddl in _PREDICTION_SCHEMA.split(",")]
    return pa.StructArray.from_arrays(
        [pa.array(column, from_pandas=True) for column in columns], names
    )
