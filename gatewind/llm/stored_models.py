"""Kneser-Ney character models that are too large to broadcast, stored unpruned as a table.

Spark computes the same discounted probabilities and back-off weights as `char_models.KneserNey`. Workers hold
precomputed costs for the most frequent n-grams. Costs for all other n-grams, seen or unseen, are joined to the texts.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, floor, log2, xxhash64

from gatewind.llm.batches import WorkerSingleton, map_batches, iter_text_chunks
from gatewind.llm.char_models import (
    ALPHABET_SIZE,
    DISCOUNT_RANGE,
    ORDER,
    NgramCosts,
    code_points_to_strings,
    extract_ngrams,
)
from gatewind.llm.word_cache import WordCache
from gatewind.operators.hints import with_optimizer_barrier
from gatewind.sources.scratch import materialize


class StoredModels:
    """Per-language models built from rows of `lang`, `gram` and count `n`. Iterating yields the languages.

    At most `max_costs` costs are collected into `frequent`. The limit affects which n-grams are joined, not the scores.
    """

    def __init__(self, counts: DataFrame, max_costs: int):
        self._parameters = materialize(_parameters(counts), "char_models")
        languages = sorted(
            row.lang for row in counts.select("lang").distinct().collect()
        )
        frequent_costs = self._costs(
            _most_frequent_ngrams(counts, max_costs // max(len(languages), 1))
        ).toArrow()
        self.frequent = NgramCosts(
            languages, *(column.combine_chunks() for column in frequent_costs.columns)
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self.frequent.languages)

    def with_other_costs(self, df: DataFrame) -> DataFrame:
        """Add `other_costs`: the `gram` and `bits` of each n-gram in `text` that is not in `frequent`, or null if none."""
        pickled_costs = cloudpickle.dumps(self.frequent)
        finder = WorkerSingleton(
            df.sparkSession,
            lambda pickled: _build_rare_ngram_finder(cloudpickle.loads(pickled)),
            pickled_costs,
        )

        def find_rare_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                ngrams, offsets = finder.get().apply(chunk["text"])
                text_hashes = np.repeat(chunk["text_hash"].to_numpy(), np.diff(offsets))
                yield pa.record_batch(
                    {
                        "text_hash": text_hashes,
                        "gram": pa.array(ngrams.tolist(), pa.string()),
                    }
                )

        # Hash collisions are harmless: colliding texts just receive each other's n-gram costs along with their own.
        keyed_texts = df.withColumn("text_hash", xxhash64("text"))
        occurrences = map_batches(
            keyed_texts.select("text_hash", "text"),
            find_rare_ngrams,
            "text_hash long, gram string",
        )
        rare_ngrams = materialize(occurrences.distinct(), "other_ngrams")
        costs = with_optimizer_barrier(
            self._costs(rare_ngrams.select("gram").distinct())
        )
        grouped_by_text = rare_ngrams.join(costs, "gram").groupBy("text_hash")
        text_costs = grouped_by_text.agg(
            expr("collect_list(struct(gram, bits)) AS other_costs")
        )
        return keyed_texts.join(
            with_optimizer_barrier(text_costs).hint("merge"), "text_hash", "left"
        ).drop("text_hash")

    def _costs(self, ngrams: DataFrame) -> DataFrame:
        """Return each `gram` with a `bits` array of its per-language costs, sorted by language name."""
        lookups, probability = [], f"{1 / ALPHABET_SIZE}D"
        for order in range(1, ORDER + 1):
            lookups += [
                f"struct('share{order}' AS kind, right(gram, {order}) AS key)",
                f"struct('weight{order}' AS kind, left(right(gram, {order}), {order - 1}) AS key)",
            ]
            discounted_prob, backoff_weight = (
                f"max(IF(kind = '{name}{order}', double(value), NULL))"
                for name in ("share", "weight")
            )
            probability = f"coalesce({discounted_prob}, 0) + coalesce({backoff_weight}, 1) * ({probability})"
        # Every language has a back-off weight for the empty context, so the inner join never drops a language.
        return (
            ngrams.selectExpr("gram", f"inline(array({', '.join(lookups)}))")
            .join(self._parameters, ["kind", "key"])
            .groupBy("gram", "lang")
            .agg(expr(f"-log2({probability}) AS bits"))
            .groupBy("gram")
            .agg(expr("sort_array(collect_list(struct(lang, bits))).bits AS bits"))
        )


def _parameters(counts: DataFrame) -> DataFrame:
    """Compute each order's discounted probabilities and back-off weights as (`lang`, `kind`, `key`, `value`) rows."""
    estimate = "count_if(n = 1) / greatest(count_if(n = 1) + 2 * count_if(n = 2), 1)"
    discount = expr(
        f"least(greatest({estimate}, {DISCOUNT_RANGE[0]}D), {DISCOUNT_RANGE[1]}D) AS discount"
    )
    parameter_dfs = []
    for order in range(ORDER, 0, -1):
        ngrams = counts.withColumn("context", expr(f"left(gram, {order - 1})"))
        context_totals = ngrams.groupBy("lang", "context").agg(
            expr("sum(n) AS total"), expr("count(*) AS followers")
        )
        contexts = context_totals.join(
            broadcast(ngrams.groupBy("lang").agg(discount)), "lang"
        )
        parameter_dfs += [
            ngrams.join(contexts, ["lang", "context"]).selectExpr(
                "lang",
                f"'share{order}' AS kind",
                "gram AS key",
                "float((n - discount) / total) AS value",
            ),
            contexts.selectExpr(
                "lang",
                f"'weight{order}'",
                "context",
                "float(discount * followers / total)",
            ),
        ]
        grouped_by_suffix = counts.groupBy("lang", expr("substr(gram, 2) AS gram"))
        counts = grouped_by_suffix.agg(
            expr(f"sum(IF({order} > 2 AND substr(gram, 2, 1) = ' ', n, 1)) AS n")
        )
    return reduce(DataFrame.union, parameter_dfs)


def _most_frequent_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` of the most frequent n-grams across all languages, taking only whole frequency buckets."""
    bucketed = counts.groupBy("gram").agg(floor(4 * log2(F.sum("n"))).alias("band"))
    histogram = sorted(bucketed.groupBy("band").count().collect(), reverse=True)
    cumulative_sizes = np.cumsum([size for _, size in histogram])
    top_buckets = [
        bucket
        for (bucket, _), total in zip(histogram, cumulative_sizes)
        if total <= limit
    ]
    return bucketed.filter(col("band").isin(top_buckets)).select("gram")


def _build_rare_ngram_finder(frequent_costs: NgramCosts) -> WordCache:
    """Build a cache that maps texts to their n-grams that are missing from `frequent_costs`."""

    def extract_rare_ngrams(words: Sequence[str]) -> list[bytes]:
        ngrams = extract_ngrams(words)
        is_rare = (frequent_costs.places(ngrams.distinct) < 0)[ngrams.which]
        rare_ngrams = code_points_to_strings(ngrams.distinct)[ngrams.which[is_rare]]
        offsets = np.searchsorted(
            ngrams.piece[is_rare], np.arange(len(words) + 1)
        ).tolist()
        return [
            rare_ngrams[start:stop].tobytes()
            for start, stop in zip(offsets, offsets[1:])
        ]

    return WordCache(extract_rare_ngrams, np.dtype(f"<U{ORDER}"))
