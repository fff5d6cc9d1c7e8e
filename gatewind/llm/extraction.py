"""Main text extraction from web pages using a conditional random field (CRF) over the DOM tree.

Each node has one of three states: boilerplate, article wrapper, or content. Pairwise potentials link each node
to its parent, so a short line inside an article is kept while a long line inside a comment thread is dropped.
Belief propagation over the tree gives each text block its probability of being content. Pages are processed
independently, so extraction needs no shuffle, and the model is only a few kilobytes.
"""

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from gatewind.llm.batches import map_batches, iter_text_chunks
from gatewind.llm.page_features import N_FEATURES, PageBatch
from gatewind.llm.page_layouts import generate_labelled_layouts
from gatewind.llm.rows import null_to_empty
from gatewind.llm.tree_crf import TreeCrf, fit

STATES = BOILERPLATE, WRAPPER, CONTENT = range(3)

TRAINING_STEPS = 100


def train(
    labelled_df: DataFrame, max_pages: int = 2_000, steps: int = TRAINING_STEPS
) -> TreeCrf:
    """Train a model on pages with `html` and `main_text` columns, where `main_text` has one line per content block.

    Collects at most `max_pages` pages to the driver, sampled by content hash. Rows with a null in either column
    are dropped. Raises ValueError if no rows remain.
    """
    valid_df = labelled_df.select("html", "main_text").dropna()
    return _fit_crf(
        valid_df.orderBy(xxhash64("html", "main_text")).limit(max_pages).collect(),
        steps,
    )


@cache
def layout_model() -> TreeCrf:
    """Return the default model, trained on the labelled pages from `page_layouts`."""
    return _fit_crf(generate_labelled_layouts(), TRAINING_STEPS)


def extract_main_text(
    pages: DataFrame, model: TreeCrf | None = None, threshold: float = 0.5
) -> DataFrame:
    """Extract the main text from each page's `html`, removing boilerplate. Uses `layout_model` by default.

    Returns one row per input row: `page_id`, `url`, `text`, `n_chars`, `n_blocks` and `confidence` (the mean
    probability of the extracted blocks). The text has one line per block whose content probability exceeds
    `threshold`, in page order. A `<br>` ends a block.

    Null or empty HTML and pages without content produce empty text and a null confidence. Pages are parsed in
    full regardless of length or depth, and truncated tags are dropped. Duplicate rows and rows with null ids or
    URLs each get their own result. Empty input returns an empty DataFrame.
    """
    model = model or layout_model()

    def extract_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            parsed = PageBatch(
                html.decode(errors="replace")
                for html in chunk["text"].cast(pa.binary()).to_pylist()
            )
            content_probs = model.marginals(parsed.forest, parsed.features)[0][
                :, CONTENT
            ]
            content_nodes = np.flatnonzero(
                (content_probs > threshold) & (parsed.chars > 0)
            )
            line_offsets, lines = np.searchsorted(content_nodes, parsed.offsets), [
                parsed.texts[node] for node in content_nodes.tolist()
            ]
            n_blocks = np.diff(line_offsets)
            prob_sums = np.bincount(
                parsed.page[content_nodes], content_probs[content_nodes], len(chunk)
            )
            yield pa.record_batch(
                {
                    "page_id": chunk["page_id"],
                    "url": chunk["url"],
                    "text": [
                        "\n".join(lines[start:stop])
                        for start, stop in pairwise(line_offsets)
                    ],
                    "n_blocks": n_blocks,
                    "confidence": pa.array(
                        np.minimum(prob_sums / np.maximum(n_blocks, 1), 1),
                        mask=n_blocks == 0,
                    ),
                }
            )

    input_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        null_to_empty("html").alias("text"),
    )
    extracted_df = map_batches(
        input_df,
        extract_pages,
        "page_id long, url string, text string, n_blocks long, confidence double",
    )
    return extracted_df.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "confidence",
    )


def _fit_crf(examples: Iterable[tuple[str, str]], steps: int) -> TreeCrf:
    if not (examples := list(examples)):
        raise ValueError("there is no labelled page to learn from")
    pages = PageBatch(html for html, _ in examples)
    content_lines = [
        {" ".join(line.split()) for line in main_text.split("\n")} - {""}
        for _, main_text in examples
    ]
    is_content = np.array(
        [text in content_lines[page] for text, page in zip(pages.texts, pages.page)]
    )
    # The deepest container enclosing all the content is the article; its ancestors are wrappers.
    content_counts = pages.forest.subtree_sums(is_content)
    has_all_content = (pages.share(content_counts) == 1) & pages.is_container
    is_wrapper = (pages.forest.subtree_sums(has_all_content) > has_all_content) | (
        pages.forest.parent == np.arange(len(content_counts))
    )
    states = np.select(
        [is_wrapper, content_counts > 0], [WRAPPER, CONTENT], BOILERPLATE
    )
    return fit(pages.forest, pages.features, states, (N_FEATURES, len(STATES)), steps)
