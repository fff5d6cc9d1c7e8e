"""Per-node features for the content model, based on markup and text distribution but never on the words themselves."""

from collections.abc import Iterable

import numpy as np

from gatewind.llm.batches import sizes_to_offsets
from gatewind.llm.dom import (
    BLOCKS,
    BOILERPLATE_CUE,
    CONTENT_CUE,
    CONTROLS,
    HEADINGS,
    HIDDEN_CUE,
    ROOT,
    TEXT,
    parse,
)
from gatewind.llm.tree_crf import Forest

_TAG_IDS = {tag: tag_id for tag_id, tag in enumerate((ROOT, TEXT, *BLOCKS))}

# Tags with the same role are grouped so the model generalizes across them. All other tags are containers.
_TAG_GROUPS = (
    (TEXT,),
    (
        "p",
        "pre",
        "blockquote",
        "figcaption",
        "caption",
        "summary",
        "li",
        "dt",
        "dd",
        "th",
        *HEADINGS,
    ),
    ("ul", "ol", "dl"),
    ("main", "article"),
    ("header", "hgroup"),
    (
        "footer",
        "nav",
        "aside",
        "menu",
        "dialog",
        "form",
        "fieldset",
        "legend",
        *CONTROLS,
    ),
)
_RUN, _PARAGRAPH, _LIST, _LANDMARK, _HEADER, _FURNITURE, _CONTAINER = range(
    len(_TAG_GROUPS) + 1
)
_GROUP_BY_TAG_ID = np.array(
    [
        next((n for n, tags in enumerate(_TAG_GROUPS) if tag in tags), _CONTAINER)
        for tag in _TAG_IDS
    ]
)

# Each of the _KINDS feature types has its own range of _VALUES feature indices.
_VALUES, _KINDS = 64, 10
N_FEATURES = _VALUES * _KINDS


class PageBatch:
    """The concatenated DOM nodes of a batch of pages, with one row of feature indices per node."""

    def __init__(self, htmls: Iterable[str]):
        trees = [parse(html) for html in htmls]
        sizes = [len(tree) for tree in trees]
        parent, depth, tags, cues, self.texts, link_chars = zip(
            *(node for tree in trees for node in tree)
        )
        self.offsets = sizes_to_offsets(sizes)
        self.page = np.repeat(np.arange(len(trees)), sizes)
        self._root = self.offsets[self.page]
        self.forest = Forest(np.maximum(parent, 0) + self._root, np.array(depth))
        self.chars = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        tag_ids = np.array([_TAG_IDS.get(name, _TAG_IDS["div"]) for name in tags])
        # Treat a `div` or table cell that contains a single text node as a paragraph.
        has_single_text_node = (
            self.forest.subtree_sums(np.ones(len(tag_ids))) == 2
        ) & (np.roll(self.chars, -1) > 0)
        groups = np.where(
            has_single_text_node & (_GROUP_BY_TAG_ID[tag_ids] == _CONTAINER),
            _PARAGRAPH,
            _GROUP_BY_TAG_ID[tag_ids],
        )
        self.is_container = groups > _LIST
        self.features = self._features(
            tag_ids, groups, np.array(cues), np.array(link_chars)
        )

    def share(self, sums: np.ndarray) -> np.ndarray:
        """Return each subtree sum as a fraction of its page's total."""
        return sums / np.maximum(sums[self._root], 1)

    def _features(
        self,
        tag_ids: np.ndarray,
        groups: np.ndarray,
        cues: np.ndarray,
        link_chars: np.ndarray,
    ) -> np.ndarray:
        subtree_sums = self.forest.subtree_sums
        chars = subtree_sums(self.chars)
        non_link_chars = self.chars - link_chars
        link_density = subtree_sums(link_chars) / np.maximum(chars, 1)

        # Boilerplate cues such as `has-sidebar` or a form tag also appear on elements that wrap the whole page.
        has_boilerplate_cue = (groups == _FURNITURE) | (
            cues & (BOILERPLATE_CUE | HIDDEN_CUE) > 0
        )
        is_landmark = (groups == _LANDMARK) | (cues == CONTENT_CUE)
        title_counts = subtree_sums(tag_ids == _TAG_IDS["h1"])
        has_most_text = self.share(subtree_sums(non_link_chars)) > 0.5
        is_wrapper = subtree_sums(tag_ids == _TAG_IDS["main"]) > 0
        is_wrapper |= (title_counts > 0) & (
            has_most_text | (subtree_sums(tag_ids == _TAG_IDS["article"]) > 0)
        )
        is_wrapper |= (
            (title_counts[self._root] == 0)
            & has_most_text
            & (self.share(subtree_sums(is_landmark)) == 1)
        )
        in_boilerplate = self.forest.inherited(has_boilerplate_cue & ~is_wrapper)

        prose_chars = subtree_sums(np.where(in_boilerplate, 0, non_link_chars))
        paragraph_chars = self._paragraph_text(prose_chars, groups)
        max_paragraph_chars = np.maximum.reduceat(paragraph_chars, self.offsets[:-1])[
            self.page
        ]
        is_core = (paragraph_chars == max_paragraph_chars) & (max_paragraph_chars > 0)
        is_landmark &= prose_chars > 0
        has_core = subtree_sums(is_core) > 0
        has_title = subtree_sums((tag_ids == _TAG_IDS["h1"]) & (prose_chars > 0)) > 0
        has_core_and_title = has_core & has_title
        landmark_counts = subtree_sums(is_landmark)
        in_landmark, in_core, in_title = map(
            self.forest.inherited, (is_landmark, is_core, tag_ids == _TAG_IDS["h1"])
        )
        outside_landmark = (
            (landmark_counts[self._root] > 0)
            & (landmark_counts == 0)
            & ~(in_landmark | has_title | in_title)
        )

        columns = [
            tag_ids,
            groups * 8 + np.where(is_wrapper, cues & CONTENT_CUE, cues),
            has_boilerplate_cue & ~is_wrapper,
            # Scores sum over children, so each needs ancestor context or many children would outweigh their parent.
            np.select(
                [in_boilerplate, outside_landmark, in_title],
                [4, 5, 6],
                in_landmark + 2 * in_core,
            ),
            groups * 8 + np.digitize(link_density, [0.01, 0.3, 0.6, 0.9]),
            groups * 8 + np.digitize(chars, [1, 25, 100, 400]),
            (groups >= _LANDMARK) * 8
            + np.digitize(self.share(prose_chars), [0.001, 0.1, 0.3, 0.6, 0.9]),
            np.digitize(
                paragraph_chars / np.maximum(max_paragraph_chars, 1),
                [0.001, 0.25, 0.6, 1],
            ),
            has_core
            + 2 * has_title
            + 4 * (subtree_sums(has_core_and_title) > has_core_and_title)
            + 8 * is_core,
            (landmark_counts > is_landmark)
            + 2
            * (
                subtree_sums(np.isin(tag_ids, [_TAG_IDS[name] for name in CONTROLS]))
                > 0
            ),
        ]
        return np.column_stack(columns).astype(np.int64) + np.arange(_KINDS) * _VALUES

    def _paragraph_text(
        self, prose_chars: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """Sum the prose characters in each container's direct text, paragraph and list children."""
        children = self.forest.children[groups[self.forest.children] <= _LIST]
        chars_by_parent = np.bincount(
            self.forest.parent[children], prose_chars[children], len(prose_chars)
        )
        return np.where(groups > _LIST, chars_by_parent, 0)
