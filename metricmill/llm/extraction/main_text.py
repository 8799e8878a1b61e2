"""Train the tree CRF on labelled pages and use it to extract the main text from HTML."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.llm.common.arrays import find_runs
from metricmill.llm.common.batches import map_texts
from metricmill.llm.common.frames import pack_rows, training_sample, unpack_rows
from metricmill.llm.extraction.features import Nodes
from metricmill.llm.extraction.layouts import generate_labelled_pages
from metricmill.llm.extraction.tree_crf import (
    BOILERPLATE,
    CONTENT,
    WRAPPER,
    content_marginals,
    fit_weights,
)

BLOCK_SEPARATOR = "\n\n"
L2_PENALTY = 0.2

# Minimum number of training elements a subword must occur in to be added to the vocabulary.
MIN_SUBWORD_COUNT = 2

TRAINING_PAGES = 200
TRAINING_PAGE_BYTES = 1 << 16
LAYOUT_PAGES = 800


@dataclass(frozen=True)
class Extractor:
    """A fitted CRF: the subword-to-index vocabulary (``slot_of``) and the feature weights."""

    slot_of: dict[str, int]
    weights: np.ndarray

    def content_chances(self, nodes: Nodes) -> np.ndarray:
        """Return the probability that each node belongs to its page's article."""
        return content_marginals(
            nodes.trees, nodes.features(self.slot_of), self.weights
        )


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return ``html`` and ``main_text`` for pages whose markup clearly identifies the article.

    These pages have exactly one ``<article>``, containing only headings, paragraphs and lists
    without attributes.
    """

    def label_batch(batch: pa.Array) -> pa.Array:
        nodes = Nodes(batch.to_pylist())
        plain_groups = ("text", "paragraph", "title", "heading", "list", "item")
        is_plain = np.any([nodes.tag_is[group] for group in plain_groups], axis=0)
        is_plain[list(nodes.pieces)] = False
        is_ambiguous = np.where(nodes.in_article, ~is_plain, nodes.tag_is["title"])
        n_articles, n_ambiguous = nodes.totals(nodes.tag_is["article"], is_ambiguous)[
            :, nodes.trees.roots
        ]
        is_eligible = (n_articles == 1) & (n_ambiguous == 0)
        return _join_text_blocks(
            nodes, nodes.in_article & is_eligible[nodes.trees.tree_of]
        )

    labelled = pages.select(
        "html", map_texts(_html(), label_batch, "string").alias("main_text")
    )
    return labelled.filter("main_text != ''")


def sample_training_pages(
    pages: DataFrame,
    max_pages: int = TRAINING_PAGES,
    max_page_bytes: int = TRAINING_PAGE_BYTES,
) -> DataFrame:
    """Randomly sample up to ``max_pages`` non-empty pages no larger than ``max_page_bytes``."""
    eligible = pages.filter(F.octet_length("html").between(1, max_page_bytes))
    return training_sample(eligible, F.col("html"), max_pages)


def train_extractor(
    labelled: DataFrame,
    max_pages: int = TRAINING_PAGES,
    max_page_bytes: int = TRAINING_PAGE_BYTES,
    layout_pages: int = LAYOUT_PAGES,
) -> Extractor:
    """Train an extractor on rows of ``html`` and ``main_text`` (blocks separated by blank lines).

    The training set is the output of ``sample_training_pages`` plus ``layout_pages`` synthetic
    pages.
    """
    labelled = labelled.select(_html(), "main_text")
    sample = sample_training_pages(labelled, max_pages, max_page_bytes).collect()
    examples = sorted(
        (html, (text or "").split(BLOCK_SEPARATOR)) for html, text in sample
    )
    return _fit(examples + generate_labelled_pages(layout_pages))


def extract_main_text(pages: DataFrame, model: Extractor) -> DataFrame:
    """Add each page's article ``text`` and its length in code points, ``n_chars``.

    Blocks with a content probability above 0.5 are joined in document order, separated by a blank
    line. Character references are decoded, and whitespace within a block is collapsed.

    Null or empty ``html`` yields empty text. Unclosed or doubly closed blocks are repaired, and a
    block with a probability of exactly 0.5 is excluded. Pages are processed without truncation or
    a shuffle. Duplicate rows are preserved, and empty input yields empty output.
    Other columns pass through unless an output column has the same name.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        nodes = Nodes(batch.to_pylist())
        return _join_text_blocks(nodes, model.content_chances(nodes) > 0.5)

    extracted = pack_rows(
        pages, map_texts(_html(), extract_batch, "string").alias("text")
    )
    return unpack_rows(
        extracted, {"text": "text", "n_chars": F.length("text").cast("long")}
    )


def _html() -> Column:
    return F.make_valid_utf8(F.col("html").cast("string")).alias("html")


def _join_text_blocks(nodes: Nodes, mask: np.ndarray) -> pa.Array:
    blocks = np.flatnonzero(mask & nodes.is_text)
    page_ids = nodes.trees.tree_of[blocks]
    texts = [""] * len(nodes.trees.roots)
    for start, size in zip(*find_runs(page_ids)):
        page_blocks = blocks[start : start + size].tolist()
        texts[page_ids[start]] = BLOCK_SEPARATOR.join(
            nodes.texts[block] for block in page_blocks
        )
    return pa.array(texts, pa.string())


def _fit(examples: Sequence[tuple[str, Sequence[str]]]) -> Extractor:
    if not examples:
        raise ValueError("there are no labelled pages to learn from")
    pages, main_blocks = zip(*examples)
    nodes = Nodes(pages)
    counts = Counter(
        subword for subwords in nodes.pieces.values() for subword in subwords
    )
    frequent = sorted(
        subword for subword, count in counts.items() if count >= MIN_SUBWORD_COUNT
    )
    vocab = {subword: index for index, subword in enumerate(frequent)}
    states = _node_states(nodes, main_blocks)
    return Extractor(
        vocab, fit_weights(nodes.trees, nodes.features(vocab), states, L2_PENALTY)
    )


def _node_states(nodes: Nodes, main_blocks: Sequence[Sequence[str]]) -> np.ndarray:
    """Derive the target CRF state of each node from the labelled main text blocks.

    Content is the innermost container of all main blocks, plus its descendants that contain any.
    Its ancestors are wrappers, and all other nodes are boilerplate.
    """
    trees = nodes.trees
    block_counts = [Counter(blocks) for blocks in main_blocks]
    is_main = np.zeros(len(nodes.texts), bool)
    leaves = np.flatnonzero(nodes.is_text)
    # If a menu repeats a main block, such as the title, prefer the occurrence that is not a link.
    for leaf in leaves[
        np.lexsort((-nodes.prose[leaves], ~nodes.in_article[leaves]))
    ].tolist():
        remaining = block_counts[trees.tree_of[leaf]]
        is_main[leaf] = remaining[nodes.texts[leaf]] > 0
        remaining[nodes.texts[leaf]] -= 1

    n_main = trees.subtree_sums(is_main)
    is_container = ~(nodes.is_text | nodes.tag_is["paragraph"] | nodes.tag_is["title"])
    contains_all = (
        (n_main > 0) & (n_main == n_main[trees.roots[trees.tree_of]]) & is_container
    )
    is_wrapper = trees.subtree_sums(contains_all) > contains_all
    return np.select([is_wrapper, n_main > 0], [WRAPPER, CONTENT], BOILERPLATE)
