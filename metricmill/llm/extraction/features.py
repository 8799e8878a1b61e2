"""DOM node features: tag, position, subtree text statistics and subwords of class/id/role values.

No class, id or role has a hard-coded meaning. The weight of each subword is learned in training.
"""

import re
from collections.abc import Mapping

import numpy as np

from metricmill.llm.extraction.dom import HEADINGS, TEXT, Forest
from metricmill.llm.extraction.tree_crf import NodeFeatures, Trees

TAG_GROUPS = {
    "text": [TEXT],
    "root": ["html"],
    "paragraph": ["p", "pre", "blockquote", "figure", "figcaption", "caption"],
    "title": ["h1"],
    "heading": ["h2", "h3", "h4", "h5", "h6"],
    "list": ["ul", "ol", "dl"],
    "table": ["table", "tbody", "thead", "tfoot", "tr"],
    "item": ["li", "dd", "dt", "td", "th"],
    "article": ["article"],
    "main": ["main"],
    "section": ["section"],
    "margin": ["nav", "aside", "footer", "menu", "dialog", "address"],
    "header": ["header", "hgroup"],
    "form": ["form", "fieldset"],
}
GROUP_OF_TAG = {
    tag: index for index, tags in enumerate(TAG_GROUPS.values()) for tag in tags
}

# The same class or id can mean different things on text elements, articles and other containers.
NAME_CONTEXTS = {
    **dict.fromkeys([*TAG_GROUPS["paragraph"], *HEADINGS], "text"),
    **dict.fromkeys(["article", "main"], "article"),
}
STEM_LETTERS = (4, 6)
SENTENCE_ENDS = (".", "!", "?", "。")

NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(class|id|role)\s*=\s*("[^"]*+|'[^']*+|\S*+)""", re.IGNORECASE
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN = re.compile(
    r"""(?:^|["'\s])hidden(?:=|\s*$)|display:\s*none|aria-hidden=.true"""
)


class Nodes:
    """DOM nodes of a batch of pages, with dense features (``looks``) and subwords (``pieces``).

    ``chars`` is the character count of each node's subtree; ``prose`` excludes link text.
    """

    def __init__(self, pages: list[str | None]) -> None:
        forest = Forest(pages)
        self.texts = forest.texts
        self.trees = Trees(np.array(forest.parents), np.array(forest.depths))
        self._root = self.trees.roots[self.trees.tree_of]
        group_ids = np.array(
            [GROUP_OF_TAG.get(tag, len(TAG_GROUPS)) for tag in forest.tags]
        )
        self.tag_is = {
            name: group_ids == index for index, name in enumerate([*TAG_GROUPS, "box"])
        }
        self.is_text = self.tag_is["text"]
        self.in_article = self.trees.below(self.tag_is["article"])

        own_chars = np.array([len(text) for text in self.texts])
        self._own_prose = own_chars - np.array(forest.link_chars)
        self.chars, self.prose, self._blocks = self.totals(
            own_chars, self._own_prose, self.is_text
        )

        is_heading = self.tag_is["title"] | self.tag_is["heading"]
        is_first_child = self.trees.parents == np.arange(len(group_ids)) - 1
        self._has_heading = np.roll(is_heading & is_first_child, -1)
        self._in_heading = self.trees.below(is_heading)
        self.pieces, is_hidden, is_anchor = {}, *np.zeros((2, len(group_ids)), bool)
        for node, attributes in enumerate(forest.attributes):
            if attributes:
                first_grandchild = "".join(self.texts[node + 2 : node + 3])
                heading = first_grandchild if self._has_heading[node] else ""
                self.pieces[node], is_anchor[node] = _pieces(
                    forest.tags[node], attributes, heading
                )
                is_hidden[node] = HIDDEN.search(attributes) is not None
        dense_features = [
            is_hidden,
            is_anchor,
            *self._markup(),
            *self._wording(),
            *self._place(),
        ]
        self.looks = np.stack(dense_features, axis=1)

    def features(self, vocab: Mapping[str, int]) -> NodeFeatures:
        """Return the dense features plus sparse indicators for the subwords in ``vocab``."""
        coords = [
            (n, vocab[t])
            for n, terms in self.pieces.items()
            for t in terms
            if t in vocab
        ]
        return NodeFeatures(
            self.looks, *np.array(coords, np.int64).reshape(-1, 2).T, len(vocab)
        )

    def totals(self, *values: np.ndarray) -> np.ndarray:
        """Sum each input array over every node's subtree."""
        return self.trees.subtree_sums(np.stack(values, axis=1)).T

    def _before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of ``values`` within each page, in document order."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self._root]

    def _markup(self) -> list[np.ndarray]:
        trees = self.trees
        is_article = self.tag_is["article"]
        tag_masks = (self.tag_is[group] for group in ("article", "main", "paragraph"))
        n_articles, n_mains, subtree_paragraphs = self.totals(*tag_masks)
        child_paragraphs = trees.child_sums(self.tag_is["paragraph"])
        multi_block_children = trees.child_sums(self._blocks > 1)
        return [
            np.ones(len(n_articles)),
            *self.tag_is.values(),
            self.in_article,
            n_articles > is_article,
            (n_articles[self._root] > 0) & (n_articles == 0) & ~self.in_article,
            (n_mains[self._root] > 0)
            & (n_mains == 0)
            & ~trees.below(self.tag_is["main"]),
            is_article & (self._before(is_article) == 0),
            _saturate_counts(child_paragraphs),
            _saturate_counts(multi_block_children),
            _saturate_counts(self._blocks),
            self._has_heading,
            self._has_heading & (child_paragraphs > 0),
            self.tag_is["list"] & (subtree_paragraphs > 0),
        ]

    def _wording(self) -> list[np.ndarray]:
        ends_sentence = np.array([text.endswith(SENTENCE_ENDS) for text in self.texts])
        is_short_line = (
            self.is_text & ~ends_sentence & ~self._in_heading & (self.chars < 40)
        )
        n_sentences, n_copyrights, n_short_lines = self.totals(
            ends_sentence, np.array(["©" in text for text in self.texts]), is_short_line
        )
        # Detect a short byline followed by sentences, as in a user comment.
        has_short_first_line = np.append(is_short_line[self.is_text], False)[
            np.cumsum(self.is_text)
        ]
        has_byline = has_short_first_line & (n_sentences > 0) & (self._blocks > 1)
        n_blocks = np.maximum(self._blocks, 1)
        link_density = 1 - self.prose / np.maximum(self.chars, 1)
        return [
            np.log1p(np.minimum(self.prose / n_blocks, 1000)) / 5,
            link_density,
            link_density > 0.7,
            link_density > 0,
            n_sentences / n_blocks,
            np.minimum(n_short_lines, n_sentences) / n_blocks * 2,
            has_byline,
            self.trees.child_sums(has_byline)
            / np.maximum(self.trees.child_sums(n_blocks > 0), 1),
            (n_copyrights > 0) & (n_blocks <= 3) & ~self.in_article,
        ]

    def _place(self) -> list[np.ndarray]:
        """Return position features relative to the page's title, lead block and non-link text."""
        is_title = self.tag_is["title"] & (self.prose > 0)
        is_body = (
            (self._own_prose > 0) & ~self._in_heading & (self._before(is_title) > 0)
        )
        n_titles, n_leads = self.totals(
            is_title, is_body & (self._before(is_body) == 0)
        )
        page_prose = np.maximum(self.prose[self._root], 1)
        page_has_title = n_titles[self._root] > 0
        prose_fraction = self.prose / page_prose
        return [
            n_titles > 0,
            n_leads > 0,
            self.trees.child_sums(is_title) > 0,
            page_has_title & (n_titles == 0) & (self._before(is_title) == 0),
            page_has_title & (n_titles + n_leads == 0),
            self._before(self._own_prose) / page_prose,
            prose_fraction,
            np.sqrt(prose_fraction) * ~page_has_title,
            self.chars == self.chars[self._root],
        ]


def _saturate_counts(counts: np.ndarray) -> np.ndarray:
    return counts / (counts + 2)


def _pieces(tag: str, attributes: str, heading: str) -> tuple[list[str], bool]:
    """Return an element's class/id/role subwords and whether its id matches its heading."""
    subwords, is_anchor = set(), False
    for attribute, value in NAME_ATTRIBUTE_PATTERN.findall(attributes):
        for name in value.split():
            words = [word.lower() for word in NAME_WORD.findall(name)]
            context = NAME_CONTEXTS.get(tag, "box")
            if attribute.lower() == "id" and (heading or tag == "section"):
                context = "chapter"
                is_anchor = bool(words) and words[0] in heading.lower()
            subwords.update(f"{context} {word}" for word in words)
            subwords.update(f"<{tag}> {word[: STEM_LETTERS[0]]}-" for word in words)
            subwords.update(
                f"{context} ^{word[: STEM_LETTERS[0]]}" for word in words[:1]
            )
            subwords.update(
                f"{context} {word[:size]}-" for word in words for size in STEM_LETTERS
            )
    return sorted(subwords), is_anchor
