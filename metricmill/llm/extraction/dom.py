"""Parse HTML pages into trees of block elements with text blocks as leaves.

Inline content is merged into the enclosing block. Parsing takes linear time on any input.
"""

import html
import re
from collections import Counter

TEXT = "#text"

# Tags grouped by their role in the HTML standard.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NON_CONTENT_TAGS = (
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
RAW_TAGS = frozenset({"script", "style"})

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )? )*+) >?
           | !-- .*? (?: --> | \Z )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
# Decimal character references this long are out of range and can exceed Python's int parsing limit.
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,}+;?")
END_TAGS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE) for tag in NON_CONTENT_TAGS
}


class Forest:
    """DOM trees for a batch of pages, stored as parallel node lists in document order.

    Root nodes have parent -1. Only leaves tagged ``TEXT`` contain text.
    """

    def __init__(self, pages: list[str | None]) -> None:
        self.parents = []
        self.depths = []
        self.tags = []
        self.attributes = []
        self.texts, self.link_chars = [], []
        for page in pages:
            self._parse(page or "")

    def _parse(self, page: str) -> None:
        self._open, self._open_tags = [], Counter()
        self._pieces, self._linked, self._link_depth = [], 0, 0
        self._begin("html", "")
        position, unclosed = 0, set()
        while match := MARKUP.search(page, position):
            self._add_text(page[position : match.start()])
            position = match.end()
            is_end, tag, attributes = match.groups("")
            tag = tag.lower()
            if tag in BLOCK_TAGS:
                self._end_block()
                if is_end:
                    self._close(tag)
                else:
                    self._begin(tag, attributes)
            elif tag == "a":
                self._link_depth = (
                    len(self._open) if "href" in attributes.lower() else 0
                )
            elif tag == "br":
                self._add_text(" ")
            elif tag == "hr":
                self._end_block()
            elif tag in END_TAGS and not (
                is_end or attributes.endswith("/") or tag in unclosed
            ):
                if end_match := END_TAGS[tag].search(page, position):
                    position = end_match.end()
                elif tag in RAW_TAGS:
                    position = len(page)
                else:
                    unclosed.add(tag)
        self._add_text(page[position:])
        self._end_block()

    def _add_node(
        self, tag: str, attributes: str = "", text: str = "", linked: int = 0
    ) -> None:
        self.parents.append(self._open[-1] if self._open else -1)
        self.depths.append(len(self._open))
        self.tags.append(tag)
        self.attributes.append(attributes)
        self.texts.append(text)
        self.link_chars.append(linked)

    def _add_text(self, text: str) -> None:
        if text:
            if "&" in text:
                text = html.unescape(
                    OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._pieces.append(text)
            self._linked += len(text.strip()) if self._link_depth else 0

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add_node(TEXT, text=text, linked=min(self._linked, len(text)))
            self._pieces, self._linked = [], 0

    def _begin(self, tag: str, attributes: str) -> None:
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        while self._open and (
            (top := self.tags[self._open[-1]]) == "p" or top in tags_to_close
        ):
            self._pop()
        self._add_node(tag, attributes)
        self._open.append(len(self.tags) - 1)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its open descendants."""
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_count, 0):
            self._pop()

    def _pop(self) -> None:
        self._open_tags[self.tags[self._open.pop()]] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
