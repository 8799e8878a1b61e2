"""Synthetic labelled pages in common layouts, covering sections the training corpus may not mark.

The ground truth is the text generated for the article, regardless of markup: class names and ids
may be descriptive, random or misleading. The model ignores the words of the body text, so the
pages use placeholder text.
"""

import random
import string

# Maps each page section to its semantic element and the class names or ids commonly used instead.
PAGE_SECTIONS = {
    "masthead": ("header", "header masthead topbar site-head"),
    "menu": (
        "nav",
        "menu nav navbar navigation breadcrumbs pagination share social tags",
    ),
    "notice": (
        "dialog",
        "cookie notice consent banner popup modal newsletter subscribe",
    ),
    "advert": ("aside", "ad ad ads advert advertisement sponsored promo"),
    "sidebar": ("aside", "sidebar related recommended widget rail"),
    "comments": (
        "section class='comments'",
        "comments comment comment discussion responses",
    ),
    "comment": ("article", "comment reply entry item"),
    "footer": ("footer", "footer copyright bottom"),
    "article": ("article", "article content post entry story text"),
    "column": ("main", "main container wrapper page"),
}

TWO_COLUMN_TEMPLATES = (
    ["{}{}"] * 6 + ["<div>{}{}</div>"] * 3 + ["<table><tr><td>{}<td>{}</table>"]
)

# Common patterns for building a class name or id from a keyword, and presentation-only classes.
NAME_TEMPLATES = (
    "{} {} {} {}list {}box {}-list {}-area {}-text {}Wrapper site-{} post-{}".split()
)
STYLE_CLASSES = (
    "row col clearfix wide text-left padding-top border-bottom pull-side".split()
)

# Modifier classes that put another section's keyword on the article or one of its wrappers.
MODIFIER_CLASS_TEMPLATES = "has-{} with-{} no-{} tag-{} category-{}".split()
CHAPTERS = "introduction background methods results discussion summary notes".split()
SECTION_KEYWORDS = [
    word for _, keywords in PAGE_SECTIONS.values() for word in keywords.split()
]


def generate_labelled_pages(
    count: int, scrambled: bool = False
) -> list[tuple[str, list[str]]]:
    """Generate ``count`` deterministic pairs of page HTML and main text blocks.

    If ``scrambled``, sections get random class names and ids on every page instead of only some.
    """
    return [
        _SyntheticPage(random.Random(seed), scrambled).build() for seed in range(count)
    ]


class _SyntheticPage:
    """Builder for a page whose sections use semantic tags, descriptive names, both or neither."""

    def __init__(self, rng: random.Random, scrambled: bool) -> None:
        self.rng = rng
        self.has_elements = rng.random() < 0.45
        self.has_names = rng.random() < 0.75 and not scrambled
        self.main_blocks = []

    def build(self) -> tuple[str, list[str]]:
        rng = self.rng
        if rng.random() < 0.06:
            html = (
                self._main_text(40)
                if rng.random() < 0.4
                else self._title() + self._story()
            )
            return html, self.main_blocks
        title, body = self._title(), self._story()
        if rng.random() < 0.15:
            main_column = title + self._part("article", body)
        else:
            main_column = self._part("article", title + body)
        main_column += self._some(0.15, self._advert) + self._some(0.4, self._comments)
        if rng.random() < 0.5:
            main_column = self._part(
                "column", self._some(0.3, self._menu) + main_column
            )
        columns = rng.sample([main_column, self._some(0.5, self._sidebar)], 2)
        layout = rng.choice(TWO_COLUMN_TEMPLATES)
        top = self._some(0.5, self._masthead, self._menu, self._notice, self._advert)
        bottom = self._some(0.3, self._advert, self._form) + self._some(
            0.8, self._footer
        )
        wrapper = rng.choice(["body"] * 6 + ["div", "div", "form"])
        return (
            f"<{wrapper}>{top}{layout.format(*columns)}{bottom}</{wrapper}>",
            self.main_blocks,
        )

    def _part(self, section: str, inner_html: str, tag: str = "div") -> str:
        rng, (element, keywords) = self.rng, PAGE_SECTIONS[section]
        modifier = ""
        if section in ("article", "column") and self.has_names:
            modifier = self._some(
                0.4,
                lambda: rng.choice(MODIFIER_CLASS_TEMPLATES).format(
                    rng.choice(SECTION_KEYWORDS)
                ),
            )
        is_plain_element = " " not in element
        prob = 0.4 if section in ("advert", "notice", "comments") else 0.85
        if (
            self.has_elements
            and (self.has_names or is_plain_element)
            and rng.random() < prob
        ):
            return f"<{element} class='{modifier}'>{inner_html}</{element.split()[0]}>"
        name = rng.choice(NAME_TEMPLATES).format(rng.choice(keywords.split()))
        if not self.has_names:
            name = "".join(rng.choices(string.ascii_lowercase, k=6))
        if rng.random() < 0.2:
            return f"<{tag} id='{name}' class='{modifier}'>{inner_html}</{tag}>"
        return f"<{tag} class='{name} {self._style()} {modifier}'>{inner_html}</{tag}>"

    def _style(self) -> str:
        return self._some(0.25, lambda: self.rng.choice(STYLE_CLASSES))

    def _some(self, prob: float, *builders) -> str:
        return "".join(builder() for builder in builders if self.rng.random() < prob)

    def _several(self, max_count: int, builder) -> str:
        return "".join(builder() for _ in range(self.rng.randint(1, max_count)))

    def _words(self, max_words: int) -> str:
        count = self.rng.randint(1, max_words)
        return " ".join(f"{self.rng.getrandbits(24):x}" for _ in range(count))

    def _link(self, max_words: int = 2) -> str:
        return f"<a href='#'>{self._words(max_words)}</a>"

    def _links(self, max_words: int) -> str:
        if self.rng.random() < 0.4:
            return self._several(7, lambda: f"{self._link(max_words)} | ")
        return f"<ul>{self._several(4, lambda: f'<li>{self._link(max_words)}')}</ul>"

    def _main_text(self, max_words: int, suffix: str = ".") -> str:
        self.main_blocks.append(
            self._words(max_words) + (suffix if self.rng.random() < 0.9 else "")
        )
        return self.main_blocks[-1]

    def _title(self) -> str:
        title = self._some(0.8, lambda: f"<h1>{self._main_text(10, '')}</h1>")
        in_header = self.has_elements and self.rng.random() < 0.2
        return f"<header>{title}</header>" if in_header else title

    def _story(self) -> str:
        tag = self.rng.choice(["p"] * 5 + ["div"])
        body = f"<{tag}>{self._main_text(80)}</{tag}>"
        body += self._some(
            0.85, lambda: self._several(7, lambda: self._story_block(tag))
        )
        if self.rng.random() < 0.35:
            name = "-".join(
                self.rng.sample(
                    PAGE_SECTIONS["article"][1].split(), self.rng.randint(0, 2)
                )
            )
            body = f"<div class='{name}'>{body}</div>"
        return body + self._some(0.4 * self.has_names, self._comments)

    def _story_block(self, tag: str) -> str:
        draw = self.rng.random()
        if draw < 0.04:
            return f"<h2>{self._main_text(7, '')}</h2>"
        if draw < 0.12:
            item_prefix, max_words = self.rng.choice([("<li>", 14), ("<li><p>", 45)])
            return f"<ul>{self._several(4, lambda: item_prefix + self._main_text(max_words))}</ul>"
        if draw < 0.15:
            return f"<table><tr>{self._several(3, lambda: f'<td>{self._main_text(3, "")}')}</table>"
        if draw < 0.22:
            return self.rng.choice([self._menu, self._form, self._hidden])()
        if draw < 0.42 and self.has_names:
            builders = [self._advert] * 4 + [
                self._notice,
                self._notice,
                self._sidebar,
                self._footer,
            ]
            return self.rng.choice(builders)()
        if 0.42 < draw < 0.54:
            return self._chapter()
        first_word, _, rest = self._main_text(
            self.rng.choice([6, 40, 120, 120])
        ).partition(" ")
        first_word = (
            f"<a href=#>{first_word}</a>" if rest and draw > 0.9 else first_word
        )
        return f"<{tag} class='{self._style()}'>{first_word} {rest}</{tag}>"

    def _chapter(self) -> str:
        """Build an article subsection whose id is its topic, which may be a boilerplate keyword."""
        rng = self.rng
        topic = rng.choice(
            [rng.choice(CHAPTERS), f"{rng.choice(SECTION_KEYWORDS)} {self._words(1)}"]
        )
        heading = f"{topic.title()} {self._words(1)}" if rng.random() < 0.9 else ""
        self.main_blocks += [heading] * bool(heading)
        body = self._several(2, lambda: f"<p>{self._main_text(60)}</p>")
        tag = rng.choice(["section", "section", "div"])
        heading = heading and f"<h2>{heading}</h2>"
        return f"<{tag} id='{topic.replace(' ', '-')}'>{heading}{body}</{tag}>"

    def _masthead(self) -> str:
        site_name = self.rng.choice(["<h1>{}</h1>", "<div>{}</div>", ""]).format(
            self._link(3)
        )
        tagline = self._some(0.5, lambda: f"<p>{self._words(8)}</p>")
        return self._part("masthead", site_name + tagline + self._some(0.5, self._menu))

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _message(self, section: str) -> str:
        fmt, tag = self.rng.choice(
            [("<p>{}.</p>", "div"), ("{}. ", "div")] * 2 + [("{}. ", "p")]
        )
        return self._part(
            section, fmt.format(self._words(30)) + self._some(0.3, self._link), tag
        )

    def _notice(self) -> str:
        return self._message("notice")

    def _advert(self) -> str:
        return self._message("advert")

    def _hidden(self) -> str:
        return f"<div hidden>{self._words(20)}.</div>"

    def _form(self) -> str:
        label = self._some(0.5, lambda: f"<label>{self._words(2)}</label>")
        return f"<form><p>{self._words(15)}.</p>{label}<input></form>"

    def _sidebar(self) -> str:
        heading = self._some(0.7, lambda: f"<h3>{self._words(3)}</h3>")
        about = self._some(0.5, lambda: f"<p>{self._words(35)}.</p>")
        links = self._some(
            0.5 if about and self.has_names else 1, lambda: self._links(8)
        )
        return self._part("sidebar", heading + about + links)

    def _comments(self) -> str:
        """Build comments. Without descriptive names, only bylines distinguish them from content."""
        rng = self.rng
        tag = rng.choice(["div", "ol"])
        has_byline = not self.has_names or rng.random() < 0.4

        def build_comment() -> str:
            body = self._several(2, lambda: f"<p>{self._words(45)}.</p>")
            byline = (
                f"<div>{rng.choice([self._link(), self._words(3)])}</div>" * has_byline
            )
            if tag == "ol":
                return f"<li>{byline}{body}</li>"
            return self._part("comment", byline + body) if has_byline else body

        heading = rng.choice(
            ["", "", "<h3>Comments</h3>", f"<h3>{self._words(2)}</h3>"]
        )
        thread = self._several(rng.choice([2, 3, 7]), build_comment)
        if has_byline and tag == "div" and rng.random() < 0.5:
            return thread
        return self._part("comments", heading * (tag == "div") + thread, tag)

    def _footer(self) -> str:
        text = self.rng.choice(["<p>© {}.</p>", "© {}", "{}."]).format(self._words(18))
        return self._part("footer", text + self._some(0.4, lambda: self._links(2)))
