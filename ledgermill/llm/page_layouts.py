"""Generate labelled training pages: synthetic articles in random layouts, with known main text.

They expose the extractor to the common HTML markup conventions, most of which never appear on any single site.
"""

from __future__ import annotations

import random
import string

from ledgermill.llm.leaf_blocks import CUES

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_PARTS_BEFORE_ARTICLE = ("header", "menu", "notice", "advert", "form", "sidebar")
_PARTS_WITHIN_ARTICLE = ("advert", "social", "sidebar", "form", "notice", "menu")
_PARTS_AFTER_ARTICLE = (
    "comments",
    "comments",
    "sidebar",
    "social",
    "advert",
    "form",
    "notice",
    "footer",
    "footer",
)


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate one page and return its HTML and main text."""
    return _PageBuilder(random.Random(seed)).page()


class _PageBuilder:
    """Builds a page whose sections are marked by semantic tags, marked by class names, or left unmarked."""

    def __init__(self, rng: random.Random):
        self._chance, self._main = rng, []
        self._style = rng.choice(["semantic", "semantic", "named", "named", "bare"])

    def page(self) -> tuple[str, str]:
        rng = self._chance
        body = [self._title()] if rng.random() < 0.85 else []
        # Add unmarked boilerplate next to the article only if markup or a title identifies the article.
        n_unmarked = rng.choice([0, 0, 1, 2]) if body or self._style != "bare" else 0
        for _ in range(rng.choice([1, 1, 2, 4, 8, 12])):
            body.append(self._passage())
            if self._style != "bare" and rng.random() < 0.15:
                body.append(self._furniture(rng.choice(_PARTS_WITHIN_ARTICLE)))
        if self._style != "bare":
            body.append(self._some_furniture(_PARTS_AFTER_ARTICLE, 1))
        article = self._wrap(
            "content", "".join(body), rng.choice(["article", "article", "main"])
        )
        if rng.random() < 0.4:
            column = (
                self._some_furniture(_PARTS_BEFORE_ARTICLE, 1)
                + article
                + self._some_furniture(_PARTS_AFTER_ARTICLE, 2)
            )
            article = self._wrap("content", column, "main")
        columns = [article, *(self._unnamed() for _ in range(n_unmarked))]
        rng.shuffle(columns)
        html = (
            self._some_furniture(_PARTS_BEFORE_ARTICLE, 4)
            + "".join(columns)
            + self._some_furniture(_PARTS_AFTER_ARTICLE, 4)
        )
        return html, "\n\n".join(self._main)

    def _words(self, *word_counts: int) -> str:
        rng = self._chance
        lengths = rng.choices(range(2, 10), k=rng.choice(word_counts))
        return " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
        )

    def _prose(self) -> str:
        return self._words(1, 2, 5, 9, 15, 30, 60) + self._chance.choice(
            [".", ".", ".", "?", ""]
        )

    def _kept(self, tag: str, text: str) -> str:
        self._main.append(text)
        if self._chance.random() < 0.2:
            link_end = self._chance.randint(
                0, len(text) // 2 if self._style == "bare" else len(text)
            )
            text = f'<a href="/">{text[:link_end]}</a>{text[link_end:]}'
        return f"<{tag}>{text}</{tag}>"

    def _title(self) -> str:
        title = self._kept(
            "h1", self._words(1, 4, 8, 12) + self._chance.choice(["", "", "."])
        )
        return (
            self._wrap("header", title)
            if self._style != "bare" and self._chance.random() < 0.3
            else title
        )

    def _passage(self) -> str:
        rng = self._chance
        if rng.random() < 0.6:
            return self._kept("p", self._prose() + " ©" * (rng.random() < 0.02))
        tag_path = rng.choice(
            "h2 h2 h3 h4 h5 h6 div pre blockquote blockquote/p section/p div/p figure/figcaption "
            "ul/li ol/li dl/dt dl/dd table/tr/td table/tr/th".split()
        )
        *parent_tags, leaf_tag = tag_path.split("/")
        html = "".join(
            self._kept(leaf_tag, self._prose())
            for _ in range(rng.randint(1, 3) if parent_tags else 1)
        )
        for tag in reversed(parent_tags):
            html = f"<{tag}>{html}</{tag}>"
        return html

    def _unnamed(self) -> str:
        tags = self._chance.choices(
            ["p", "p", "div", "h3"], k=self._chance.randint(1, 3)
        )
        return (
            "<div>"
            + "".join(f"<{tag}>{self._prose()}</{tag}>" for tag in tags)
            + "</div>"
        )

    def _some_furniture(self, cues: tuple[str, ...], max_sections: int) -> str:
        return "".join(
            map(
                self._furniture,
                self._chance.sample(cues, self._chance.randint(0, max_sections)),
            )
        )

    def _furniture(self, cue: str) -> str:
        rng = self._chance
        links = [
            f'<a href="/">{self._words(1, 1, 2, 6)}</a>'
            for _ in range(rng.randint(1, 5))
        ]
        link_list = rng.choice(
            [
                f"<ul><li>{'<li>'.join(links)}</ul>",
                " | ".join(links),
                f"<p>{'<p>'.join(links)}</p>",
            ]
        )
        if self._style == "bare":
            return self._wrap(
                cue, f"© {self._words(2, 6)}" if cue == "footer" else link_list
            )
        tags = rng.choices(
            [
                "p",
                "p",
                "p",
                "div",
                "span",
                "h1",
                "h2",
                "h3",
                "h4",
                "label",
                "blockquote",
                "li",
            ],
            k=3,
        )
        text_elements = [f"<{tag}>{self._prose()}</{tag}>" for tag in tags]
        content = "".join(
            rng.sample([link_list, self._prose(), *text_elements], rng.randint(1, 4))
        )
        if cue in ("comments", "sidebar") and rng.random() < 0.4:
            return self._wrap(cue, self._wrap("content", content, "article"))
        return self._wrap(cue, content)

    def _wrap(self, cue: str, html: str, semantic_tag: str | None = None) -> str:
        tag = semantic_tag or _SEMANTIC_TAGS.get(cue)
        if self._style == "semantic" and tag:
            # Unmarked text next to an <article> element is boilerplate, not main text.
            sibling_tag = (
                self._chance.choice(["div", "p"])
                if tag == "article" and self._chance.random() < 0.3
                else None
            )
            parts = [
                f"<{tag}>{html}</{tag}>",
                (
                    f"<{sibling_tag}>{self._prose()}</{sibling_tag}>"
                    if sibling_tag
                    else ""
                ),
            ]
            return "".join(self._chance.sample(parts, 2))
        tag = self._chance.choice(["div", "div", "div", "div", "section", "td"])
        class_attr = (
            ""
            if self._style == "bare"
            else f' class="{self._chance.choice(CUES[cue].split())}"'
        )
        return (
            f"<table><tr><td{class_attr}>{html}</table>"
            if tag == "td"
            else f"<{tag}{class_attr}>{html}</{tag}>"
        )
