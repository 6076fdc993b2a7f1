"""Generate labelled synthetic training pages with placeholder text in common web layouts.

Crawls are rarely labelled, and small ones cover few layouts. These pages add coverage of semantic
tags, descriptive class names, plain containers and layout tables, with boilerplate both around
and inside the article. The features do not depend on the language of the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from random import Random

from playlist_engine.llm.extraction.features import ROLE_TAGS, ROLE_WORDS

_FILLER_WORDS = "lorem ipsum dolor sit amet elit sed do tempor ut labore et magna aliqua enim ad".split()
_BOILERPLATE_TEXTS = (
    "© 2020 Example",
    "All rights reserved.",
    "We use cookies.",
    "See our privacy policy.",
    "Subscribe now!",
    "Sponsored",
)


def generate_synthetic_pages(
    num_pages: int, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield an (HTML, main text) pair for each synthetic page."""
    rng = Random(seed)
    for _ in range(num_pages):
        yield _SyntheticPageBuilder(rng).page()


class _SyntheticPageBuilder:
    """Builds a single page in a randomly chosen markup style."""

    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._style = rng.choices(("semantic", "named", "bare"), (4, 4, 2))[0]
        self._main_blocks: list[str] = []

    def page(self) -> tuple[str, str]:
        title = self._phrase(3, 9) + self._maybe(0.2, ".")
        article = self._article(title)
        comments = self._maybe(0.4, self._comments())
        sidebar = self._maybe(0.6, self._sidebar())
        columns = self._random.sample([article + comments, sidebar], 2)
        logo_tag = self._random.choice(("h1", "p", "div"))
        header = f"<{logo_tag}>{self._link(1, 3)}</{logo_tag}>" + self._maybe(
            0.5, self._paragraph(1)
        )
        top = (
            self._maybe(0.7, self._region("header", header))
            + self._menu()
            + self._extras(0.3)
        )
        footer = self._maybe(0.5, f"<div>{self._links()}</div>") + self._small_print()
        if self._style == "bare" and self._chance(0.4):
            layout = f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{footer}</table>"
        else:
            body = "".join(columns)
            body = self._region("content", body) if self._chance(0.3) else body
            layout = top + body + self._extras(0.2) + self._region("footer", footer)
        if self._chance(0.3):
            layout = self._region(
                self._random.choice(("content", "content", "form", None)), layout
            )
        head = f"<head><title>{title}{self._maybe(0.5, ' | Site')}</title></head>"
        return f"<html>{self._maybe(0.8, head)}<body>{layout}", "\n".join(
            self._main_blocks
        )

    def _article(self, title: str) -> str:
        heading = self._main("h1", title) if self._chance(0.85) else ""
        if self._chance(0.3):
            heading += self._region("meta", f"{self._phrase(1, 3)} {self._link(2, 2)}")
        parts = [
            self._main_part()
            for _ in range(self._random.choice((1, 1, 2, 3, 5, 8, 14)))
        ]
        if self._style != "bare":
            if self._chance(0.15):
                parts = [f"<section>{part}</section>" for part in parts]
            parts = [part + self._extras(0.03) for part in parts]
            parts.append(self._maybe(0.15, self._comments()))
        body = "".join(parts)
        layout_draw = self._random.random()
        if layout_draw < 0.1:
            return f"<div>{heading}{self._region('content', body)}</div>"
        if layout_draw < 0.3:
            heading = self._region("header", heading)
            body = self._region("content", body)
        return self._region("content", heading + body)

    def _main_part(self) -> str:
        draw = self._random.random()
        if draw < 0.1:
            return self._main(
                self._random.choice(("h2", "h3", "h4")), self._phrase(1, 7)
            )
        if draw < 0.18:
            return self._list(self._main("li", self._phrase(1, 14)) for _ in range(3))
        if draw < 0.21:
            cells = "".join(self._main("td", self._phrase(1, 4)) for _ in range(3))
            return f"<table><tr>{cells}</tr></table>"
        if draw < 0.3:
            tag = self._random.choice(("blockquote", "section", "div", "figure"))
            return f"<{tag}>{self._main('p', self._prose(3))}</{tag}>"
        if draw < 0.35:
            return self._main(
                self._random.choice(("pre", "div", "blockquote")), self._prose(4)
            )
        if draw < 0.37:
            return self._main("p", self._random.choice(_BOILERPLATE_TEXTS))
        return self._main("p", self._prose(self._random.choice((1, 4, 10))))

    def _main(self, tag: str, text: str) -> str:
        self._main_blocks.append(text)
        return f"<{tag}>{self._with_link(text)}</{tag}>"

    def _extras(self, probability: float) -> str:
        """Generate boilerplate regions that can appear anywhere in the page."""
        choice = self._random.choice
        builders = {
            "advert": lambda: choice(
                (self._prose(3), self._paragraph(3), self._link())
            ),
            "notice": lambda: self._small_print()
            + self._maybe(0.5, "<button>OK</button>"),
            "form": lambda: f"{self._paragraph(2)}<label>{self._phrase(1, 3)}</label>",
            "meta": self._links,
            "sidebar": lambda: choice((self._links(), self._paragraph(4))),
            "footer": lambda: self._paragraph(2),
            "menu": lambda: choice((self._links(), self._paragraph(1))),
            "hidden": lambda: self._paragraph(3),
        }
        return "".join(
            self._region(role, build())
            for role, build in builders.items()
            if self._chance(probability)
        )

    def _menu(self) -> str:
        return self._maybe(0.9, self._region("menu", self._links()))

    def _sidebar(self) -> str:
        heading = f"<h3>{self._phrase(1, 3)}</h3>"
        teaser = self._region("content", f"<h4>{self._link()}</h4>{self._paragraph(2)}")
        parts = (heading, self._links(), self._paragraph(3), teaser)
        return self._region(
            "sidebar", "".join(self._maybe(0.6, part) for part in parts)
        )

    def _comments(self) -> str:
        entries = []
        for _ in range(self._random.randint(1, 4)):
            text = self._paragraph(3 if self._style == "bare" else 8)
            entry = (
                self._maybe(0.6, f"<div>{self._link(1, 2)} {self._phrase(1, 3)}</div>")
                + text
            )
            entries.append(
                self._region(self._random.choice(("comments", "content", None)), entry)
            )
        return self._region(
            "comments", self._maybe(0.6, "<h2>Replies</h2>") + "".join(entries)
        )

    def _region(self, role: str | None, inner_html: str) -> str:
        tag = "section" if self._chance(0.3) else "div"
        attributes = ""
        semantic_tags = [
            name for name, tag_role in ROLE_TAGS.items() if tag_role == role
        ]
        if role == "hidden":
            attributes = "hidden"
        elif self._style == "semantic" and semantic_tags:
            tag = (
                self._random.choice(semantic_tags)
                if role == "content"
                else semantic_tags[0]
            )
        elif role and self._style != "bare":
            attributes = f'class="{self._random.choice(ROLE_WORDS[role].split())}"'
        return f"<{tag} {attributes}>{inner_html}</{tag}>"

    def _links(self) -> str:
        max_words = self._random.choice((2, 8))
        links = [self._link(1, max_words) for _ in range(self._random.randint(2, 5))]
        if self._chance(0.3):
            return " | ".join(links)
        return self._list(f"<li>{link}</li>" for link in links)

    def _list(self, items: Iterable[str]) -> str:
        tag = self._random.choice(("ul", "ol"))
        return f"<{tag}>{''.join(items)}</{tag}>"

    def _with_link(self, text: str) -> str:
        words = text.split()
        if self._chance(0.2):
            num_link_words = self._random.randint(1, 4)
            words[:num_link_words] = [
                f'<a href="/">{" ".join(words[:num_link_words])}</a>'
            ]
        return " ".join(words)

    def _link(self, min_words: int = 2, max_words: int = 8) -> str:
        return f'<a href="/">{self._phrase(min_words, max_words)}</a>'

    def _small_print(self) -> str:
        text = f"{self._maybe(0.8, self._random.choice(_BOILERPLATE_TEXTS))} {self._prose(2)}"
        return self._random.choice((text, f"<p>{text}</p>", f"<div>{text}</div>"))

    def _paragraph(self, max_sentences: int) -> str:
        return f"<p>{self._with_link(self._prose(max_sentences))}</p>"

    def _prose(self, max_sentences: int) -> str:
        num_sentences = self._random.randint(1, max_sentences)
        return " ".join(f"{self._phrase(1, 20)}." for _ in range(num_sentences))

    def _phrase(self, min_words: int, max_words: int) -> str:
        words = self._random.choices(
            _FILLER_WORDS, k=self._random.randint(min_words, max_words)
        )
        return " ".join(words).capitalize()

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._chance(probability) else ""
