"""Bootstrap content extraction labels for an unlabelled crawl.

Pages with an article element are labelled from their own markup. Training on those alone would
overfit to the sampled sites, so their words are also used to generate synthetic pages with random
layouts, ranging from semantic HTML to generic divs.
"""

import math
from collections.abc import Callable, Iterator
from html import escape
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import text_or_empty
from quotemill.llm.content_model import get_trusted_landmarks
from quotemill.llm.dom import (
    ARTICLE,
    CLUTTER,
    HEADER,
    NODE_KIND_IDS,
    LANDMARK_WORDS,
    MAIN,
    Forest,
)
from quotemill.llm.extraction import MAX_TRAINING_CHARS
from quotemill.llm.ranges import hash_sample
from quotemill.sources.scratch import materialize

_GENERIC_CLASS_NAMES = "box col inner row wrap x1".split()


def bootstrap_labels(
    pages: DataFrame, *, max_pages: int = 200, layouts: int = 1000
) -> DataFrame:
    """Return (html, main_text) for up to `max_pages` pages and about `layouts` synthetic pages."""
    pages = pages.select("page_id", text_or_empty("html").alias("html"))
    sample_df = hash_sample(pages, max_pages, "page_id")
    sample_df = materialize(sample_df.filter(F.length("html") <= MAX_TRAINING_CHARS))
    layouts_per_page = math.ceil(layouts / max(sample_df.count(), 1))

    def label_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            forest = Forest([page["html"]])
            words = " ".join(forest.texts).split() or ["text"]
            seeds = (f"{page['page_id']} {i}" for i in range(layouts_per_page))
            examples = [RandomLayout(words, Random(seed)).page() for seed in seeds]
            if article_blocks := _extract_article_blocks(forest):
                examples.append((page["html"], "\n".join(article_blocks)))
            if examples:
                yield pa.record_batch(list(zip(*examples)), names=["html", "main_text"])

    return materialize(
        sample_df.mapInArrow(label_pages, "html string, main_text string")
    )


def _extract_article_blocks(page: Forest) -> list[str]:
    """Return the article's non-boilerplate blocks, or [] unless there is exactly one article."""
    is_article = page.kind == NODE_KIND_IDS["article"]
    is_boilerplate = page.inherited(get_trusted_landmarks(page)) & CLUTTER != 0
    (blocks,) = page.blocks_by_page(page.inherited(is_article) & ~is_boilerplate)
    return blocks if is_article.sum() == 1 else []


class RandomLayout:
    """Generator for a single synthetic page.

    The article and boilerplate share a vocabulary, so only structure distinguishes them.
    """

    def __init__(self, words: list[str], rng: Random):
        self._words, self._random = words, rng
        self._style = rng.choice(["semantic", "named", "nameless"])
        self._as_paragraph = rng.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br>"]
        ).format
        self._article: list[str] = []

    def page(self) -> tuple[str, str]:
        """Generate the page and return its HTML and main text."""
        if self._chance(0.05):
            lines = [self._line(200) for _ in range(self._count(4))]
            return self._random.choice(["<br>", "<p>"]).join(lines), "\n".join(
                self._article
            )
        column = (
            self._maybe(0.2, self._notice)
            + self._story()
            + self._maybe(0.5, self._comments)
        )
        column += self._maybe(0.15, self._teasers)
        if self._chance(0.4):
            column = self._marked("main", MAIN, column)
        main_row = [
            column,
            self._maybe(0.6, self._sidebar),
            self._maybe(0.4, self._aside_remark),
        ]
        self._random.shuffle(main_row)
        rows = [
            [self._maybe(0.85, self._top)],
            [self._maybe(0.5, self._notice)],
            main_row,
            [self._maybe(0.5, self._notice)],
            [self._maybe(0.85, self._footer)],
            [self._maybe(0.3, self._aside_remark)],
        ]
        if self._chance(0.15):
            body = f"<table>{''.join('<tr><td>' + '<td>'.join(cells) for cells in rows)}</table>"
        else:
            body = self._nest("".join(self._nest("".join(cells)) for cells in rows))
        return f"<html><body>{body}</body></html>", "\n".join(self._article)

    def _top(self) -> str:
        menu = self._marked("nav", CLUTTER, self._links())
        site_name = self._element(["h1", "div", "p"], self._filler(8))
        return (
            self._marked("header", HEADER, site_name + menu)
            if self._chance(0.6)
            else menu
        )

    def _footer(self) -> str:
        return self._marked(
            "footer", CLUTTER, self._filler(20) + self._maybe(0.5, self._links)
        )

    def _aside_remark(self) -> str:
        """Generate unmarked text outside the article, kept short unless the article is marked."""
        make_text = self._random.choice([self._filler, self._paragraph])
        return self._nest(
            f"<br>{make_text(10 if self._style == 'nameless' else 120)}<br>"
        )

    def _story(self) -> str:
        title = self._maybe(
            0.85, lambda: self._element(["h1", "h1", "h2"], self._line(14))
        )
        if title and self._chance(0.2):
            title = self._marked("header", HEADER, title)
        parts = [self._passage() for _ in range(self._count(24))]
        parts += [
            self._as_paragraph(self._line(200, 1 if self._style != "nameless" else 60))
        ]
        # With generic markup, boilerplate inside an article would be indistinguishable from it.
        for make_boilerplate in (self._notice, self._sidebar, self._comments):
            if self._style != "nameless" and self._chance(0.2):
                parts.insert(self._random.randint(0, len(parts)), make_boilerplate())
        body = self._nest("".join(parts))
        if self._style != "semantic" and self._chance(0.2):
            return f"<div>{title}{self._marked('article', ARTICLE, body)}</div>"
        tag, landmark = self._random.choice(
            [("article", ARTICLE)] * 3 + [("main", MAIN)]
        )
        return self._marked(tag, landmark, title + body)

    def _passage(self) -> str:
        def make_items(tag: str, max_words: int) -> str:
            return "".join(
                f"<{tag}>{self._line(max_words)}</{tag}>" for _ in range(self._count(5))
            )

        if self._chance(0.7):
            return self._as_paragraph(self._line(200))
        return self._random.choice(
            [
                lambda: self._element(["h2", "h3", "h4"], self._line(10)),
                lambda: self._element(["blockquote", "pre", "div"], self._line(60)),
                lambda: self._element(["ul", "ol"], make_items("li", 30)),
                lambda: self._element(
                    ["section", "div", "blockquote"], make_items("p", 200)
                ),
                lambda: f"<table><tr>{make_items('th', 3)}</tr><tr>{make_items('td', 8)}</tr></table>",
                lambda: f"<dl><dt>{self._line(4)}</dt>{make_items('dd', 30)}</dl>",
                lambda: f"<figure><figcaption>{self._line(20)}</figcaption></figure>",
                lambda: f"{self._line(200)}<br>",
            ]
        )()

    def _comments(self) -> str:
        def make_comment() -> str:
            text = self._paragraph(60 if self._style == "nameless" else 200)
            body = (
                self._named("div", MAIN, text)
                if self._chance(0.4)
                else self._nest(text)
            )
            tags = ["div", "li"] + ["article"] * (self._style != "nameless")
            return self._element(
                tags, self._element(["div", "p", "h4"], self._filler(4)) + body
            )

        comments = "".join(make_comment() for _ in range(self._count(12)))
        heading = self._element(["h2", "h3"], self._filler(3))
        return self._named(
            self._random.choice(["div", "section"]), CLUTTER, heading + comments
        )

    def _teasers(self) -> str:
        def make_teaser() -> str:
            heading = f'<h3><a href="/">{self._filler(8)}</a></h3>'
            return self._marked("article", ARTICLE, heading + self._paragraph(25))

        teasers = "".join(make_teaser() for _ in range(1 + self._count(4)))
        return self._element(["div", "section"], f"<h2>{self._filler(3)}</h2>{teasers}")

    def _sidebar(self) -> str:
        about = self._maybe(
            0.5, lambda: self._paragraph(12 if self._style == "nameless" else 120)
        )
        return self._marked(
            "aside", CLUTTER, f"<h3>{self._filler(3)}</h3>{about}{self._links()}"
        )

    def _notice(self) -> str:
        make_text = self._random.choice([self._filler, self._paragraph])
        tag = self._random.choice(
            ["div", "div", "div", "section", "form", "aside", "footer"]
        )
        return self._named(
            tag, CLUTTER, make_text(25 if self._style == "nameless" else 80)
        )

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._filler(8)}</a>' for _ in range(1 + self._count(8))
        ]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _marked(self, tag: str, landmark: int, inner: str) -> str:
        """Wrap `inner` in a semantic tag or a div with a class, depending on the page style."""
        if self._style == "semantic":
            return f"<{tag}>{inner}</{tag}>"
        return self._named("div", landmark, inner)

    def _named(self, tag: str, landmark: int, inner: str) -> str:
        classes = (
            _GENERIC_CLASS_NAMES
            if self._style == "nameless"
            else LANDMARK_WORDS[landmark]
        )
        return f'<{tag} class="{self._random.choice(classes)}">{inner}</{tag}>'

    def _nest(self, inner: str) -> str:
        return (
            self._nest(self._element(["div", "section"], inner))
            if self._chance(0.35)
            else inner
        )

    def _line(self, max_words: int, min_words: int = 1) -> str:
        """Generate an article block, occasionally with a link, and record it as main text."""
        words = self._random.choices(
            self._words, k=max(min_words, self._count(max_words))
        )
        self._article.append(" ".join(words))
        words = [escape(word) for word in words]
        if self._chance(0.15):
            words[-1] = f'<a href="/">{words[-1]}</a>'
        return " ".join(words)

    def _paragraph(self, max_words: int) -> str:
        return f"<p>{self._filler(max_words)}</p>"

    def _filler(self, max_words: int) -> str:
        return (
            escape(
                " ".join(self._random.choices(self._words, k=self._count(max_words)))
            )
            + " *"
        )

    def _element(self, tags: list[str], inner: str) -> str:
        tag = self._random.choice(tags)
        return f"<{tag}>{inner}</{tag}>"

    def _count(self, max_count: int) -> int:
        """Sample an integer from 1 to `max_count` using a log-uniform distribution."""
        return round(max_count ** self._random.random())

    def _maybe(self, probability: float, make_html: Callable[[], str]) -> str:
        return make_html() if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
