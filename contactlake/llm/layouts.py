"""Generate labeled training pages for main-text extraction by inserting known prose into random layouts.

Crawled pages cover only the templates present in the crawl, and provide labels only when they are well marked up.
Synthetic layouts add sidebars, notices, forms and user comments, identified by tags, by class names, or not at all.
"""

import html
from collections.abc import Callable, Sequence
from functools import partial
from random import Random

# Prefixed to every main-text block so that labels can be recovered after parsing.
MAIN_TEXT_MARKER = "\ue000"

# Maps each page section to its semantic tag and common class names.
_PAGE_SECTIONS = {
    "masthead": ("header", ("header", "site-header", "masthead")),
    "menu": ("nav", ("menu", "navbar", "breadcrumbs")),
    "notice": ("div", ("cookie-notice", "alert", "banner")),
    "advert": ("div", ("ad", "sponsored", "promo")),
    "sidebar": ("aside", ("sidebar", "related", "widget")),
    "form": ("form", ("newsletter", "search")),
    "comments": ("section", ("comments", "replies")),
    "comment": ("article", ("comment", "reply")),
    "footer": ("footer", ("footer", "site-footer", "copyright")),
    "article": ("article", ("post", "entry-content", "story")),
    "headline": ("header", ("entry-header",)),
    "column": ("main", ("main", "content")),
    "page": ("div", ("page", "content-sidebar-wrap", "site-content")),
}


class SyntheticLayout:
    """A randomly generated page whose headline and paragraphs are sampled from `prose`."""

    def __init__(self, prose: Sequence[str], rng: Random):
        self._prose, self._random = prose, rng
        self._style = rng.choice(["tags", "tags", "classes", "classes", "bare"])

    def html(self) -> str:
        """Generate the page's HTML."""
        top = self._some(self._notice, self._masthead, self._menu, self._advert)
        middle = self._article() + self._some(
            self._comments_below, self._form, self._advert, chance=0.35
        )
        columns = [self._maybe_wrapped("column", middle), self._some(self._sidebar)]
        self._random.shuffle(columns)
        bottom = self._some(self._footer, chance=0.8) + self._some(
            self._notice, chance=0.2
        )
        page = self._maybe_wrapped(
            "page", top + self._maybe_wrapped("page", "".join(columns)) + bottom
        )
        # Some web frameworks wrap the entire page in a single form.
        return f"<form>{page}</form>" if self._random.random() < 0.1 else page

    def _article(self) -> str:
        paragraph_tag = self._random.choice(["p", "p", "p", "p", "div"])
        builders = [
            lambda: self._main(paragraph_tag, 90),
            lambda: self._main(paragraph_tag, 4),
            lambda: f"<p>{MAIN_TEXT_MARKER}{self._words(30)} <a>{self._words(6)}</a> {self._words(12)}</p>",
            lambda: self._main("h2", 8),
            lambda: f"<blockquote>{self._main('p', 40)}</blockquote>",
            lambda: f"<ul>{self._several(lambda: self._main('li', 14))}</ul>",
            lambda: f"<table><tr>{self._several(lambda: self._main('td', 5))}</tr></table>",
            lambda: self._random.choice(
                [self._advert, self._sidebar, self._menu, self._form, self._notice]
            )(),
        ]
        weights = [12, 2, 3, 2, 1, 1, 0.5, 0 if self._style == "bare" else 2]
        body = "".join(
            builder()
            for builder in self._random.choices(
                builders, weights, k=self._random.randint(1, 9)
            )
        )
        if self._random.random() < 0.3:
            body = f"<section>{body}</section>"
        headline = (
            self._maybe_wrapped("headline", self._main("h1", 12))
            if self._random.random() < 0.85
            else ""
        )
        trailer = (
            ""
            if self._style == "bare"
            else self._some(self._footer, self._comments, chance=0.15)
        )
        return self._part("article", headline + body + trailer)

    def _masthead(self) -> str:
        templates = [
            "<a>{}</a>",
            "<div>{}</div>",
            "<h1><a>{}</a></h1>",
            *["<h1>{}</h1>"] * (self._style != "bare"),
        ]
        site_name = self._random.choice(templates).format(self._words(3))
        return self._part(
            "masthead", site_name + self._some(self._menu, lambda: self._block(10))
        )

    def _menu(self) -> str:
        item, wrapper = self._random.choice(
            [("<li><a>{}</a></li>", "<ul>{}</ul>"), ("<a>{}</a> | ", "{}")]
        )
        return self._part(
            "menu", wrapper.format(self._several(lambda: item.format(self._words(4))))
        )

    def _notice(self) -> str:
        return self._part("notice", self._block(30) + self._some(self._link))

    def _advert(self) -> str:
        return self._part(
            "advert", self._random.choice([self._block(25), self._link()])
        )

    def _sidebar(self) -> str:
        link_list = f"<ul>{self._several(lambda: f'<li>{self._link()}</li>')}</ul>"
        heading = self._some(lambda: f"<h3>{self._words(3)}</h3>")
        return self._part(
            "sidebar",
            heading
            + self._some(lambda: link_list, lambda: self._block(60), chance=0.7),
        )

    def _form(self) -> str:
        return f"<form>{self._block(20)}<label>{self._words(2)}</label><input></form>"

    def _comments(self) -> str:
        return self._part("comments", self._thread(partial(self._part, "comment")))

    def _comments_below(self) -> str:
        """Generate a comment thread below the article, sometimes identifiable only by its position."""
        if self._random.random() < 0.3:
            return f"<section>{self._thread('<div>{}</div>'.format)}</section>"
        return self._comments()

    def _thread(self, wrap: Callable[[str], str]) -> str:
        heading = self._some(lambda: f"<h3>{self._words(2)}</h3>")
        max_comments = self._random.choice([4, 4, 25])
        return heading + self._several(
            lambda: wrap(self._some(self._link) + self._block(70)), max_comments
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._block(25) + self._some(self._link, self._menu, chance=0.3)
        )

    def _part(self, section: str, content: str) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        if self._style == "bare":
            return f"<div>{content}</div>"
        tag = tag if self._style == "tags" else "div"
        has_class = tag in ("div", "section") or self._random.random() < 0.3
        return f'<{tag} class="{self._random.choice(class_names) if has_class else ""}">{content}</{tag}>'

    def _maybe_wrapped(self, section: str, content: str) -> str:
        return self._part(section, content) if self._random.random() < 0.4 else content

    def _main(self, tag: str, max_words: int) -> str:
        return f"<{tag}>{MAIN_TEXT_MARKER}{self._words(max_words)}</{tag}>"

    def _block(self, max_words: int) -> str:
        return self._random.choice(["<p>{}</p>", "{}"]).format(self._words(max_words))

    def _link(self) -> str:
        return f"<a>{self._words(8)}</a>"

    def _words(self, max_words: int) -> str:
        return html.escape(
            " ".join(
                self._random.choice(self._prose).split()[
                    : self._random.randint(1, max_words)
                ]
            )
        )

    def _several(self, builder: Callable[[], str], max_count: int = 4) -> str:
        return "".join(builder() for _ in range(self._random.randint(1, max_count)))

    def _some(self, *builders: Callable[[], str], chance: float = 0.5) -> str:
        return "".join(
            builder() for builder in builders if self._random.random() < chance
        )
