"""Generate labelled training pages by filling common web layouts with words from a crawl.

The article and its boilerplate share one vocabulary, so a model trained on these pages cannot rely
on topic or language. Layouts use semantic tags, descriptive class names, or generic divs and
tables, so it cannot overfit to a single markup style either.
"""

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from tillbook.llm.block_features import has_boilerplate_phrase

# Tags and class names commonly used for each page component.
_MARKUP = {
    "advert": ("aside div div", "ad advert ad-slot banner promo sponsored"),
    "article": (
        "article article article main section",
        "article content entry main post story",
    ),
    "body": ("div section", "article-body content entry-content text"),
    "column": ("main main div", "container content main wrapper"),
    "comment": ("article div li", "comment comment content item post"),
    "comments": ("section div", "comments discussion responses"),
    "footer": ("footer", "bottom footer site-footer"),
    "heading": ("header", "entry-header title"),
    "masthead": ("header", "header masthead site-header top"),
    "menu": ("nav", "breadcrumbs links menu navbar"),
    "notice": ("dialog div div", "alert consent cookie-banner notice"),
    "related": ("aside nav section", "related share tags"),
    "sidebar": ("aside", "col-right sidebar sidebar widget"),
    "site": ("div", "container content page with-sidebar wrapper"),
    "teaser": ("article article div", "card item post teaser"),
}


class SyntheticPage:
    """A page generated from a random seed, with its ``html`` and ground-truth ``main_text``."""

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self._words = [word for word in words if not has_boilerplate_phrase(word)] or [
            "text"
        ]
        self._random, self._main = Random(seed), []
        self._semantic = self._random.choice((0, 0, 0.6, 1, 1))
        self._named = self._random.choice((0, 0.7, 1))
        self._numbered, self._linked = self._chance(0.5), self._random.choice(
            (0, 0.15, 0.5)
        )
        self._crowded = self._random.choice((0, 0.3, 0.5, 0.5, 0.5, 0.8, 0.8, 0.8))
        self._longest = self._random.choice((8, 40, 80, 160))
        self._paragraph_tag = self._random.choices(("p", "div", ""), (10, 2, 1))[0]
        headline = self._text(1, 12)
        title = self._random.choice(
            (headline, f"{headline} - {self._text(1, 2)}", "", "Home")
        )
        body = (
            self._site(headline)
            if self._chance(0.96)
            else self._several(self._paragraph, 1, 2)
        )
        self.html = f"<html><head><title>{escape(title)}</title></head><body>{body}"
        self.main_text = "\n".join(self._main)

    def _site(self, headline: str) -> str:
        header = self._some(self._notice, self._masthead, self._menu, self._advert)
        content = self._article(headline) if self._chance(0.97) else self._menu()
        content += self._some(
            self._advert, self._more_stories, self._comments, self._form
        )
        if self._chance(0.5):
            content = self._box(
                "column", self._some(self._menu, self._advert) + content
            )
        columns = self._random.sample((content, self._some(self._sidebar)), 2)
        footer = self._some(self._advert, self._footer, self._notice)
        site = header + "".join(columns) + footer
        if not self._semantic and self._chance(0.3):
            top = self._random.choice((header, self._links(2), self._filler("b", 1, 8)))
            bottom = self._random.choice((footer, self._small_print()))
            site = f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        return self._box("site", site) if self._chance(0.3) else site

    def _article(self, headline: str) -> str:
        heading_tag = self._random.choices(("h1", "h2", ""), (8, 1, 2))[0]
        heading = self._keep(heading_tag, headline) if heading_tag else ""
        heading = self._box("heading", heading) if self._chance(0.25) else heading
        options = (
            self._paragraph,
            self._section,
            self._list,
            self._table,
            self._inset,
            self._plug,
        )
        count = self._random.randint(0, self._random.choice((2, 8, 20)))
        builders = [
            self._paragraph,
            *self._random.choices(options, (24, 3, 2, 1, 2, 2), k=count),
        ]
        body = heading + self._body([builder() for builder in builders])
        if self._named == 1 and self._chance(0.3):
            body += self._some(self._related, self._comments, self._form)
        return self._box("article", body) if self._chance(0.88) else body

    def _body(self, parts: list[str]) -> str:
        """Render the parts unwrapped, in one container, or in two separated by boilerplate."""
        if self._chance(0.65):
            return "".join(parts)
        template = self._box("body", "{}")
        split = self._random.randrange(len(parts))
        if not split or self._chance(0.4):
            return template.format("".join(parts))
        return (
            template.format("".join(parts[:split]))
            + self._plug()
            + template.format("".join(parts[split:]))
        )

    def _paragraph(self) -> str:
        text = (
            self._text(1, self._longest)
            + self._random.choices((".", "", " ©"), (40, 10, 1))[0]
        )
        return self._keep(self._paragraph_tag, text)

    def _section(self) -> str:
        heading = self._keep(f"h{self._random.randint(2, 4)}", self._text(1, 8))
        content = heading + self._several(self._paragraph, 1, 4)
        return f"<section>{content}</section>" if self._chance(0.3) else content

    def _list(self) -> str:
        tag, item_tag = self._random.choice(
            (("ul", "li"), ("ul", "li"), ("ol", "li"), ("dl", "dd"))
        )
        return f"<{tag}>{self._several(lambda: self._keep(item_tag, self._text(1, 14)), 2, 6)}</{tag}>"

    def _table(self) -> str:
        cell_tags = ["th", *["td"] * self._random.randint(1, 3)]
        rows = (
            "".join(self._keep(tag, self._text(1, 3)) for _ in range(3))
            for tag in cell_tags
        )
        return f"<table><tr>{'<tr>'.join(rows)}</table>"

    def _inset(self) -> str:
        tag_pairs = (
            ("blockquote", "p"),
            ("", "blockquote"),
            ("", "pre"),
            ("figure", "figcaption"),
        )
        outer_tag, inner_tag = self._random.choice((*tag_pairs, ("div", "p")))
        content = self._keep(inner_tag, self._text(2, 30))
        return f"<{outer_tag}>{content}</{outer_tag}>" if outer_tag else content

    def _plug(self) -> str:
        """Generate in-article boilerplate that is identifiable by its markup or its links."""
        if self._named == 1 and self._chance(0.7):
            inline_ad = f'<p class="ad">{escape(self._text(3, 25))}.</p>'
            return self._random.choice((self._advert(), self._notice(), inline_ad))
        return (
            self._related()
            if self._chance(0.6)
            else self._box("advert", self._link(30))
        )

    def _masthead(self) -> str:
        tag = self._random.choice(("h1", "div", "div", "span"))
        site_name = self._link(3) if self._chance(0.6) else escape(self._text(1, 3))
        extras = self._some(lambda: self._filler("p", 3, 12), self._menu)
        return self._box("masthead", f"<{tag}>{site_name}</{tag}>{extras}")

    def _menu(self) -> str:
        return self._box("menu", self._links(2))

    def _related(self) -> str:
        return self._box(
            "related", self._some(lambda: self._filler("h3", 1, 3)) + self._links(9)
        )

    def _more_stories(self) -> str:
        return (
            self._related()
            if self._chance(0.6)
            else self._box("related", self._teasers())
        )

    def _teasers(self) -> str:
        template = self._box("teaser", "<h3>{}</h3>{}")
        return self._several(
            lambda: template.format(self._link(8), self._filler("p", 5, 40)), 1, 4
        )

    def _sidebar(self) -> str:
        heading = self._filler(f"h{self._random.randint(2, 4)}", 1, 3)
        about = self._several(lambda: self._filler("p", 5, 40), 1, 2)
        links = self._links(8) if self._chance(0.7) else self._teasers()
        content = self._some(
            lambda: heading, lambda: about, lambda: links, self._advert
        )
        return self._box("sidebar", content)

    def _advert(self) -> str:
        label = self._random.choice(("", "", "Advertisement ", "Sponsored: "))
        text = self._filler(self._random.choice(("span", "span", "p")), 3, 25)
        return self._box(
            "advert", label + self._random.choice((text, text, self._link(12)))
        )

    def _notice(self) -> str:
        prefix = self._random.choice(("", "We use cookies. "))
        text = (
            f"{prefix}{escape(self._text(5, 30))}. {self._some(lambda: self._link(2))}"
        )
        text = f"<p>{text}</p>" if self._chance(0.5) else text
        return self._box(
            "notice", text + self._some(lambda: self._filler("button", 1, 2))
        )

    def _form(self) -> str:
        prompt = self._filler(self._random.choice(("label", "p", "h3", "span")), 1, 16)
        return f"<form>{prompt}<input>{self._filler('button', 1, 2)}</form>"

    def _comments(self) -> str:
        template = self._box("comment", "{}{}")
        tag = self._random.choice(("a", "b", "div", "h4"))

        def build_comment() -> str:
            author = self._link(2) if tag == "a" else self._filler(tag, 1, 3)
            return template.format(author, self._filler("p", 3, 60))

        heading = self._some(
            lambda: self._filler(f"h{self._random.randint(2, 3)}", 1, 3)
        )
        return self._box("comments", heading + self._several(build_comment, 1, 6))

    def _footer(self) -> str:
        return self._box(
            "footer", self._some(lambda: self._links(2)) + self._small_print()
        )

    def _small_print(self) -> str:
        line = self._random.choice(("© ", "© ", "")) + escape(self._text(2, 25))
        return f"<p>{line}</p>" if self._chance(0.4) else line

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(2, 6))]
        if self._chance(0.3):
            return self._random.choice((" ", " | ")).join(links)
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _box(self, component: str, content: str) -> str:
        tag, class_name = (
            self._random.choice(options.split()) for options in _MARKUP[component]
        )
        tag = tag if self._chance(self._semantic) else "div"
        if not self._chance(self._named):
            class_name = f"c{list(_MARKUP).index(component)}" if self._numbered else ""
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _keep(self, tag: str, text: str) -> str:
        """Record ``text`` as main text and render it as a block that may start with a link."""
        self._main.append(text)
        link_chars = (
            self._random.randint(3, 40)
            if self._chance(self._linked) and tag != "h1"
            else 0
        )
        content = (
            f'<a href="/">{escape(text[:link_chars])}</a>{escape(text[link_chars:])}'
        )
        return f"<{tag}>{content}</{tag}>" if tag else f"{content}<br><br>"

    def _filler(self, tag: str, min_words: int, max_words: int) -> str:
        suffix = "." if max_words > 10 and self._chance(0.7) else ""
        return f"<{tag}>{escape(self._text(min_words, max_words))}{suffix}</{tag}>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{escape(self._text(1, max_words))}</a>'

    def _text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        )

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(self._crowded))

    def _several(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
