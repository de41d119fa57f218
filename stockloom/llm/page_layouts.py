"""Synthetic labelled training pages, generated by rendering corpus text in common HTML layouts.

Crawled pages are unlabelled. Here the labels are known by construction: the main content has the
``data-main`` attribute, and boilerplate has ``data-boilerplate``.
"""

import random
from collections.abc import Sequence
from html import escape

MAIN_FLAG = "data-main"
BOILERPLATE_FLAG = "data-boilerplate"

# Maps each boilerplate type to its semantic HTML tag (if any), its common CSS class names and
# some typical text.
_BOILERPLATE_TYPES = {
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination",
        "Home About",
    ),
    "header": ("header", "header masthead banner topbar logo", "Log in Sign up"),
    "footer": (
        "footer",
        "footer foot contentinfo copyright legal",
        "© All rights reserved",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget related recommended complementary share social tags",
        "Related articles Share this",
    ),
    "notice": (
        "dialog",
        "notice cookie cookies consent gdpr alert popup modal newsletter",
        "We use cookies to improve your experience",
    ),
    "advert": (
        "",
        "ad ads advert advertisement sponsor sponsored promo",
        "Advertisement",
    ),
    "form": ("form", "form search login signup subscribe", "Your email address"),
    "comments": (
        "",
        "comment comments replies reply responses discussion",
        "Leave a reply",
    ),
}
_ARTICLE_NAMES = "content main post entry article story text body".split()
_NEUTRAL_NAMES = (
    "container wrapper wrap page row col inner box site block item top bottom".split()
)
# Sites also use boilerplate class names on the article and its ancestors, as in "has-sidebar".
_MISLEADING_NAMES = " ".join(
    class_names for _, class_names, _ in _BOILERPLATE_TYPES.values()
).split()
_MISLEADING_NAME_TEMPLATES = (
    "has-{} with-{} no-{} {}-open {}-enabled category-{} tag-{} {}".split()
)
_BOILERPLATE_BEFORE = ("header", "menu", "notice", "advert", "form", "sidebar")
_BOILERPLATE_WITHIN = (
    "advert",
    "sidebar",
    "notice",
    "form",
    "menu",
    "footer",
    "comments",
)
_BOILERPLATE_AFTER = (
    "comments",
    "sidebar",
    "advert",
    "form",
    "menu",
    "footer",
    "notice",
)


class SyntheticPageGenerator:
    """Generates random pages, sampling article and boilerplate text from the same paragraphs."""

    def __init__(self, paragraphs: Sequence[str], seed: int = 0) -> None:
        self._paragraphs = [text.split() for text in paragraphs if text.strip()] or [
            ["text"]
        ]
        self._random = random.Random(seed)

    def page(self) -> str:
        return self._unnamed_page() if self._chance(0.3) else self._named_page()

    def _unnamed_page(self) -> str:
        """Build a page of generic divs, where only links, text and position identify each part."""

        def render_blocks(kinds: Sequence[str]) -> str:
            return "".join(
                self._unnamed_box(kind) for kind in kinds if self._chance(0.4)
            )

        tag = self._pick(("p", "p", "p", "div"))
        n_blocks = self._pick((1, 2, 3, 5, 8, 13, 25))
        body = "".join(
            self._prose() if self._chance(0.2) else f"<{tag}>{self._text(400)}</{tag}>"
            for _ in range(n_blocks)
        )
        headline = f"<h1>{self._text(12)}</h1>" if self._chance(0.8) else ""
        article = self._wrapped(
            self._element("div", inner=headline + body, flag=MAIN_FLAG)
        )
        return self._framed(
            render_blocks(_BOILERPLATE_BEFORE)
            + article
            + render_blocks(_BOILERPLATE_AFTER)
        )

    def _unnamed_box(self, kind: str) -> str:
        text = f"{_BOILERPLATE_TYPES[kind][2] if self._chance(0.6) else ''} {self._text(12)}"
        if kind == "comments":
            comment_indices = range(self._random.randint(1, 5))
            inner = f"<h3>{text}</h3>" + "".join(
                f"<div><p>{self._text(3)}<p>{self._text(40)}</div>"
                for _ in comment_indices
            )
        elif kind in ("menu", "sidebar"):
            inner = self._pick(("", f"<h3>{self._text(3)}</h3>")) + self._links()
        else:
            inner = self._pick((text, f"<p>{text}</p>", f"{text} {self._links()}"))
        return self._element("div", inner=inner, flag=BOILERPLATE_FLAG)

    def _named_page(self) -> str:
        content = (
            self._some(_BOILERPLATE_BEFORE, 0.15)
            + self._article()
            + self._some(_BOILERPLATE_AFTER, 0.15)
        )
        if self._chance(0.3):
            tag, class_name = self._pick(
                [("main", ""), ("div", self._pick(_ARTICLE_NAMES))]
            )
            content = self._element(tag, class_name, inner=content)
        content = self._framed(content) if "<h1" in content else self._wrapped(content)
        body = (
            self._some(_BOILERPLATE_BEFORE, 0.4)
            + content
            + self._some(_BOILERPLATE_AFTER, 0.35)
        )
        return f"<html><body>{self._framed(body)}</body></html>"

    def _article(self) -> str:
        if self._chance(0.03):
            return ""
        headline = f"<h1>{self._text(12)}</h1>" if self._chance(0.8) else ""
        n_blocks = self._pick((0, 1, 1, 2, 3, 4, 6, 9, 14, 30))
        boilerplate_rate = self._pick((0, 0, 0.25))
        body = "".join(
            self._interruption() if self._chance(boilerplate_rate) else self._prose()
            for _ in range(n_blocks)
        )
        if self._chance(0.25):
            body = self._element("div", self._pick(_ARTICLE_NAMES), inner=body)
        tag = self._pick(("article", "article", "main", "div", "div", "section", "td"))
        if tag == "article" and self._chance(0.2):
            headline = f"<header>{headline}</header>"
        class_name = self._pick(_ARTICLE_NAMES) if self._chance(0.5) else ""
        while self._chance(0.35 if headline or tag == "article" else 0):
            class_name += f" {self._misleading_name()}"
        return self._element(tag, class_name, inner=headline + body, flag=MAIN_FLAG)

    def _interruption(self) -> str:
        if self._chance(0.8):
            return self._furniture(self._pick(_BOILERPLATE_WITHIN))
        tag = self._pick(("div", "div", "p", "section", "svg"))
        inner = self._prose() if tag != "p" and self._chance(0.5) else self._text(30)
        flags = BOILERPLATE_FLAG if tag == "svg" else f"{BOILERPLATE_FLAG} hidden"
        return self._element(tag, inner=inner, flag=flags)

    def _prose(self) -> str:
        text = self._text(self._pick((1, 3, 10, 40, 400)))
        if self._chance(0.15):
            text += f' <a href="/">{self._text(3)}</a> {self._text(20)}'
        if self._chance(0.7):
            return f"<p>{text}{self._pick(('</p>', '</p>', '', '<br>'))}"
        items = [self._text(8) for _ in range(self._random.randint(1, 4))]
        tag = self._pick(
            ("h2", "h3", "h4", "blockquote", "pre", "div", "section", "figcaption")
        )
        return self._pick(
            (
                f"<{tag}>{text}</{tag}>",
                f"<{tag}>{text}</{tag}>",
                f"<{tag}><p>{text}</p></{tag}>",
                f"{text}<br>",
                self._element(
                    self._pick(("ul", "ol")), inner="<li>" + "<li>".join(items)
                ),
                f"<table><tr><th>{'<td>'.join(items)}</table>",
            )
        )

    def _some(self, kinds: Sequence[str], probability: float) -> str:
        sampled_kinds = [kind for kind in kinds if self._chance(probability)]
        if self._chance(0.3):
            self._random.shuffle(sampled_kinds)
        return "".join(map(self._furniture, sampled_kinds))

    def _furniture(self, kind: str) -> str:
        semantic_tag, class_names, typical_text = _BOILERPLATE_TYPES[kind]
        links = self._links()
        if kind == "menu" and self._chance(0.2):
            return self._element("div", inner=links, flag=BOILERPLATE_FLAG)

        text = f"{typical_text if self._chance(0.4) else ''} {self._text(self._pick((5, 15, 80)))}"
        heading = self._pick(("h1" if kind == "header" else "h4", "h2", "h3"))
        inner = self._pick(
            (
                text,
                text,
                links,
                f"<p>{text}</p>",
                f"<{heading}>{self._text(3)}</{heading}>{self._prose()}{self._prose()}",
                f"<label>{text}</label><button>{self._text(2)}</button>",
            )
        )
        if kind == "menu" and self._chance(0.8):
            inner = links
        if kind in ("comments", "sidebar") and self._chance(0.5):
            tag = self._pick(("div", "article", "li"))
            class_name = self._pick(("", class_names.split()[0]))
            for _ in range(self._random.randint(1, 5)):
                inner += self._element(tag, class_name, inner=self._prose())
        if semantic_tag and self._chance(0.5):
            tag, class_name = semantic_tag, ""
        else:
            tag = self._pick(("div", "div", "div", "section", semantic_tag or "aside"))
            class_name = self._pick(class_names.split())
            tag = "p" if inner == text and self._chance(0.2) else tag
        inner = inner if tag == "p" else self._wrapped(inner)
        return self._element(tag, class_name, inner=inner, flag=BOILERPLATE_FLAG)

    def _links(self) -> str:
        max_words = self._pick((1, 3, 10))
        links = [
            f'<a href="/">{self._text(max_words)}</a>'
            for _ in range(self._random.randint(1, 6))
        ]
        return self._pick((" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"))

    def _framed(self, inner: str) -> str:
        """Like ``_wrapped``, but may add wrappers that would mark a small block as boilerplate."""
        while self._chance(0.3):
            tag, class_name = self._pick(
                [("form", ""), *[("div", self._misleading_name())] * 3]
            )
            inner = self._element(tag, class_name, inner=inner)
        return self._wrapped(inner)

    def _misleading_name(self) -> str:
        return self._pick(_MISLEADING_NAME_TEMPLATES).format(
            self._pick(_MISLEADING_NAMES)
        )

    def _wrapped(self, inner: str) -> str:
        while self._chance(0.25):
            inner = self._element(
                "div", self._pick(("", "", *_NEUTRAL_NAMES)), inner=inner
            )
        return inner

    def _element(
        self, tag: str, class_name: str = "", *, inner: str, flag: str = ""
    ) -> str:
        if class_name and self._chance(0.3):
            class_name = f"{self._pick(_NEUTRAL_NAMES + _ARTICLE_NAMES)}-{class_name}"
        return f'<{tag} class="{class_name}" {flag}>{inner}</{tag}>'

    def _text(self, max_words: int) -> str:
        return escape(
            " ".join(self._pick(self._paragraphs)[: self._random.randint(1, max_words)])
        )

    def _pick(self, options: Sequence):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
