"""Generate synthetic labelled HTML training pages from the words of a corpus.

Crawled pages are unlabelled, so articles are embedded in random layouts where the main text is known. Layouts may use
semantic tags, descriptive class names or neither, which forces the classifier to learn from page structure as well.
"""

import random
import re
import string
from collections.abc import Callable, Sequence
from html import escape

from rosterflow.llm.html.blocks import Block, leaf_blocks

# Sentinel prepended to each main-text block during page generation.
_MAIN_TEXT_MARKER = "\ue000"

# Semantic tags and commonly used class names for each page role.
_MARKUP_BY_ROLE = {
    "header": (
        "header",
        "header site-header masthead top topbar banner brand logo head hdr",
    ),
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu breadcrumb breadcrumbs pagination links tabs",
    ),
    "notice": (
        "div dialog aside",
        "cookie cookie-banner consent notice alert gdpr popup modal overlay disclaimer",
    ),
    "advert": (
        "div aside",
        "ad ads advert advertisement ad-slot sponsor sponsored promo adbox banner-ad",
    ),
    "form": ("form", "form newsletter subscribe signup search login contact-form"),
    "sharing": ("div aside nav", "share social tags related more recommended toolbar"),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail related popular secondary complementary teaser",
    ),
    "footer": (
        "footer",
        "footer site-footer foot bottom colophon legal copyright contentinfo ftr",
    ),
    "comments": (
        "section div",
        "comments comment-list responses replies discussion feedback thread",
    ),
    "comment": ("div article", "comment comment-body reply response item entry"),
    "article": (
        "article article main",
        "article post entry story content main body-text post-content blog-post",
    ),
    "prose": (
        "div section",
        "article-body entry-content post-body text prose section story-body inner",
    ),
    "frame": (
        "div div div div main main form",
        "page wrapper container layout row col grid site content main has-sidebar wrap",
    ),
}
# Layout styles as (probability of a semantic tag, probability of a descriptive class name).
_STYLES = ((1, 1), (1, 0.3), (1, 0), (0, 1), (0, 1), (0.5, 0.6), (0, 0), (0, 0))
_ALT_PARAGRAPH_TEMPLATES = (
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "<section><p>{}</p></section>",
    "{}<br><br>",
    "{}<br>",
)
# Boilerplate phrases by page role.
_PHRASES = {
    "menu": "Home|About|About us|Contact|News|Blog|Shop|Help|Log in|Sign up|Search|Next|Previous|Skip to content",
    "notice": "We use cookies to improve your experience.|By using this site you agree to our use of cookies."
    "|Accept all|Please enable JavaScript.|Read our privacy policy.|Manage your preferences",
    "advert": "Advertisement|Sponsored|Ad|Buy now and save 20%!|Limited time offer|Free shipping on all orders",
    "form": "Subscribe to our newsletter|Your email address|Sign up|Submit|Send|Search|Name|Leave a comment",
    "sharing": "Share this|Share|Tweet|Print|Email|Related articles|Read more|You may also like|Tags|See also",
    "sidebar": "Popular posts|Most read|Recent posts|Categories|Archives|About the author|Follow us|Related",
    "footer": "© 2024|Copyright 2019|All rights reserved.|Privacy policy|Terms of use|Imprint|Powered by|Back to top",
    "comments": "Comments|3 comments|12 responses|Discussion|Leave a reply|What readers say",
    "comment": "says:|wrote:|2 days ago|on 3 May 2021|Reply|Report|Like|posted at 10:42",
}


def generate_labelled_page(
    words: Sequence[str], seed: int
) -> tuple[list[Block], list[bool]]:
    """Generate a page from the running text ``words`` and return its blocks with a main-text label for each."""
    blocks = leaf_blocks(_LayoutGenerator(words, random.Random(seed)).page())
    return [
        block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
        for block in blocks
    ], [_MAIN_TEXT_MARKER in b.text for b in blocks]


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._dice = words, rng
        self._semantic, self._telling = rng.choice(_STYLES)
        self._stock = rng.choice([0, 0.3, 0.8])
        self._nameless = rng.random()

    def page(self) -> str:
        if self._chance(0.04):
            return self._article()
        if self._chance(0.12):
            return self._table()
        top = self._some(
            (self._notice, 0.3),
            (self._header, 0.6),
            (self._menu, 0.85),
            (self._advert, 0.4),
        )
        after_article = self._some(
            (self._sharing, 0.3),
            (self._advert, 0.2),
            (self._comments, 0.5),
            (self._form, 0.25),
        )
        main_column = self._some((self._article, 0.96)) + after_article
        columns = [
            self._some((self._sidebar, 0.25)),
            self._framed(main_column),
            self._some((self._sidebar, 0.4)),
        ]
        bottom = self._some(
            (self._advert, 0.15), (self._footer, 0.9), (self._notice, 0.2)
        )
        return self._framed(top + self._framed("".join(columns)) + bottom)

    def _table(self) -> str:
        """Build a table-based layout whose cells either wrap each component or replace its outer element."""
        replace_outer_tag = self._chance(0.7)

        def build_cell(component: str) -> str:
            outer_match = re.fullmatch(
                r'<\w+( class="[^"]*">.*)</\w+>', component, re.DOTALL
            )
            return (
                f"<td{outer_match[1]}</td>"
                if outer_match and replace_outer_tag
                else f"<td>{component}</td>"
            )

        rows = [
            [(self._header, 0.5), (self._advert, 0.3)],
            [(self._menu, 0.5)],
            [
                (self._menu, 0.4),
                (self._sidebar, 0.2),
                (self._article, 1),
                (self._sidebar, 0.4),
                (self._advert, 0.2),
            ],
            [(self._comments, 0.4)],
            [(self._footer, 0.9), (self._menu, 0.2)],
        ]
        cells = (
            "".join(build_cell(self._some(option)) for option in row) for row in rows
        )
        return self._element(
            "table", "".join(self._element("tr", row) for row in cells)
        )

    def _article(self) -> str:
        paragraph_template = self._dice.choice(
            ["<p>{}</p>"] * 7 + list(_ALT_PARAGRAPH_TEMPLATES)
        )
        feature_prob = self._dice.choice([0, 0.1, 0.35])
        boilerplate_prob = self._dice.choice([0, 0, 0.03, 0.08])
        boilerplate_builders = [
            self._advert,
            self._advert,
            self._sharing,
            self._form,
            self._notice,
            self._aside,
        ]
        parts = []
        for _ in range(self._count(1, 60 if self._chance(0.1) else 14)):
            parts.append(
                self._some(
                    *((build, boilerplate_prob / 2) for build in boilerplate_builders)
                )
            )
            parts.append(
                paragraph_template.format(
                    self._main_text(1 if self._chance(0.25) else 12, 90)
                )
            )
            parts.append(self._some((self._feature, feature_prob)))
        if self._chance(0.15):
            split_index = self._dice.randrange(len(parts) + 1)
            halves = [
                self._part("prose", "".join(half))
                for half in (parts[:split_index], parts[split_index:])
            ]
            parts = [halves[0], self._some((self._advert, 0.5)), halves[1]]
        body = (
            self._part("prose", "".join(parts)) if self._chance(0.3) else "".join(parts)
        )
        title = self._element(
            self._dice.choice(["h1"] * 4 + ["h2"]), self._main_text(1, 14)
        ) * self._chance(0.85)
        if self._chance(0.1):
            title = self._element(
                "header" if self._chance(self._semantic) else "div", title
            )
        ending = self._some(
            (self._sharing, 0.15),
            (self._sidebar, 0.05),
            (self._footer, 0.05),
            (self._comments, 0.12),
        )
        return (
            self._part("article", title + body + ending)
            if self._chance(0.95)
            else title + body
        )

    def _feature(self) -> str:
        def build_items(template: str, max_words: int) -> str:
            return "".join(
                template.format(self._main_text(1, max_words))
                for _ in range(self._count(2, 5))
            )

        return self._dice.choice(
            [
                self._element(
                    self._dice.choice(["h2", "h2", "h3", "h4"]), self._main_text(1, 8)
                ),
                self._element(self._dice.choice(["h2", "h3"]), self._main_text(2, 10)),
                self._element(
                    self._dice.choice(["ul", "ol"]), build_items("<li>{}</li>", 25)
                ),
                self._element(
                    self._dice.choice(["blockquote", "pre"]), self._main_text(5, 50)
                ),
                f"<blockquote><p>{self._main_text(5, 50)}</p></blockquote>",
                f"<figure><img><figcaption>{self._main_text(3, 15)}</figcaption></figure>",
                f"<table><tr>{build_items('<th>{}</th>', 3)}</tr><tr>{build_items('<td>{}</td>', 8)}</tr></table>",
            ]
        )

    def _header(self) -> str:
        name = self._maybe_linked(self._text(1, 8))
        is_heading = self._chance(0.4)
        name = (
            self._element(self._dice.choice(["h1", "h2"]), name)
            if is_heading
            else self._paragraph(name + " ")
        )
        tagline = self._paragraph(self._text(3, 14)) * self._chance(0.5)
        return self._part(
            "header", name + tagline + self._some((self._menu, 0.4), (self._form, 0.15))
        )

    def _menu(self) -> str:
        return self._part("menu", self._links("menu", 2))

    def _notice(self) -> str:
        template = self._dice.choice(["", "<button>{}</button>", ' <a href="#">{}</a>'])
        button = template.format(self._text(1, 2, "notice"))
        return self._part(
            "notice", self._paragraph(self._text(5, 40, "notice")) + button
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._paragraph(self._maybe_linked(self._text(2, 30, "advert")))
        )

    def _form(self) -> str:
        tags = [
            tag
            for tag in ("h3", "p", "label", "textarea", "option", "button")
            if self._chance(0.5)
        ]
        fields = "".join(
            self._element(tag, self._text(1, 20 if tag == "p" else 4, "form"))
            for tag in tags
        )
        return self._part("form", f"<form>{fields or self._text(1, 12, 'form')}</form>")

    def _sharing(self) -> str:
        return self._part(
            "sharing",
            self._heading("sharing")
            + self._links("sharing", self._dice.choice([2, 9])),
        )

    def _aside(self) -> str:
        return self._part("sidebar", self._paragraph(self._text(6, 70)))

    def _sidebar(self) -> str:
        def build_widget() -> str:
            prose = self._paragraph(self._text(6, 60)) + self._links(
                "sharing", 3
            ) * self._chance(0.2)
            content = self._heading("sidebar") + (
                self._links("sidebar", 8) if self._chance(0.6) else prose
            )
            return self._element("div", content) if self._chance(0.5) else content

        return self._part(
            "sidebar", "".join(build_widget() for _ in range(self._count(1, 4)))
        )

    def _comments(self) -> str:
        author_template = self._dice.choice(
            [
                "",
                "<b>{}</b> ",
                "<div>{}</div>",
                "<h4>{}</h4>",
                '<p><a href="#">{}</a></p>',
            ]
        )
        reply_template = self._dice.choice(
            ["", "", ' <a href="#">{}</a>', "<button>{}</button>"]
        )
        paragraph_template = self._dice.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{} "]
        )
        wrapper = "<li>{}</li>" if self._chance(0.2) else self._part("comment", "{}")

        def build_comment() -> str:
            body = "".join(
                paragraph_template.format(self._text(3, 70))
                for _ in range(self._count(1, 2))
            )
            byline = author_template.format(self._text(1, 3, "comment"))
            return wrapper.format(
                byline + body + reply_template.format(self._text(1, 1, "comment"))
            )

        thread = "".join(build_comment() for _ in range(self._count(1, 9)))
        return self._part(
            "comments",
            self._heading("comments")
            + (f"<ol>{thread}</ol>" if "<li>" in wrapper else thread),
        )

    def _footer(self) -> str:
        texts = (
            self._maybe_linked(self._text(1, 30, "footer"), 0.15)
            for _ in range(self._count(1, 3))
        )
        lines = list(map(self._paragraph, texts))
        lines.insert(
            self._dice.randrange(2), self._links("footer", 3) * self._chance(0.5)
        )
        return self._part("footer", " ".join(lines))

    def _links(self, role: str, max_words: int) -> str:
        links = [
            f'<a href="#">{self._text(1, max_words, role)}</a>'
            for _ in range(self._count(2, 8))
        ]
        non_list_formats = [
            ("{}", " | "),
            ("<p>{}</p>", " "),
            ("<div>{}</div>", "</div><div>"),
        ]
        template, separator = self._dice.choice(
            [("<ul><li>{}</li></ul>", "</li><li>")] * 3 + non_list_formats
        )
        return template.format(separator.join(links))

    def _part(self, role: str, content: str) -> str:
        """Wrap ``content`` in an element whose tag and class reflect ``role`` as far as the layout style allows."""
        tags, class_names = (options.split() for options in _MARKUP_BY_ROLE[role])
        tag = self._dice.choice(
            tags if self._chance(self._semantic) else ["div"] * 9 + ["section"]
        )
        if self._chance(self._telling) or (
            tag in ("div", "section") and self._chance(0.7 * self._semantic)
        ):
            class_name = self._dice.choice(class_names)
            # A single paragraph or list may carry the class directly, without a wrapper element.
            if _MAIN_TEXT_MARKER not in content and self._chance(0.3):
                if not re.search("<(?!/?a)", content):
                    tag = "p"
                elif content.count("<ul>") == 1 and (
                    list_match := re.fullmatch("<ul>(.*)</ul>", content)
                ):
                    tag, content = "ul", list_match[1]
        else:
            class_name = "".join(
                self._dice.choices(
                    string.ascii_lowercase + string.digits, k=self._dice.randint(2, 6)
                )
            )
            class_name *= not self._chance(self._nameless)
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _framed(self, content: str) -> str:
        return self._part("frame", content) if self._chance(0.4) else content

    def _heading(self, role: str) -> str:
        return self._element(
            self._dice.choice(["h2", "h3", "h4"]), self._text(1, 4, role)
        ) * self._chance(0.6)

    def _paragraph(self, text: str) -> str:
        return self._dice.choice(
            ["{}", "{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]
        ).format(text)

    def _maybe_linked(self, text: str, probability: float = 0.4) -> str:
        return f'<a href="#">{text}</a>' if self._chance(probability) else text

    def _main_text(self, min_words: int, max_words: int) -> str:
        """Generate marked main text that occasionally includes a link or a boilerplate phrase."""
        text = self._text(
            min_words,
            max_words,
            self._dice.choice(list(_PHRASES)) if self._chance(0.08) else None,
        )
        link = f' <a href="#">{self._text(1, 4)}</a> {self._text(1, 8)}' * (
            max_words > 20 and self._chance(0.15)
        )
        return _MAIN_TEXT_MARKER + text + link

    def _text(self, min_words: int, max_words: int, role: str | None = None) -> str:
        num_words = self._count(min_words, max_words)
        words = (
            self._dice.choice(_PHRASES[role].split("|")).split()
            if role and self._chance(self._stock)
            else []
        )
        start = self._dice.randrange(len(self._words))
        words += [
            self._words[(start + i) % len(self._words)]
            for i in range(num_words - len(words))
        ]
        return escape(
            " ".join(words).replace(_MAIN_TEXT_MARKER, "?")
        ) + "." * self._chance(0.8 if max_words > 20 else 0.1)

    def _some(self, *options: tuple[Callable[[], str], float]) -> str:
        return "".join(
            build() for build, probability in options if self._chance(probability)
        )

    def _count(self, low: int, high: int) -> int:
        """Sample a log-uniform integer from ``low`` to ``high`` inclusive, favouring smaller values."""
        return int(low * ((high + 1) / low) ** self._dice.random())

    def _chance(self, probability: float) -> bool:
        return self._dice.random() < probability

    @staticmethod
    def _element(tag: str, content: str) -> str:
        return f"<{tag}>{content}</{tag}>"
