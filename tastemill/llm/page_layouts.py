"""Generates synthetic web pages with known main text to augment the block classifier's training data.

Crawled pages are unlabelled, and only the easy ones can be labelled from their markup. Synthetic pages
surround an article with typical boilerplate, identified by semantic tags, by class names, or not at all.
"""

from collections.abc import Sequence
from random import Random

from tastemill.llm.html_blocks import Block, split_blocks

# Private-use character that marks article blocks. It is stripped after the page is split.
MAIN_TEXT_MARKER = "\ue000"

# Maps each region type to its semantic tag, common class names and typical phrases.
REGIONS = {
    "article": ("article", "article post entry-content story content", ()),
    "main": ("main", "main content page wrapper", ()),
    "menu": (
        "nav",
        "menu nav navbar breadcrumb",
        ("Home", "About", "News", "Contact", "Log in", "Search"),
    ),
    "header": (
        "header",
        "masthead topbar site-header header",
        ("Welcome to our site", "Skip to content"),
    ),
    "footer": (
        "footer",
        "footer copyright",
        ("© 2024 All rights reserved.", "Privacy policy · Terms of use"),
    ),
    "sidebar": (
        "aside",
        "sidebar related widget",
        ("Related articles", "Most read", "About the author", "Tags"),
    ),
    "notice": (
        "",
        "cookie-notice consent banner alert",
        ("We use cookies.", "By using this site you accept cookies."),
    ),
    "advert": (
        "",
        "ad advert sponsored promo",
        ("Advertisement", "Sponsored:", "Buy now and save 20%!"),
    ),
    "form": (
        "form",
        "newsletter subscribe login",
        ("Subscribe to our newsletter", "Your email address", "Sign up"),
    ),
    "sharing": ("", "share social", ("Share", "Share this article", "Print", "Email")),
    "comments": (
        "",
        "comments comment-list replies",
        ("Comments", "3 comments", "Leave a reply"),
    ),
}

# Fallback words for when the corpus has no prose.
PLAIN_WORDS = (
    "the council said on Monday that a new bridge over the river would open next year, and people who live in the"
    " old town have long asked for one. Work began after a study found more traffic than it was built to carry."
).split()


def generate_page(words: Sequence[str], rng: Random) -> tuple[list[Block], list[bool]]:
    """Generate a random page from slices of ``words`` and return its blocks and their main-text labels."""
    blocks = split_blocks(_PageGenerator(words or PLAIN_WORDS, rng).page())
    labels = [block.text.startswith(MAIN_TEXT_MARKER) for block in blocks]
    return [
        block._replace(
            text=block.text.removeprefix(MAIN_TEXT_MARKER) or MAIN_TEXT_MARKER
        )
        for block in blocks
    ], labels


class _PageGenerator:
    def __init__(self, words: Sequence[str], rng: Random):
        self.words = words
        self.random = rng
        self.marking = rng.choice(("tags", "names", "none"))

    def page(self) -> str:
        sidebar = self.maybe(self.sidebar, 0.6)
        main_column = (
            self.article()
            + self.maybe(self.sharing, 0.2)
            + self.maybe(self.comments, 0.5)
        )
        main_column = (
            self.region("main", main_column) if self.chance(0.4) else main_column
        )
        content = sidebar + main_column if self.chance(0.3) else main_column + sidebar
        top_boilerplate = self.some(
            [self.header, self.menu, self.notice, self.advert], 0.6
        )
        bottom_boilerplate = self.some(
            [self.form, self.advert, self.notice, self.menu], 0.25
        ) + self.maybe(self.footer, 0.8)
        body = (
            self.article()
            if self.chance(0.06)
            else top_boilerplate + self.wrapped(content) + bottom_boilerplate
        )
        return (
            f"<html><body>{self.wrapped(body)}</body></html>"
            if self.chance(0.9)
            else body
        )

    def article(self) -> str:
        tag = "p" if self.chance(0.85) else "div"
        max_words = 90 if self.marking == "none" or self.chance(0.8) else 6
        parts = [
            self.article_part(tag, max_words)
            for _ in range(self.random.choice((1, 2, 3, 4, 6, 9, 14, 24)))
        ]
        if self.chance(0.15):
            parts = [
                f"<section>{''.join(parts[start : start + 3])}</section>"
                for start in range(0, len(parts), 3)
            ]
        if self.marking != "none":
            boilerplate = self.some(
                [self.advert, self.sharing, self.sidebar, self.form, self.notice], 0.1
            )
            parts.insert(self.random.randint(0, len(parts)), boilerplate)
            parts.append(self.some([self.footer, self.comments], 0.1))
        level = self.random.choice("1112")
        title = (
            f"<h{level}>{MAIN_TEXT_MARKER}{self.prose(10)}</h{level}>"
            if self.chance(0.85)
            else ""
        )
        content = title + self.wrapped("".join(parts))
        return (
            self.region("article", content)
            if self.chance(0.8)
            else self.wrapped(content, 0.7)
        )

    def article_part(self, tag: str, max_words: int) -> str:
        link = (
            f" <a href=/>{self.prose(4)}</a> {self.prose(max_words)}"
            if self.chance(0.15)
            else ""
        )
        paragraph = f"<{tag}>{MAIN_TEXT_MARKER}{self.prose(max_words)}{link}{'.' if self.chance(0.8) else ''}</{tag}>"
        if self.chance(0.8):
            return paragraph
        outer_tag, inner_tag, max_items = self.random.choice(
            (
                ("", "h2", 1),
                ("", "h3", 1),
                ("", "pre", 1),
                ("ul", "li", 5),
                ("blockquote", "p", 2),
                ("table", "td", 4),
            )
        )
        items = "".join(
            f"<{inner_tag}>{MAIN_TEXT_MARKER}{self.prose(12)}</{inner_tag}>"
            for _ in range(self.random.randint(1, max_items))
        )
        return (
            paragraph + f"<{outer_tag}>{items}</{outer_tag}>"
            if outer_tag
            else items + paragraph
        )

    def menu(self) -> str:
        return self.region("menu", self.links("menu", 2))

    def sharing(self) -> str:
        return self.region("sharing", self.links("sharing", 1))

    def header(self) -> str:
        return self.region(
            "header",
            self.line("header", 6, ("h1", "div", "p")) + self.maybe(self.menu, 0.5),
        )

    def footer(self) -> str:
        return self.region(
            "footer", self.maybe(self.menu, 0.3) + self.line("footer", 16)
        )

    def notice(self) -> str:
        return self.region("notice", self.line("notice", 30))

    def advert(self) -> str:
        return self.region("advert", self.line("advert", 20))

    def form(self) -> str:
        return f"<form>{self.line('form', 8, ('label', 'p'))}<input></form>"

    def sidebar(self) -> str:
        teaser = (
            f"<article><p>{self.prose(40)}.</p></article>"
            if self.marking == "tags"
            else self.line("sidebar", 40)
        )
        return self.region(
            "sidebar",
            self.line("sidebar", 3, ("h3",))
            + teaser * self.chance(0.4)
            + self.links("", 8),
        )

    def comments(self) -> str:
        tag = "article" if self.marking == "tags" and self.chance(0.5) else "div"
        class_name = (
            ""
            if self.marking == "none"
            else self.random.choice(("comment", "content", "post", "item"))
        )
        has_author = self.chance(0.7)
        reply_link = "<a href=/>Reply</a>" * self.chance(0.5)
        comments = (
            f"<{tag} class='{class_name}'>{f'<b>{self.prose(2)} wrote:</b>' * has_author}<p>{self.prose(60)}.</p>{reply_link}</{tag}>"
            for _ in range(self.random.randint(1, 5))
        )
        return self.region(
            "comments", self.line("comments", 2, ("h2", "h3")) + "".join(comments)
        )

    def region(self, region_type: str, content: str) -> str:
        tag, class_names, phrases = REGIONS[region_type]
        # Boilerplate identified by its markup may contain far more prose than the article.
        if (
            phrases
            and self.marking != "none"
            and self.chance(0.3 if region_type == "comments" else 0.04)
        ):
            paragraphs = (
                f"<p>{self.prose(90)}.</p>" for _ in range(self.random.randint(1, 14))
            )
            content += (
                self.region("article", "".join(paragraphs))
                if self.chance(0.5)
                else "".join(paragraphs)
            )
        if self.marking == "tags" and tag:
            return f"<{tag}>{content}</{tag}>"
        obfuscated_class = "".join(self.random.choices("bcfgjkqxz", k=3))
        return f"<div class={obfuscated_class if self.marking == 'none' else self.random.choice(class_names.split())}>{content}</div>"

    def links(self, region_type: str, max_words: int) -> str:
        texts = (
            (
                self.phrase(region_type, max_words)
                if region_type
                else self.prose(max_words)
            )
            for _ in range(self.random.randint(1, 7))
        )
        links = [f"<a href=/>{text}</a>" for text in texts]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.7)
            else " | ".join(links)
        )

    def line(
        self, region_type: str, max_words: int, tags: Sequence[str] = ("", "p", "span")
    ) -> str:
        tag = self.random.choice(tags)
        text = self.phrase(region_type, max_words)
        return f"<{tag}>{text}</{tag}>" if tag else text

    def phrase(self, region_type: str, max_words: int) -> str:
        stock_phrase = self.random.choice(REGIONS[region_type][2])
        random_text = self.prose(max_words)
        return self.random.choice(
            (stock_phrase, random_text, f"{stock_phrase} {random_text}")
        )

    def prose(self, max_words: int) -> str:
        start = self.random.randrange(len(self.words))
        n_words = self.random.randint(1, max_words)
        return " ".join(
            self.words[idx % len(self.words)] for idx in range(start, start + n_words)
        )

    def wrapped(self, content: str, probability: float = 0.3) -> str:
        return f"<div>{content}</div>" if self.chance(probability) else content

    def some(self, builders: list, probability: float) -> str:
        return "".join(
            self.maybe(builder, probability)
            for builder in self.random.sample(builders, len(builders))
        )

    def maybe(self, builder, probability: float) -> str:
        return builder() if self.chance(probability) else ""

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
