"""Feature vectors for HTML blocks: hashed tag paths, hashed words and numeric context features."""

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tastemill.llm.html_blocks import HEADINGS, Block, Element, common_ancestor
from tastemill.llm.texts import Words

PATH_BUCKETS = 64
WORD_BUCKETS = 64
N_NUMERIC_FEATURES = 18
N_FEATURES = PATH_BUCKETS + WORD_BUCKETS + N_NUMERIC_FEATURES

# Maximum number of tag and name tokens per path, counted from the block towards the root.
PATH_TOKENS = 12

# Tags and class/id/role tokens that indicate main content or boilerplate.
CONTENT_TAGS = frozenset({"article", "main"})
CONTENT_NAMES = frozenset("article content entry main post prose story".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright disqus foot footer gdpr login masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo recommended related replies reply share sharing side sidebar signup"
    " social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Tokens indicating that a name describes a layout or topic rather than the element, e.g. "has-sidebar" or "tag-ads".
LAYOUT_NAMES = frozenset({"category", "has", "layout", "no", "tag", "with", "without"})


class Path(NamedTuple):
    """An element's DOM path as hashed tag and name tokens, with content and boilerplate flags."""

    buckets: tuple[int, ...] = ()
    in_content: bool = False
    in_article: bool = False
    in_furniture: bool = False
    content_is_nearer: bool = False

    def extended(self, element: Element) -> "Path":
        """Return the path of a child element."""
        names = () if element.tag in ("html", "body") else element.names
        is_article_header = element.tag == "header" and self.in_article
        has_boilerplate_name = not BOILERPLATE_NAMES.isdisjoint(
            names
        ) and LAYOUT_NAMES.isdisjoint(names)
        is_boilerplate = (
            has_boilerplate_name
            or element.tag in BOILERPLATE_TAGS
            and not is_article_header
        )
        is_content = not is_boilerplate and (
            element.tag in CONTENT_TAGS or not CONTENT_NAMES.isdisjoint(names)
        )
        element_buckets = [
            zlib.crc32(token.encode()) % PATH_BUCKETS
            for token in (f"<{element.tag}", *names)
        ]
        return Path(
            (*element_buckets, *self.buckets)[:PATH_TOKENS],
            self.in_content or is_content,
            self.in_article or element.tag == "article",
            self.in_furniture and element.tag != "main" or is_boilerplate,
            is_content or self.content_is_nearer and not is_boilerplate,
        )


def get_block_paths(blocks: Sequence[Block]) -> list[Path]:
    """Return the path of each block in a page, caching paths so that each element is visited once."""
    path_cache: dict[Element | None, Path] = {None: Path()}
    for block in blocks:
        uncached, element = [], block.element
        while element not in path_cache:
            uncached.append(element)
            element = element.parent
        for element in reversed(uncached):
            path_cache[element] = path_cache[element.parent].extended(element)
    return [path_cache[block.element] for block in blocks]


def extract_block_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return a feature matrix with ``N_FEATURES`` columns and one row per block, in page order."""
    paths, numeric_rows = [], []
    for blocks in pages:
        paths += (page_paths := get_block_paths(blocks))
        numeric_rows += _iter_numeric_features(blocks, page_paths)
    row_indices = np.repeat(
        np.arange(len(paths)), [len(path.buckets) for path in paths]
    )
    path_buckets = np.fromiter(
        (bucket for path in paths for bucket in path.buckets), np.int64
    )
    words = Words([block.text.encode().lower() for blocks in pages for block in blocks])
    word_buckets = (words.hashes() % WORD_BUCKETS).view(np.int64)
    word_counts = np.bincount(
        words.owners() * WORD_BUCKETS + word_buckets,
        minlength=len(paths) * WORD_BUCKETS,
    )

    features = np.zeros((len(paths), N_FEATURES), dtype=np.float32)
    features[row_indices, path_buckets] = 0.25
    features[:, PATH_BUCKETS:-N_NUMERIC_FEATURES] = word_counts.reshape(
        -1, WORD_BUCKETS
    ) / (words.counts[:, None] + 2)
    features[:, -N_NUMERIC_FEATURES:] = np.array(
        numeric_rows, dtype=np.float32
    ).reshape(-1, N_NUMERIC_FEATURES)
    return features


def _iter_numeric_features(
    blocks: Sequence[Block], paths: Sequence[Path]
) -> Iterator[tuple]:
    """Yield each block's path flags, text and container statistics, and DOM distance from the previous block."""
    containers = [_find_container(block.element) for block in blocks]
    chars, link_chars = Counter(), Counter()
    for block, container in zip(blocks, containers, strict=True):
        chars[container] += len(block.text)
        link_chars[container] += block.link_chars
    non_link_chars = chars - link_chars
    total_non_link_chars = non_link_chars.total() or 1
    max_non_link_chars = max(non_link_chars.values(), default=1)
    has_content_markup = any(
        path.in_content and not path.in_furniture for path in paths
    )
    has_article_markup = any(
        path.in_article and not path.in_furniture for path in paths
    )
    all_boilerplate = all(path.in_furniture for path in paths)

    for index, (block, path, container) in enumerate(
        zip(blocks, paths, containers, strict=True)
    ):
        prev_container = containers[max(index - 1, 0)]
        ancestor_depth = common_ancestor(prev_container, container).depth
        yield (
            path.in_content,
            path.in_article,
            path.in_furniture and not all_boilerplate,
            path.content_is_nearer,
            has_content_markup and not path.in_content,
            has_article_markup and not path.in_article,
            block.element.block.tag == "h1",
            block.element.block.tag in HEADINGS,
            math.log(min(len(block.text), 1000)) / 7,
            block.link_chars / len(block.text),
            block.text.endswith((".", "!", "?", "。")),
            index / len(blocks),
            non_link_chars[container] / total_non_link_chars,
            non_link_chars[container] / max_non_link_chars,
            link_chars[container] / chars[container],
            container is prev_container,
            min(prev_container.depth - ancestor_depth, 3) / 3,
            min(container.depth - ancestor_depth, 3) / 3,
        )


def _find_container(element: Element) -> Element:
    """Return the element containing a block and its siblings, treating a list or blockquote as one block."""
    container = element.block
    for _ in range(2):
        container = container.parent.block if container.parent else container
        if container.tag not in ("ul", "ol", "dl", "blockquote"):
            break
    return container
