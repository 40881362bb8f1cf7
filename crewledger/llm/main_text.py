"""Extract a web page's main text with two-pass block classification (after Pomikálek, 2011)."""

import re
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, IntEnum, auto
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from crewledger.llm.frames import map_texts

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about an and are as at be but by for from had has have he her his i if in is it not of on or
    she so that the their there they this to was we were which will with you
    aber als auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit
    nach nicht sich sie sind und von war wie wird zu
    à au avec ce dans de du elle en est et il je la le les mais ne ou par pas plus pour que qui se
    sur un une
    al como con del el la las lo los más no para pero por su sus una y
    """.split())

# HTML elements that start a new block, that have no end tag, and whose text is never prose.
BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre
    section summary table td th tr ul
    """.split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)

# Tags, and keywords in roles, classes and IDs, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_NAMES = frozenset("""
    ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer masthead menu nav navbar navigation newsletter
    notice popup promo related share sidebar social sponsor sponsored subscribe
    """.split())

# Keywords that indicate the article itself and the main content area containing it.
ARTICLE_NAMES = frozenset("article articlebody entry post story".split())
MAIN_NAMES = frozenset("content main".split())

_IMPLIED_END_TAGS = frozenset("dd dt li p td th tr".split())
_LAYOUT_PREFIXES = ("has-", "no-", "with-", "category-", "tag-")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,}")


class Region(IntEnum):
    """Page regions inferred from markup, from least to most likely to contain the article."""

    HIDDEN = auto()
    FURNITURE = auto()
    PAGE = auto()
    MAIN = auto()
    ARTICLE = auto()


class Label(Enum):
    """First-pass block labels. ``GOOD`` and ``BAD`` are final; the second pass resolves the rest."""

    GOOD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()
    BAD = auto()


class Block(NamedTuple):
    """The text between two block boundaries, with the fraction of its characters inside links."""

    text: str
    link_density: float
    region: Region
    is_title: bool


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters; densities are fractions."""

    short_length: int = 70
    long_length: int = 150
    low_stop_word_density: float = 0.12
    high_stop_word_density: float = 0.2
    max_link_density: float = 0.25
    max_link_density_in_article: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block) -> Label:
        """Classify a block without context. In a content region, only links can make it ``BAD``."""
        in_content = block.region > Region.PAGE
        link_threshold = (
            self.max_link_density_in_article if in_content else self.max_link_density
        )
        if block.link_density > link_threshold:
            return Label.BAD
        trusted = in_content or block.is_title
        if len(block.text) < self.short_length:
            return Label.NEAR_GOOD if trusted else Label.SHORT
        words = [
            word.strip(string.punctuation) for word in block.text.lower().split(" ")
        ]
        density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            density >= self.high_stop_word_density
            and len(block.text) >= self.long_length
        ):
            return Label.GOOD
        return (
            Label.NEAR_GOOD
            if trusted or density >= self.low_stop_word_density
            else Label.BAD
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the article in ``html`` to ``text``, dropping boilerplate (menus, ads, comments).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in page order. Malformed HTML is parsed on a best-effort basis. A page that is
    null or has no article yields an empty string. No shuffle is required.
    """

    def extract_batch(column: pa.Array) -> Sequence[pa.Array]:
        pages = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return [
            pa.array(
                [main_text(html.decode(errors="replace"), rules) for html in pages]
            )
        ]

    return map_texts(pages, extract_batch, "text string", ["html"])


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of one page's content blocks.

    If the markup identifies an article region, only its blocks are considered and its edges count
    as good neighbours. Otherwise all blocks are considered, and boilerplate and the page edges
    count as bad.
    """
    blocks = _BlockParser().read(html)
    region = _find_article_region(blocks)
    if region > Region.PAGE:
        blocks = [block for block in blocks if block.region >= region]
    labels = [
        rules.classify(block) if block.region >= region else Label.BAD
        for block in blocks
    ]
    keep_mask = _classify_by_context(
        labels, edge=Label.GOOD if region > Region.PAGE else Label.BAD
    )
    return "\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def _find_article_region(blocks: list[Block]) -> Region:
    """Return the narrowest content region with over 10% of the text, which rules out teasers."""

    def count_chars(region: Region) -> int:
        return sum(len(block.text) for block in blocks if block.region >= region)

    candidates = (Region.ARTICLE, Region.MAIN)
    return next(
        (
            region
            for region in candidates
            if 10 * count_chars(region) > count_chars(Region.PAGE)
        ),
        Region.PAGE,
    )


def _classify_by_context(labels: list[Label], edge: Label) -> list[bool]:
    """Run the second pass and return a mask of the blocks to keep.

    A near-good block needs a good neighbour. A short block must also have no bad neighbour.
    """
    prev_labels = _preceding_labels(labels, edge)
    next_labels = _preceding_labels(labels[::-1], edge)[::-1]
    return [
        label is Label.GOOD
        or (label is Label.NEAR_GOOD and Label.GOOD in neighbours)
        or (
            label is Label.SHORT
            and Label.GOOD in neighbours
            and Label.BAD not in neighbours
        )
        for label, *neighbours in zip(labels, prev_labels, next_labels)
    ]


def _preceding_labels(labels: list[Label], edge: Label) -> list[Label]:
    """Return the last good or bad label before each block. A later near-good overrides bad."""
    preceding, nearest = [], edge
    for label in labels:
        preceding.append(nearest)
        if label in (Label.GOOD, Label.BAD) or (label, nearest) == (
            Label.NEAR_GOOD,
            Label.BAD,
        ):
            nearest = label
    return preceding


class _Element(NamedTuple):
    tag: str
    region: Region
    in_link: bool


class _BlockParser(HTMLParser):
    """Splits a page into blocks at block-level elements and double line breaks."""

    def __init__(self) -> None:
        super().__init__()
        self._blocks: list[Block] = []
        self._pieces: list[tuple[str, _Element]] = []
        self._open = [_Element("", Region.PAGE, False)]
        self._open_tags: Counter[str] = Counter()
        self._after_break = False

    def read(self, html: str) -> list[Block]:
        self.feed(_OVERLONG_REFERENCE.sub("&#65533", html).replace("<![", "<! ["))
        self.close()
        self._end_block()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
            innermost = self._open[-1].tag
            if (
                tag != "br"
                and innermost in _IMPLIED_END_TAGS
                and innermost in ("p", tag)
            ):
                self.handle_endtag(innermost)
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag not in VOID_TAGS:
            parent = self._open[-1]
            region = _classify_region(tag, dict(attrs), parent.region)
            self._open.append(_Element(tag, region, parent.in_link or tag == "a"))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if self._open[-1].region > Region.HIDDEN:
            self._pieces.append((data, self._open[-1]))
            self._after_break &= data.isspace()

    def _end_block(self) -> None:
        """Flush buffered text as a block, dropping inline boilerplate such as share buttons."""
        fragments, self._pieces = self._pieces, []
        regions = [element.region for data, element in fragments if data.strip()]
        if not regions:
            return
        region = max(regions)
        content = [
            (data, element.in_link)
            for data, element in fragments
            if element.region >= region
        ]
        words = "".join(data for data, _ in content).split()
        link_words = "".join(data for data, in_link in content if in_link).split()
        link_density = sum(map(len, link_words)) / sum(map(len, words))
        self._blocks.append(
            Block(" ".join(words), link_density, region, self._open_tags["h1"] > 0)
        )


def _classify_region(
    tag: str, attributes: dict[str, str | None], parent_region: Region
) -> Region:
    style = (attributes.get("style") or "").replace(" ", "")
    is_hidden = "hidden" in attributes or "display:none" in style
    if parent_region is Region.HIDDEN or tag in HIDDEN_TAGS or is_hidden:
        return Region.HIDDEN
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_region, Region.MAIN)
    names = (
        _extract_attribute_names(attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    is_page_header = parent_region < Region.ARTICLE and (
        tag == "header" or "header" in names
    )
    if (
        parent_region is Region.FURNITURE
        or tag in BOILERPLATE_TAGS
        or names & BOILERPLATE_NAMES
        or is_page_header
    ):
        return Region.FURNITURE
    if tag == "article" or (tag in BLOCK_TAGS and names & ARTICLE_NAMES):
        return Region.ARTICLE
    return (
        max(parent_region, Region.MAIN)
        if names and names <= MAIN_NAMES
        else parent_region
    )


def _extract_attribute_names(attributes: dict[str, str | None]) -> set[str]:
    """Return the first and last word of each role, class, ID and itemprop, e.g. ``ad-slot``."""
    keys = ("role", "class", "id", "itemprop")
    tokens = " ".join(attributes.get(key) or "" for key in keys).lower().split()
    semantic_tokens = [
        token for token in tokens if not token.startswith(_LAYOUT_PREFIXES)
    ]
    token_words = [re.findall("[a-z]+", token) for token in semantic_tokens]
    return {name for words in token_words for name in words[:1] + words[-1:]}
