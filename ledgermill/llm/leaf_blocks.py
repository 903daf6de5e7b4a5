"""Split an HTML page into leaf blocks (runs of text between block boundaries) and extract binary features."""

from __future__ import annotations

import operator
import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np

from ledgermill.sources.markup import CELL_RUN_TOKEN, Element, Page

# Inline elements do not break a line of text; the content of hidden elements is not rendered as text.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
_HIDDEN_TAGS = set(
    "annotation audio button canvas datalist iframe noembed noframes noscript object picture script select style svg "
    "template textarea title video".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(r"visibility\s*:\s*hidden", re.IGNORECASE)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Inside these tags, formulas and custom elements are also treated as inline.
_PROSE_TAGS = _HEADING_TAGS | {"p", "pre"}
_TAGS = (
    "address article aside blockquote dd dialog div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "label li main menu nav ol p pre section table td th ul"
).split()

# Keywords that identify page sections in tag names and in class, id and role attributes.
CUES = {
    "content": "article articlebody content entry main post story",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toc toolbar",
    "header": "header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert alertdialog banner consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads advert advertisement adverts promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "social": "follow share sharing social",
    "comments": "comment comments discussion replies reply respond responses",
}
_WORD_TO_CUE = {word: cue for cue, words in CUES.items() for word in words.split()}
# Modifier classes such as "has-sidebar" or "tag-cookies" describe an element's context, not the element itself.
_MODIFIER_PATTERN = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# These cues also match as substrings, as in "cookiebar" or "commentlist".
_CUE_STEM_PATTERN = re.compile("advert|breadcrumb|comment(?!ary)|cookie|footer|sidebar")

FEATURES = (
    ["bias", "ends_sentence", "has_copyright_sign", "headline", "in_furniture"]
    + ["beside_landmark", "in_densest", "with_title", "apart_from_title"]
    + [f"{scope}:{tag}" for scope in ("block", "ancestor") for tag in _TAGS]
    + [f"cue:{cue}" for cue in CUES]
    + [f"{metric}:{bucket}" for metric in ("length", "links") for bucket in range(5)]
)
_FEATURE_BITS = {name: 1 << index for index, name in enumerate(FEATURES)}
_BOILERPLATE_MASK = sum(_FEATURE_BITS[f"cue:{cue}"] for cue in CUES if cue != "content")
_BOILERPLATE_OR_FORM_MASK = _BOILERPLATE_MASK | _FEATURE_BITS["ancestor:form"]
_CONTENT_BIT = _FEATURE_BITS["cue:content"]
_LANDMARK_BITS = (
    _FEATURE_BITS["ancestor:article"],
    _FEATURE_BITS["ancestor:main"],
    _CONTENT_BIT,
)


@dataclass(slots=True)
class Block:
    """A run of text with its enclosing block element and its `FEATURES` encoded as a bitmask."""

    element: Element
    bits: int
    parts: list[str] = field(default_factory=list)
    n_link_chars: int = 0
    text: str = ""

    def has(self, feature: str) -> bool:
        """Return whether the named feature is set for this block."""
        return bool(self.bits & _FEATURE_BITS[feature])


def leaf_blocks(html: str) -> list[Block]:
    """Return the visible, non-blank blocks in document order, with entities decoded and whitespace collapsed."""
    page = Page(html)
    blocks = _split_into_blocks(page)
    if wrappers := _find_misnamed_wrappers(page, blocks):
        blocks = _split_into_blocks(page, wrappers)
    for block in blocks:
        block.bits |= _FEATURE_BITS["bias"] | _text_feature_bits(block)
    _add_page_features(blocks)
    return blocks


def build_feature_matrix(blocks: list[Block]) -> np.ndarray:
    """Return a binary matrix with one row per block and columns in `FEATURES` order."""
    n_bytes = len(FEATURES) // 8 + 1
    packed = np.frombuffer(
        b"".join(block.bits.to_bytes(n_bytes, "little") for block in blocks), np.uint8
    )
    return np.unpackbits(
        packed.reshape(-1, n_bytes), axis=1, count=len(FEATURES), bitorder="little"
    )


def _compute_element_contexts(
    page: Page, wrappers: Container[Element]
) -> list[tuple[Element, int, bool, bool]]:
    """Return ``(enclosing block, ancestor feature bits, in_link, is_hidden)`` for each element, by index."""
    contexts = [(page.elements[0], 0, False, False)]
    for element in page.elements[1:]:
        block, bits, in_link, is_hidden = contexts[element.parent.index]
        tag = "td" if element.tag == CELL_RUN_TOKEN else element.tag
        element_bits = _element_feature_bits(tag, _get_element_names(page, element))
        if element in wrappers and tag not in ("aside", "footer", "nav"):
            element_bits &= ~_BOILERPLATE_OR_FORM_MASK
        is_inline = tag in _INLINE_TAGS or (
            block.tag in _PROSE_TAGS and tag not in _TAGS
        )
        is_hidden = is_hidden or _is_hidden(element)
        contexts.append(
            (
                block if is_inline else element,
                bits | element_bits,
                in_link or tag == "a",
                is_hidden,
            )
        )
    return contexts


def _is_hidden(element: Element) -> bool:
    if (
        element.tag in _HIDDEN_TAGS
        or element.hidden_depth
        or "hidden" in element.attributes
    ):
        return True
    return "style" in element.attributes and bool(
        _HIDDEN_STYLE_PATTERN.search(element.attributes["style"])
    )


def _get_element_names(page: Page, element: Element) -> str:
    if not element.attributes:
        return ""
    name_attrs = (
        ("class", "role", "itemprop")
        if _has_anchor_id(page, element)
        else ("class", "id", "role", "itemprop")
    )
    return " ".join(element.attributes.get(attr, "") for attr in name_attrs)


def _has_anchor_id(page: Page, element: Element) -> bool:
    """Return whether the id is a heading slug, such as "social-effects", which names a topic, not a page section.

    Short slugs only count on the heading itself, since a widget may have both the id "related-stories" and the
    heading "Related stories".
    """
    id_tokens = re.split("[-_]", element.attributes.get("id", "").lower())
    if len(id_tokens) < (2 if element.tag in _HEADING_TAGS else 4):
        return False
    leading_texts = page.texts[element.text_start : element.text_start + 3]
    return any(
        re.findall(r"\w+", text.lower()) == id_tokens for text, _ in leading_texts
    )


def _find_misnamed_wrappers(page: Page, blocks: list[Block]) -> set[Element]:
    """Return the titled article and its ancestors if a name like "content-sidebar-wrap" marks it as boilerplate.

    This only applies when the rest of the page has no title or article, and has less non-boilerplate text
    than the article.
    """
    plain_blocks = [block for block in blocks if not block.bits & _BOILERPLATE_MASK]
    title = next(
        (
            block
            for block in blocks
            if block.element.tag == "h1" and block.has("cue:content")
        ),
        None,
    )
    if not title or any(
        block.element.tag == "h1" or block.has("cue:content") for block in plain_blocks
    ):
        return set()
    wrappers, element = [], title.element
    while element := element.parent:
        if wrappers or (
            element.tag != "header"
            and _element_feature_bits(element.tag, _get_element_names(page, element))
            & _CONTENT_BIT
        ):
            wrappers.append(element)
    n_article_chars = sum(
        len(block.text)
        for block in blocks
        if wrappers and _is_inside(block, wrappers[0])
    )
    return (
        set(wrappers)
        if n_article_chars
        > sum(len(block.text) - block.n_link_chars for block in plain_blocks)
        else set()
    )


def _split_into_blocks(page: Page, wrappers: Container[Element] = ()) -> list[Block]:
    contexts = _compute_element_contexts(page, wrappers)
    # An <hr> or an empty block element splits the surrounding text even though it contains no text itself.
    boundaries = {
        block.text_start for block, _, _, is_hidden in contexts if not is_hidden
    }
    blocks, at_boundary = [], True
    for index, (text, parent) in enumerate(page.texts):
        element, bits, in_link, is_hidden = contexts[parent.index]
        at_boundary = at_boundary or index in boundaries
        if is_hidden:
            continue
        if (
            at_boundary
            or blocks[-1].element is not element
            or parent.tag == CELL_RUN_TOKEN
        ):
            blocks.append(Block(element, -1))
            at_boundary = False
        blocks[-1].parts.append(text)
        if not text.isspace():
            # A block only inherits an inline element's features if that element contains all of its text.
            blocks[-1].bits &= bits
            blocks[-1].n_link_chars += len(text) * in_link
    for block in blocks:
        block.text = " ".join("".join(block.parts).split())
    return [block for block in blocks if block.text]


@lru_cache(maxsize=4096)
def _element_feature_bits(tag: str, names: str) -> int:
    filtered_names = " ".join(
        name for name in names.split() if not _MODIFIER_PATTERN.match(name)
    )
    words = _NAME_TOKEN_PATTERN.findall(
        f"{tag} {filtered_names}"
    ) + _CUE_STEM_PATTERN.findall(filtered_names)
    cues = {_WORD_TO_CUE.get(word.lower()) for word in words}
    return _FEATURE_BITS.get(f"ancestor:{tag}", 0) | sum(
        _FEATURE_BITS[f"cue:{cue}"] for cue in cues if cue
    )


def _text_feature_bits(block: Block) -> int:
    text = block.text
    tag = "td" if block.element.tag == CELL_RUN_TOKEN else block.element.tag
    return (
        _FEATURE_BITS.get(f"block:{tag}", 0)
        | _FEATURE_BITS["length:0"] << min((len(text) // 20).bit_length(), 4)
        | _FEATURE_BITS["links:0"] << min(-(-4 * block.n_link_chars // len(text)), 4)
        | _FEATURE_BITS["ends_sentence"] * (text[-1] in ".!?。")
        | _FEATURE_BITS["has_copyright_sign"] * ("©" in text)
    )


def _add_page_features(blocks: list[Block]) -> None:
    """Add features for each block's position relative to the page's landmark, title and densest text container."""
    if any(block.has("block:h1") for block in blocks):
        # Clear boilerplate features shared by all blocks, such as a page-wide form, since they carry no signal.
        common_bits = reduce(
            operator.and_, (block.bits for block in blocks), _BOILERPLATE_OR_FORM_MASK
        )
        for block in blocks:
            block.bits &= ~common_bits

    plain_char_counts, plain_bits, title_container = Counter(), 0, None
    for block in blocks:
        is_title = block.has("block:h1")
        is_article_heading = (
            block.has("block:h2")
            and block.has("cue:header")
            and block.has("ancestor:article")
        )
        if (
            (is_title or is_article_heading)
            and block.bits & _CONTENT_BIT
            and not block.bits & _BOILERPLATE_MASK & ~_FEATURE_BITS["cue:header"]
        ):
            block.bits |= _FEATURE_BITS["headline"]
        elif block.bits & _BOILERPLATE_MASK:
            block.bits |= _FEATURE_BITS["in_furniture"]
            continue
        container = block.element.parent or block.element
        plain_char_counts[container] += len(block.text) - block.n_link_chars
        plain_bits |= block.bits
        if (
            is_title
            and not block.has("cue:header")
            and (container.end or np.inf) > (block.element.end or np.inf)
        ):
            title_container = container

    landmark_bit = next((bit for bit in _LANDMARK_BITS if plain_bits & bit), 0)
    densest_container = max(plain_char_counts, key=plain_char_counts.get, default=None)
    for block in blocks:
        if landmark_bit and not block.bits & landmark_bit:
            block.bits |= _FEATURE_BITS["beside_landmark"]
        elif densest_container and _is_inside(block, densest_container):
            block.bits |= _FEATURE_BITS["in_densest"]
        if title_container and not plain_bits & _CONTENT_BIT:
            block.bits |= _FEATURE_BITS[
                (
                    "with_title"
                    if _is_inside(block, title_container)
                    else "apart_from_title"
                )
            ]


def _is_inside(block: Block, container: Element) -> bool:
    return container.index <= block.element.index < (container.end or np.inf)
