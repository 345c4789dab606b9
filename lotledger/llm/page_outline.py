"""Parse a web page into text blocks and subtree hashes, and use its markup to separate content from boilerplate."""

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate, batched, islice

import xxhash

# Matches a raw text element, tag, comment or declaration. Groups: raw text element name, slash, tag name, attributes.
_MARKUP = re.compile(
    r"""<(?: (script|style|textarea|title)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | !-- .*? (?:-->|\Z)
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# html.unescape can raise on very long numeric character references.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Block-level elements, void elements, and elements whose content is not readable page text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes, where end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags and role, class or id keywords that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus foot footer gdpr header masthead menu menubar "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply search share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS_NAMES = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Elements above this link density are treated as menus. Within the main content, only these tags qualify.
_MENU_LINK_DENSITY = 0.7
_MENU_TAGS = frozenset("div ol table ul".split())


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element spanning the blocks from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    words: frozenset[str]
    first: int
    end: int = 0
    parts: list[str] = field(default_factory=list)
    digest: int = 0


class _BlockParser:
    """An HTML parser that tracks only block-level elements. Inline markup is dropped, so it can't unbalance the tree."""

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.link_chars: list[int] = []
        self.closed: list[_Element] = []
        self._open = [_Element("body", frozenset(), 0)]
        self._unseen: list[str] = []
        self._text: list[str] = []
        self._linked, self._in_link = 0, False

        tokens = [
            *_MARKUP.split(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", html)),
            None,
            None,
            None,
            None,
        ]
        for text, _, slash, tag, raw_attributes in batched(tokens, 5):
            if text and not self._unseen:
                self._text.append(text := unescape(text))
                self._linked += len(text.strip()) if self._in_link else 0
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), raw_attributes)
        self._end_block()
        while self._open:
            self._close_last()

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        attributes = (
            {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(raw_attributes)
            }
            if raw_attributes
            else {}
        )
        if tag in _BLOCK_TAGS and self._unseen == ["p"]:
            self._unseen.clear()
        if (
            self._unseen
            or tag in _NON_TEXT_TAGS
            or attributes
            and tag not in ("html", "body")
            and _is_hidden(attributes)
        ):
            self._unseen += (
                [] if tag in _VOID_TAGS or raw_attributes.endswith("/") else [tag]
            )
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_last()
            self._open.append(
                _Element(
                    tag,
                    _extract_name_words(attributes) if attributes else frozenset(),
                    len(self.blocks),
                )
            )
        elif tag == "a":
            self._in_link = "href" in attributes
        elif tag == "br":
            self._text.append(" ")
        elif tag == "hr":
            self._end_block()

    def _end_tag(self, tag: str) -> None:
        if tag in self._unseen:
            while self._unseen.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if self._open[-1].tag == tag or any(
                element.tag == tag for element in reversed(self._open)
            ):
                self._unseen.clear()
                while self._close_last().tag != tag:
                    pass

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self.blocks.append(text)
            self.link_chars.append(self._linked)
            self._open[-1].parts.append(text)
        self._text, self._linked = [], 0

    def _close_last(self) -> _Element:
        element = self._open.pop()
        element.end, self._in_link = len(self.blocks), False
        if element.parts:
            element.digest = (
                xxhash.xxh3_64_intdigest(
                    "\n".join([element.tag, *element.parts]).encode()
                )
                - 2**63
            )
            self.closed.append(element)
            if self._open:
                self._open[-1].parts.append(f"\t{element.digest}")
        return element


def outline_page(html: str) -> dict:
    """Return the page's text ``blocks``, a markup-based ``in_article`` flag for each, ``subtrees`` and ``story``.

    Each subtree has a ``hash`` of its tags and text, a block range from ``first`` to ``end``, and an ``in_story`` flag.
    ``story`` is the hash of the main content element, which holds most of the article. Duplicate pages share this hash.
    """
    parser = _BlockParser(html)
    blocks, elements = parser.blocks, parser.closed

    sizes = [len(block) for block in blocks]
    for element in list(_find_boilerplate(elements, sizes)):
        sizes[element.first : element.end] = [0] * (element.end - element.first)
    if article := _find_marked_article(
        elements, _get_non_link_sizes(sizes, parser.link_chars)
    ):
        sizes = [
            size if article.first <= i < article.end else 0
            for i, size in enumerate(sizes)
        ]
    main_content = _find_main_content(
        elements, _get_non_link_sizes(sizes, parser.link_chars)
    )
    has_article_tag = article is not None and article.tag == "article"
    for element in _find_link_lists(elements, blocks, parser.link_chars):
        if (
            not _overlap(element, main_content)
            or not (has_article_tag or _encloses(element, main_content))
            and element.tag in _MENU_TAGS
        ):
            sizes[element.first : element.end] = [0] * (element.end - element.first)

    subtrees = [
        (element.digest, element.first, element.end, _overlap(element, main_content))
        for element in elements
    ]
    in_article = [size > 0 for size in sizes]
    return {
        "blocks": blocks,
        "in_article": in_article,
        "subtrees": subtrees,
        "story": main_content.digest if main_content else 0,
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )


def _extract_name_words(attributes: dict[str, str]) -> frozenset[str]:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return frozenset(
        word.lower()
        for word in _NAME_WORDS.findall(_MODIFIER_CLASS_NAMES.sub("", names))
    )


def _overlap(element: _Element, other: _Element) -> bool:
    return element.first < other.end and other.first < element.end


def _encloses(element: _Element, other: _Element) -> bool:
    return element.first <= other.first and other.end <= element.end


def _get_non_link_sizes(sizes: list[int], link_chars: list[int]) -> list[int]:
    return [
        max(size - link_size, min(size, 1))
        for size, link_size in zip(sizes, link_chars)
    ]


def _find_dominant_elements(
    elements: Iterable[_Element], sizes: list[int], min_fraction: float
) -> list[_Element]:
    """Return the elements containing more than ``min_fraction`` of all text, innermost first."""
    prefix_sums = [0, *accumulate(sizes)]
    return [
        element
        for element in elements
        if prefix_sums[element.end] - prefix_sums[element.first]
        > min_fraction * prefix_sums[-1]
    ]


def _find_boilerplate(elements: list[_Element], sizes: list[int]) -> Iterable[_Element]:
    """Yield elements marked as boilerplate, except page wrappers and article headers enclosing an ``h1`` or ``main``."""
    landmarks = [element for element in elements if element.tag in ("h1", "main")]
    articles = [element for element in elements if element.tag == "article"]
    dominant_elements = _find_dominant_elements(elements, sizes, 0.5)
    for element in elements:
        if element.tag in _BOILERPLATE_TAGS or element.words & _BOILERPLATE_WORDS:
            names = {element.tag, *element.words}
            in_article = names & {"article", "entry", "post"} or any(
                _encloses(article, element) for article in articles
            )
            is_wrapper = (
                element.tag in ("div", "form", "article")
                and element in dominant_elements
            )
            is_exempt = is_wrapper or "header" in names and in_article
            if not (
                is_exempt
                and any(_encloses(element, landmark) for landmark in landmarks)
            ):
                yield element


def _find_marked_article(elements: list[_Element], sizes: list[int]) -> _Element | None:
    """Return an element spanning the page's ``article`` elements.

    Falls back to the smallest of ``main``, a large element with an article keyword, and a large one with a headline.
    """
    if articles := _find_dominant_elements(
        (element for element in elements if element.tag == "article"), sizes, 0.1
    ):
        return _Element(
            "article",
            frozenset(),
            min(element.first for element in articles),
            articles[-1].end,
        )
    headlines = [
        element for element in elements if element.tag == "h1" and sizes[element.first]
    ]
    large_elements = [
        element
        for element in _find_dominant_elements(elements, sizes, 1 / 3)
        if element.end - element.first > 1
    ]
    candidates = [
        *_find_dominant_elements(
            (element for element in elements if element.tag == "main"), sizes, 0.1
        )[-1:],
        *_find_dominant_elements(
            (element for element in elements if element.words & _ARTICLE_WORDS),
            sizes,
            0.5,
        )[-1:],
        *islice(
            (
                element
                for element in large_elements
                if any(_encloses(element, headline) for headline in headlines)
            ),
            1,
        ),
    ]
    return min(
        candidates, key=lambda element: element.end - element.first, default=None
    )


def _find_main_content(elements: list[_Element], sizes: list[int]) -> _Element | None:
    """Return the innermost element that has either all of the text, or multiple blocks and most of the text."""
    full_text_elements = _find_dominant_elements(elements, sizes, 1 - 1e-12)
    dominant_elements = _find_dominant_elements(elements, sizes, 0.5)
    candidates = (
        element
        for element in dominant_elements
        if element.end - element.first > 1 or element in full_text_elements
    )
    return next(candidates, elements[-1] if elements else None)


def _find_link_lists(
    elements: list[_Element], blocks: list[str], link_chars: list[int]
) -> Iterable[_Element]:
    """Yield elements whose link density exceeds ``_MENU_LINK_DENSITY``."""
    link_cumsum = [0, *accumulate(link_chars)]
    text_cumsum = [0, *accumulate(map(len, blocks))]
    for element in elements:
        first, end = element.first, element.end
        if link_cumsum[end] - link_cumsum[first] > _MENU_LINK_DENSITY * (
            text_cumsum[end] - text_cumsum[first]
        ):
            yield element
