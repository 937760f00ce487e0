"""Tokenize possibly malformed HTML into a flat list of tags and text spans, each labelled with its page zone."""

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Matches comments, elements whose content is never rendered as text, tags, and declarations. Each may be truncated.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe|template)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<[!?][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML element names, grouped by how the tokenizer handles them.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINERS = frozenset("article body div main section td".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = (
    _CONTAINERS
    | _HEADINGS
    | frozenset(
        "address aside blockquote caption center dd details dialog dl dt fieldset figcaption figure footer form "
        "header hgroup hr html legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
_LINK_LIST_ELEMENTS = _BLOCKS - {"p", "h1"}
_IMPLICITLY_CLOSED_BY = {"p": _BLOCKS, "li": {"li"}, "tr": {"tr"}}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th", "tr"}
)
_BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav select svg video".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr header hidden masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Element names and keywords that indicate the article. A header inside it holds the headline and is not boilerplate.
_ARTICLE_WORDS = frozenset("article entry main post story".split())
# Prefixes of class names that describe the page, its topic or its layout rather than the element's role.
_NON_ROLE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-", "overflow-")

ZONES = CORE, INNER, DEEP, REST, LINKS, INSET, FURNITURE = (
    "core inner deep rest links inset furniture".split()
)
KINDS = WORDS, HEADLINE_WORDS, BLOCK_TAG, INLINE_TAG = (
    "words headline_words block_tag inline_tag".split()
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``zone`` is its location relative to the main container, the one with the most non-link text.

    The zones are the main container itself (``CORE``), a container nested one level (``INNER``) or more (``DEEP``)
    inside it, a block with high link density (``LINKS``), boilerplate such as a menu or an advert inside (``INSET``)
    or outside (``FURNITURE``) the main container, and the rest of the page (``REST``).
    """

    name: str
    parent: "Element | None" = None
    block: "Element | None" = None
    attributes: str = ""
    is_furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    has_headline: bool = False
    has_paragraph: bool = False
    words: int = 0
    link_words: int = 0
    zone: str = REST


class Token(NamedTuple):
    """A tag, or a text span of ``count`` words, located at ``html[start:end]``."""

    kind: str
    element: Element
    start: int
    end: int
    count: int


def _extract_roles(name: str, attributes: str) -> set[str]:
    """Return the keywords in an element's class, id and role attributes, plus ``hidden`` if it is not visible."""
    roles = set()
    for key, *value_groups in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(value_groups)
        # Ignore a heading's id, which only repeats its text.
        if key in ("class", "role") or key == "id" and name not in _HEADINGS:
            names = " ".join(
                role
                for role in value.split()
                if not role.startswith(_NON_ROLE_PREFIXES)
            )
            roles.update(map(str.lower, _NAME_PART.findall(names)))
        elif key == "hidden" or key == "style" and _INVISIBLE.search(value):
            roles.add("hidden")
    return roles


def _open_element(name: str, attributes: str, parent: Element) -> Element:
    element = Element(
        name,
        parent,
        parent.block,
        attributes,
        has_headline=name == "h1",
        has_paragraph=name == "p",
    )
    roles = (
        _extract_roles(name, attributes)
        if attributes and name not in ("html", "body", "main")
        else set()
    )
    element.in_link = parent.in_link or name == "a"
    element.in_article = (
        parent.in_article
        or name in _ARTICLE_WORDS
        or bool(roles & _ARTICLE_WORDS - {"main"})
    )
    boilerplate_hints = roles & _BOILERPLATE_WORDS | {name} & _BOILERPLATE_ELEMENTS
    element.is_furniture = bool(
        boilerplate_hints - {"header"} if element.in_article else boilerplate_hints
    )
    if name in _BLOCKS:
        element.block = element
    return element


def _scan(html: str) -> tuple[list[Token], list[Element]]:
    root = current = Element("body")
    root.block, tokens, elements, open_tag_counts, offset = (
        root,
        [],
        [root],
        Counter(),
        0,
    )

    def add_text_token(end: int) -> None:
        text = html[offset:end].strip()
        # Estimate the word count from the length for languages written without spaces.
        count = max(len(text.split()), len(text) // 16)
        current.words += count
        current.link_words += count * current.in_link
        tokens.append(
            Token(
                HEADLINE_WORDS if current.block.name == "h1" else WORDS,
                current,
                offset,
                end,
                count,
            )
        )

    def close_element(name: str) -> Element:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_tag_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    for markup in _MARKUP.finditer(html):
        if markup.start() > offset:
            add_text_token(markup.start())
        _, is_end_tag, name, attributes = markup.groups()
        offset = markup.end()
        if not name:
            continue
        name, element = name.lower(), current
        if is_end_tag:
            element = close_element(name) if open_tag_counts[name] else current
        elif name not in _VOID and (
            name in _BLOCKS or name == "a" or not attributes.endswith("/")
        ):
            while name in _IMPLICITLY_CLOSED_BY.get(current.block.name, ()):
                close_element(current.block.name)
            element = current = _open_element(name, attributes, current)
            elements.append(element)
            open_tag_counts[name] += 1
        tokens.append(
            Token(
                BLOCK_TAG if name in _BLOCKS else INLINE_TAG,
                element,
                markup.start(),
                offset,
                1,
            )
        )
    add_text_token(len(html))
    return tokens, elements


def _wraps_article(element: Element, root: Element) -> bool:
    """Check whether an element such as a form or "sidebar-layout" wraps a headline and most of the non-link text."""
    is_main = (
        element.name == "article"
        or 2 * (element.words - element.link_words) > root.words - root.link_words
    )
    may_wrap = element.name in _CONTAINERS or element.name == "form"
    return may_wrap and element.has_headline and element.has_paragraph and is_main


def _find_main_container(elements: list[Element]) -> Element | None:
    """Sum word counts bottom-up, resolve boilerplate flags, and return the best container by non-link text score."""
    own_word_counts = [element.words - element.link_words for element in elements]
    for element in reversed(elements[1:]):
        element.parent.words += element.words
        element.parent.link_words += element.link_words
        element.parent.has_headline |= element.has_headline
        element.parent.has_paragraph |= element.has_paragraph
    root = elements[0]
    container_of = {None: None}
    scores = Counter()
    titled = set()
    for element, word_count in zip(elements, own_word_counts):
        if element.is_furniture and _wraps_article(element, root):
            element.is_furniture = False
        element.is_furniture |= element is not root and element.parent.is_furniture
        container = container_of[element] = (
            element if element.name in _CONTAINERS else container_of[element.parent]
        )
        if word_count and not element.is_furniture:
            scores[container] += word_count
            if (
                parent_container := container_of[container.parent]
            ) and parent_container.name != "body":
                scores[parent_container] += word_count / 2
            if element.block.name == "h1" and container.has_paragraph:
                titled.add(container)
    return max(
        scores,
        key=lambda el: scores[el] * (3 if el.name == "article" or el in titled else 1),
        default=None,
    )


def _is_article_continuation(element: Element, main: Element) -> bool:
    """Check whether the element is a sibling of ``main`` with the same attributes, as in a multi-part article."""
    return (
        bool(main.attributes)
        and element.parent is main.parent
        and element.attributes == main.attributes
    )


def tokenize(html: str) -> list[Token]:
    """Return the page's tokens in document order, in linear time. Comments, scripts and styles are skipped."""
    tokens, elements = _scan(html)
    main = _find_main_container(elements)
    for element in elements:
        parent_zone = element.parent.zone if element.parent else REST
        if main and (element is main or _is_article_continuation(element, main)):
            element.zone = CORE
        elif element.is_furniture:
            element.zone = (
                INSET if parent_zone in (CORE, INNER, DEEP, INSET) else FURNITURE
            )
        elif (
            element.name in _LINK_LIST_ELEMENTS
            and 3 * element.link_words > 2 * element.words
        ):
            element.zone = LINKS
        elif element.name in _CONTAINERS and parent_zone in (CORE, INNER):
            element.zone = (
                DEEP if parent_zone == INNER else REST if main.name == "body" else INNER
            )
        else:
            element.zone = parent_zone
    return tokens
