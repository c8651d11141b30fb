"""Strip the HTML markup from a web page, producing one line of text per block."""

import html
import re
from collections import Counter
from string import digits
from typing import NamedTuple

# Tags grouped by their role in text extraction. All other tags are treated as inline.
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
_PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _PARAGRAPH_TAGS
    | frozenset(
        "address blockquote body caption dd details dl dt figcaption figure hr html li ol pre summary table th "
        "tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Containers nested deeper than this are treated as plain blocks.
_MAX_LAYOUT_DEPTH = 64

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Words that distinguish an article header from a page header.
_ARTICLE_WORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"""
      <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?][^>]*+>?
    """,
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_INVISIBLE = re.compile(r"display:\s*none|visibility:\s*hidden")
_LABEL_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z0-9]+")
# Modifier labels such as has-sidebar describe an element's context or contents, not the element itself.
_MODIFIER_LABEL = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
# Python rejects very long integer strings, and a reference this long is outside the Unicode range anyway.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#0*+(\d{0,8}+)\d*+(?<=\d{9})")


class Container(NamedTuple):
    """A layout container: its start offset and an optional ``label`` shared by containers of the same kind."""

    position: int
    label: str | None


class Element(NamedTuple):
    """An open element and the state it inherits from its ancestors.

    ``path`` lists the enclosing containers, stopping at the article if there is one. ``furniture`` is the
    offset of the nearest enclosing boilerplate element, such as a menu or ad, or None outside boilerplate.
    """

    tag: str = ""
    block: str = ""
    path: tuple[Container, ...] = ()
    furniture: int | None = None
    in_article: bool = False
    in_main: bool = False
    in_link: bool = False
    unseen: bool = False


class Line(NamedTuple):
    text: str
    link_chars: int
    element: Element
    place: tuple[str | int, ...] = ()


def extract_text_lines(page: str) -> list[Line]:
    """Return a page's visible text blocks in order, with character references decoded and whitespace collapsed."""
    lines: list[Line] = []
    fragments: list[tuple[str, Element]] = []
    stack = [Element()]
    open_tags = Counter()
    position = 0

    def append_text(text: str) -> None:
        if not stack[-1].unseen:
            fragments.append((_unescape_html(text) if "&" in text else text, stack[-1]))

    def flush_line() -> None:
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            link_chars = sum(
                len(" ".join(fragment.split()))
                for fragment, element in fragments
                if element.in_link
            )
            lines.append(Line(text, link_chars, fragments[-1][1]))
        fragments.clear()

    def close_element() -> str:
        open_tags[stack[-1].tag] -= 1
        return stack.pop().tag

    for markup in _MARKUP.finditer(page):
        if markup.start() > position:
            append_text(page[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if fragments and (tag in _BLOCK_TAGS or tag == "br"):
            flush_line()
        if markup["end"]:
            while open_tags[tag] and close_element() != tag:
                pass
        elif (
            tag
            and tag not in _VOID_TAGS
            and not (tag in _NON_TEXT_TAGS and markup["attributes"].endswith("/"))
        ):
            while tag in _BLOCK_TAGS and (
                stack[-1].block in _PARAGRAPH_TAGS
                or stack[-1].block in _IMPLIED_END_TAGS.get(tag, ())
            ):
                close_element()
            stack.append(_open_element(tag, markup["attributes"], stack[-1], position))
            open_tags[tag] += 1
    append_text(page[position:])
    flush_line()
    return lines


def _unescape_html(text: str) -> str:
    return html.unescape(_OVERSIZED_CHAR_REFERENCE.sub(r"&#0\1", text))


def _open_element(
    tag: str, attribute_text: str, parent: Element, position: int
) -> Element:
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attribute_text)
    }
    labels = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    words = {
        word.lower().rstrip(digits)
        for word in _LABEL_WORD.findall(_MODIFIER_LABEL.sub("", labels))
    }
    boilerplate_markers = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    if parent.in_article or parent.in_main or words & _ARTICLE_WORDS:
        boilerplate_markers.discard("header")
    if parent.in_article and tag == "article":
        boilerplate_markers.add("comment")
    is_main = tag == "main" or attributes.get("role") == "main"
    is_boilerplate = (
        bool(boilerplate_markers) and not is_main and tag not in ("html", "body", "h1")
    )
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    is_hidden = "hidden" in attributes or bool(
        _INVISIBLE.search(attributes.get("style", ""))
    )

    path = parent.path
    if (
        (is_article or tag in _CONTAINER_TAGS)
        and not parent.in_article
        and len(path) < _MAX_LAYOUT_DEPTH
    ):
        label = attributes.get("class") or (tag if tag == "section" else None)
        path += (Container(position, None if is_article or tag == "td" else label),)
    return Element(
        tag,
        tag if tag in _BLOCK_TAGS else parent.block,
        path,
        (
            position
            if is_boilerplate and tag in _BLOCK_TAGS
            else None if is_main else parent.furniture
        ),
        parent.in_article or is_article,
        parent.in_main or is_main,
        parent.in_link or (tag == "a" and "href" in attributes),
        parent.unseen
        or is_hidden
        or tag in _NON_TEXT_TAGS
        or (is_boilerplate and tag not in _BLOCK_TAGS and parent.block != "pre"),
    )
