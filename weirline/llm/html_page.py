"""Parse HTML into text blocks in nested containers, tolerating malformed markup as browsers do."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh128_hexdigest

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# Tags grouped by role: layout containers, boilerplate, block-level elements and void elements.
_CONTAINER_TAGS = {"article", "center", "div", "main", "td"}
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav object select svg video".split()
)
_BLOCK_TAGS = set(
    """address blockquote body br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4
    h5 h6 hgroup hr li ol p pre section summary table th tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Keywords in class, id and role attributes that indicate boilerplate or article content.
_ADVERT_WORDS = set("ad ads adsense advert adverts advertisement advertising".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    """alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr login masthead
    menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo rail
    recommended related replies reply respond responses share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget widgets""".split()
)
_ARTICLE_WORDS = {
    "article",
    "body",
    "content",
    "entry",
    "main",
    "post",
    "story",
    "text",
}

# Classes with these prefixes, such as "has-sidebar", are modifiers and do not identify an element.
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")

# Replace the path prefix with its hash at each multiple of this depth to bound the path length.
_MAX_PATH_DEPTH = 64


@dataclass(eq=False, slots=True)
class Container:
    """An HTML element that groups text blocks.

    ``path`` lists the tags and classes of the element and its ancestors, with numbers normalized.
    ``frame`` is the innermost enclosing boilerplate container (menu, footer, etc.), which may be
    the element itself. ``blocks`` is the range of block indices it contains. ``runs_on`` is true if
    it has the same tag and classes as its parent and no end tag.
    """

    path: str
    parent: "Container | None" = None
    frame: "Container | None" = None
    hint: float = 1.0
    depth: int = 0
    blocks: range = range(0)
    runs_on: bool = False


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    is_title: bool
    container: Container


@dataclass
class Page:
    """A parsed page. The first container is the root, and ancestors precede their descendants."""

    containers: list[Container] = field(default_factory=lambda: [Container("")])
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    page, text_parts, link_chars = Page(), [], 0
    # The stack holds one (tag, container, skip_text) entry per open element.
    stack, open_tags = [("", page.containers[0], False)], Counter()

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_parts).split()):
            page.blocks.append(
                Block(text, link_chars, open_tags["h1"] > 0, stack[-1][1])
            )
        text_parts.clear()
        link_chars = 0

    def close_element(tag: str) -> None:
        """Close an element and any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, container, _ = stack[-1]
            owns_container = len(stack) == 1 or container is not stack[-2][1]
            if owns_container or closed_tag in _BLOCK_TAGS:
                flush_block()
            if owns_container:
                container.blocks = range(container.blocks.start, len(page.blocks))
                container.runs_on = container.runs_on and closed_tag != tag
            stack.pop()
            open_tags[closed_tag] -= 1

    def open_element(tag: str, attributes: str) -> None:
        is_block = (
            tag in _BLOCK_TAGS or tag in _CONTAINER_TAGS or tag in _BOILERPLATE_TAGS
        )
        if is_block:
            flush_block()
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        if is_block and open_tags["p"]:
            close_element("p")
        if tag in ("a", "li", "td", "dd", "dt") and stack[-1][0] == tag:
            close_element(tag)
        container = stack[-1][1]
        segment, is_boilerplate, hint = (
            _classify_element(tag, attributes) if is_block else ("", False, 1)
        )
        # A header inside an article contains its title, so it is not boilerplate.
        is_boilerplate = is_boilerplate and not (
            tag == "header" and open_tags["article"]
        )
        if is_boilerplate or tag in _CONTAINER_TAGS or hint > 1:
            block_range = range(len(page.blocks), len(page.blocks))
            path = _build_child_path(container, segment)
            depth = container.depth + 1
            matches_parent = container.path.endswith(f"/{segment}")
            container = Container(
                path,
                container,
                container.frame,
                hint,
                depth,
                block_range,
                matches_parent,
            )
            container.frame = container if is_boilerplate else container.frame
            page.containers.append(container)
        skip_text = stack[-1][2] or (not is_block and _is_hidden_or_advert(attributes))
        stack.append((tag, container, skip_text))
        open_tags[tag] += 1

    tokens = [None, None, None, None, *_MARKUP_PATTERN.split(html)]
    for slash, tag, attributes, text in zip(*(tokens[n::5] for n in range(1, 5))):
        if tag and not slash:
            open_element(tag.lower(), attributes)
        elif tag and open_tags[tag.lower()]:
            close_element(tag.lower())
        if text and not stack[-1][2]:
            text_parts.append(unescape(text))
            link_chars += len(text_parts[-1].strip()) if open_tags["a"] else 0
    close_element("")
    return page


def _build_child_path(parent: Container, segment: str) -> str:
    at_depth_limit = parent.depth > 0 and parent.depth % _MAX_PATH_DEPTH == 0
    prefix = xxh128_hexdigest(parent.path.encode()) if at_depth_limit else parent.path
    return f"{prefix}/{segment}"


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, float]:
    """Return an element's path segment, boilerplate flag and content hint (a score multiplier)."""
    names, is_hidden = _parse_attributes(attributes)
    words = _tokenize_names(names)
    is_content = not words.isdisjoint(_ARTICLE_WORDS)
    has_boilerplate_hint = not words.isdisjoint(_BOILERPLATE_WORDS) or (
        "header" in words and not is_content
    )
    # Extra classes on the article element are only modifiers, as in "post comments-open".
    is_article = tag == "main" or (
        tag == "article" and not _ARTICLE_WORDS.isdisjoint(names)
    )
    has_boilerplate_hint = has_boilerplate_hint and not (
        is_article and _BOILERPLATE_WORDS.isdisjoint(names)
    )
    is_boilerplate = tag != "body" and (
        tag in _BOILERPLATE_TAGS or is_hidden or has_boilerplate_hint
    )
    can_hold_article = tag in _CONTAINER_TAGS or tag == "section"
    hint = {"article": 2.5, "main": 1.3}.get(
        tag, 1.2 if is_content and can_hold_article else 1.0
    )
    segment = ".".join([tag, *sorted({re.sub("[0-9]+", "#", name) for name in names})])
    return segment[:200], is_boilerplate, hint


@lru_cache(maxsize=1024)
def _is_hidden_or_advert(attributes: str) -> bool:
    """Return whether an inline element is hidden or an advert."""
    names, is_hidden = _parse_attributes(attributes)
    return is_hidden or not _ADVERT_WORDS.isdisjoint(_tokenize_names(names))


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's class, id and role names (without modifiers) and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    style = values.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in values or "display:none" in style or "visibility:hidden" in style
    )
    return [
        name for name in names if not name.startswith(_MODIFIER_PREFIXES)
    ], is_hidden


def _tokenize_names(names: list[str]) -> set[str]:
    return {
        word.lower()
        for name in names
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
    }
