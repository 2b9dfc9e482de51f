"""Parse the visible text of an HTML page into blocks annotated with markup features."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

# Region kinds. FRAME is boilerplate around an article, as is a HEADER outside of an article.
PAGE, MAIN, ARTICLE, FORM, HEADER, FRAME = range(6)

# Block-level, void and raw text elements from the HTML standard.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Elements implicitly closed by the next one with the same tag, and elements with no body text.
SELF_ENDING_TAGS = frozenset("dd dt li td th tr".split())
HIDDEN_TAGS = frozenset("audio button canvas object select svg template video".split())
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
FRAME_TAGS = frozenset("aside dialog footer menu nav".split())
FRAME_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
# Modifiers that cancel a boilerplate keyword in a class name, as in "has-sidebar".
RELATION_WORDS = frozenset("category has no tag with without".split())
# Suffixes that denote a part or position of a boilerplate element, as in "sidebar-left".
PART_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content form icons inner item left "
    "links list posts right section slot stories text thread top unit wrap wrapper".split()
)
# Elements whose id is usually a slug of the heading text.
ANCHOR_TAGS = frozenset("h1 h2 h3 h4 h5 h6 section".split())
# The tag name counts as one of an element's roles, so these are classified even without attributes.
TELLING_TAGS = (
    FRAME_TAGS | FRAME_WORDS | {"article", "doubted", "form", "header", "main"}
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_TELLING_ATTRIBUTE = re.compile("class|hidden|id|role|style")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """Whitespace-normalized text with its tag, innermost region and link density.

    ``doubted`` is set if an enclosing class or id is an ambiguous boilerplate keyword match. Blocks
    share a ``container`` id if all their ancestors have the same tags and classes. ``depth`` is the
    parent's depth, and ``shared_depth`` is the number of ancestors shared with the previous block.
    """

    text: str
    tag: str
    region: int
    doubted: bool
    link_share: float
    container: int
    depth: int
    shared_depth: int


class Region(NamedTuple):
    """An element classified by tag, role, class or id. ``path`` identifies its tag/class path."""

    kind: int
    parent: int
    path: int


class Page(NamedTuple):
    """A page's non-empty blocks in document order, and its regions. Region 0 is the whole page."""

    blocks: list[Block]
    regions: list[Region]


class _Element(NamedTuple):
    """An open element and the state inherited from its ancestors."""

    tag: str = ""
    block: str = "body"
    region: int = 0
    doubted: bool = False
    hidden: bool = False
    path: int = 0
    container: int = 0
    depth: int = 0


def parse(page: str) -> Page:
    """Parse HTML into blocks and regions. Accepts any string and runs in linear time."""
    blocks, text_parts, link_chars, shared_depth = [], [], 0, 0
    stack, open_counts, regions, path_ids = (
        [_Element()],
        defaultdict(int),
        [Region(PAGE, 0, 0)],
        {},
    )

    def flush_block() -> None:
        nonlocal link_chars, shared_depth
        if text := _normalize_whitespace("".join(text_parts)):
            top, link_share = stack[-1], (
                round(link_chars / len(text), 2) if link_chars else 0.0
            )
            markup = top.block, top.region, top.doubted, link_share
            blocks.append(
                Block(text, *markup, top.container, top.depth - 1, shared_depth)
            )
            shared_depth = top.depth
        text_parts.clear()
        link_chars = 0

    def close_element(tag: str) -> None:
        """Close the innermost ``tag`` element, which must be open, and all its descendants."""
        nonlocal shared_depth
        closed_tag = None
        while closed_tag != tag:
            if text_parts and stack[-1].tag in BLOCK_TAGS:
                flush_block()
            closed_tag = stack.pop().tag
            open_counts[closed_tag] -= 1
            if stack[-1].depth < shared_depth:
                shared_depth = stack[-1].depth

    for text, closing, tag, attributes in _scan_tags(page):
        if text and not stack[-1].hidden:
            text_parts.append(html.unescape(text))
            link_chars += len(text_parts[-1].strip()) if open_counts["a"] else 0
        if tag in BLOCK_TAGS and text_parts and not stack[-1].hidden:
            flush_block()
        if tag == "br":
            text_parts.append(" ")
        elif closing:
            if open_counts[tag]:
                close_element(tag)
        elif tag not in VOID_TAGS and not (
            tag in HIDDEN_TAGS and attributes.endswith("/")
        ):
            if open_counts["p"] and tag in BLOCK_TAGS:
                close_element("p")
            if open_counts[tag] and (
                tag == "a" or tag in SELF_ENDING_TAGS and stack[-1].block == tag
            ):
                close_element(tag)
            stack.append(_open_element(stack[-1], tag, attributes, regions, path_ids))
            open_counts[tag] += 1
    flush_block()
    return Page(blocks, regions)


def _normalize_whitespace(text: str) -> str:
    """Trim and collapse whitespace. The fast path relies on no other whitespace being printable."""
    text = text.strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _scan_tags(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield ``(preceding text, slash, tag, attributes)``. Comments become unnamed end tags."""
    pos = 0
    while tag_match := _MARKUP.search(page, pos):
        closing, tag, attributes = tag_match.groups("")
        tag = tag.lower()
        yield page[pos : tag_match.start()], closing if tag else "/", tag, attributes
        pos = tag_match.end()
        if not closing and tag in _RAW_TEXT_END:
            pos = _RAW_TEXT_END[tag].search(page, pos).start()
    yield page[pos:], "/", "", ""


def _open_element(
    parent: _Element,
    tag: str,
    attributes: str,
    regions: list[Region],
    path_ids: dict[tuple, int],
) -> _Element:
    """Build the element for a start tag, updating ``regions`` and ``path_ids`` in place."""
    _, block_tag, region, ambiguous, hidden, path, container, depth = parent
    attributes, kind, attr_values = attributes.lower(), None, {}
    if (
        attributes
        and tag not in ("html", "body")
        and _TELLING_ATTRIBUTE.search(attributes)
    ):
        attr_values = {
            name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)
        }
        hidden |= "hidden" in attr_values or bool(
            _NOT_SHOWN.search(attr_values.get("style", ""))
        )
    if attr_values or tag in TELLING_TAGS:
        roles = {tag, *attr_values.get("role", "").split()}
        if "class" in attr_values:
            roles.update(map(_classify_name, attr_values["class"].split()))
        if "id" in attr_values:
            roles.add(_classify_name(attr_values["id"], is_anchor=tag in ANCHOR_TAGS))
        kind = _kind(roles, regions[region].kind)
        ambiguous = (ambiguous or "doubted" in roles) and kind not in (MAIN, ARTICLE)

    if tag in BLOCK_TAGS:
        block_tag, container, depth = tag, path, depth + 1
        path = path_ids.setdefault(
            (path, tag, attr_values.get("class")), len(path_ids) + 1
        )
    elif kind in (HEADER, FRAME):
        hidden = True
    if kind is not None and not hidden:
        regions.append(Region(kind, region, path))
        region = len(regions) - 1
    hidden |= tag in HIDDEN_TAGS
    return _Element(tag, block_tag, region, ambiguous, hidden, path, container, depth)


def _classify_name(name: str, is_anchor: bool = False) -> str:
    """Return the boilerplate keyword for a class or id: ``doubted`` if ambiguous, empty if none."""
    words = re.findall("[a-z]+", name)
    keywords = [word for word in words if word in FRAME_WORDS or word == "header"]
    if not keywords or not RELATION_WORDS.isdisjoint(words):
        return ""
    is_component = words[0] in keywords and PART_WORDS.issuperset(
        set(words).difference(keywords)
    )
    return (
        keywords[0]
        if is_component or words[-1] in keywords and not is_anchor
        else "doubted"
    )


def _kind(roles: set[str], around: int) -> int | None:
    if "main" in roles:
        return MAIN
    if not (FRAME_TAGS.isdisjoint(roles) and FRAME_WORDS.isdisjoint(roles)):
        return FRAME
    if "header" in roles and around not in (MAIN, ARTICLE):
        return HEADER
    return ARTICLE if "article" in roles else FORM if "form" in roles else None
