"""Parse an HTML page into text blocks, each linked to its enclosing element."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Block-level tags start a new line. Text block tags are the subset used within body text.
_TEXT_BLOCK_TAGS = frozenset(
    """blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre summary
    table tbody tfoot thead tr ul""".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | frozenset(
    """address article aside body center details dialog div fieldset footer form header html legend
    main menu nav search section td th""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Emphasis tags are often unclosed or misnested, and do not affect block structure.
_EMPHASIS_TAGS = frozenset("b big em font i s strike strong tt u".split())

# Raw text tags contain no markup; skipped tags contain text that is never treated as prose.
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "iframe",
    "noscript",
    "noembed",
    "noframes",
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label object rp select svg template video".split()
)

# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Page roles inferred from tags, ARIA roles and the words in class names and ids.
_CONTENT_ROLES = {"article", "main"}
_ROLE_BY_TAG = {
    "article": "article",
    "main": "main",
    **dict.fromkeys("aside dialog footer menu nav search".split(), "chrome"),
    "header": "header",
    "form": "form",
}
_ROLE_BY_WORD = {
    **dict.fromkeys("article articlebody entry post prose story".split(), "article"),
    **dict.fromkeys(("content", "main"), "main"),
    **dict.fromkeys("header hdr head masthead top".split(), "header"),
    **dict.fromkeys(
        """ad ads adv advert advertisement adverts advertising alert alertdialog banner breadcrumb
        breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright
        crumbs dialog disclaimer discussion disqus foot footer ftr gdpr legal login menu modal nav
        navbar navigation newsletter notice pager pagination popup promo promoted recommended related
        replies reply respond responses share sharing side sidebar signup social sponsor sponsored
        subscribe tags teaser toolbar topbar trending widget widgets""".split(),
        "chrome",
    ),
}

# Headings that mark the end of an article, in English, German, French and Spanish.
_END_OF_ARTICLE = re.compile(
    r"""[\d\W]*(?:
        (?:reader\W*s?\W*)?comments? | replies | responses | leave\ a\ (?:comment|reply)
        | related(?:\ (?:articles|links|posts|stories))? | kommentare | commentaires | comentarios
    )[\d\W]*""",
    re.IGNORECASE | re.VERBOSE,
)

# Modifier and taxonomy classes (e.g. "has-sidebar") that do not indicate the element's own role.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
        | (?P<raw>{"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
        | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM tree node. ``parts`` holds its own page roles and those inherited from its ancestors."""

    tag: str
    class_names: str = ""
    parent: "Element | None" = None
    depth: int = 0
    parts: frozenset[str] = frozenset()
    region: "Element | None" = None
    has_blocks: bool = False
    has_title: bool = False
    chars: int = 0

    def child(self, tag: str, class_names: str, roles: frozenset[str]) -> "Element":
        region = self.region if self.tag in _TEXT_BLOCK_TAGS else self
        return Element(
            tag, class_names, self, self.depth + 1, roles, region, has_title=tag == "h1"
        )

    @property
    def container(self) -> "Element":
        """The container element that this element's text is grouped under."""
        is_standalone = (
            self.has_blocks or (self.parts - self.parent.parts) & _CONTENT_ROLES
        )
        return (
            self if is_standalone and self.tag not in _TEXT_BLOCK_TAGS else self.region
        )


@dataclass(slots=True)
class TextBlock:
    text: str
    link_share: float
    element: Element

    @property
    def unlinked_chars(self) -> float:
        return len(self.text) * (1 - self.link_share)


def parse_text_blocks(html: str) -> list[TextBlock]:
    """Return visible text blocks in document order, with entities decoded and whitespace collapsed.

    Malformed HTML is handled much as in browsers: unmatched end tags are ignored, unclosed elements
    end with their parent, and an unterminated comment, script or tag runs to the end of the page.
    """
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(html[position:])
    parser.end_block()
    _propagate_roles(parser.elements, parser.blocks)
    return parser.blocks


def tree_distance(first: Element, second: Element, limit: int) -> int:
    """Return the path length between two block elements, capped at ``limit``."""
    distance = 0
    while first is not second and distance < limit:
        first, second = (
            (first.parent, second)
            if first.depth > second.depth
            else (first, second.parent)
        )
        distance += 1
    return distance


class _PageParser:
    """Track the open elements and the current text block while parsing a page."""

    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self.element = Element("", has_blocks=True)
        self.elements: list[Element] = []
        self.open_tags: list[tuple[str, bool]] = []
        self.open_counts: Counter[str] = Counter()
        self.hidden = 0
        self.pieces: list[str] = []
        self.linked = 0

    def add_text(self, text: str) -> None:
        if text and not self.hidden:
            self.pieces.append(text := unescape(_LONG_REFERENCE.sub(r"&#\1", text)))
            if self.open_counts["a"]:
                self.linked += len(text.strip())

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(
                    TextBlock(text, min(self.linked / len(text), 1), self.element)
                )
            self.pieces, self.linked = [], 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
            self.element.has_blocks = True
        is_self_closing = raw_attributes == "/" or raw_attributes.endswith(
            ('"/', "'/", " /")
        )
        if (
            tag in _VOID_TAGS
            or tag in _EMPHASIS_TAGS
            or (is_self_closing and tag not in _BLOCK_TAGS)
        ):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        if tag == "a" and "href" not in attributes:
            return
        roles = _infer_roles(tag, attributes)
        if tag in _BLOCK_TAGS:
            while self.element.tag in ("p", *_CLOSED_BY.get(tag, ())):
                self.close(self.element.tag)
            self.element = self.element.child(tag, attributes.get("class", ""), roles)
            self.elements.append(self.element)
        is_hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDING_STYLE.search(attributes.get("style", "")) is not None
            or (
                tag not in _BLOCK_TAGS
                and "chrome" in roles
                and not self.open_counts["pre"]
            )
        )
        self.open_tags.append((tag, is_hidden))
        self.open_counts[tag] += 1
        self.hidden += is_hidden

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self.open_counts[tag]:
            closed_tag, is_hidden = self.open_tags.pop()
            self.open_counts[closed_tag] -= 1
            self.hidden -= is_hidden
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
                self.element = self.element.parent
            if closed_tag == tag:
                return


def _propagate_roles(elements: list[Element], blocks: list[TextBlock]) -> None:
    """Propagate each element's roles to its descendants. Page wrappers keep only content roles.

    Regardless of its name, an element is a page wrapper if it contains the main element, or the title
    and most of the text. After a heading such as "Comments", the rest of its parent is marked as chrome.
    """
    for block in blocks:
        block.element.chars += len(block.text)
    total_chars = sum(len(block.text) for block in blocks)
    main_ancestors = set()
    for element in reversed(elements):
        element.parent.chars += element.chars
        element.parent.has_title |= element.has_title
        if element in main_ancestors or (
            element.has_title and 2 * element.chars > total_chars
        ):
            element.parts &= _CONTENT_ROLES
        if element in main_ancestors or element.tag == "main":
            main_ancestors.add(element.parent)

    headings = (
        block for block in blocks if block.element.tag in ("h2", "h3", "h4", "h5", "h6")
    )
    end_markers = {
        block.element for block in headings if _END_OF_ARTICLE.fullmatch(block.text)
    }
    ended_parents = set()
    for element in elements:
        if element in end_markers:
            ended_parents.add(element.parent)
        element.parts |= element.parent.parts | (
            {"chrome"} if element.parent in ended_parents else set()
        )


def _infer_roles(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    roles = {_ROLE_BY_TAG.get(tag)}
    if attributes and tag not in ("html", "body", "main"):
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        words = _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))
        roles.update(_ROLE_BY_WORD.get(word.lower()) for word in words)
    roles.discard(None)
    return frozenset(roles - _CONTENT_ROLES if "chrome" in roles else roles)
