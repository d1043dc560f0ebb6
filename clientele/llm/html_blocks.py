"""Parse HTML, including malformed pages, into text blocks and their tag paths."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tags grouped by their role in a page, based on the HTML standard.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label link "
    "mark meta nobr output picture q rb rp rt ruby s samp small source span strike strong sub sup "
    "time tt u var wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_TABLE_PART_TAGS = {"th", "thead", "tr"}
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
# Tokens in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads adsbygoogle advert advertisement adverts alertdialog breadcrumb breadcrumbs comment "
    "comments complementary contentinfo cookie cookies dialog disqus footer gdpr masthead modal "
    "nav navbar navigation pagination popup sidebar toolbar topbar".split()
)
# Tokens that indicate boilerplate on their own, but also occur in "share-price" or "related-work".
_AMBIGUOUS_NAMES = set(
    "advertising banner consent menu newsletter notice promo recommended related replies reply "
    "share sharing signup social sponsor sponsored subscribe trending widget".split()
)
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
# Modifiers such as "has-sidebar" or "comments-open" describe an element's state, not its role.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with)[-_]\S*|\S+[-_](?:closed|disabled|enabled|open)(?!\S))"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, repr=False)
class TagPath:
    """A group of elements that share the same sequence of tags and classes from the root."""

    tag: str
    parent: "TagPath | None"
    is_furniture: bool = False
    is_doubtful: bool = False
    names: frozenset[str] = frozenset()
    elements: int = 0
    children: dict = field(default_factory=dict)

    def __post_init__(self):
        parent = self.parent
        self.in_article = parent is not None and (
            parent.in_article or parent.tag == "article"
        )
        self.within_doubtful = self.is_doubtful or (
            parent is not None and parent.within_doubtful
        )


@dataclass
class Block:
    """Text between two block boundaries. ``linked`` counts its characters inside links."""

    path: TagPath
    text: str
    linked: int


def parse_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return the visible blocks in document order and all tag paths, parents before children."""
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, whereas HTMLParser may raise an error.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.blocks, parser.paths


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.paths = [TagPath("", None)]
        self._open = [("", self.paths[0], False)]
        self._open_count: Counter = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_custom_inline = "-" in tag and self._open_count["p"]
        is_block = not (tag in _INLINE_TAGS or tag in _IGNORED_TAGS or is_custom_inline)
        if is_block and not self._in_unseen_element():
            self.end_block()
            if tag not in _VOID_TAGS:
                self._close("p")
            while self._open[-1][1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(self._open[-1][1].tag)
        if tag in _VOID_TAGS:
            return
        _, path, hidden = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        if tag == "a":
            # Links cannot nest, so this also ends any unclosed link.
            self._in_link = "href" in attributes
        hidden = hidden or tag in _IGNORED_TAGS or _is_hidden(attributes)
        # Skip this check inside code, where syntax highlighters use classes such as "comment".
        if attributes and not (
            is_block or self._open_count["pre"] or self._open_count["code"]
        ):
            hidden = hidden or _has_boilerplate_name(
                _tokenize_names(attributes.get("class", ""))
            )
        self._open.append(
            (tag, self._step(path, tag, attributes) if is_block else path, hidden)
        )
        self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(data)
            if self._in_link:
                self._linked += len(data.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._open[-1][1], text, min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0

    def _in_unseen_element(self) -> bool:
        return self._open[-1][2] and any(self._open_count[tag] for tag in _IGNORED_TAGS)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, and its unclosed descendants."""
        remaining = self._open_count[tag] - 1
        while self._open_count[tag] > remaining >= 0:
            if self._open[-1][1] is not self._open[-2][1] and not self._open[-1][2]:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._open_count[closed_tag] -= 1
            self._in_link &= closed_tag != "a"

    def _step(self, parent: TagPath, tag: str, attributes: dict[str, str]) -> TagPath:
        classes = _tokenize_names(attributes.get("class", ""))
        # Ignore heading IDs, which are often generated from the heading text.
        element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
        names = classes | _tokenize_names(f"{element_id} {attributes.get('role', '')}")
        if tag == "header" or (
            "header" in names and not _is_content_header(tag, names)
        ):
            in_article = self._open_count["article"] or self._open_count["main"]
            is_structural_boilerplate = not (
                in_article or (names | parent.names) & _ARTICLE_NAMES
            )
        else:
            is_structural_boilerplate = tag in _BOILERPLATE_TAGS
        hint_names = frozenset() if tag in ("html", "body", "main") else names
        hints = is_structural_boilerplate or _has_boilerplate_name(hint_names), bool(
            hint_names & _AMBIGUOUS_NAMES
        )
        key = tag, classes, hints
        if key not in parent.children:
            path_names = frozenset() if tag == "body" else names
            parent.children[key] = TagPath(tag, parent, *hints, path_names)
            self.paths.append(parent.children[key])
        parent.children[key].elements += 1
        return parent.children[key]


def _has_boilerplate_name(names: frozenset[str]) -> bool:
    return bool(names) and (
        names <= _AMBIGUOUS_NAMES or not names.isdisjoint(_BOILERPLATE_NAMES)
    )


def _is_content_header(tag: str, names: frozenset[str]) -> bool:
    """Return whether an element named "header" is a table or section header, not a page header."""
    return (tag in _TABLE_PART_TAGS or tag in HEADING_TAGS) and not names & {
        "page",
        "site",
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden") == "true"
    )
    return has_hidden_attribute or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(
        map(
            str.lower, _NAME_WORD_PATTERN.findall(_MODIFIER_NAME_PATTERN.sub("", names))
        )
    )
