"""Parse possibly malformed HTML into text blocks, each with its tag path."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Groups of element names, from the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
INVISIBLE_TAGS = set(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = set("aside button dialog footer form header label menu nav".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set("article body div main section td".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLICITLY_CLOSED_BY = {
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    **dict.fromkeys(["p", *HEADING_TAGS], HEADING_TAGS),
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

# Tokens in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related reply share sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
# Classes such as "has-sidebar" describe the page, not the element.
_STATE_CLASS_PATTERN = re.compile(r"\S*\b(?:has|is|no|with)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class TagPath:
    """The last segment of a path from the root, identified by a block tag and its class, id and role tokens.

    All elements of a page that have the same path share one instance.
    """

    parent: "TagPath | None"
    tag: str
    unseen: bool = False
    furniture: bool = False


@dataclass
class Block:
    """A run of text between block tags, with a count of the characters inside links."""

    path: TagPath
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return the page's tag paths, parents before children, and its visible blocks in document order."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return list(parser.paths.values()), parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open_paths = [TagPath(None, "body")]
        self.paths = {(): self.open_paths[0]}
        self.open_counts = Counter()
        self.blocks = []
        self.block = None
        self.in_link = False

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in attrs}
        if tag == "a":
            self.in_link = "href" in attributes
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return

        labels = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        names = frozenset(
            word.lower()
            for word in _NAME_TOKEN_PATTERN.findall(
                _STATE_CLASS_PATTERN.sub("", labels)
            )
        )
        has_boilerplate_name = tag not in (
            "html",
            "body",
            "main",
        ) and not names.isdisjoint(BOILERPLATE_NAMES)
        is_boilerplate = has_boilerplate_name or tag in BOILERPLATE_TAGS
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        is_invisible = is_hidden or tag in INVISIBLE_TAGS
        if tag in INLINE_TAGS and not (
            is_boilerplate or is_invisible or self.open_counts[tag]
        ):
            return

        if tag not in INLINE_TAGS and tag not in INVISIBLE_TAGS:
            self.block = None
            while self.open_paths[-1].tag == "p" or self.open_paths[
                -1
            ].tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close_innermost()
        segment = (
            self.open_paths[-1],
            tag,
            is_invisible or self.open_paths[-1].unseen,
            is_boilerplate,
        )
        # One form may wrap the whole page while the next is a comment form, so forms never share a path.
        identity = self.getpos() if tag == "form" else names
        self.open_paths.append(
            self.paths.setdefault((*segment, identity), TagPath(*segment))
        )
        self.open_counts[tag] += 1

    def handle_endtag(self, tag):
        self.in_link = self.in_link and tag != "a"
        if self.open_counts[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data):
        path = self.open_paths[-1]
        if path.unseen:
            return
        if self.block is None or self.block.path is not path:
            if data.isspace():
                return
            self.block = Block(path)
            self.blocks.append(self.block)
        self.block.pieces.append(data)
        self.block.link_chars += len(data.strip()) if self.in_link else 0

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def _close_innermost(self) -> str:
        tag = self.open_paths.pop().tag
        self.open_counts[tag] -= 1
        if tag not in INLINE_TAGS and tag not in INVISIBLE_TAGS:
            self.block, self.in_link = None, False
        return tag
