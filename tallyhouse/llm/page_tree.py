"""Parse a page's DOM into the layout nodes used to build a site style tree.

A node is a container element or an element with a class or id. Plain headings, paragraphs and
inline markup are not nodes: their text belongs to the enclosing node. An article is therefore
classified as a whole and keeps any sentences that also appear on other pages.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# HTML tags, grouped by their role in text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dt figcaption legend li p pre summary".split()
)
PLAIN_CONTAINER_TAGS = set("dl figure hgroup ol table td th tr ul".split())
CONTAINER_TAGS = PLAIN_CONTAINER_TAGS | set(
    "article aside center details dialog div fieldset footer form header main menu nav"
    " section".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to an open paragraph.
IMPLICITLY_CLOSED_BY = {
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    "li": {"li"},
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies foot footer masthead menu modal nav navbar navigation newsletter"
    " notice pager pagination popup promo related replies reply share sharing sidebar social"
    " sponsor sponsored subscribe toolbar topbar".split()
)
# Words indicating that a class describes a state or topic, as in "has-sidebar" or "tag-cookies".
QUALIFIER_WORDS = set("category has no tag with without".split())

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS_PATTERN = re.compile(r"\d+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() raises on thousands of digits, and no number this long is a valid code point.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Node:
    """A layout element, whose `path` hash identifies the same layout position on every page.

    `is_plain` marks a list, table or figure with no class or id, as typically found in an article.
    `is_furniture` marks boilerplate. `has_loose_text` is true if the node has text outside any
    paragraph, heading or list item.
    """

    tag: str
    label: str
    parent: "Node | None"
    is_plain: bool = False
    is_furniture: bool = False
    in_article: bool = False
    has_title: bool = False
    has_loose_text: bool = False
    path: int = 0
    place: int = 0
    style: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0


class PageTree(HTMLParser):
    """Parse arbitrary HTML into `nodes` (parents first) and `blocks` of (node, text) pairs."""

    # If more siblings than this share a label, they are merged into one node as list items.
    MOST_COLUMNS = 6

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [Node("", "", None)]
        self.blocks: list[tuple[Node, str]] = []
        # Stack of open elements, as (tag, node that receives the text, whether it is visible).
        self._open = [("", self.nodes[0], True)]
        self._open_tags = Counter()
        self._text: list[str] = []
        self._link_chars = 0
        self.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
        self.close()
        self._end_block()
        self._merge_by_path()
        self._settle_furniture()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in PROSE_TAGS or tag in CONTAINER_TAGS
        if is_block:
            self._end_implied(tag)
        elif tag == "a":
            self.handle_endtag(tag)
        _, node, is_visible = self._open[-1]
        if is_visible and (is_block or tag in ("br", "hr")):
            self._end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return

        attributes = {name: value or "" for name, value in attrs}
        if tag in HEADING_TAGS:
            # A heading's id is a slug of its text (e.g. "cookies") and doesn't reflect the layout.
            attributes.pop("id", None)
        is_visible = (
            is_visible and tag not in NON_RENDERED_TAGS and not _is_hidden(attributes)
        )
        if is_block and is_visible:
            node = self._node_for(tag, attributes, node)
        elif is_visible and attributes:
            is_visible = not _is_boilerplate(tag, attributes, True) or self._is_in(
                "pre", "code"
            )
        if tag == "a" and "href" not in attributes and is_visible:
            return
        self._open.append((tag, node, is_visible))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            innermost, _, is_visible = self._open[-1]
            if is_visible and (innermost in PROSE_TAGS or innermost in CONTAINER_TAGS):
                self._end_block()
            self._open.pop()
            self._open_tags[innermost] -= 1
            if innermost == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            self._text.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![` as the start of a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(start)

    def _is_in(self, *tags: str) -> bool:
        return any(self._open_tags[tag] for tag in tags)

    def _end_implied(self, tag: str) -> None:
        if not self._is_in("button", "noscript", "object", "svg", "template"):
            self.handle_endtag("p")
        while self._open[-1][0] in IMPLICITLY_CLOSED_BY.get(tag, ()):
            self.handle_endtag(self._open[-1][0])

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            tag, node, _ = self._open[-1]
            self.blocks.append((node, text))
            node.has_loose_text |= tag not in PROSE_TAGS and not self._is_in(
                *PROSE_TAGS
            )
            node.chars += len(text)
            node.link_chars += min(self._link_chars, len(text))
        self._text, self._link_chars = [], 0

    def _node_for(self, tag: str, attributes: dict[str, str], parent: Node) -> Node:
        # Strip digits, which identify pages (e.g. "post-17") rather than layout positions.
        names = sorted(
            _DIGITS_PATTERN.sub("", name) for name in _class_and_id_names(attributes)
        )
        label = ".".join(
            [tag, *names, attributes.get("role", ""), attributes.get("itemprop", "")]
        )
        parent.style.append(label)
        node = parent
        if tag in CONTAINER_TAGS or names or "role" in attributes:
            is_boilerplate = _is_boilerplate(tag, attributes, parent.in_article)
            in_article = parent.in_article or _is_article(tag, attributes)
            node = Node(
                tag,
                label,
                parent,
                tag in PLAIN_CONTAINER_TAGS and not names,
                is_boilerplate,
                in_article,
            )
            self.nodes.append(node)
        node.has_title |= tag == "h1"
        return node

    def _merge_by_path(self) -> None:
        """Assign each node a path and merge the nodes that share one.

        Siblings with the same label are distinguished by position and count, unless they form a
        list.
        """
        sibling_counts = Counter((node.parent, node.label) for node in self.nodes)
        seen = Counter()
        nodes_by_path = {self.nodes[0].path: self.nodes[0]}
        for node in self.nodes[1:]:
            key = (node.parent, node.label)
            seen[key] += 1
            position = (
                f"{seen[key]}/{sibling_counts[key]}"
                if sibling_counts[key] <= self.MOST_COLUMNS
                else ""
            )
            node.path = hash_text(f"{node.parent.path} {node.label} {position}")
            node.parent, node.place = nodes_by_path[node.parent.path], len(
                nodes_by_path
            )
            canonical = nodes_by_path.setdefault(node.path, node)
            if canonical is not node:
                canonical.style += node.style
                canonical.chars += node.chars
                canonical.link_chars += node.link_chars
                canonical.has_title |= node.has_title
                canonical.has_loose_text |= node.has_loose_text
        self.nodes = list(nodes_by_path.values())
        self.blocks = [(nodes_by_path[node.path], text) for node, text in self.blocks]

    def _settle_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants, exempting wrappers of the main content."""
        subtree_chars = [node.chars for node in self.nodes]
        has_title = [node.has_title for node in self.nodes]
        has_article = [
            n.tag == "main" or (n.has_title and n.in_article) for n in self.nodes
        ]
        for node in reversed(self.nodes[1:]):
            subtree_chars[node.parent.place] += subtree_chars[node.place]
            has_title[node.parent.place] |= has_title[node.place]
            has_article[node.parent.place] |= has_article[node.place]
        for i, node in enumerate(self.nodes[1:], 1):
            wraps_content = has_article[i] or (
                has_title[i] and 2 * subtree_chars[i] > subtree_chars[0]
            )
            wraps_content &= node.tag not in ("aside", "footer", "header", "nav")
            node.is_furniture = node.parent.is_furniture or (
                node.is_furniture and not wraps_content
            )


def hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def _class_and_id_names(attributes: dict[str, str]) -> list[str]:
    return f"{attributes.get('class', '')} {attributes.get('id', '')}".split()


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _is_article(tag: str, attributes: dict[str, str]) -> bool:
    markers = (tag, attributes.get("role"), attributes.get("itemprop"))
    return not {"article", "main", "articleBody"}.isdisjoint(markers)


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Return whether the element's tag, role, class or id marks it as boilerplate.

    A header only counts outside an article, because an article's header contains its title.
    """
    word_sets = (
        {word.lower() for word in _WORD_PATTERN.findall(name)}
        for name in _class_and_id_names(attributes)
    )
    words = {
        word
        for word_set in word_sets
        if not word_set & QUALIFIER_WORDS
        for word in word_set
    }
    return (
        tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or (tag != "main" and not words.isdisjoint(BOILERPLATE_KEYWORDS))
        or ("header" in (tag, *words) and not in_article)
    )
