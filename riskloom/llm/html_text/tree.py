"""Parse HTML into an element tree, inferring omitted optional tags."""

import re
from dataclasses import dataclass, field
from html import unescape

# Elements nested deeper than this become siblings, as in browsers. Their text is preserved.
MAX_DEPTH = 100


def tag_set(names: str) -> frozenset[str]:
    """Build a set from whitespace-separated tag names."""
    return frozenset(names.split())


# Element categories from the HTML standard.
VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption tr")
CONTAINER_TAGS = tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li listing main nav p pre search section summary table xmp"
)
BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | LIST_TAGS

_DOCUMENT_TAGS = tag_set("body head html")
_FOREIGN_TAGS = tag_set("math svg")
_TABLE_SCOPE = tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELL_TAGS | tag_set("button caption object")
_ITEM_SCOPE = _SCOPE | BLOCK_TAGS - tag_set("address div p")
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (tag_set("a"), _INLINE_SCOPE),
    "li": (tag_set("li"), _ITEM_SCOPE),
    "tr": (tag_set("caption tr"), _TABLE_SCOPE),
    **dict.fromkeys(tag_set("dd dt"), (tag_set("dd dt"), _ITEM_SCOPE)),
    **dict.fromkeys(tag_set("optgroup option"), (tag_set("option"), tag_set("select"))),
    **dict.fromkeys(tag_set("rp rt"), (tag_set("rp rt"), tag_set("ruby"))),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _INLINE_SCOPE)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | tag_set("caption"), _TABLE_SCOPE)),
    **dict.fromkeys(
        ROW_GROUP_TAGS, (ROW_GROUP_TAGS | tag_set("caption"), _TABLE_SCOPE)
    ),
}
# Table part -> (parent to insert if none is open, valid parents).
_IMPLIED_PARENTS = {
    "tr": ("tbody", ROW_GROUP_TAGS),
    **dict.fromkeys(CELL_TAGS, ("tr", tag_set("tr"))),
}

# Possessive quantifiers and matching up to the end of input keep the scan linear on malformed HTML.
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{32,}+;?")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


class HtmlTree:
    """A parsed HTML document with its ``root`` element and ``title``."""

    def __init__(self):
        self.root = Element("body")
        self.title: str | None = None
        self._open = [self.root]

    def add_text(self, text: str) -> None:
        parent = self._open[-1]
        if "&" in text and parent.tag != "xmp":
            text = unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text))
        if (
            parent.tag == "title"
            and self.title is None
            and not self._depth_of(_FOREIGN_TAGS)
        ):
            self.title = " ".join(text.split())
        parent.children.append(text)

    def start(
        self, tag: str, attributes: dict[str, str], is_self_closing: bool = False
    ) -> None:
        if (
            tag in _DOCUMENT_TAGS
            or tag in TABLE_PART_TAGS
            and not self._depth_of(_TABLE_SCOPE)
        ):
            return
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _IMPLIED_PARENTS:
            default_parent, valid_parents = _IMPLIED_PARENTS[tag]
            if not self._depth_of(valid_parents, _TABLE_SCOPE):
                self.start(default_parent, {})
        del self._open[MAX_DEPTH:]
        element = Element(tag, attributes)
        self._open[-1].children.append(element)
        self._open.append(element)
        if tag in VOID_TAGS or is_self_closing and self._depth_of(_FOREIGN_TAGS):
            self._open.pop()

    def end(self, tag: str) -> None:
        if tag == "br" or tag == "p" and not self._depth_of(("p",), _SCOPE):
            self.start(tag, {})
        if tag in TABLE_PART_TAGS or tag == "table":
            self._close((tag,), _TABLE_SCOPE)
        else:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                () if tag == "template" else _SCOPE,
            )

    def is_in_raw_text(self) -> bool:
        return self._open[-1].tag in RAW_TEXT_TAGS

    def _depth_of(self, target_tags, scope=()) -> int:
        """Return the depth of the innermost open element in scope that matches ``target_tags``, or 0 if none."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in target_tags:
                return depth
            if tag in scope:
                break
        return 0

    def _close(self, target_tags, scope) -> None:
        if depth := self._depth_of(target_tags, scope):
            del self._open[depth:]


def parse(page: str) -> HtmlTree:
    """Parse an HTML string into a tree, tolerating malformed markup."""
    page = page.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    tree, position = HtmlTree(), 0
    while markup := _MARKUP_PATTERN.search(page, position):
        if markup.start() > position:
            tree.add_text(page[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attribute_text = markup.groups()
        if is_end_tag:
            tree.end(tag.lower())
        elif tag:
            attribute_matches = reversed(_ATTRIBUTE_PATTERN.findall(attribute_text))
            attributes = {
                name.lower(): "".join(value) for name, *value in attribute_matches
            }
            tree.start(tag.lower(), attributes, attribute_text.endswith("/"))
            if tree.is_in_raw_text():
                position = (
                    _RAW_TEXT_END_PATTERNS[tag.lower()].search(page, position).start()
                )
                tree.add_text(page[markup.end() : position])
    if position < len(page):
        tree.add_text(page[position:])
    return tree
