"""Parse the elements and text of an HTML page, recovering from omitted and misnested end tags as browsers do."""

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from html import unescape

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
# Matches text, a raw text element, a tag, a comment or a declaration. Any token may be truncated.
_TOKEN_RE = re.compile(
    rf"""(?P<text>[^<]++|<(?![a-z!?/])|</\Z)
      | <(?P<raw>script|style|title|textarea|xmp|iframe|noembed|noframes|noscript)(?=[\s/>]){_ATTRIBUTES_PATTERN}>?
        (?P<content>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})(?P<complete>>?)
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_LONG_ENTITY_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Exclude the four control characters that Python treats as whitespace but Unicode does not.
_WHITESPACE_RE = re.compile(r"[^\S\x1c-\x1f]+")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_BLOCK_TAGS = """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table ul""".split()
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
# Scope boundaries: a tag inside one of these elements cannot close an element outside it.
_SCOPE_TAGS = ("table", "template", "object", "marquee")
# Maps each start tag to the open elements it implicitly closes, and the scope boundaries that prevent this.
_IMPLIED_END_TAGS = {tag: [(("p",), ("button",))] for tag in _BLOCK_TAGS}
_IMPLIED_END_TAGS["li"].append((("li",), ("ul", "ol", "menu")))
_IMPLIED_END_TAGS["dd"].append((("dd", "dt"), ("dl",)))
_IMPLIED_END_TAGS["dt"].append((("dd", "dt"), ("dl",)))
_IMPLIED_END_TAGS["button"] = [(("button",), ())]
_IMPLIED_END_TAGS["option"] = [(("option",), ("select",))]
# The ancestors each table part requires below the table. A missing one defaults to the first allowed tag.
_TABLE_SECTION_TAGS = ("tbody", "thead", "tfoot")
_IMPLIED_PARENT_TAGS = {
    "td": (_TABLE_SECTION_TAGS, ("tr",)),
    "th": (_TABLE_SECTION_TAGS, ("tr",)),
    "tr": (_TABLE_SECTION_TAGS,),
}
_IMPLIED_PARENT_TAGS |= dict.fromkeys((*_TABLE_SECTION_TAGS, "caption", "colgroup"), ())
# Elements that an inline element's end tag cannot close.
_STRUCTURAL_TAGS = frozenset(
    [*_BLOCK_TAGS, *_IMPLIED_PARENT_TAGS, *_SCOPE_TAGS, "button", "select"]
)
_END_TAG_SCOPE_BOUNDARIES = {"p": ("button",), "li": ("ul", "ol")}


def _decode_entities(text: str) -> str:
    # Truncate long numeric entities: int() rejects thousands of digits, and eight already exceed the last code point.
    return unescape(_LONG_ENTITY_RE.sub(r"&#\1", text)) if "&" in text else text


def _extract_id(attributes: str) -> str | None:
    ids = (
        "".join(values)
        for name, *values in _ATTRIBUTE_RE.findall(attributes)
        if name.lower() == "id"
    )
    return next(map(_decode_entities, ids), None)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with its contents stored as index ranges into the page's element and text lists."""

    tag: str
    first_element: int
    first_text: int
    end_element: int | None = None
    end_text: int | None = None


class PageOutline:
    """The elements of a page in document order. Accepts any input and parses it in linear time.

    `by_id` maps each of the requested `ids` to its first matching element. Parsing stops once they are all closed.
    """

    def __init__(self, html: str, ids: Collection[str]):
        self.by_id: dict[str, Element] = {}
        self._unseen = set(ids)
        self._elements: list[Element] = []
        self._texts: list[str] = []
        self._open: list[Element] = []
        self._depths: dict[str, list[int]] = defaultdict(lambda: [-1])
        self._structural_depths = [-1]
        for token in _TOKEN_RE.finditer(html):
            text, raw_tag, content, slash, tag, attributes, closing_bracket = (
                token.groups("")
            )
            if text:
                self._texts.append(_decode_entities(text))
            elif closing_bracket and slash:
                self._end(tag.lower())
                if not self._unseen and all(
                    element.end_element for element in self.by_id.values()
                ):
                    break
            elif closing_bracket:
                self._start(tag.lower(), attributes)
            elif raw_tag.lower() in ("title", "textarea"):
                self._texts.append(_decode_entities(content))
            elif raw_tag.lower() == "xmp":
                self._texts.append(content)

    def within(self, parent: Element, *tags: str) -> list[Element]:
        """Return the elements under `parent` that match `tags` as a CSS descendant selector, in document order."""
        matches = [parent]
        for tag in tags:
            subtrees = (
                self._elements[ancestor.first_element : ancestor.end_element]
                for ancestor in matches
            )
            matches = list(
                {
                    element: None
                    for subtree in subtrees
                    for element in subtree
                    if element.tag == tag
                }
            )
        return matches

    def text(self, element: Element) -> str:
        """Return the element's text content, with whitespace collapsed and trimmed."""
        return _WHITESPACE_RE.sub(
            " ", "".join(self._texts[element.first_text : element.end_text])
        ).strip(" ")

    def _start(self, tag: str, attributes: str) -> None:
        table_depth = self._depths["table"][-1]
        if tag in _IMPLIED_PARENT_TAGS:
            if table_depth <= self._depths["template"][-1]:
                return
            self._open_parents(tag, table_depth)
        elif tag == "table" and table_depth > self._innermost("td", "th", "caption"):
            self._close_from(table_depth)
        elif tag in ("a", "nobr"):
            self._end(tag)
        else:
            for tags_to_close, boundary_tags in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_unless_shielded(
                    self._innermost(*tags_to_close), boundary_tags
                )
            if (
                tag in _HEADING_TAGS
                and self._open
                and self._open[-1].tag in _HEADING_TAGS
            ):
                self._close_from(len(self._open) - 1)
        element = self._push(tag)
        should_check_id = (
            attributes and self._unseen and self._depths["template"][-1] < 0
        )
        if should_check_id and (element_id := _extract_id(attributes)) in self._unseen:
            self._unseen.remove(element_id)
            self.by_id[element_id] = element
        if tag in _VOID_TAGS:
            self._close_from(len(self._open) - 1)

    def _end(self, tag: str) -> None:
        depth = (
            self._innermost(*_HEADING_TAGS)
            if tag in _HEADING_TAGS
            else self._depths[tag][-1]
        )
        if depth < 0 or tag in ("body", "html"):
            return
        if depth >= self._structural_depths[-1] or tag == "template":
            self._close_from(depth)
        elif tag in _STRUCTURAL_TAGS:
            self._close_unless_shielded(depth, _END_TAG_SCOPE_BOUNDARIES.get(tag, ()))
        elif tag in _FORMATTING_TAGS and depth > self._innermost(*_SCOPE_TAGS):
            self._end_before_block(depth)

    def _close_unless_shielded(
        self, depth: int, boundary_tags: tuple[str, ...]
    ) -> None:
        if depth >= 0 and depth >= self._innermost(*_SCOPE_TAGS, *boundary_tags):
            self._close_from(depth)

    def _end_before_block(self, depth: int) -> None:
        """Close a formatting element at the start of the first open block inside it. The blocks stay open."""
        self._close_from(self._structural_depths[-1] + 1)
        element = self._open[depth]
        block = self._open[
            self._structural_depths[bisect(self._structural_depths, depth)]
        ]
        element.end_element, element.end_text = (
            block.first_element - 1,
            block.first_text,
        )
        self._depths[element.tag].pop()

    def _open_parents(self, tag: str, depth: int) -> None:
        for allowed_tags in _IMPLIED_PARENT_TAGS[tag]:
            depth += 1
            if depth >= len(self._open) or self._open[depth].tag not in allowed_tags:
                self._close_from(depth)
                self._push(allowed_tags[0])
        self._close_from(depth + 1)

    def _innermost(self, *tags: str) -> int:
        return max(self._depths[tag][-1] for tag in tags)

    def _push(self, tag: str) -> Element:
        element = Element(tag, len(self._elements) + 1, len(self._texts))
        self._depths[tag].append(len(self._open))
        if tag in _STRUCTURAL_TAGS:
            self._structural_depths.append(len(self._open))
        self._elements.append(element)
        self._open.append(element)
        return element

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            if element.end_element:
                continue
            if element.tag in _STRUCTURAL_TAGS:
                self._structural_depths.pop()
            if element.tag == "template":
                del (
                    self._elements[element.first_element :],
                    self._texts[element.first_text :],
                )
            element.end_element, element.end_text = len(self._elements), len(
                self._texts
            )
            self._depths[element.tag].pop()
