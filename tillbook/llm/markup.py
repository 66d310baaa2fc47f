"""Cut a web page into blocks of text, and hash the element subtrees around them. For use inside tasks.

One pass over the tags, without recursion, that closes omitted end tags and ignores stray ones.
"""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import xxhash

# Elements by what they mean for a page's text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button canvas dialog footer form menu nav object select svg template".split()
)
_CLOSED_BY = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Words in a class, id or role that name something other than the article.
_BOILERPLATE_WORDS = (
    "ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    "dialog|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|"
    "sidebar|social|sponsored|subscribe"
)

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?[a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?"""
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Names such as "has-sidebar" and "category-social" describe the article or the layout around it.
_LAYOUT_NAME = re.compile(r"(?<![a-z])(?:has|with|no|and|category|tag)[-_]\S*")
_BOILERPLATE_NAME = re.compile(rf"(?<![a-z])(?:{_BOILERPLATE_WORDS})(?![a-z])")

UNMARKED, MAIN, ARTICLE = range(3)


class Block(NamedTuple):
    """A block's `text`, the `region` that the markup puts it in, and whether it is `mostly_links`."""

    text: str
    region: int
    mostly_links: bool


class Subtree(NamedTuple):
    """A block element: a `digest` of its tags and text, and its blocks from `start` up to `end`."""

    digest: bytes
    start: int
    end: int


class _Element(NamedTuple):
    name: str
    region: int
    hidden: bool
    in_link: bool
    block_depth: int
    first_block: int
    first_part: int


def _classify_element(name: str, attributes: str, parent: _Element) -> tuple[int, bool]:
    """An element's region, and whether it is furniture by its tag, its attributes or its parent."""
    given = dict(_ATTRIBUTE.findall(attributes.lower())) if attributes else {}
    if name == "main" or "main" in given.get("role", ""):
        return max(parent.region, MAIN), False
    region = ARTICLE if name == "article" else parent.region
    if (
        parent.hidden
        or name in _BOILERPLATE_TAGS
        or name == "header"
        and region != ARTICLE
    ):
        return region, True
    if not given or name in ("html", "body"):
        return region, False
    names = _LAYOUT_NAME.sub(
        "", " ".join(given.get(key, "") for key in ("class", "id", "role"))
    )
    invisible = "hidden" in given or "display:none" in given.get("style", "").replace(
        " ", ""
    )
    return (
        region,
        invisible
        or bool(_BOILERPLATE_NAME.search(names))
        or "header" in names
        and region != ARTICLE,
    )


class Page:
    """The `blocks` of a page in order, and the `subtrees` that hold any. Declared furniture is in neither."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("", UNMARKED, False, False, 0, 0, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[bytes] = []
        self._texts: list[str] = []
        self._linked = 0
        tokens = [None, None, None, *_MARKUP.split(html)]
        for tag, attributes, text in zip(tokens[1::4], tokens[2::4], tokens[3::4]):
            if tag and tag[0] == "/":
                self._end(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text and not self._open[-1].hidden:
                self._texts.append(unescape(text))
                self._linked += (
                    len(self._texts[-1].strip()) if self._open[-1].in_link else 0
                )
        self._close(1)
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(text, self._open[-1].region, self._linked > 0.7 * len(text))
            )
            self._parts.append(text.encode())
        self._texts, self._linked = [], 0

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
            while self._open[self._open[-1].block_depth].name in _CLOSED_BY.get(
                name, ("p",)
            ):
                self._close(self._open[-1].block_depth)
        if name in _VOID_TAGS or name == "svg" and attributes.endswith("/"):
            return
        parent, depth = self._open[-1], len(self._open)
        place = (
            depth if name in _BLOCK_TAGS else parent.block_depth,
            len(self.blocks),
            len(self._parts),
        )
        self._open.append(
            _Element(
                name,
                *_classify_element(name, attributes, parent),
                parent.in_link or name == "a",
                *place,
            )
        )
        self._depths[name].append(depth)

    def _end(self, name: str) -> None:
        depths = self._depths[name]
        if depths and (
            name in _BLOCK_TAGS
            or name in _BOILERPLATE_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close(depths[-1])

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            if element.name in _BLOCK_TAGS:
                self._end_block()
                if len(self.blocks) > element.first_block:
                    content = [
                        element.name.encode(),
                        *self._parts[element.first_part :],
                    ]
                    digest = xxhash.xxh3_64_digest(b"\0".join(content))
                    self._parts[element.first_part :] = [digest]
                    self.subtrees.append(
                        Subtree(digest, element.first_block, len(self.blocks))
                    )
            self._depths[self._open.pop().name].pop()
