"""Parse a web page into text blocks and candidate containers for its main content.

The parser tolerates malformed markup like a browser does, and runs in one pass without building a DOM.
*Boilerplate* (tracked in the ``furniture`` fields) is any element whose tag, role or class marks it
as non-article content.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
CONTAINER_TAGS = frozenset("article center div main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form header hgroup "
        "hr li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
FORMATTING_TAGS = frozenset("b big code em font i s small strike strong tt u".split())
IMPLIED_TAGS = frozenset("body head html".split())

# For elements with optional end tags: maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Keywords in a role, class or id that indicate boilerplate, and class prefixes that only describe a state or topic.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies search share sidebar social sponsor sponsored subscribe toolbar".split()
)
MODIFIER_PREFIXES = frozenset("category has is no tag with without".split())

# Text is discounted for each container between it and the one being scored, which favors the innermost one.
NESTING_DECAY = 0.75
LINK_PENALTY = 2
TAG_WEIGHTS = {"article": 2.5, "main": 1.5}
BOILERPLATE_WEIGHT = 0.05

# Paths are truncated to this many trailing characters, regardless of nesting depth.
MAX_PATH_LENGTH = 400

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in NON_RENDERED_TAGS
}


@dataclass
class Container:
    path: str
    # Index range of the container's blocks in the page's block list.
    start: int
    end: int = 0
    # Boilerplate nesting depth. Blocks with a greater depth are excluded from the container's text.
    furniture: int = 0
    weight: float = 1.0
    prose: float = 0.0

    @property
    def score(self) -> float:
        return self.prose * self.weight


@dataclass
class Outline:
    # The text and boilerplate nesting depth of each block.
    blocks: list[tuple[str, int]] = field(default_factory=list)
    containers: list[Container] = field(default_factory=list)

    def best(self) -> Container | None:
        """Return the highest-scoring container (the first on ties), or None if no score is positive."""
        best = max(self.containers, key=lambda container: container.score)
        return best if best.score > 0 else None

    def text(self, content_paths: list[str]) -> str:
        """Extract the text under the first of ``content_paths`` that exists in the page.

        The path of the page's best container is used instead if it is listed, or if no listed path exists.
        """
        best_container = self.best()
        page_paths = {container.path for container in self.containers}
        paths = [path for path in content_paths if path in page_paths]
        if best_container and (best_container.path in paths or not paths):
            paths = [best_container.path]
        selected = [
            container for container in self.containers if container.path in paths[:1]
        ]
        # Containers that share a class are parts of one article. Generic classless ones may be unrelated.
        if selected and selected[0].path.rpartition(">")[2] in CONTAINER_TAGS - {
            "article",
            "section",
        }:
            selected = [max(selected, key=lambda container: container.score)]

        texts, next_block = [], 0
        for container in selected:
            blocks = self.blocks[max(container.start, next_block) : container.end]
            texts += [
                text
                for text, boilerplate_depth in blocks
                if boilerplate_depth == container.furniture
            ]
            next_block = max(next_block, container.end)
        return "\n\n".join(texts)


def parse_outline(html: str) -> Outline:
    parser, position = _OutlineParser(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            parser.end(tag)
        elif tag not in NON_RENDERED_TAGS:
            parser.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _END_TAG_PATTERNS[tag].search(html, position).start()
    parser.text(html[position:])
    return parser.finish()


class _Element(NamedTuple):
    tag: str
    path: str
    furniture: int
    # The innermost container, and the index of the innermost block in the stack of open elements.
    container: Container
    block: int


class _OutlineParser:
    def __init__(self) -> None:
        self._page = Outline(containers=[Container("body", 0)])
        self._open = [_Element("body", "body", 0, self._page.containers[0], 0)]
        # Maps each tag to its indices in the stack of open elements.
        self._open_tags: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if self._open_tags["p"]:
                self.end("p")
            while (
                block_tag := self._open[self._open[-1].block].tag
            ) in IMPLIED_END_TAGS.get(tag, ()):
                self.end(block_tag)
        elif tag == "br":
            self.text(" ")
        if (
            tag not in VOID_TAGS
            and tag not in IMPLIED_TAGS
            and (tag in BLOCK_TAGS or not attributes.endswith("/"))
        ):
            self._push(tag, attributes)

    def end(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        # A formatting element's end tag must not close a block that was opened inside it.
        if tag in FORMATTING_TAGS and self._open_tags[tag][-1] < self._open[-1].block:
            return
        while self._pop() != tag:
            pass

    def text(self, raw_text: str) -> None:
        element = self._open[-1]
        if element.furniture == self._open[element.block].furniture:
            self._pieces.append(text := unescape(raw_text))
            self._linked += len(text.strip()) if self._open_tags["a"] else 0

    def finish(self) -> Outline:
        while len(self._open) > 1:
            self._pop()
        self._end_block()
        self._page.containers[0].end = len(self._page.blocks)
        return self._page

    def _push(self, tag: str, attributes: str) -> None:
        parent = self._open[-1]
        segment, is_boilerplate = _classify_element(tag, attributes)
        path = f"{parent.path}>{segment}"[-MAX_PATH_LENGTH:]
        boilerplate_depth = parent.furniture + is_boilerplate
        container = parent.container
        if (
            tag == "h1"
            and self._open_tags["article"]
            and "header" in parent.path.rpartition(">")[2]
        ):
            # A title in the article's own header is content, not boilerplate.
            boilerplate_depth = self._open[-2].furniture
        if (
            tag in CONTAINER_TAGS
            and not is_boilerplate
            and (not boilerplate_depth or tag in TAG_WEIGHTS)
        ):
            # Down-weight rather than skip: some sites wrap the whole page in a form or a sidebar-named class.
            weight = TAG_WEIGHTS.get(tag, 1.0) * (
                BOILERPLATE_WEIGHT if boilerplate_depth else 1.0
            )
            container = Container(
                path, len(self._page.blocks), furniture=boilerplate_depth, weight=weight
            )
            self._page.containers.append(container)
        self._open.append(
            _Element(
                tag,
                path,
                boilerplate_depth,
                container,
                len(self._open) if tag in BLOCK_TAGS else parent.block,
            )
        )
        self._open_tags[tag].append(len(self._open) - 1)

    def _pop(self) -> str:
        if self._open[-1].tag in BLOCK_TAGS:
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag].pop()
        inner = element.container
        outer = self._open[-1].container
        if inner is not outer:
            inner.end = len(self._page.blocks)
            outer.prose += (
                NESTING_DECAY * inner.prose * (inner.furniture == outer.furniture)
            )
        return element.tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        block = self._open[self._open[-1].block]
        if text := " ".join("".join(self._pieces).split()):
            self._page.blocks.append((text, block.furniture))
            if block.furniture == block.container.furniture:
                block.container.prose += len(text) - LINK_PENALTY * min(
                    self._linked, len(text)
                )
        self._pieces, self._linked = [], 0


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's path segment and whether it is boilerplate."""
    if not attributes:
        return tag, tag in BOILERPLATE_TAGS
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in reversed(_ATTRIBUTE.findall(attributes))
    }
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    names = " ".join(attrs.get(name, "") for name in ("role", "class", "id"))
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or bool(is_hidden)
        or (tag != "main" and _has_boilerplate_keyword(names))
    )
    return tag + _stable_classes(attrs.get("class", "")), is_boilerplate


@lru_cache(maxsize=4096)
def _stable_classes(classes: str) -> str:
    """Build a sorted class selector, skipping classes that contain digits since they tend to vary between pages."""
    return "".join(
        f".{name}"
        for name in sorted(set(classes.lower().split()))
        if not any(map(str.isdigit, name))
    )


@lru_cache(maxsize=4096)
def _has_boilerplate_keyword(names: str) -> bool:
    tokenized_names = (
        [word.lower().rstrip("0123456789") for word in _NAME_WORD.findall(name)]
        for name in names.split()
    )
    return any(
        words
        and words[0] not in MODIFIER_PREFIXES
        and BOILERPLATE_KEYWORDS.intersection(words)
        for words in tokenized_names
    )
