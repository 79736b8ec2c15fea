"""Main-text extraction from HTML using the line-block distribution algorithm.

Stripping the markup produces one line per text block, drops boilerplate, and inserts a blank line
wherever a layout container opens or closes. Text density is the sum of line lengths over a sliding
window. The article starts where the density rises sharply and ends where it drops to zero. Lines
are derived from the markup rather than source line breaks, so minified pages behave the same.
"""

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import count, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwave.llm.frames import with_text_columns

# Matches comments, non-content elements, declarations and tags. An unclosed construct matches to
# the end of the page, so no part of it is scanned twice.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    |<(script|style|title|textarea|noscript|iframe|template)(?=[\s>]).*?(?:</\1\s*>|\Z)
    |<[!?][^>]*+>?
    |<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_CLASSES = re.compile(r"""\bclass=("[^"]*"|'[^']*'|\S*)""", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{1,8})\d*")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = set("article body center div form html main section table td".split())
_BLOCK_TAGS = set(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p "
    "pre summary th tr ul".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_CONTROL_TAGS = set("audio button canvas label object select svg video".split())
_LINE_BREAK_TAGS = _CONTAINER_TAGS | _BLOCK_TAGS | _BOILERPLATE_TAGS
_SIBLING_CLOSED_TAGS = set("dd dt li option p td th tr".split())

# Landmark elements that a page may use to mark its main content, from least to most specific.
_MAIN, _ARTICLE = 1, 2

# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# A class with one of these words describes a state or a topic, as in "has-sidebar".
_QUALIFIERS = set("category has no tag with".split())


@dataclass(frozen=True)
class LineBlockConfig:
    """Thresholds for line-block extraction. A region is a run of lines with nonzero density.

    Attributes:
        window: sliding window size in lines. This many consecutive blank lines end a region.
        surge: fraction of the main region's peak density that a similarly styled region must reach
            to count as a continuation.
        edge: fraction of that peak needed to keep a container at either end of a region, unless it
            holds the title. A region with the title needs only this fraction of another region's
            peak to be selected as the main one.
        link_share: maximum link density. Lines above it do not contribute to text density.
        landmark_share: minimum ratio of text length inside an ``article`` or ``main`` element to
            text length outside it. Does not apply if only one of the two has the title.
    """

    window: int = 3
    surge: float = 0.5
    edge: float = 0.25
    link_share: float = 0.6
    landmark_share: float = 0.5


class Container(NamedTuple):
    """A layout element, identified by its sequence number and its style (tag and classes)."""

    number: int = 0
    style: str = ""


class _Scope(NamedTuple):
    """An open element and the parser state that applies to its text."""

    tag: str = ""
    furniture: bool = False
    form: bool = False
    link: bool = False
    landmark: int = 0
    container: Container = Container()


class Line(NamedTuple):
    """A text block with its link density and its enclosing landmark and container."""

    text: str = ""
    link_share: float = 0.0
    landmark: int = 0
    is_title: bool = False
    container: Container = Container()


class _ContainerTree:
    """A page's container hierarchy, built from a child-to-parent mapping in document order."""

    def __init__(self, parents: dict[Container, Container], lines: list[Line]):
        self.spans: dict[Container, range] = {}
        for i, line in enumerate(lines):
            if line.text:
                self._extend(line.container, range(i, i + 1))
        for container, parent in reversed(parents.items()):
            if container in self.spans:
                self._extend(parent, self.spans[container])
        # Map each container to its nearest ancestor with more text and the wrapper depth below it.
        self.places = {Container(): (Container(), -1)}
        for container, parent in parents.items():
            ancestor, depth = self.places[parent]
            is_wrapped = self.spans.get(parent) == self.spans.get(container)
            self.places[container] = (
                (ancestor, depth + 1) if is_wrapped else (parent, 0)
            )

    def _extend(self, container: Container, lines: range) -> None:
        span = self.spans.get(container, lines)
        self.spans[container] = range(
            min(span.start, lines.start), max(span.stop, lines.stop)
        )

    def are_siblings(self, left: Container, right: Container) -> bool:
        """Return whether both containers have the same style, ancestor and wrapper depth."""
        return left.style == right.style and self.places[left] == self.places[right]


def _is_marked_as_boilerplate(attributes: str, in_article: bool) -> bool:
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            return True
        if name in ("class", "id", "role"):
            for label in value.split():
                words = [
                    word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", label)
                ]
                matches = _BOILERPLATE_KEYWORDS.intersection(words) - (
                    {"header"} if in_article else set()
                )
                if matches and _QUALIFIERS.isdisjoint(words):
                    return True
    return False


def _open_scope(parent: _Scope, tag: str, attributes: str) -> _Scope:
    in_article = parent.landmark == _ARTICLE
    landmark = {"main": _MAIN, "article": _ARTICLE}.get(tag)
    is_boilerplate = tag not in ("html", "body", "main") and (
        parent.furniture
        or tag in _CONTROL_TAGS
        or (tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article))
        or _is_marked_as_boilerplate(attributes, in_article)
    )
    # Some sites wrap the whole page in one form.
    in_form = (parent.form or tag == "form") and not landmark
    in_link = parent.link or (tag == "a" and "href" in attributes.lower())
    return _Scope(
        tag,
        is_boilerplate,
        in_form,
        in_link,
        max(parent.landmark, landmark or 0),
        parent.container,
    )


class _MarkupStripper:
    """Converts a page's text and tags into lines, tolerating unbalanced tags."""

    def __init__(self):
        self.lines: list[Line] = []
        self.parents: dict[Container, Container] = {}
        self._scopes = [_Scope()]
        self._open = Counter()
        self._numbers = count(1)
        self._pieces: list[str] = []
        self._linked = 0

    def text(self, text: str) -> None:
        scope = self._scopes[-1]
        if not (scope.furniture or scope.form):
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._linked += len(text.strip()) if scope.link else 0

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            scope = self._scopes[-1]
            is_title = self._open["h1"] > 0
            link_density = 0.0 if is_title else self._linked / len(text)
            self.lines.append(
                Line(text, link_density, scope.landmark, is_title, scope.container)
            )
        self._pieces, self._linked = [], 0

    def _edge(self, scope: _Scope) -> None:
        """Insert blank lines at a container boundary, except inside articles and boilerplate."""
        in_article = self._scopes[-1].landmark == _ARTICLE
        if scope.tag in _CONTAINER_TAGS and not (scope.furniture or in_article):
            self.lines.extend([Line()] * (2 if scope.tag == "article" else 1))

    def _close(self, tag: str) -> None:
        while self._open[tag]:
            scope = self._scopes.pop()
            self._open[scope.tag] -= 1
            self._edge(scope)
            if scope.tag == tag:
                break

    def tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "br":
            if "".join(self._pieces[-2:]).rstrip(" \t\r\n").endswith("\v"):
                self.end_line()
            self.text("\v")
        elif tag in _LINE_BREAK_TAGS:
            self.end_line()
        if is_closing or (tag in _SIBLING_CLOSED_TAGS and self._scopes[-1].tag == tag):
            self._close(tag)
        if (
            not is_closing
            and tag not in _VOID_TAGS
            and not (tag in _CONTROL_TAGS and attributes.endswith("/"))
        ):
            scope = _open_scope(self._scopes[-1], tag, attributes)
            if tag in _CONTAINER_TAGS:
                style = " ".join([tag, *_CLASSES.findall(attributes)])
                scope = scope._replace(container=Container(next(self._numbers), style))
                self.parents[scope.container] = self._scopes[-1].container
            self._edge(scope)
            self._scopes.append(scope)
            self._open[tag] += 1


def strip_markup(page: str) -> tuple[list[Line], dict[Container, Container]]:
    """Parse a page into text lines and a mapping from each container to its parent.

    Character references are decoded and whitespace is collapsed to single spaces.
    """
    stripper, position = _MarkupStripper(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            stripper.text(page[position : match.start()])
        position = match.end()
        if match[3]:
            stripper.tag(match[3].lower(), bool(match[2]), match[4])
    stripper.text(page[position:])
    stripper.end_line()
    return stripper.lines, stripper.parents


def _find_runs(
    indices: Iterable[int], predicate: Callable[[int], bool]
) -> list[list[int]]:
    return [list(run) for is_match, run in groupby(indices, predicate) if is_match]


def _extract_body_lines(
    lines: list[Line], tree: _ContainerTree, landmark: int, config: LineBlockConfig
) -> list[Line]:
    """Return the lines of the main text region and of any regions that continue it."""
    lengths = [
        (
            len(line.text)
            if line.landmark == landmark and line.link_share <= config.link_share
            else 0
        )
        for line in lines
    ]
    # Link-heavy lines in an article get weight 1: too low to start a region, but they don't end one.
    weights = [
        n or int(line.landmark == landmark == _ARTICLE)
        for line, n in zip(lines, lengths)
    ]
    densities = [sum(weights[i : i + config.window]) for i in range(len(lines))]

    def peak_density(region: list[int]) -> int:
        return max(densities[i] for i in region)

    def has_title(run: list[int]) -> bool:
        return any(lines[i].is_title and lengths[i] for i in run)

    regions = _find_runs(range(len(lines)), lambda i: densities[i] > 0)
    main_region = max(
        regions,
        key=lambda run: peak_density(run) * (1 if has_title(run) else config.edge),
    )
    peak = peak_density(main_region)
    main_container = lines[max(main_region, key=lengths.__getitem__)].container

    def is_content(run: list[int]) -> bool:
        is_long = sum(lengths[i] for i in run) >= config.edge * peak
        return (
            is_long
            or has_title(run)
            or any(lines[i].container == main_container for i in run)
        )

    body_indices = []
    for region in regions:
        runs = filter(is_content, _find_runs(region, lambda i: lines[i].text != ""))
        content_indices = [i for run in runs for i in run if lengths[i]]
        containers = {lines[i].container for i in content_indices}
        has_same_style = any(
            container.style == main_container.style for container in containers
        )
        if main_container in containers or (
            has_same_style and peak_density(region) >= config.surge * peak
        ):
            body_indices += range(content_indices[0], content_indices[-1] + 1)

    # If an article is split across sibling containers, include all of them regardless of length.
    ancestor_indices = [
        i for i in tree.spans[tree.places[main_container][0]] if lengths[i]
    ]
    sibling_indices = [
        i
        for i in ancestor_indices
        if tree.are_siblings(lines[i].container, main_container)
    ]
    main_indices = [i for i in sibling_indices if lines[i].container == main_container]
    has_selected_sibling = (
        not set(sibling_indices).difference(main_indices).isdisjoint(body_indices)
    )
    is_fragment = not has_title(main_indices) and (
        len(main_indices) == 1 or has_title(ancestor_indices)
    )
    if (
        landmark != _ARTICLE
        and sibling_indices != main_indices
        and (has_selected_sibling or is_fragment)
    ):
        title_indices = [
            i for i in ancestor_indices if i < sibling_indices[0] and lines[i].is_title
        ]
        headline = [] if has_title(sibling_indices) else title_indices[-1:]
        body_indices = sorted(
            {
                *body_indices,
                *headline,
                *range(sibling_indices[0], sibling_indices[-1] + 1),
            }
        )
    body = (
        lines[i]
        for i in body_indices
        if lengths[i] or lines[i].container == main_container
    )
    return [line for line in body if line.text]


def _is_main_content(
    inner: list[Line], outer: list[Line], config: LineBlockConfig
) -> bool:
    """Return whether to prefer the text inside a landmark over the text outside it."""
    inner_has_title, outer_has_title = (
        any(line.is_title for line in body) for body in (inner, outer)
    )
    inner_length, outer_length = (
        sum(len(line.text) for line in body) for body in (inner, outer)
    )
    if inner_has_title == outer_has_title:
        return inner_length >= config.landmark_share * outer_length
    return inner_has_title or inner_length >= outer_length


def extract_page_text(page: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the body text from the innermost landmark that qualifies as main content."""
    lines, parents = strip_markup(page)
    prose_lines = [
        line for line in lines if line.text and line.link_share <= config.link_share
    ]
    tree, best_body = _ContainerTree(parents, lines), []
    for landmark in sorted({line.landmark for line in prose_lines}):
        body = _extract_body_lines(lines, tree, landmark, config)
        best_body = body if _is_main_content(body, best_body, config) else best_body
    return "\n\n".join(line.text for line in best_body)


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add the main ``text`` of each page's full ``html`` and its code point count, ``n_chars``.

    Blocks are separated by a blank line. One ``<br>`` becomes a space and two end a block. Null,
    empty or boilerplate-only HTML yields empty text. If regions tie, the first is the main one.
    Rows are processed independently, so duplicates get the same result and empty input yields empty
    output. Existing ``text`` and ``n_chars`` columns are replaced; all other columns are preserved,
    including nulls.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [
            [extract_page_text(page or "", config) for page in html_batch.to_pylist()]
        ]

    extracted_pages = with_text_columns(
        pages, extract_batch, {"text": "string"}, text="html"
    )
    return extracted_pages.withColumn("n_chars", F.length("text").cast("bigint"))
