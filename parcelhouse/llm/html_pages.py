"""Parse an HTML page into text blocks and score each candidate article container."""

import re
import zlib
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import groupby, takewhile
from operator import itemgetter


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by their structural role.
CONTAINER_TAGS = _name_set("#page body main article section div td form center")
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | _name_set(
        "html head p pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr th figure figcaption "
        "details summary fieldset hgroup header footer nav aside menu dialog hr"
    )
)
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
SKIPPED_TAGS = "script style title textarea noscript iframe noembed noframes".split()
IMPLICITLY_CLOSED_BY = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th tr",
    "th": "td th tr",
    "tr": "tr",
}

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = _name_set(
    "nav aside footer menu dialog button select label svg canvas template object video audio"
)
BOILERPLATE_WORDS = _name_set(
    """ad ads adv advert adverts advertisement advertising adsbygoogle adslot adbox sponsor sponsored promo promotion
    banner cookie cookies consent gdpr notice notification alert alertdialog dialog popup modal overlay paywall
    nav navbar navigation topnav subnav menu menubar topbar toolbar breadcrumb breadcrumbs crumbs pagination pager skip
    sidebar side aside rail complementary widget related recommended trending popular footer foot contentinfo copyright
    comment comments commentlist reply replies respond responses discussion disqus
    share sharing social newsletter subscribe signup login search hidden"""
)
HEADER_WORDS = _name_set("header masthead")
STORY_WORDS = _name_set("article articlebody entry post story")
ARTICLE_WORDS = STORY_WORDS | _name_set("content main")

# A container inherits this fraction of its nested containers' scores, so the innermost one around the text ranks first.
NESTED_CONTENT_RATIO = 0.6
ARTICLE_TAG_BONUS = 3.0
ARTICLE_WORD_BONUS = 1.3
HEADLINE_BONUS = 3.0
SIBLING_CONTENT_RATIO = 0.25
MAX_PATH_STEPS = 16

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?"
    rf"|<({'|'.join(SKIPPED_TAGS)})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Python raises when parsing an integer with thousands of digits. Eight digits already exceed the maximum code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)


@dataclass(frozen=True)
class TagTraits:
    """Features parsed from a start tag. `step` is its path segment: tag, classes and id, with numbers normalised."""

    step: str
    is_furniture: bool
    may_be_furniture: bool
    is_header: bool
    is_story: bool
    is_link: bool
    bonus: float


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with text statistics for its subtree, excluding boilerplate.

    `size` counts all characters, `linked` those in links and `prose` those outside links and headings.
    The weights discount link text and track the element's own blocks separately from nested containers.
    """

    tag: str
    traits: TagTraits
    parent: "Element | None" = field(default=None, repr=False)
    block: "Element | None" = field(default=None, repr=False)
    in_article: bool = False
    in_story: bool = False
    in_link: bool = False
    is_dropped: bool = False
    has_headline: bool = False
    owns_headline: bool = False
    has_main: bool = False
    links: int = 0
    linked: int = 0
    prose: int = 0
    size: int = 0
    checksum: int = 0
    own_weight: float = 0.0
    nested_weight: float = 0.0

    @property
    def score(self) -> float:
        own_score = self.own_weight * (HEADLINE_BONUS if self.owns_headline else 1)
        return self.traits.bonus * (own_score + self.nested_weight)

    @property
    def path(self) -> str:
        steps, element = [], self
        while element and len(steps) < MAX_PATH_STEPS:
            steps.append(element.traits.step)
            element = element.parent and element.parent.block
        return ">".join(reversed(steps))


# A text fragment as (block index in document order, parent element, text).
TextRun = tuple[int, Element, str]


class ParsedPage:
    """A lenient HTML parser that accepts any string and implicitly closes unclosed tags."""

    def __init__(self, html: str):
        root = Element("#page", _parse_tag_traits("#page", ""))
        root.block = root
        self._elements = [root]
        self._current = root
        self._open = Counter()
        self._runs: list[TextRun] = []
        self._read(html)
        self._weigh()

    def containers(self) -> dict[str, list[Element]]:
        """Group non-boilerplate containers by path, ordering both paths and elements by descending score."""
        included = self._within(self._elements[:1])
        by_path: dict[str, list[Element]] = {}
        candidates = [
            element
            for element, outside_header in included.items()
            if outside_header and element.tag in CONTAINER_TAGS
        ]
        for element in sorted(
            reversed(candidates), key=lambda candidate: -candidate.score
        ):
            by_path.setdefault(element.path, []).append(element)
        return by_path

    def text_of(
        self, containers: list[Element], exclude: Collection[Element] = ()
    ) -> str:
        """Return the text of the first container and any continuations, prepending the headline if missing."""
        min_score = SIBLING_CONTENT_RATIO * containers[0].score
        runs = self._runs_in(
            [
                node
                for node in containers
                if node.score >= min_score or node.tag == "section"
            ],
            exclude,
        )
        if (
            runs
            and containers[0].size
            and not any(element.block.tag == "h1" for _, element, _ in runs)
        ):
            preceding_runs = takewhile(
                lambda run: run[0] < runs[0][0],
                self._runs_in(self._elements[:1], exclude),
            )
            headlines = [run for run in preceding_runs if run[1].block.tag == "h1"]
            runs = [run for run in headlines if run[0] == headlines[-1][0]] + runs
        blocks = (
            "".join(text for *_, text in parts)
            for _, parts in groupby(runs, itemgetter(0))
        )
        return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))

    def _runs_in(
        self, containers: list[Element], exclude: Collection[Element]
    ) -> list[TextRun]:
        """Return the containers' text runs, skipping site headers and keeping only headings from article headers."""
        included = self._within(containers, exclude)
        visible = {
            node
            for node, outside_header in included.items()
            if outside_header or node.in_story and node.block.tag in HEADING_TAGS
        }
        return [run for run in self._runs if run[1] in visible]

    def _within(
        self, containers: list[Element], exclude: Collection[Element] = ()
    ) -> dict[Element, bool]:
        """Map each container and retained descendant to whether it is outside all headers."""
        included = dict.fromkeys(containers, True)
        for element in self._elements:
            if (
                element.parent in included
                and not element.is_dropped
                and element not in exclude
            ):
                included[element] = included[element.parent] and (
                    not element.traits.is_header or self._wraps_page(element)
                )
        return included

    def _read(self, html: str) -> None:
        block_index = 0
        for text, is_end_tag, tag, attributes in _tokenize_html(
            _LONG_CHAR_REFERENCE.sub(r"&#\1", html)
        ):
            if text:
                self._add_text(block_index, unescape(text))
            if tag and is_end_tag:
                self._end(tag)
            elif tag:
                self._start(tag, attributes)
            block_index += tag in BLOCK_TAGS or tag == "br"

    def _add_text(self, block_index: int, text: str) -> None:
        element, size = self._current, len(text.strip())
        self._runs.append((block_index, element, text))
        element.size += size
        element.linked += size * element.in_link
        element.checksum += zlib.crc32(text.strip().encode())
        element.own_weight += size * (0.1 if element.in_link else 1)
        element.prose += size * (
            not element.in_link and element.block.tag not in HEADING_TAGS
        )

    def _start(self, tag: str, attributes: str) -> None:
        while tag in BLOCK_TAGS and _is_implicitly_closed_by(
            self._current.block.tag, tag
        ):
            self._end(self._current.block.tag)
        if (
            tag in VOID_TAGS
            or attributes.endswith("/")
            and tag not in BLOCK_TAGS
            and tag != "a"
        ):
            return
        parent = self._current
        traits = _parse_tag_traits(tag, attributes)
        element = Element(tag, traits, parent)
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.in_article, element.in_link = (
            parent.in_article or tag == "article",
            parent.in_link or traits.is_link,
        )
        element.in_story = parent.in_story or traits.is_story
        element.has_headline = element.owns_headline = tag == "h1"
        element.has_main, element.links = tag == "main", int(traits.is_link)
        self._elements.append(element)
        self._current = element
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open `tag` element and its descendants. Any heading end tag closes an open heading."""
        if tag in HEADING_TAGS and self._current.block.tag in HEADING_TAGS:
            tag = self._current.block.tag
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag]:
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _weigh(self) -> None:
        """Aggregate text sizes bottom-up, flag boilerplate, and sum the weights of the remaining elements."""
        for element in self._elements[:0:-1]:
            element.parent.prose += 0 if element.traits.is_furniture else element.prose
            element.parent.has_main |= element.has_main
        for element in self._elements[:0:-1]:
            parent, element.is_dropped = element.parent, self._is_furniture(element)
            is_site_header = (
                element.traits.is_header
                and not element.in_story
                and not self._wraps_page(element)
            )
            if element.is_dropped or is_site_header:
                continue
            if element.tag in CONTAINER_TAGS and not parent.in_article:
                parent.nested_weight += NESTED_CONTENT_RATIO * (
                    element.own_weight + element.nested_weight
                )
            else:
                parent.own_weight += element.own_weight
                parent.nested_weight += element.nested_weight
                parent.owns_headline |= element.owns_headline
            parent.checksum += element.checksum
            parent.size += element.size
            parent.links += element.links
            parent.linked += element.linked
            parent.has_headline |= element.has_headline

    def _is_furniture(self, element: Element) -> bool:
        """Check whether an element is boilerplate. A keyword match alone does not flag inline text or a page wrapper."""
        is_menu = (
            element.tag in ("ul", "ol", "div")
            and element.links > 2
            and element.linked > 0.8 * element.size
        )
        is_candidate = element.traits.may_be_furniture and (
            element.tag in BLOCK_TAGS or element.block.tag in CONTAINER_TAGS
        )
        return (
            element.traits.is_furniture
            or is_menu
            or is_candidate
            and not self._wraps_page(element)
        )

    def _wraps_page(self, element: Element) -> bool:
        """Check whether an element wraps the article regardless of its name, e.g. a form or `sidebar-layout` div."""
        return (
            element.has_main
            or element.has_headline
            and 2 * element.prose > self._elements[0].prose
        )


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each text fragment with the tag that follows it. Comments and skipped elements have an empty tag name."""
    parts = [*_MARKUP.split(html), None, None, None, None]
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        yield text, bool(slash), (tag or "").lower(), attributes


def _is_implicitly_closed_by(open_tag: str, new_tag: str) -> bool:
    return (
        open_tag in ("p", "head")
        or new_tag
        in IMPLICITLY_CLOSED_BY.get(
            open_tag, "p" if open_tag in HEADING_TAGS else ""
        ).split()
    )


@lru_cache(maxsize=1024)
def _parse_tag_traits(tag: str, attributes: str) -> TagTraits:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if tag in ("html", "body"):
        values = {}
    class_and_id = f"{values.get('class', '')} {values.get('id', '')}"
    hints = f"{_MODIFIER_CLASS.sub('', class_and_id)} {values.get('role', '')} {values.get('itemprop', '')}"
    words = (
        {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", hints)}
        if tag not in HEADING_TAGS
        else set()
    )
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    has_article_hint = tag == "main" or not words.isdisjoint(ARTICLE_WORDS)
    return TagTraits(
        step=".".join(
            [
                tag,
                *sorted(set(re.sub(r"(?<=[-_])\d+|\d{3,}", "#", class_and_id).split())),
            ]
        ),
        is_furniture=tag in BOILERPLATE_TAGS or bool(is_hidden),
        may_be_furniture=tag == "form" or not words.isdisjoint(BOILERPLATE_WORDS),
        is_header=tag == "header" or not words.isdisjoint(HEADER_WORDS),
        is_story=tag == "article" or not words.isdisjoint(STORY_WORDS),
        is_link=tag == "a" and "href" in values,
        bonus=(
            ARTICLE_TAG_BONUS
            if tag == "article"
            else ARTICLE_WORD_BONUS if has_article_hint else 1.0
        ),
    )
