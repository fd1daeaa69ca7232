"""Main content extraction from web pages by scoring DOM elements.

Boilerplate marked up as menus, adverts, comments and so on is removed first. Each remaining
paragraph is scored by length and comma count, and its score is propagated to its ancestors. Element
scores are then discounted by link density. The article consists of the highest-scoring element and
any siblings that appear to continue it.
"""

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column

from slotflow.llm.html_tree import HEADINGS, Element, Page
from slotflow.llm.texts import map_texts

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
_NOISE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer label menu nav object option select svg
    template video""".split()
)
_NOISE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_NOISE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment commentlist comments consent cookie cookies copyright disqus footer gdpr menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond share sharing signup social sponsor sponsored subscribe toolbar""".split()
)

# Keywords that indicate noise unless the name also has a content keyword, as in "post-header".
_LAYOUT_WORDS = frozenset(
    "aside header masthead rail side sidebar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Class names with one of these prefixes describe the page rather than the element.
_STATE_WORDS = frozenset("category has is no tag with without".split())

_LANDMARK_TAGS = frozenset({"article", "h1", "main"})
_PARAGRAPH_TAGS = HEADINGS | {
    "p",
    "pre",
    "li",
    "dd",
    "dt",
    "address",
    "figcaption",
    "caption",
}

# Structural elements that appear inside an article rather than containing all of it.
_INNER_TAGS = frozenset(
    "blockquote dd details dl figure li ol table tbody thead tr ul".split()
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# The fraction of a paragraph's score added to each ancestor container, nearest first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_MIN_THREAD_POSTS = 3
_SHORT_CHARS, _LONG_CHARS = 25, 80
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.7


class _Paragraph(NamedTuple):
    box: int
    text: str
    link_chars: int


@dataclass(slots=True)
class _ElementStats:
    """Aggregate statistics for an element's subtree. `first` is its first paragraph's index."""

    first: int
    chars: int = 0
    link_chars: int = 0
    blocks: int = 0
    headings: int = 0
    points: float = 0.0

    def add(self, child: Self) -> None:
        self.first = min(self.first, child.first)
        self.chars += child.chars
        self.link_chars += child.link_chars
        self.blocks += child.blocks
        self.headings += child.headings

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)


def _classify_element(element: Element) -> str | None:
    """Classify an element as "noise", "content", "suspect" (noise-like class or id) or None."""
    attributes = element.attributes
    if element.tag in ("html", "body"):
        return None
    if (
        element.tag in _NOISE_TAGS
        or attributes.get("role") in _NOISE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    ):
        return "noise"
    is_content = element.tag in ("article", "main") or attributes.get("role") in (
        "article",
        "main",
    )
    # Ignore heading ids: they repeat the heading text and do not indicate its role in the page.
    element_id = "" if element.tag in HEADINGS else attributes.get("id", "")
    for name in f"{attributes.get('class', '')} {element_id}".split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if _STATE_WORDS.isdisjoint(words[:-1]):
            has_content_word = not _CONTENT_WORDS.isdisjoint(words)
            if not _NOISE_WORDS.isdisjoint(words):
                return "suspect"
            if _LAYOUT_WORDS.isdisjoint(words):
                is_content |= has_content_word
            elif not has_content_word or words[0] in _LAYOUT_WORDS:
                return "suspect"
    return "content" if is_content else None


class _ScoredPage:
    """A page with boilerplate removed and statistics computed for every element."""

    def __init__(self, page: Page):
        self._elements = page.elements
        self._verdicts = [_classify_element(element) for element in page.elements]
        self._paragraphs: list[_Paragraph] = []
        is_noise = self._find_noise()
        for block in page.blocks:
            runs = [
                (self._elements[idx], text)
                for idx, text in block.runs
                if not is_noise[idx]
            ]
            if text := " ".join("".join(text for _, text in runs).split()):
                link_text = " ".join(
                    "".join(text for element, text in runs if element.in_link).split()
                )
                self._paragraphs.append(_Paragraph(block.box, text, len(link_text)))
        self._tallies = self._tally()
        if posts := self._find_posts():
            self._paragraphs = [p for p in self._paragraphs if p.box not in posts]
            self._tallies = self._tally()
        for paragraph in self._paragraphs:
            self._pass_points(paragraph.box, paragraph.text)

    def _find_noise(self) -> list[bool]:
        """Flag noise, including headers outside content and forms or suspects not wrapping it."""
        subtree_landmarks = [
            {element.tag} & _LANDMARK_TAGS for element in self._elements
        ]
        for idx, element in reversed(list(enumerate(self._elements))):
            wraps_article = "main" in subtree_landmarks[idx] or subtree_landmarks[
                idx
            ] >= {"article", "h1"}
            if self._verdicts[idx] == "suspect" and wraps_article:
                self._verdicts[idx] = (
                    "content" if element.tag in _LANDMARK_TAGS else None
                )
            if self._verdicts[idx] == "content" and element.box == idx:
                subtree_landmarks[idx].add("content")
            subtree_landmarks[element.parent] |= subtree_landmarks[idx]
        is_noise, in_content = [False], [False]
        for idx, element in enumerate(self._elements[1:], 1):
            in_content.append(
                in_content[element.parent] or self._verdicts[idx] == "content"
            )
            is_noise.append(
                is_noise[element.parent]
                or self._verdicts[idx] in ("noise", "suspect")
                or (element.tag == "header" and not in_content[element.parent])
                or (element.tag == "form" and not subtree_landmarks[idx])
            )
        return is_noise

    def _tally(self) -> list[_ElementStats]:
        element_stats = [_ElementStats(len(self._paragraphs)) for _ in self._elements]
        for paragraph_idx, (box, text, link_chars) in enumerate(self._paragraphs):
            is_heading = self._elements[box].tag in HEADINGS
            element_stats[box].add(
                _ElementStats(paragraph_idx, len(text), link_chars, 1, is_heading)
            )
        for element, stats in zip(self._elements[:0:-1], element_stats[:0:-1]):
            if stats.blocks:
                element_stats[element.parent].add(stats)
        return element_stats

    def _find_posts(self) -> set[int]:
        """Find comments and teasers not marked by class or id: siblings that start with a link."""

        def starts_with_link(stats: _ElementStats) -> bool:
            box, text, link_chars = self._paragraphs[stats.first]
            return (
                self._elements[box].tag not in HEADINGS
                and len(text) < link_chars + _SHORT_CHARS
            )

        candidates = {
            idx: self._elements[idx].parent
            for idx, stats in enumerate(self._tallies)
            if stats.blocks > 1 and self._paragraphs[stats.first].link_chars
            if starts_with_link(stats)
        }
        sibling_counts = Counter(candidates.values())
        posts = {
            idx
            for idx, parent in candidates.items()
            if sibling_counts[parent] >= _MIN_THREAD_POSTS
        }
        for idx, element in enumerate(self._elements):
            if element.parent in posts:
                posts.add(idx)
        return posts

    def _container(self, idx: int) -> int:
        return self._elements[self._elements[idx].parent].box

    def _is_paragraph(self, idx: int) -> bool:
        is_single_block = (
            self._tallies[idx].blocks == 1 and self._verdicts[idx] != "content"
        )
        return self._elements[idx].tag in _PARAGRAPH_TAGS or is_single_block

    def _pass_points(self, box: int, text: str) -> None:
        comma_count = sum(map(text.count, ",，、،"))
        score = min(len(text) / _SHORT_CHARS, 1) + comma_count + min(len(text) / 100, 3)
        idx = self._container(box) if self._is_paragraph(box) else box
        for weight in _ANCESTOR_WEIGHTS:
            self._tallies[idx].points += weight * score
            if idx == 0:
                break
            idx = self._container(idx)

    def _score(self, idx: int) -> float:
        stats = self._tallies[idx]
        bonus = (
            _CONTENT_BONUS if stats.points and self._verdicts[idx] == "content" else 0
        )
        return (stats.points + bonus) * (1 - stats.link_density)

    def _best_container(self) -> int:
        """Return the index of the top-scoring element, or of an ancestor it is clearly part of."""
        best = idx = max(range(len(self._elements)), key=self._score)
        while idx and self._elements[idx].tag != "article":
            idx = self._container(idx)
        best = idx or best
        while best:
            container = self._container(best)
            is_wrapped = self._tallies[container].chars == self._tallies[best].chars
            if not is_wrapped and self._elements[best].tag not in _INNER_TAGS - {
                "tr",
                "tbody",
            }:
                break
            best = container
        return best

    def _continues(self, best: int, sibling: int) -> bool:
        """Return whether a sibling of the best container belongs to the same article."""
        best_element = self._elements[best]
        sibling_element = self._elements[sibling]
        stats = self._tallies[sibling]
        if stats.headings == stats.blocks:
            return False
        if stats.link_density >= _PROSE_LINK_DENSITY or best_element.tag in (
            "article",
            "main",
        ):
            return False
        signature = (best_element.tag, best_element.attributes.get("class"))
        if signature == (
            sibling_element.tag,
            sibling_element.attributes.get("class"),
        ) and (signature[1] or best_element.tag == "section"):
            return True
        if sibling_element.tag in _PARAGRAPH_TAGS | _INNER_TAGS:
            return stats.chars >= _LONG_CHARS or not stats.link_chars
        return self._score(sibling) >= max(
            _MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * self._score(best)
        )

    def _is_title(self, idx: int) -> bool:
        stats = self._tallies[idx]
        return (
            stats.headings == stats.blocks and stats.link_density < _MENU_LINK_DENSITY
        )

    def _is_menu(self, idx: int) -> bool:
        element = self._elements[idx]
        stats = self._tallies[idx]
        is_group = element.tag in ("div", "ol", "section", "table", "ul")
        is_link_dense = stats.link_density >= _MENU_LINK_DENSITY
        return is_group and is_link_dense and stats.headings < stats.blocks

    def article(self) -> str:
        """Return the text of the best container and its related siblings, one block per line."""
        best = self._best_container()
        siblings = [
            idx
            for idx, element in enumerate(self._elements)
            if element.box == idx > 0 and self._container(idx) == self._container(best)
        ]
        parts = {best, *(idx for idx in siblings if self._continues(best, idx))}
        last_part = max(parts)
        parts.update(idx for idx in siblings if idx < last_part and self._is_title(idx))
        in_article = [best == 0]
        for idx, element in enumerate(self._elements[1:], 1):
            in_article.append(
                (idx in parts or in_article[element.parent]) and not self._is_menu(idx)
            )
        return "\n".join(text for box, text, _ in self._paragraphs if in_article[box])


def extract_main_text(html: Column | str) -> Column:
    """Extract the article text from each full HTML page, one block per line in document order.

    Character references are decoded, and whitespace within a block, including a single ``<br>``,
    collapses to one space. Null, empty and boilerplate-only pages return an empty string. Ties
    between containers are broken by document order. Time and memory are linear in page size
    regardless of nesting depth, and no shuffle is required.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        articles = [_ScoredPage(Page(source)).article() for source in pages.to_pylist()]
        return pa.array(articles, pa.string())

    return map_texts(html, extract_batch, "string")
