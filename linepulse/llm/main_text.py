"""Extract the main text of web pages by scoring the HTML element tree.

Each non-boilerplate paragraph is scored by its length and comma count, and the score is propagated to its ancestors
with a weight that decays at each level. Element scores are then discounted by link density. The highest-scoring
container is selected, along with any siblings that appear to continue the article. Pages are processed independently,
so no shuffle is needed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from linepulse.llm.corpus import text_or_empty
from linepulse.llm.html_tree import HEADING_TAGS, Element, Page
from linepulse.llm.page_furniture import (
    ARTICLE_TAGS,
    POST_WORDS,
    Paragraph,
    get_attribute_words,
    extract_content_paragraphs,
)

_ARTICLE_WORDS = POST_WORDS | {"body", "content", "main", "text"}
# Paragraph-level elements and parts of lists or tables, which are never article containers.
_CONTENT_PART_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre tbody thead tr ul".split()
)

# Weights for propagating a paragraph's score to its container and that container's nearest ancestors.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_PARAGRAPH_CHARS = 25
_CHARS_PER_POINT = 100
_MAX_LENGTH_POINTS = 3
_ARTICLE_BOOST = 2
_SIBLING_SCORE_RATIO = 0.2
_PROSE_CHARS = 80
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article extracted from the full ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line in
    document order. Null, empty and boilerplate-only pages produce empty text. If containers tie on score, the first
    is selected. Rows are processed independently, so duplicate rows and other columns are preserved.
    """
    text = arrow_udf(_main_texts, "string")(text_or_empty("html").cast("binary"))
    return pages.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array(
        (
            _extract_article(html.as_py().decode("utf-8-sig", "replace"))
            for html in pages
        ),
        pa.string(),
    )


def _extract_article(html: str) -> str:
    page = Page(html)
    attribute_words = [get_attribute_words(element) for element in page.elements]
    paragraphs = extract_content_paragraphs(page, attribute_words)
    keep_mask = _ScoredTree(page.elements, attribute_words, paragraphs).kept_elements()
    return "\n\n".join(
        paragraph.text for paragraph in paragraphs if keep_mask[paragraph.element]
    )


def _score_paragraph(text: str) -> float:
    length_score = min(len(text) / _MIN_PARAGRAPH_CHARS, 1) + min(
        len(text) // _CHARS_PER_POINT, _MAX_LENGTH_POINTS
    )
    return length_score + text.count(",") + text.count("，") + text.count("、")


class _ScoredTree:
    """Subtree character counts, link densities and content scores for a page, stored by element index.

    A container's score is doubled if its tag or attributes mark it as an article, and doubled again if it contains
    the first prose after the title.
    """

    def __init__(
        self,
        elements: list[Element],
        attribute_words: list[frozenset[str]],
        paragraphs: list[Paragraph],
    ) -> None:
        self.elements = elements
        self.paragraphs = paragraphs
        self.parents = [elements[element.parent].block for element in elements]
        self.containers = [0]
        for element_idx, element in enumerate(elements[1:], 1):
            is_container = (
                element.block == element_idx and element.tag not in _CONTENT_PART_TAGS
            )
            self.containers.append(
                element_idx if is_container else self.containers[element.parent]
            )
        self.chars = self._totals([len(paragraph.text) for paragraph in paragraphs])
        link_totals = self._totals([paragraph.link_chars for paragraph in paragraphs])
        self.densities = [
            link_chars / max(chars, 1)
            for link_chars, chars in zip(link_totals, self.chars)
        ]
        self.title, self.opening = self._title_and_opening()

        self.scores = [
            raw_score * (1 - density)
            for raw_score, density in zip(self._passed_on_points(), self.densities)
        ]
        for element_idx, element in enumerate(elements):
            if element.tag in ARTICLE_TAGS or not _ARTICLE_WORDS.isdisjoint(
                attribute_words[element_idx]
            ):
                self.scores[element_idx] *= _ARTICLE_BOOST
        if self.opening is not None:
            self.scores[self.opening] *= _ARTICLE_BOOST

    def kept_elements(self) -> list[bool]:
        """Return a mask of the elements in the best container and its qualifying siblings, excluding link lists."""
        best_score = max(self.scores)
        if not best_score:
            return [False] * len(self.elements)
        best_idx = self._whole(self.scores.index(best_score))
        keep_mask = [best_idx == 0]
        for element_idx in range(1, len(self.elements)):
            parent_idx = self.parents[element_idx]
            if element_idx == best_idx:
                keep_mask.append(True)
            elif keep_mask[parent_idx]:
                is_menu_candidate = self.elements[element_idx].tag in (
                    "div",
                    "ol",
                    "section",
                    "ul",
                )
                keep_mask.append(
                    not (
                        is_menu_candidate
                        and self.densities[element_idx] > _MENU_LINK_DENSITY
                    )
                )
            else:
                keep_mask.append(
                    parent_idx == self.parents[best_idx]
                    and self._continues(element_idx, best_idx, best_score)
                )
        return keep_mask

    def _totals(self, values: list[int]) -> list[int]:
        """Sum per-paragraph values over each element's subtree."""
        totals = [0] * len(self.elements)
        for paragraph, value in zip(self.paragraphs, values):
            totals[paragraph.element] += value
        for element_idx in range(len(totals) - 1, 0, -1):
            totals[self.parents[element_idx]] += totals[element_idx]
        return totals

    def _passed_on_points(self) -> list[float]:
        scores = [0.0] * len(self.elements)
        for paragraph in self.paragraphs:
            paragraph_score = _score_paragraph(paragraph.text)
            container_idx = self.containers[paragraph.element]
            for weight in _ANCESTOR_WEIGHTS:
                scores[container_idx] += paragraph_score * weight
                if not container_idx:
                    break
                container_idx = self.containers[self.parents[container_idx]]
        return scores

    def _title_and_opening(self) -> tuple[int | None, int | None]:
        """Return the outermost wrapper of the longest ``h1`` and the container of the first prose after it."""
        tags = [self.elements[paragraph.element].tag for paragraph in self.paragraphs]
        h1_indices = [
            paragraph_idx for paragraph_idx, tag in enumerate(tags) if tag == "h1"
        ]
        if not h1_indices:
            return None, None
        title_idx = max(
            h1_indices,
            key=lambda paragraph_idx: len(self.paragraphs[paragraph_idx].text),
        )
        prose_containers = (
            self.containers[element_idx]
            for (text, element_idx, link_chars), tag in zip(
                self.paragraphs[title_idx:], tags[title_idx:]
            )
            if tag not in HEADING_TAGS
            and (tag == "p" or len(text) >= _PROSE_CHARS)
            and link_chars < len(text) / 2
        )
        return self._bare_wrapper(self.paragraphs[title_idx].element), next(
            prose_containers, None
        )

    def _whole(self, best_idx: int) -> int:
        """Return the ``article`` element enclosing the best container, falling back to its outermost wrapper."""
        element_idx = best_idx
        while element_idx and self.elements[element_idx].tag != "article":
            element_idx = self.parents[element_idx]
        return element_idx or self._bare_wrapper(best_idx)

    def _bare_wrapper(self, element_idx: int) -> int:
        """Return the outermost ancestor with no additional text, or the element itself if there is none."""
        while (
            element_idx
            and self.chars[self.parents[element_idx]] == self.chars[element_idx]
        ):
            element_idx = self.parents[element_idx]
        return element_idx

    def _continues(self, sibling_idx: int, best_idx: int, best_score: float) -> bool:
        """Check whether a sibling of the best container belongs to the article.

        If the container holds the title or has an article tag, only a preceding title or siblings with the same tag
        and attributes qualify.
        """
        sibling = self.elements[sibling_idx]
        article = self.elements[best_idx]
        if self.densities[sibling_idx] > _PROSE_LINK_DENSITY:
            return False
        if sibling_idx == self.title:
            return sibling_idx < best_idx
        has_same_markup = (sibling.tag, sibling.attributes) == (
            article.tag,
            article.attributes,
        )
        if has_same_markup and (
            sibling.attributes or sibling.tag in ("article", "section")
        ):
            return True
        if article.tag in ARTICLE_TAGS or (
            self.title and self._bare_wrapper(self.parents[self.title]) == best_idx
        ):
            return False
        if sibling.tag in HEADING_TAGS:
            next_idx = self._next_block(sibling_idx)
            is_body = (
                next_idx is not None and self.elements[next_idx].tag not in HEADING_TAGS
            )
            return is_body and (
                next_idx == best_idx or self._continues(next_idx, best_idx, best_score)
            )
        if sibling.tag in _CONTENT_PART_TAGS:
            return self.chars[sibling_idx] >= min(
                _PROSE_CHARS, self.chars[best_idx] / 4
            )
        return self.scores[sibling_idx] >= _SIBLING_SCORE_RATIO * best_score

    def _next_block(self, element_idx: int) -> int | None:
        following_indices = range(element_idx + 1, len(self.elements))
        return next(
            (idx for idx in following_indices if self.elements[idx].block == idx), None
        )
