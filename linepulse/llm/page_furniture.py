"""Detect page boilerplate from tags, roles and class names. Reader comments are also detected by their structure."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from linepulse.llm.html_tree import HEADING_TAGS, Element, Page

# Tags and class, id or role keywords that identify boilerplate, followed by those that identify article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_TAGS = frozenset({"article", "main"})
POST_WORDS = frozenset({"article", "entry", "post", "story"})
_LAYOUT_WORDS = frozenset(
    {"container", "content", "layout", "main", "page", "site", "wrapper"}
)
_TITLE_TAGS = frozenset({"h1", "h2"})

_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" or "tag-cookies" describe a property of the element rather than its purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![A-Za-z])(?:has|with|no|tag|category)[-_][\w-]*"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Widget suffixes appended to a keyword without a separator, as in "commentlist" or "adbox".
_WIDGET_SUFFIX_PATTERN = re.compile(r"(?<=.)(?:area|bar|block|box|form|list|slot)$")
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:readers?'? |user )?(?:comments|kommentare|commentaires|comentarios)(?: ?\(\d+\))?:?"
    r"|\d+ (?:comment|reply|replies|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_QUOTED_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)

_WRAPPER_TEXT_RATIO = 0.6
_WRAPPER_CHARS = 100
_BYLINE_CHARS = 60
_COMMENT_PARAGRAPHS = 6


class Paragraph(NamedTuple):
    """A run of text with whitespace collapsed, and the index of its enclosing block element."""

    text: str
    element: int
    link_chars: int


def get_attribute_words(element: Element) -> frozenset[str]:
    """Return the lowercased words in an element's class, id and role attributes."""
    values = element.attributes and _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(element.attributes))
    )
    words = [word.lower() for word in _WORD_PATTERN.findall(values)]
    return frozenset(words + [_WIDGET_SUFFIX_PATTERN.sub("", word) for word in words])


def extract_content_paragraphs(
    page: Page, attribute_words: list[frozenset[str]]
) -> list[Paragraph]:
    """Return the page's paragraphs with boilerplate and reader comments removed.

    If pruning removes the title and most of the text, retry with the post and its ancestors exempted.
    """
    wrappers = _find_page_wrappers(page)
    paragraphs = _paragraphs(page, _flag_boilerplate(page, attribute_words, wrappers))
    has_title = any(
        page.elements[paragraph.element].tag == "h1" for paragraph in paragraphs
    )
    if not has_title and (
        post_path := _find_post_and_ancestors(page.elements, attribute_words)
    ):
        fallback_paragraphs = _paragraphs(
            page, _flag_boilerplate(page, attribute_words, wrappers | post_path)
        )
        if _total_chars(fallback_paragraphs) > 2 * _total_chars(paragraphs):
            paragraphs = fallback_paragraphs
    return (
        _CommentDetector(page.elements, attribute_words, paragraphs).removed()
        or paragraphs
    )


def _paragraphs(page: Page, boilerplate_mask: list[bool]) -> list[Paragraph]:
    paragraphs = []
    for run in page.runs:
        fragments = [fragment for fragment in run if not boilerplate_mask[fragment[1]]]
        if text := " ".join("".join(text for text, _, _ in fragments).split()):
            link_chars = sum(
                len(text.strip()) for text, _, is_link in fragments if is_link
            )
            paragraphs.append(
                Paragraph(
                    text,
                    page.elements[fragments[0][1]].block,
                    min(link_chars, len(text)),
                )
            )
    return paragraphs


def _total_chars(paragraphs: list[Paragraph]) -> int:
    return sum(len(paragraph.text) for paragraph in paragraphs)


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    return bool(
        attributes
        and (
            _HIDDEN_PATTERN.search(attributes)
            or "hidden" in _QUOTED_PATTERN.sub("", attributes).split()
        )
    )


def _flag_boilerplate(
    page: Page, attribute_words: list[frozenset[str]], wrappers: set[int]
) -> list[bool]:
    """Return a mask of the elements whose markup identifies them as boilerplate, including their descendants."""
    boilerplate_mask, in_article = [False], [False]
    for element_idx, element in enumerate(page.elements[1:], 1):
        tag = element.tag
        words = attribute_words[element_idx]
        is_article = tag in ARTICLE_TAGS or (
            tag != "body" and not POST_WORDS.isdisjoint(words)
        )
        in_article.append(in_article[element.parent] or is_article)
        is_page_header = not in_article[-1] and (tag == "header" or "header" in words)
        is_attribution = (
            tag == "footer" and page.elements[element.parent].tag == "blockquote"
        )
        # Ignore keywords in code, where "comment" is a syntax highlighting class, and in headings, whose ids repeat their text.
        is_heading_or_code = (
            tag in HEADING_TAGS or page.elements[element.block].tag == "pre"
        )
        has_boilerplate_word = (
            not is_heading_or_code and not _BOILERPLATE_WORDS.isdisjoint(words)
        )
        has_boilerplate_tag = tag in _BOILERPLATE_TAGS and not is_attribution
        is_boilerplate = (
            has_boilerplate_tag
            or is_page_header
            or has_boilerplate_word
            or _is_hidden(element)
        )
        boilerplate_mask.append(
            boilerplate_mask[element.parent]
            or (is_boilerplate and element_idx not in wrappers)
        )
    return boilerplate_mask


def _find_page_wrappers(page: Page) -> set[int]:
    """Find elements that wrap the whole page, regardless of class or id. Some sites wrap everything in a form."""
    elements, wrappers = page.elements, {0}
    char_counts = [0] * len(elements)
    for run in page.runs:
        for text, element_idx, _ in run:
            char_counts[element_idx] += len(text)
    total_chars = sum(char_counts)
    title_ancestors = set()
    for element_idx in range(len(elements) - 1, 0, -1):
        element = elements[element_idx]
        char_counts[element.parent] += char_counts[element_idx]
        if element.tag == "h1" or element_idx in title_ancestors:
            title_ancestors.add(element.parent)
        is_layout = element.tag == "form" or (
            element.tag == "div" and element_idx in title_ancestors
        )
        wraps_page = is_layout and char_counts[element_idx] > max(
            _WRAPPER_TEXT_RATIO * total_chars, _WRAPPER_CHARS
        )
        if element.tag in ("body", "main") or element_idx in wrappers or wraps_page:
            wrappers |= {element_idx, element.parent}
    return wrappers


def _find_post_and_ancestors(
    elements: list[Element], attribute_words: list[frozenset[str]]
) -> set[int]:
    """Return the indices of the first titled post and its ancestors, skipping unambiguous boilerplate subtrees.

    Classes such as "layout sidebar-right" or "post comments-open" contain boilerplate keywords but can appear on the
    path to the article.
    """
    post_by_element, titled_posts = {0: 0}, []
    for element_idx, element in enumerate(elements[1:], 1):
        tag = element.tag
        words = attribute_words[element_idx]
        no_boilerplate_words = _BOILERPLATE_WORDS.isdisjoint(words)
        is_post = tag == "article" or (
            no_boilerplate_words and not POST_WORDS.isdisjoint(words)
        )
        is_traversable = (
            no_boilerplate_words or is_post or not _LAYOUT_WORDS.isdisjoint(words)
        )
        if (
            element.parent in post_by_element
            and is_traversable
            and tag not in _BOILERPLATE_TAGS
            and not _is_hidden(element)
        ):
            post_by_element[element_idx] = (
                element_idx if is_post else post_by_element[element.parent]
            )
            if tag in _TITLE_TAGS and post_by_element[element_idx]:
                titled_posts.append((tag, post_by_element[element_idx]))
    post_path, (_, element_idx) = set(), min(titled_posts, default=("", 0))
    while element_idx:
        post_path.add(element_idx)
        element_idx = elements[element_idx].parent
    return post_path


class _CommentDetector:
    """Detect reader comments with no identifying class, id or role. Each element maps to a range of paragraph indices."""

    def __init__(
        self,
        elements: list[Element],
        attribute_words: list[frozenset[str]],
        paragraphs: list[Paragraph],
    ) -> None:
        self._elements = elements
        self._names = attribute_words
        self._paragraphs = paragraphs
        self._first, self._counts = starts, counts = [len(paragraphs)] * len(
            elements
        ), [0] * len(elements)
        for paragraph_idx, (_, element_idx, _) in enumerate(paragraphs):
            starts[element_idx], counts[element_idx] = (
                min(starts[element_idx], paragraph_idx),
                counts[element_idx] + 1,
            )
        for element_idx in range(len(elements) - 1, 0, -1):
            parent_idx = elements[element_idx].parent
            starts[parent_idx], counts[parent_idx] = (
                min(starts[parent_idx], starts[element_idx]),
                counts[parent_idx] + counts[element_idx],
            )

    def removed(self) -> list[Paragraph]:
        """Return the paragraphs that remain after removing reader comments."""
        content_paragraphs, position = [], 0
        for start, end in sorted(
            [*self._signed_boxes(), *self._inner_articles(), *self._announced()]
        ):
            content_paragraphs += self._paragraphs[position:start]
            position = max(position, end)
        return content_paragraphs + self._paragraphs[position:]

    def _signed_boxes(self) -> Iterator[tuple[int, int]]:
        """Yield the paragraph ranges of similar sibling blocks that each contain a byline followed by more text.

        Groups surrounded by prose are skipped. A byline is a short paragraph containing a link or a digit, such as an
        author's name or a date.
        """
        ranges_by_markup = defaultdict(list)
        for element_idx, element in enumerate(self._elements):
            if self._counts[element_idx] > 1 and element.tag in (
                "article",
                "div",
                "li",
            ):
                text, first_block_idx, link_chars = self._paragraphs[
                    self._first[element_idx]
                ]
                first_tag = self._elements[first_block_idx].tag
                if (
                    len(text) < _BYLINE_CHARS
                    and first_tag not in HEADING_TAGS
                    and (link_chars or any(map(str.isdigit, text)))
                ):
                    ranges_by_markup[
                        element.parent, element.tag, self._names[element_idx], first_tag
                    ].append(self._range(element_idx))
        for (parent_idx, *_), ranges in ranges_by_markup.items():
            is_within_prose = self._is_prose_of(
                parent_idx, ranges[0][0] - 1
            ) and self._is_prose_of(parent_idx, ranges[-1][1])
            if len(ranges) > 1 and not is_within_prose:
                yield from (
                    (start, end)
                    for start, end in ranges
                    if end - start <= _COMMENT_PARAGRAPHS
                )

    def _inner_articles(self) -> Iterator[tuple[int, int]]:
        """Yield the paragraph ranges of untitled nested articles that appear after the outer article's text begins.

        Nested ``article`` elements are the standard HTML markup for comments.
        """
        nearest_article = [0]
        for element_idx, element in enumerate(self._elements[1:], 1):
            outer_idx = nearest_article[element.parent]
            nearest_article.append(
                element_idx if element.tag == "article" else outer_idx
            )
            if element.tag == "article" and outer_idx and self._counts[element_idx]:
                if (
                    self._first[element_idx] > self._first[outer_idx] + 1
                    and self._tag(self._first[element_idx]) not in HEADING_TAGS
                ):
                    yield self._range(element_idx)

    def _announced(self) -> Iterator[tuple[int, int]]:
        """Yield the paragraph range of each container's last section if it starts with a comments heading."""
        next_heading = {}
        for paragraph_idx in range(len(self._paragraphs) - 1, 0, -1):
            (text, element_idx, _), tag = self._paragraphs[paragraph_idx], self._tag(
                paragraph_idx
            )
            if tag not in HEADING_TAGS:
                continue
            if tag == "h1" or not _COMMENTS_HEADING_PATTERN.fullmatch(text):
                next_heading[tag] = paragraph_idx
                continue
            while element_idx and self._counts[element_idx] == 1:
                element_idx = self._elements[element_idx].parent
            _, end = self._range(element_idx)
            if all(
                heading_idx >= end
                for heading_tag, heading_idx in next_heading.items()
                if heading_tag <= tag
            ):
                yield paragraph_idx, end

    def _range(self, element_idx: int) -> tuple[int, int]:
        return (
            self._first[element_idx],
            self._first[element_idx] + self._counts[element_idx],
        )

    def _tag(self, paragraph_idx: int) -> str:
        return self._elements[self._paragraphs[paragraph_idx].element].tag

    def _is_prose_of(self, parent_idx: int, paragraph_idx: int) -> bool:
        if not 0 <= paragraph_idx < len(self._paragraphs):
            return False
        text, element_idx, _ = self._paragraphs[paragraph_idx]
        return (
            self._tag(paragraph_idx) == "p"
            and self._elements[element_idx].parent == parent_idx
            and len(text) > _BYLINE_CHARS
        )
