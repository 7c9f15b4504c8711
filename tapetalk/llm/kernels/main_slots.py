"""Select the wrapper slots that contain the article, using statistics aggregated over all of a host's pages."""

import itertools
from collections.abc import Iterator

from tapetalk.llm.kernels.page_tokens import FLOW_TAGS, FURNITURE, MAIN
from tapetalk.llm.kernels.wrapper import (
    GROUP_TAG,
    TEXT_TAG,
    Term,
    align,
    format_term,
    flatten_terms,
)

# Text is part of the template if it is constant and appears on at least this fraction of the template's pages.
TEMPLATE_SHARE = 1 / 3
MAX_LINK_SHARE = 0.5
# A repeated record that starts with text this short, such as a name or date, is treated as a comment or teaser.
BYLINE_CHARS = 40
# Score multiplier for elements that contain the headline or are inside the main content landmark.
LANDMARK_WEIGHT = 4
MAX_CACHED_SHAPES = 256


class MainTextExtractor:
    """Extracts the main text from a host's pages using that host's wrapper."""

    def __init__(self, wrapper: Term):
        self.wrapper = wrapper
        self.known_shapes: dict[str, list[int] | None] = {}

    def main_text(self, page: Term, texts: list[str]) -> str:
        """Join the texts in the article slots of a marked page, in document order.

        If the wrapper does not match the page, it is first generalized using the page itself.
        """
        shape = format_term(page, slots=False)
        if shape not in self.known_shapes:
            if len(self.known_shapes) >= MAX_CACHED_SHAPES:
                self.known_shapes.clear()
            aligned = align(
                self.wrapper, _number_terms(page, itertools.count(), counted=False)
            )
            self.known_shapes[shape] = (
                _find_article_marks(aligned)
                if all(term.count for term in flatten_terms(aligned))
                else None
            )
        if (article_marks := self.known_shapes[shape]) is None:
            article_marks = _find_article_marks(
                align(
                    self.wrapper, _number_terms(page, itertools.count(), counted=True)
                )
            )
        terms = flatten_terms(page)
        return " ".join(
            texts[idx]
            for idx in sorted(
                idx for mark in article_marks for idx in terms[mark].marks
            )
        )


def get_content_marks(term: Term) -> list[int]:
    """Return the marks of a page's text nodes, excluding boilerplate."""
    if _is_boilerplate(term):
        return []
    return [
        *term.marks,
        *(mark for child in term.children for mark in get_content_marks(child)),
    ]


def _number_terms(term: Term, indices: Iterator[int], counted: bool) -> Term:
    """Mark each term with its preorder index. Unless ``counted``, zero its counts so it adds nothing to a wrapper's."""
    term = term._replace(
        marks=(next(indices),),
        **({} if counted else {"count": 0, "chars": 0, "link_chars": 0}),
    )
    return term._replace(
        children=tuple(
            _number_terms(child, indices, counted) for child in term.children
        )
    )


def _find_article_marks(wrapper: Term) -> list[int]:
    """Return the text marks of the marked element with the highest prose score and of its preceding headline."""
    # Pages that share none of this page's top-level elements use a different template on the same host.
    num_pages = min(
        wrapper.count,
        max((term.count for term in wrapper.children if term.marks), default=0),
    )
    # If every page has the same article, it looks like template text, so fall back to keeping that text.
    for template_threshold in (max(2, TEMPLATE_SHARE * num_pages), float("inf")):
        if (content := _prune_boilerplate(wrapper, template_threshold)) and _has_body(
            content
        ):
            break
    if not (content and content.chars):
        return []
    best = max(
        _iter_candidate_containers(content, in_main=False),
        key=lambda candidate: candidate[0],
    )[1]
    selected = flatten_terms(best)
    if not any(term.tag == "h1" and term.marks for term in selected):
        headlines = [
            term
            for term in flatten_terms(content)
            if term.tag == "h1" and () < term.marks < best.marks
        ]
        selected += [
            text
            for term in headlines[-1:]
            for text in flatten_terms(term)
            if text.value is None or text.count < 2
        ]
    return [mark for term in selected if term.label == TEXT_TAG for mark in term.marks]


def _prune_boilerplate(term: Term, template_threshold: float) -> Term | None:
    """Remove boilerplate, template text, link lists and repeated records, then recompute the character counts."""
    if term.label == TEXT_TAG:
        return (
            None
            if term.value is not None and term.count >= template_threshold
            else term
        )
    if _is_boilerplate(term) or _is_record(term):
        return None
    template_threshold = float("inf") if term.tag == "h1" else template_threshold
    children = tuple(
        filter(
            None,
            (_prune_boilerplate(child, template_threshold) for child in term.children),
        )
    )
    chars = sum(child.chars for child in children)
    link_chars = sum(child.link_chars for child in children)
    is_link_dense = (
        term.tag in ("div", "section", "table", "ul", "ol")
        and link_chars > MAX_LINK_SHARE * chars
    )
    if is_link_dense and not _has_landmark(term):
        return None
    return term._replace(children=children, chars=chars, link_chars=link_chars)


def _has_body(term: Term) -> bool:
    """Return whether a term contains any text outside its ``h1`` headlines."""
    return term.label == TEXT_TAG or (
        term.tag != "h1" and any(map(_has_body, term.children))
    )


def _is_boilerplate(term: Term) -> bool:
    return term.label.endswith(FURNITURE) and (
        term.tag in ("nav", "aside", "footer") or not _has_landmark(term)
    )


def _has_landmark(term: Term) -> bool:
    return any(node.tag in ("h1", "main") for node in flatten_terms(term))


def _is_record(term: Term) -> bool:
    if (
        not term.repeated
        or term.tag not in ("div", "li", "article")
        or _has_landmark(term)
    ):
        return False
    descendants = flatten_terms(term)[1:]
    text_nodes = [node for node in descendants if node.label == TEXT_TAG]
    is_section = any(node.tag in ("h2", "h3", "ul", "ol") for node in descendants)
    return (
        len(text_nodes) > 1
        and not is_section
        and text_nodes[0].chars <= BYLINE_CHARS * text_nodes[0].count
    )


def _iter_candidate_containers(
    term: Term, in_main: bool
) -> Iterator[tuple[float, Term]]:
    """Yield ``(score, term)`` for marked article candidates, outermost first, scored by prose per occurrence."""
    in_main = in_main or term.label.endswith(MAIN)
    if term.marks and (
        term.tag == "td"
        or term.tag not in FLOW_TAGS
        and term.tag not in (TEXT_TAG, GROUP_TAG, "table")
    ):
        prose_chars = (
            term.chars - term.link_chars
            if term.tag == "article"
            else _count_direct_prose_chars(term)
        )
        is_landmark = in_main or any(child.tag == "h1" for child in term.children)
        yield prose_chars / max(term.count, 1) * (
            LANDMARK_WEIGHT if is_landmark else 1
        ), term
    for child in term.children:
        yield from _iter_candidate_containers(child, in_main)


def _count_direct_prose_chars(term: Term) -> int:
    """Count non-link characters in an element's paragraphs, lists and repeated children, skipping other containers."""
    if term.label == TEXT_TAG:
        return term.chars - term.link_chars
    prose_children = (
        child
        for child in term.children
        if child.repeated
        or child.tag in FLOW_TAGS
        or child.tag in (TEXT_TAG, GROUP_TAG)
    )
    return sum(map(_count_direct_prose_chars, prose_children))
