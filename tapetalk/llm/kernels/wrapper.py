"""Union-free regular expressions over page tokens (Crescenzi, Mecca and Merialdo, VLDB 2001).

Each page starts as its own expression. Aligning two expressions produces one that matches the pages of
both: differing text becomes a slot, consecutive repeats of a sequence become a repeated group, and a
sequence present on only one side becomes optional.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

TEXT_TAG = "#"
GROUP_TAG = "("
MAX_GROUP_TERMS = 4


class Term(NamedTuple):
    """An expression tree node: an element with its children, a group of adjacent terms, or a text node.

    Counts are summed over all occurrences in all pages. ``value`` is the checksum of a constant text, or
    None for a slot. ``marks`` are caller-supplied numbers that are propagated through alignments.
    """

    label: str
    children: tuple = ()
    optional: bool = False
    repeated: bool = False
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    value: int | None = None
    marks: tuple = ()

    @property
    def tag(self) -> str:
        """The element's tag name, without the classes in its label."""
        return GROUP_TAG if self.label[0] == GROUP_TAG else self.label.partition(".")[0]


def from_lists(fields: list) -> Term:
    """Deserialize a term from its nested-list JSON representation."""
    return Term(fields[0], tuple(map(from_lists, fields[1])), *fields[2:-1])


def format_term(term: Term, slots: bool = True) -> str:
    """Format an expression, e.g. ``<ul>(<li>#slot</li>)+</ul>``. If ``slots`` is false, all text nodes are ``#``."""
    body = "".join([format_term(child, slots) for child in term.children])
    if term.label == TEXT_TAG:
        body = TEXT_TAG + slots * ("slot" if term.value is None else "fixed")
    elif term.label[0] != GROUP_TAG:
        body = f"<{term.label}>{body}</{term.tag}>"
    quantifier = ("", "?", "+", "*")[term.optional + 2 * term.repeated]
    return f"({body}){quantifier}" if quantifier or term.label[0] == GROUP_TAG else body


def flatten_terms(term: Term) -> list[Term]:
    """Return a term and all of its descendants in document order."""
    terms, stack = [], [term]
    while stack:
        terms.append(stack.pop())
        stack += reversed(terms[-1].children)
    return terms


def collapse_repeats(terms: Sequence[Term]) -> tuple[Term, ...]:
    """Collapse consecutive repeats of a sequence of sibling terms into one repeated term."""
    for width in range(1, MAX_GROUP_TERMS + 1):
        if len(terms) < 2 * width:
            break
        labels = tuple(term.label for term in terms)
        ngrams = [labels[i : i + width] for i in range(len(labels) - width + 1)]
        pairs = zip(ngrams, ngrams[width:], strict=False)
        terms = _group_repeats(
            terms, {ngram for ngram, next_ngram in pairs if ngram == next_ngram}
        )
    return tuple(terms)


def align(wrapper: Term, sample: Term, repeated: bool = False) -> Term:
    """Merge two terms with the same label into an expression that matches whatever either one matches."""
    left, right = wrapper.children, sample.children
    if [term.label for term in left] == [term.label for term in right]:
        children = tuple(map(align, left, right))
    else:
        pairs = _pair_terms(
            _group_repeats(left, _get_group_labels(right)),
            _group_repeats(right, _get_group_labels(left)),
        )
        children = tuple(
            [
                align(a, b) if a and b else (a or b)._replace(optional=True)
                for a, b in pairs
            ]
        )
    return Term(
        wrapper.label,
        children,
        wrapper.optional or sample.optional,
        wrapper.repeated or sample.repeated or repeated,
        wrapper.count + sample.count,
        wrapper.chars + sample.chars,
        wrapper.link_chars + sample.link_chars,
        wrapper.value if wrapper.value == sample.value or not sample.count else None,
        wrapper.marks + sample.marks,
    )


def align_all(samples: Iterable[Term], terms_per_partial: int) -> Term:
    """Merge the samples into one expression that matches any of them, summing their counts.

    Samples are merged into a partial result until it reaches ``terms_per_partial`` terms, and the partial
    results are then merged pairwise. This avoids traversing a large expression once per sample.
    """
    partials: list[Term] = []
    for sample in samples:
        if partials and len(flatten_terms(partials[-1])) < terms_per_partial:
            partials[-1] = align(partials[-1], sample)
        else:
            partials.append(sample)
    while len(partials) > 1:
        partials = [
            reduce(align, partials[i : i + 2]) for i in range(0, len(partials), 2)
        ]
    return partials[0]


def _get_group_labels(terms: Sequence[Term]) -> set[tuple[str, ...]]:
    return {
        tuple(child.label for child in term.children)
        for term in terms
        if term.tag == GROUP_TAG
    }


def _group_repeats(
    terms: Sequence[Term], patterns: set[tuple[str, ...]]
) -> Sequence[Term]:
    """Merge each run of consecutive occurrences of a label sequence in ``patterns`` into one term."""
    if not patterns:
        return terms
    labels = tuple(term.label for term in terms)
    widths = sorted(set(map(len, patterns)))
    result, i = [], 0
    while i < len(terms):
        width = next(
            (width for width in widths if labels[i : i + width] in patterns), 0
        )
        pattern, matches = labels[i : i + width], []
        while width and labels[i : i + width] == pattern:
            occurrence = tuple(terms[i : i + width])
            matches.append(
                Term(f"{GROUP_TAG}{' '.join(pattern)})", occurrence)
                if width > 1
                else occurrence[0]
            )
            i += width
        result.append(_merge_repeats(matches) if matches else terms[i])
        i += not matches
    return result


def _merge_repeats(terms: Sequence[Term]) -> Term:
    mid = len(terms) // 2
    return (
        align(_merge_repeats(terms[:mid]), _merge_repeats(terms[mid:]), repeated=True)
        if mid
        else terms[0]
    )


def _pair_terms(
    wrapper: Sequence[Term], sample: Sequence[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Yield aligned pairs from two term sequences, pairing unmatched terms with None.

    On a mismatch, look ahead for each side's current term in the other sequence, and skip on the side
    that makes fewer terms newly optional.
    """
    left = [term.label for term in wrapper]
    right = [term.label for term in sample]
    last_left_index, last_right_index = (
        {label: n for n, label in enumerate(labels)} for labels in (left, right)
    )
    i = j = 0
    while i < len(left) and j < len(right):
        if left[i] == right[j]:
            yield wrapper[i], sample[j]
            i, j = i + 1, j + 1
            continue
        if last_left_index.get(right[j], -1) < i:
            skip_wrapper = False
        elif last_right_index.get(left[i], -1) < j:
            skip_wrapper = True
        else:
            num_required = sum(
                not term.optional for term in wrapper[i : left.index(right[j], i)]
            )
            skip_wrapper = num_required <= right.index(left[i], j) - j
        yield (wrapper[i], None) if skip_wrapper else (None, sample[j])
        i, j = i + skip_wrapper, j + (not skip_wrapper)
    yield from ((term, None) for term in wrapper[i:])
    yield from ((None, term) for term in sample[j:])
