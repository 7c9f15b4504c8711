"""Brute-force Python reference implementations of the operators, and shared test data."""

import hashlib
import math
import random
import re
import string
from collections import defaultdict

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "place variant original count key score predicted kept digest fingerprint leader best copy line pos col site "
    "ids start length offset queue slice turn label toxic item_id spans window candidate path a.b"
).split() + ["two words"]
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu re sa té vö zi the and qu ja do 語".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_docs() -> list[Doc]:
    """Build documents with null and extreme IDs, duplicate rows and IDs, and null, empty, blank, binary-like and long texts."""
    shared_text = generate_text(1, 40)
    return [
        (1, shared_text),
        (1, shared_text),
        (1, generate_text(2, 30)),
        (2, f"{shared_text} "),
        (3, f" {shared_text}"),
        (None, shared_text),
        (None, generate_text(3, 30)),
        (None, None),
        (4, None),
        (5, ""),
        (6, " \n\t"),
        (-(2**62), "\0" * 70 + "\U0001f600" * 20),
        (2**62, "\0" * 120),
        (7, generate_text(4, 60_000) + shared_text),
    ]


def table(spark: SparkSession, docs: list[tuple], clashing: bool = False) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples.

    If ``clashing`` is true, also add the columns in ``CONFLICTING_COLUMNS``.
    """
    df = spark.createDataFrame(
        [(*doc, "web")[:3] for doc in docs], "doc_id long, text string, source string"
    )
    return df.coalesce(2).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if clashing}
    )


def place(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def find_repeated_spans(docs: list[Doc], min_bytes: int) -> list[tuple]:
    """Find byte spans that also occur in a document with a lower ID, as ``(doc_id, n_bytes, spans, kept)`` rows."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_seen = {}
    for doc_id, text in sorted(encoded_docs, key=lambda doc: place(doc[0])):
        for start in range(len(text) - min_bytes + 1):
            first_seen.setdefault(text[start : start + min_bytes], place(doc_id))
    result = []
    for doc_id, text in encoded_docs:
        mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if first_seen[text[start : start + min_bytes]] < place(doc_id):
                mask[start : start + min_bytes] = b"x" * min_bytes
        spans = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        result.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    b
                    for b, is_repeated in zip(text, mask, strict=True)
                    if not is_repeated
                ),
            )
        )
    return result


def find_exact_duplicates(docs: list[Doc]) -> list[tuple]:
    """Group identical texts, ignoring ASCII whitespace, as ``(doc_id, keep_id, group_size, kept, text_sha256)`` rows."""
    groups = defaultdict(list)
    for doc_id, text in sorted(
        docs, key=lambda doc: (-len(doc[1] or ""), place(doc[0]))
    ):
        groups[re.sub(WHITESPACE_PATTERN, "", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def make_shingles(words: list[str], shingle_size: int) -> list[str]:
    return [
        " ".join(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    ]


def simhash(text: str | None) -> int:
    """Return the unsigned 64-bit SimHash fingerprint of the text."""
    words = [
        word
        for word in re.split(WHITESPACE_PATTERN, (text or "").translate(ASCII_LOWER))
        if word
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}"
        for shingle in make_shingles(words, 4)
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(hashes)))
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def find_connected_components(nodes: list, has_edge) -> list[set]:
    """Find connected components by pairwise comparison of the nodes."""
    components: list[set] = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return components


def find_near_duplicates(docs: list[Doc], max_distance: int = 4) -> list[tuple]:
    """Group documents by SimHash Hamming distance, as ``(doc_id, unsigned fingerprint, component_id)`` rows."""
    fingerprints = [simhash(text) for _, text in docs]
    groups = find_connected_components(
        list(range(len(docs))),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    return [
        (docs[n][0], fingerprints[n], min((docs[m][0] for m in group), key=place))
        for group in groups
        for n in group
    ]


def find_contained_items(
    docs: list[Doc], items: list[Doc], shingle_size: int = 5
) -> list[tuple]:
    """Return ``(doc_id, item_id, shared_shingles, item_shingles, containment)`` for pairs with containment >= 0.8."""

    def make_shingle_set(text: str | None) -> set[str]:
        return set(
            make_shingles(re.findall(r"[^\W_]+", (text or "").lower()), shingle_size)
        )

    shingled_items = [(item_id, make_shingle_set(text)) for item_id, text in set(items)]
    return [
        (
            doc_id,
            item_id,
            len(doc_shingles & item_shingles),
            len(item_shingles),
            len(doc_shingles & item_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in (
            (doc_id, make_shingle_set(text)) for doc_id, text in docs
        )
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 5 * len(doc_shingles & item_shingles) >= 4 * len(item_shingles)
    ]
