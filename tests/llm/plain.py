"""Synthetic texts and brute-force reference implementations of the corpus operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def prose(seed: int, length: int, vocabulary: int = 5000) -> str:
    """Generate a text of `length` random words."""
    return " ".join(
        f"w{n}" for n in random.Random(seed).choices(range(vocabulary), k=length)
    )


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(tokens) + 1)
        replacement = [f"e{rng.randrange(20)}"] * rng.randrange(2)
        tokens[i : i + rng.randrange(2)] = replacement
    return " ".join(tokens)


EDGE_CASE_SCHEMA = "doc_id bigint, text string, lang string, source string"
EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "One", "en", "b"),
    (5, "one", None, None),
    (6, prose(1, 60), "en", "a"),
    (6, prose(1, 60), "en", "a"),
    (7, prose(2, 70), "de", "b"),
    (7, prose(3, 80), "de", "b"),
    (None, "  " + prose(2, 70).replace(" ", "\n", 9) + " end ", "de", "b"),
    (None, "Ünï\u00a0cödé 語 😀 İ \x00 a\x1cb " + "x" * 3000, "xx", "é"),
    (-(2**63), prose(4, 40_000), "en", "a"),
    (2**63 - 1, "again " * 500, "en", "b"),
]
CONFLICTING_COLUMNS = (
    "number",
    "_number",
    "_WORKING",
    "_record",
    "words",
    "keys",
    "size",
    "group",
    "a.b",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: Sequence, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = words((text or "").translate(LOWER))
    return set(windows(tokens, min(width, len(tokens)))) if tokens else set()


def find_similar_pairs(
    sets: Sequence[set], threshold_pct: int = 75
) -> list[tuple[int, int]]:
    """Compare all pairs of sets and return the index pairs that meet the Jaccard threshold."""
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if 100 * min(len(left), len(right))
        >= threshold_pct * max(len(left), len(right))
        > 0
        and (100 + threshold_pct) * len(left & right)
        >= threshold_pct * (len(left) + len(right))
    ]


def components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the lowest index in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        if labels[src] != labels[dst]:
            low, high = sorted([labels[src], labels[dst]])
            labels = [low if label == high else label for label in labels]
    return labels


def remove_repeated_ngrams(texts: Sequence[str | None], width: int) -> list[list[str]]:
    """Return each text's words, excluding those in any n-gram that repeats in the corpus."""
    tokenized_texts = [words(text) for text in texts]
    counts = Counter(
        ngram for tokens in tokenized_texts for ngram in windows(tokens, width)
    )
    deduplicated = []
    for tokens in tokenized_texts:
        starts = [
            i for i, ngram in enumerate(windows(tokens, width)) if counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        deduplicated.append([word for i, word in enumerate(tokens) if i not in removed])
    return deduplicated


def normalize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def benchmark_hits(
    text: str | None, items: Iterable[tuple], width: int = 10
) -> tuple[set, set]:
    """Return the word positions covered by benchmark n-grams and the IDs of the matching items."""
    tokens = normalize_words(text)
    positions = set()
    item_ids = set()
    for item_id, item_text in items:
        if item_tokens := normalize_words(item_text):
            length = min(width, len(item_tokens))
            item_ngrams = set(windows(item_tokens, length))
            for start, ngram in enumerate(windows(tokens, length)):
                if ngram in item_ngrams:
                    positions.update(range(start, start + length))
                    item_ids.add(item_id)
    return positions, item_ids - {None}


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
