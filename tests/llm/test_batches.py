"""Test array-backed text representations against plain Python string operations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import batches
from millrace.llm.batches import WordCache, Lists, TokenizedTexts, slice_by_size
from tests.llm import plain

TEXTS = st.lists(st.none() | st.text("ab é\x00\t\n\x0b\x1c😀", max_size=40), max_size=8)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_are_consistent_and_collision_free(texts):
    tokenized = TokenizedTexts(pa.array(["before", *texts], pa.string())[1:])
    expected = [word for text in texts for word in plain.words(text)]
    assert tokenized.to_arrow().cast(pa.string()).to_pylist() == expected
    assert np.diff(tokenized.offsets).tolist() == [
        len(plain.words(text)) for text in texts
    ]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_slices_are_size_bounded_and_cover_all_rows():
    slices = list(slice_by_size(np.array([3, 3, 9, 0, 0, 5, 1]), 6))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 7)]


def test_word_cache_encodes_each_word_once_until_full(monkeypatch):
    cache_misses, cache = [], WordCache()

    def encode(words: list[str]) -> Lists:
        cache_misses.extend(words)
        return Lists.of_bytes(pa.array(words, pa.string()))

    def look_up(*texts: str | None) -> list[bytes]:
        return (
            cache.look_up(pa.array(texts, pa.string()), encode).to_binary().to_pylist()
        )

    assert look_up("a bb a", None) == [b"abba", b""]
    assert look_up("c a", "bb") == [b"ca", b"bb"]
    assert cache_misses == ["a", "bb", "c"]
    monkeypatch.setattr(batches, "LEXICON_BYTES", 1)
    assert look_up("bb d") == [b"bbd"]
    assert cache_misses[3:] == ["bb", "d"]
