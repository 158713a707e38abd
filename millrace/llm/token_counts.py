"""Count greedy WordPiece tokens without materializing them.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021): a vocabulary trie in
which each node stores a failure link to follow when the next character does not match, and the
number of pieces emitted by following it. Each character is read once, so matching is linear in
the word length.
"""

import json
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import column
from millrace.llm.batches import WordCache, Lists, split_arrays
from millrace.llm.documents import with_struct_fields

CONTINUATION_PREFIX = "##"
UNKNOWN = 0
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

_WORD_START, _WITHIN_WORD, _NOWHERE = 0, 1, -1


def read_word_pieces(path: str) -> list[str]:
    """Read a vocabulary, with continuation pieces prefixed by ``##``.

    Accepts a text file with one such piece per line, a WordPiece tokenizer JSON file, or a
    SentencePiece ``.model``, whose single-character pieces are allowed anywhere in a word.
    """
    if path.endswith(".model"):
        return _read_sentencepiece_vocab(path)
    content = Path(path).read_text(encoding="utf-8")
    if not path.endswith(".json"):
        return [line for line in content.split("\n") if line]
    model = json.loads(content)["model"]
    if model.get("continuing_subword_prefix") != CONTINUATION_PREFIX:
        raise ValueError(f"{path} is not a WordPiece tokenizer")
    return list(model["vocab"])


def _read_sentencepiece_vocab(path: str) -> list[str]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(len(model)):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        stripped = piece.removeprefix("▁")
        if stripped != piece or len(stripped) == 1:
            pieces.add(stripped)
        if stripped == piece or len(stripped) == 1:
            pieces.add(CONTINUATION_PREFIX + stripped)
    return sorted(piece for piece in pieces if piece and "▁" not in piece)


class PieceAutomaton:
    """A vocabulary trie with failure links and failure pop counts."""

    def __init__(self, pieces: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminals = set()
        for piece in pieces:
            terminals.add(self._insert(_WORD_START, piece))
            if piece.startswith(CONTINUATION_PREFIX):
                terminals.add(
                    self._insert(_WITHIN_WORD, piece.removeprefix(CONTINUATION_PREFIX))
                )
        self._failure = [_NOWHERE] * len(self._children)
        self._pops = [0] * len(self._children)
        self._link(terminals)

    def _insert(self, node: int, piece: str) -> int:
        for char in piece:
            if char not in self._children[node]:
                self._children[node][char] = len(self._children)
                self._children.append({})
            node = self._children[node][char]
        return node

    def _link(self, terminals: set[int]) -> None:
        """Build failure links breadth-first, since each depends on those of shorter strings."""
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for char, node in self._children[parent].items():
                queue.append(node)
                if node in terminals:
                    self._failure[node], self._pops[node] = _WITHIN_WORD, 1
                    continue
                fallback = self._failure[parent]
                pops = self._pops[parent]
                while fallback != _NOWHERE and char not in self._children[fallback]:
                    fallback, pops = (
                        self._failure[fallback],
                        pops + self._pops[fallback],
                    )
                if fallback != _NOWHERE:
                    self._failure[node], self._pops[node] = (
                        self._children[fallback][char],
                        pops,
                    )

    def count(self, word: str) -> int:
        """Count a word's longest-match-first pieces, or return ``UNKNOWN`` if matching fails."""
        children = self._children
        failure = self._failure
        pops = self._pops
        node, n_pieces = _WORD_START, 0
        for char in word:
            while (child := children[node].get(char)) is None:
                node, n_pieces = failure[node], n_pieces + pops[node]
                if node == _NOWHERE:
                    return UNKNOWN
            node = child
        while node > _WITHIN_WORD:
            node, n_pieces = failure[node], n_pieces + pops[node]
        return UNKNOWN if node == _NOWHERE else n_pieces

    def count_each(self, words: list[str]) -> Lists:
        """Apply ``count`` to each word, returning one single-element list per word."""
        counts = np.fromiter(map(self.count, words), np.int32, len(words))
        return Lists(counts, np.arange(len(words) + 1))


def count_tokens(df: DataFrame, pieces: Iterable[str], text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. All counts are zero for null or empty text. Rows are processed
    independently, so ids and duplicates have no effect, and empty input produces empty output.
    Existing columns with these three names are replaced; all others are preserved.
    """
    automaton = PieceAutomaton(pieces)

    @F.arrow_udf(", ".join(f"{name} bigint" for name in COUNT_COLUMNS))
    def compute_counts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache()
        for texts in split_arrays(arrays):
            piece_counts = cache.look_up(texts, automaton.count_each)
            n_unknown = Lists(
                piece_counts.values == UNKNOWN, piece_counts.offsets
            ).sums()
            totals = [piece_counts.lengths, piece_counts.sums() + n_unknown, n_unknown]
            yield pa.StructArray.from_arrays(totals, COUNT_COLUMNS)

    return with_struct_fields(df, compute_counts(column(text)), COUNT_COLUMNS)
