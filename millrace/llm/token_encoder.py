"""Encode texts as token ids within a Spark task using the ``tokenizers`` library."""

import os
from array import array
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE

from millrace.llm.batches import WordCache, Lists, slice_by_size, lengths_to_offsets

# Limit memory use: the library holds a few hundred bytes per token in each call.
CHARACTERS_PER_CALL = 20_000
WORDS_PER_TEXT = 100
SENTENCE_MARKS = ".,"

_DELIMITER = "\x01"
_PROBE_TEXT = " It's  a\tsmall\nworld ,\r\nisn't\x0bit\x0c? 1 2 New York \u0301é "


class TokenEncoder:
    """Encodes texts without truncation or special tokens and appends ``end_id`` to each.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded once and cached, which is several times faster. Punctuation that
    the tokenizer would split off anyway is treated as a separate word to improve the hit rate.
    """

    def __init__(self, definition: str, end_id: int):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if isinstance(self._tokenizer.model, BPE):
            # The BPE cache is thread-local, so a reused worker would leak megabytes per task.
            self._tokenizer.model._resize_cache(0)
        self._end_id = end_id
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = "<u2" if max_id < 2**16 else "<u4"
        text_ids = self._encode([_PROBE_TEXT])
        word_ids = self._encode(_PROBE_TEXT.split())
        can_cache_words = np.array_equal(text_ids.values, word_ids.values)
        punctuation = "".join(filter(self._splits_off, SENTENCE_MARKS))
        self._lexicon = WordCache(punctuation) if can_cache_words else None

    def _splits_off(self, char: str) -> bool:
        splitter = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder()
        if splitter is None or any(char in token.content for token in added.values()):
            return False
        return [piece for piece, _ in splitter.pre_tokenize_str(f"a{char}b")] == [
            "a",
            char,
            "b",
        ]

    def _encode(self, texts: list[str]) -> Lists:
        ids, lengths = array("I"), array("q")
        for chunk in slice_by_size(
            np.fromiter(map(len, texts), int), CHARACTERS_PER_CALL
        ):
            for encoding in self._tokenizer.encode_batch_fast(
                texts[chunk], add_special_tokens=False
            ):
                ids.fromlist(text_ids := encoding.ids)
                lengths.append(len(text_ids))
        return Lists(
            np.array(ids, self.id_type), lengths_to_offsets(np.array(lengths, np.int64))
        )

    def _encode_words(self, words: list[str]) -> Lists:
        """Encode words in concatenated batches, since per-text overhead costs as much as a word.

        The delimiter's token id marks word boundaries. Falls back to encoding words individually if
        the delimiter is not a single token or a word also produces its id.
        """
        sep_ids = self._encode([_DELIMITER]).values
        texts = [
            f" {_DELIMITER} ".join([*batch, ""])
            for batch in batched(words, WORDS_PER_TEXT)
        ]
        if len(sep_ids) == 1:
            ids = self._encode(texts).values
            if len(ends := np.flatnonzero(ids == sep_ids)) == len(words):
                return Lists(
                    ids[ids != sep_ids], np.append(0, ends - np.arange(len(ends)))
                )
        return self._encode(words)

    def serialize(self, texts: pa.Array) -> list[bytes]:
        """Serialize each text's token ids as little-endian integers. Null gets only ``end_id``."""
        if self._lexicon is None:
            ids = self._encode(texts.fill_null("").to_pylist())
        else:
            ids = self._lexicon.look_up(texts, self._encode_words)
        end_bytes = np.array([self._end_id], self.id_type).tobytes()
        return [ids.row(i).tobytes() + end_bytes for i in range(len(texts))]
