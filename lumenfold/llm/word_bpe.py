"""Token ids of a BPE vocabulary whose tokens never cross white space.

Such a tokenizer gives a text the ids of its space-separated chunks, one after the other, and
chunks repeat a lot. Each Python process therefore encodes a chunk once and keeps its ids in a
memo of bounded size; a text is then a lookup per chunk. Ids are kept as little-endian unsigned
32-bit integers, so that joining them gives the serialized form of the text.
"""

from __future__ import annotations

import re
import sys
from array import array
from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

from lumenfold.llm.batches import Memo

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
MEMO_CHUNKS = 400_000
MEMO_CHARS = 64
ID_BYTES = 4
# Letters of ASCII and Latin-1: one piece for the tokenizer, with the same lower case everywhere.
_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class WordBPE(Memo):
    """Memo of chunk -> serialized ids that encodes what it lacks."""

    def __init__(self, path: str):
        super().__init__(self._encoded, MEMO_CHUNKS)
        self._whole = Tokenizer.from_file(path)
        self._whole.encode_special_tokens = True  # their strings in a text are ordinary text
        self._model = self._whole.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0xC0, 0x100)]
        self._letters = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in letters}

    def __missing__(self, chunk: str) -> bytes:
        known = len(self)
        ids = self._encoded(chunk)
        # Of a new word only the plain form is kept; others, such as "Word" or "word,", when they come again.
        if len(chunk) <= MEMO_CHARS and len(self) == known:
            self.remember(chunk, ids)  # when full, the chunks seen first stay: they are the frequent ones
        return ids

    def _encoded(self, chunk: str) -> bytes:
        if _WORD.fullmatch(chunk):
            lower = chunk.lower()
            if lower != chunk:
                return self[lower]
            return _pack([t.id for t in self._model.tokenize(chunk.translate(self._letters))])
        if chunk[-1:] in (".", ",") and _WORD.fullmatch(chunk, 0, len(chunk) - 1):
            return self[chunk[:-1]] + self[chunk[-1:]]
        return _pack(self._whole.encode(chunk, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> bytes:
        """Serialized ids of ``text``; none for null or empty text."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def _pack(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


@lru_cache(maxsize=2)
def load(path: str) -> WordBPE:
    """The encoder of ``path``, loaded once per Python process."""
    return WordBPE(path)


def end_mark(end_id: int = END_ID) -> bytes:
    """The serialized id that closes each document."""
    return _pack([end_id])
