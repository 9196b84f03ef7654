"""Token ids of whole texts from a public tokenizer file, each distinct word of a batch encoded once.

Byte-pair encoders spend most of their time on words they have seen before.
Texts are cut before spaces and newlines that stand alone, and between an
ASCII letter and a punctuation mark after it. Neither byte-level nor
word-level pre-tokenizers join anything across such a place, so the ids of
the parts are the ids of the text. Parts are told apart by 64-bit hashes; with
a million of them in memory, two that differ are taken for one about once in
10^13 distinct parts. Texts with any other outer white space are encoded as a
whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from quarry.llm.words import Texts, Words, hash_words, text_slices

# a Spark task has one core
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Parts of texts held in memory per Python worker, with their ids; beyond it the memory starts afresh.
REMEMBERED_PARTS = 1_000_000

_BYTES = np.arange(256)
_SEPARATES = np.isin(_BYTES, [*b" \n"])
_MARKS = np.isin(_BYTES, [*b".,;:!?#$%&*"])
_LETTERS = np.isin(_BYTES | 32, np.arange(ord("a"), ord("z") + 1)) & (_BYTES < 128)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _needs_surroundings(part: str) -> bool:
    word = part[1:] if part[0] in " \n" else part
    return not word or word[0].isspace() or word[-1].isspace()


class TextEncoder:
    """Encodes texts to token ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.ignores_case = self._ids("A").tolist() == self._ids("a").tolist()
        self._forget()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _forget(self) -> None:
        self.parts = pd.Index([], dtype="uint64")
        self.ids, self.ends, self.whole = np.zeros(0, "<u4"), np.zeros(1, np.int64), np.zeros(0, bool)

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        self.parts = pd.Index(np.concatenate([self.parts, hashes]))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), "<u4")])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)])
        self.whole = np.concatenate([self.whole, [_needs_surroundings(part) for part in parts]])

    def _places(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Places in the memory of the parts between neighbouring bounds, after those not yet known have been encoded."""
        if len(self.parts) > REMEMBERED_PARTS:
            self._forget()
        hashes = hash_words(data, Words(bounds[:-1], bounds[1:], bounds))
        number, distinct = pd.factorize(hashes)
        places = self.parts.get_indexer(distinct)
        new = np.flatnonzero(places < 0)
        if len(new):
            some = np.zeros(len(distinct), np.int64)
            some[number] = np.arange(len(number))
            begin, end = bounds[some[new]].tolist(), bounds[some[new] + 1].tolist()
            text = data.tobytes()
            places[new] = np.arange(len(self.parts), len(self.parts) + len(new))
            self._learn(distinct[new], [text[a:b].decode() for a, b in zip(begin, end)])
        return places[number]

    def _encode(self, texts: Texts) -> Iterator[np.ndarray]:
        data, offsets = texts
        if self.ignores_case and b"<|" not in data.tobytes():  # marks in such brackets may be tokens of their own
            bare = np.append(data[1:] < 128, True)  # a letter may join with an accent after it, by rules that tell case
            data = np.where(bare, texts.lower().data, data)
        cuts = _SEPARATES[data]
        cuts[1:] |= _MARKS[data[1:]] & _LETTERS[data[:-1]]
        filled = np.diff(offsets) > 0
        whole = np.zeros(len(filled), bool)
        whole[filled] = _SEPARATES[data[offsets[:-1][filled]]]
        cuts[offsets[:-1][filled]] = True
        starts = np.flatnonzero(cuts)
        place = self._places(data, np.append(starts, len(data)))
        size = self.ends[place + 1] - self.ends[place]
        upto = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.ends[place] - upto[:-1], size) + np.arange(upto[-1])]
        first = np.searchsorted(starts, offsets)
        special = np.concatenate([[0], np.cumsum(self.whole[place])])
        whole |= special[first[1:]] > special[first[:-1]]
        ends = upto[first]
        for row, as_whole in enumerate(whole.tolist()):
            if as_whole:
                yield self._ids(texts.data[offsets[row]:offsets[row + 1]].tobytes().decode())
            else:
                yield ids[ends[row]:ends[row + 1]]

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text of a string column, as little-endian unsigned 32-bit numbers; none for null."""
        for texts in text_slices(column):
            yield from self._encode(texts)


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, shared by the tasks that a Python worker runs."""
    return TextEncoder(path)
