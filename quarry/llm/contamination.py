"""Benchmark decontamination with a generalised suffix automaton.

The automaton accepts every run of words that occurs in some test item.
Streaming a document's words through it gives, at each word, the longest run
of item words that ends there; runs of at least `window` words are hits, and
so are whole items that are shorter than a window.

Items are read in blocks of bounded size. Each block makes one automaton that
is broadcast, and the hits of all blocks are merged per document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import bound_batches
from quarry.llm.words import ALPHANUMERIC, Texts, Words, find_words, hash_words, text_slices

WINDOW = 13
#: A document is contaminated when at least one in this many of its words is hit.
COVERAGE = 20
#: Bytes of item texts per automaton, which bounds what is broadcast at once.
BLOCK_BYTES = 1 << 20

HITS_TYPE = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint, start: bigint, stop: bigint>>, items: array<string>>"

_HITS_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "last", "start", "stop")]))),
    ("items", pa.list_(pa.string())),
])


class ItemAutomaton:
    """Suffix automaton of the word sequences of test items."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int = WINDOW):
        ids, texts = zip(*items)
        (block,) = text_slices(pa.array(texts, pa.string()), 1 << 62)
        block = block.lower()
        words = find_words(block, ALPHANUMERIC)
        hashes = hash_words(block.data, words)
        self.window = window
        self.vocabulary, codes = np.unique(hashes, return_inverse=True)
        sequences = [codes[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:])]
        sequences = [(item, sequence) for item, sequence in zip(ids, sequences) if sequence]
        self.shortest = min((min(window, len(s)) for _, s in sequences), default=0)
        pairs = [np.array(s[:-1]) * len(self.vocabulary) + np.array(s[1:]) for _, s in sequences if len(s) > 1]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        self.next, self.link, self.size = [{}], [-1], [0]
        for _, sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self._label(sequences)

    def _add(self, size: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the runs of `target` that continue `state`, cloned off where `target` has longer ones."""
        if self.size[target] == self.size[state] + 1:
            return target
        clone = self._add(self.size[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._add(self.size[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def _label(self, sequences: list[tuple[str, list[int]]]) -> None:
        """Notes which items have a window, or end as a whole, in each state."""
        self.windows: dict[int, set[str]] = defaultdict(set)
        whole: dict[int, list[tuple[int, str]]] = defaultdict(list)
        for item, sequence in sequences:
            state = 0
            for n, word in enumerate(sequence, 1):
                state = self.next[state][word]
                if n >= self.window:
                    self.windows[self._window_state(state)].add(item)
            if len(sequence) < self.window:
                whole[state].append((len(sequence), item))
        self.whole: dict[int, list[tuple[int, str]]] = {}
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__) if whole else []:
            if ends := [*whole.get(state, ()), *self.whole.get(self.link[state], ())]:
                self.whole[state] = ends

    def _window_state(self, state: int) -> int:
        """The state of the last `window` words of a run that ends in `state`."""
        while self.size[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary numbers of hashed words, -1 for words that no item has."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def runs(self, codes: np.ndarray, words: Words) -> Iterator[tuple[int, int]]:
        """Stretches of words in which all neighbours are neighbours in some item too.

        No match reaches beyond such a stretch, so only these are streamed
        through the automaton.
        """
        if not self.shortest or not len(codes):
            return
        joined = np.zeros(len(codes) + 1, bool)
        joined[1:-1] = (codes[:-1] >= 0) & (codes[1:] >= 0)
        joined[words.first] = False
        at = np.flatnonzero(joined)
        if len(at):
            pairs = codes[at - 1] * len(self.vocabulary) + codes[at]
            place = np.minimum(np.searchsorted(self.pairs, pairs), max(0, len(self.pairs) - 1))
            joined[at] = self.pairs[place] == pairs if len(self.pairs) else False
        cuts = np.flatnonzero(~joined)
        long = np.diff(cuts) >= self.shortest
        for first, last in zip(cuts[:-1][long].tolist(), cuts[1:][long].tolist()):
            if codes[first] >= 0:
                yield first, last

    def match(self, codes: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of hit words in a stretch, and the items that they come from."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = length = 0
        for end, word in enumerate(codes, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.size[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            hit = 0
            if length >= self.window:
                hit = self.window
                items |= self.windows[self._window_state(state)]
            for size, item in self.whole.get(state, ()):
                if size <= length:
                    hit = max(hit, size)
                    items.add(item)
            if hit:
                first = end - hit
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, end))
        return spans, items

    def hits(self, texts: Texts) -> list[dict]:
        """For each text its number of words, the spans of hit words and the items hit."""
        lower = texts.lower()
        words = find_words(lower, ALPHANUMERIC)
        codes = self.codes(hash_words(lower.data, words))
        found = [{"n_words": int(n), "spans": [], "items": set()} for n in np.diff(words.first)]
        for first, last in self.runs(codes, words):
            spans, items = self.match(codes[first:last].tolist())
            if not spans:
                continue
            text = int(np.searchsorted(words.first, first, "right")) - 1
            begin, base = int(texts.offsets[text]), first - int(words.first[text])
            for a, b in spans:
                start, stop = int(words.start[first + a]), int(words.end[first + b - 1])
                leading = np.count_nonzero((texts.data[begin:start] & 0xC0) != 0x80)
                within = np.count_nonzero((texts.data[start:stop] & 0xC0) != 0x80)
                found[text]["spans"].append(
                    {"first": base + a, "last": base + b, "start": leading, "stop": leading + within}
                )
            found[text]["items"] |= items
        return [hit | {"items": sorted(hit["items"])} for hit in found]


def _blocks(items: DataFrame, id_column: str, text_column: str, limit: int) -> Iterator[list[tuple[str, str | None]]]:
    """Items as (id, text), in lists of about `limit` bytes of text."""
    block, size = [], 0
    for item, text in items.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        block.append((item or "", text))
        size += len(text or "") + 1
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def _hits_of(automaton: Broadcast):
    """The function of a text column that returns its hits in a broadcast ItemAutomaton."""

    @F.arrow_udf(HITS_TYPE)
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            rows = [hit for texts in text_slices(column) for hit in automaton.value.hits(texts)]
            yield pa.array(rows, _HITS_ARROW)

    return hits


def find_benchmark_text(
    documents: DataFrame, items: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
    text_column: str = "text", item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per document its id and `hits`: struct(n_words, spans, items).

    Words are lower-cased runs of ASCII letters, digits and non-ASCII
    characters. `spans` gives the hit words as word numbers (first, last) and
    code points (start, stop), ends exclusive; `items` the distinct ids of the
    items hit, sorted as text. Null and empty texts have no words, items
    without words are never hit, and an item without an id is reported as ''.
    """
    bound_batches(documents.sparkSession)
    parts = []
    for block in _blocks(items, item_id, item_text, block_bytes):
        automaton = documents.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window))
        parts.append(documents.select(id_column, _hits_of(automaton)(F.col(text_column)).alias("hits")))
    if not parts:
        return find_benchmark_text(
            documents, documents.sparkSession.createDataFrame([("", "")], "item_id string, text string"), window,
            id_column, text_column,
        )
    if len(parts) == 1:
        return parts[0]
    merged = F.struct(
        F.max("hits.n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("hits.spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits.items")))).alias("items"),
    )
    return reduce(DataFrame.unionByName, parts).groupBy(id_column).agg(merged.alias("hits"))


def words_hit(hits: Column) -> Column:
    """Number of words in the spans of `hits`, overlaps counted once."""
    none = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("total"))
    return F.aggregate(
        hits["spans"], none,
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["last"]).alias("end"),
            (seen["total"] + F.greatest(F.lit(0), span["last"] - F.greatest(span["first"], seen["end"]))).alias("total"),
        ),
        lambda seen: seen["total"],
    )


def contaminated(hits: Column) -> Column:
    """Whether at least one word in COVERAGE is hit."""
    n = words_hit(hits)
    return (n > 0) & (COVERAGE * n >= hits["n_words"])


def without_hits(text: Column, hits: Column) -> Column:
    """The text without the spans of `hits`, all else as it was; null stays null."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        rest = []
        for whole, hit in zip(texts.to_pylist(), found.to_pylist()):
            parts, at = [], 0
            for span in (hit or {}).get("spans") or ():
                parts.append(whole[at:max(at, span["start"])])
                at = max(at, span["stop"])
            rest.append(whole if whole is None else "".join(parts) + whole[at:])
        return pa.array(rest, pa.string())

    return cut(text, hits)
