"""Collocations: phrases of two and three words that occur together more often than their parts suggest.

Each task counts the words after every word in a trie whose nodes are hash
tables. A table that grows too large bursts into one per next byte of the path;
when the trie is full, its largest subtrees leave memory as sorted runs. Runs
are shuffled by prefix and merged there. A path begins with both first words,
so even the phrases that begin with one very common word spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import bound_batches
from quarry.llm.words import Texts, Words, find_words, hash_words, text_slices, windows_within

MIN_COUNT = 10
#: A phrase goes when a longer one that contains it has at least this percentage of its occurrences.
CONTAINED_PERCENT = 50
TOP = 2000
UNKNOWN = "und"

#: Paths in one hash table before it bursts, and in the trie of a task before subtrees leave it.
TABLE_PATHS = 1 << 14
TRIE_PATHS = 700_000
#: Words of the corpus for each partition in which runs are merged.
PARTITION_WORDS = 1 << 21

_DELIMITS = np.isin(np.arange(256), [*b".,;:!?\n\v\f\r"])
_LETTERS = ~_DELIMITS & ~np.isin(np.arange(256), [*b" \t"])
#: Odd, so that the second word follows from a pair's code and its first word.
_STEP = 0x9E3779B97F4A7C15
_PATH_BYTES = 24


def _words(texts: Texts, langs: list[str | None]) -> tuple[Texts, Words, np.ndarray, np.ndarray]:
    """Lower-cased texts, their words, and each word's id, which depends on the language, and text number."""
    lower = texts.lower()
    words = find_words(lower, _LETTERS)
    text = np.repeat(np.arange(len(langs)), np.diff(words.first))
    of_lang = {lang: int.from_bytes(hashlib.blake2b((lang or UNKNOWN).encode(), digest_size=8).digest()) for lang in set(langs)}
    return lower, words, hash_words(lower.data, words) ^ np.array([of_lang[x] for x in langs], np.uint64)[text], text


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[Texts, list[str | None]]]:
    langs, at = batch["lang"].to_pylist(), 0
    for texts in text_slices(batch["text"]):
        n = len(texts.offsets) - 1
        yield texts, langs[at:at + n]
        at += n


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each slice of texts, with how often they occur."""
    for batch in batches:
        for texts, langs in _slices(batch):
            lower, words, ids, text = _words(texts, langs)
            number, distinct = pd.factorize(ids)
            some = np.zeros(len(distinct), np.int64)
            some[number] = np.arange(len(number))
            data = lower.data.tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array([langs[i] or UNKNOWN for i in text[some].tolist()], pa.string()),
                pa.array([data[a:b].decode() for a, b in zip(words.start[some].tolist(), words.end[some].tolist())], pa.string()),
                pa.array(distinct.view(np.int64)), pa.array(np.bincount(number, minlength=len(distinct)), pa.int64()),
            ], names=["lang", "word", "id", "n"])


def phrase_paths(texts: Texts, langs: list[str | None]) -> np.ndarray:
    """Paths of all word pairs: a code of the pair, the word after it in the same piece or 0, and the first word."""
    lower, words, ids, _ = _words(texts, langs)
    piece = np.cumsum(_DELIMITS[lower.data])[words.start]
    joined = np.zeros(len(ids) + 1, bool)
    joined[:max(0, len(ids) - 1)] = windows_within(words, 2) & (piece[1:] == piece[:-1])
    first = np.flatnonzero(joined)
    third = np.where(joined[first + 1], ids[np.minimum(first + 2, len(ids) - 1)], np.uint64(0))
    return np.stack([ids[first] * np.uint64(_STEP) + ids[first + 1], third, ids[first]], axis=1)


class PhraseTrie:
    """Counts paths of _PATH_BYTES bytes in burstable hash tables."""

    def __init__(self, table_paths: int = TABLE_PATHS):
        self.table_paths, self.size = table_paths, 0
        self.nodes: list = [Counter() for _ in range(256)]

    def add(self, paths: np.ndarray) -> None:
        raw = paths.astype(">u8").view(np.uint8).reshape(-1, _PATH_BYTES)
        raw = raw[np.argsort(raw[:, 0], kind="stable")]
        borders = np.searchsorted(raw[:, 0], np.arange(257)).tolist()
        keys = raw.view(f"V{_PATH_BYTES}").ravel().tolist()
        for byte, (a, b) in enumerate(zip(borders[:-1], borders[1:])):
            if a < b:
                self.nodes[byte] = self._count(self.nodes[byte], keys[a:b], 1)

    def _count(self, node: Counter | list, keys: list[bytes], depth: int) -> Counter | list:
        if isinstance(node, list):
            groups = defaultdict(list)
            for key in keys:
                groups[key[depth]].append(key)
            for byte, group in groups.items():
                node[byte] = self._count(node[byte], group, depth + 1)
            return node
        before = len(node)
        node.update(keys)
        self.size += len(node) - before
        return self._burst(node, depth) if len(node) > self.table_paths and depth < _PATH_BYTES else node

    def _burst(self, table: Counter, depth: int) -> list:
        nodes = [Counter() for _ in range(256)]
        for key, n in table.items():
            nodes[key[depth]][key] = n
        return nodes

    def _paths(self, node: Counter | list) -> list[tuple[bytes, int]]:
        return [item for child in node for item in self._paths(child)] if isinstance(node, list) else sorted(node.items())

    def take(self, leave: int) -> Iterator[tuple[bytes, np.ndarray]]:
        """Removes the largest subtrees until `leave` paths are left; each is a run of sorted paths and their counts."""
        runs = {byte: self._paths(node) for byte, node in enumerate(self.nodes)} if self.size > leave else {}
        for byte in sorted(runs, key=lambda byte: -len(runs[byte])):
            if self.size <= leave:
                break
            if runs[byte]:
                paths, counts = zip(*runs[byte])
                self.nodes[byte] = Counter()
                self.size -= len(paths)
                yield b"".join(paths), np.array(counts, np.int64)


def _runs(bits: int):
    """The function that turns texts into sorted runs, cut where the first `bits` bits of the path change."""

    def cut(run: bytes, counts: np.ndarray) -> pa.RecordBatch:
        code = np.frombuffer(run, ">u8")[::_PATH_BYTES // 8].astype(np.uint64)
        part = (code >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(code), np.int64)
        borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        pieces = list(zip(borders[:-1], borders[1:]))
        return pa.RecordBatch.from_arrays([
            pa.array(part[borders[:-1]]), pa.array([run[a * _PATH_BYTES:b * _PATH_BYTES] for a, b in pieces], pa.binary()),
            pa.array([counts[a:b] for a, b in pieces], pa.list_(pa.int64())),
        ], names=["part", "paths", "counts"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        for batch in batches:
            for texts, langs in _slices(batch):
                trie.add(phrase_paths(texts, langs))
                if trie.size > TRIE_PATHS:
                    yield from (cut(*run) for run in trie.take(TRIE_PATHS // 2))
        yield from (cut(*run) for run in trie.take(0))

    return runs


def merge_runs(runs: list[bytes], counts: list[np.ndarray], least: int) -> pa.RecordBatch:
    """Phrases of a partition with at least `least` occurrences, as ids of their words."""
    code, third, first = np.frombuffer(b"".join(runs), ">u8").astype(np.uint64).reshape(-1, 3).T
    order = np.lexsort((third, code))
    code, third, first, n = code[order], third[order], first[order], np.concatenate(counts)[order]
    pairs = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
    triples = np.flatnonzero(np.concatenate([[True], (code[1:] != code[:-1]) | (third[1:] != third[:-1])]))
    of_pair, of_triple = np.add.reduceat(n, pairs), np.add.reduceat(n, triples)
    pairs, of_pair = pairs[of_pair >= least], of_pair[of_pair >= least]
    chosen = (of_triple >= least) & (third[triples] != 0)
    at, n = np.concatenate([pairs, triples[chosen]]), np.concatenate([of_pair, of_triple[chosen]])
    second = code[at] - first[at] * np.uint64(_STEP)
    return pa.RecordBatch.from_arrays([
        pa.array(first[at].view(np.int64)), pa.array(second.view(np.int64)),
        pa.array(third[at].view(np.int64), mask=np.arange(len(at)) < len(pairs)), pa.array(n),
    ], names=["first", "second", "third", "a"])


def _merged(least: int):
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, runs, counts = None, [], []
        for batch in batches:
            for row, number in enumerate(batch["part"].to_pylist()):
                if number != part and runs:
                    yield merge_runs(runs, counts, least)
                    runs, counts = [], []
                part = number
                runs.append(batch["paths"][row].as_py())
                counts.append(batch["counts"][row].values.to_numpy())
        if runs:
            yield merge_runs(runs, counts, least)

    return merged


def _score(together: Column, left: Column, right: Column) -> Column:
    """Millionths of together² / (left * right), rounded down; exact for counts of up to 16 digits."""
    a, x, y = (c.cast("decimal(16,0)") for c in (together, left, right))
    return F.call_function("div", (a * a).cast("decimal(32,0)") * F.lit(1_000_000).cast("decimal(7,0)"), x * y)


def collocations(
    documents: DataFrame, least: int = MIN_COUNT, top: int = TOP, text_column: str = "text", lang_column: str = "lang",
) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts, with A-Z lower-cased, are cut into pieces at . , ; : ! ? and line
    breaks, and pieces into words at spaces and tabs. `a` counts a phrase within
    pieces, `l` and `r` the two parts of its weakest cut, `n` all words of the
    language. Phrases that mostly occur within a longer one are left out. A null
    language is `und`; null and empty texts have no words.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    counted = (
        texts.mapInArrow(_count_words, "lang string, word string, id bigint, n bigint")
        .groupBy("lang", "word", "id").agg(F.sum("n").alias("n")).checkpoint()
    )
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    bits = ((counted.agg(F.sum("n")).first()[0] or 0) // PARTITION_WORDS).bit_length()
    runs = texts.mapInArrow(_runs(bits), "part bigint, paths binary, counts array<bigint>")
    merged = runs.repartition(1 << bits, "part") if bits else runs.repartition(1)
    found = merged.sortWithinPartitions("part").mapInArrow(
        _merged(least), "first bigint, second bigint, third bigint, a bigint"
    ).checkpoint()

    words = counted.where(F.col("n") >= least)
    left, right = (words.select(F.col("id").alias(x), F.col("word").alias(f"{x}_word"), F.col("n").alias(f"{x}_n"), *more)
                   for x, more in (("first", ["lang"]), ("second", [])))
    pairs = (
        found.where("third IS NULL").drop("third").join(left, "first").join(right, "second")
        .withColumn("phrase", F.concat_ws(" ", "first_word", "second_word")).checkpoint()
    )
    start = pairs.select("first", "second", "lang", "first_n", F.col("a").alias("start_n"), "phrase")
    rest = pairs.select(
        F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("rest_n"),
        F.col("second_word").alias("third_word"), F.col("second_n").alias("third_n"),
    )
    triples = found.where("third IS NOT NULL").join(start, ["first", "second"]).join(rest, ["second", "third"])
    inner = triples.select("a", F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("pair"))
    longer = inner.groupBy("pair.first", "pair.second").agg(F.max("a").alias("longer"))

    def cut(words_before: int, before: str, after: str) -> Column:
        return F.struct(
            _score(F.col("a"), F.col(before), F.col(after)).alias("score"), F.lit(words_before).alias("k"),
            F.col(before).alias("l"), F.col(after).alias("r"),
        )

    free = F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED_PERCENT * F.col("a"))
    two = pairs.join(longer, ["first", "second"], "left").where(free).select("lang", "phrase", "a", cut(1, "first_n", "second_n").alias("cut"))
    three = triples.select(
        "lang", F.concat_ws(" ", "phrase", "third_word").alias("phrase"), "a",
        F.least(cut(1, "first_n", "rest_n"), cut(2, "start_n", "third_n")).alias("cut"),
    )
    scored = two.unionByName(three).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
