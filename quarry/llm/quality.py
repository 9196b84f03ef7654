"""Quality rules: word counts, repetition and compression bands.

Repetitive text compresses far better than prose and noise far worse. Each
whole document, and each fixed chunk of it, is compressed with zstandard; the
ratio of compressed to raw size must lie in the band for its length, since
short texts always compress less. How far good prose compresses depends on the
corpus, so the bands are best learned from texts known to be good.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import (
    NOT_SPACE, Texts, find_words, hash_windows, hash_words, text_slices, windows_within,
)
from quarry.operators.joins import sent_if_few

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
CHUNK_BYTES = 4096
#: A chunk may be odd by itself (a table, a list of links); this share of odd chunks rejects a text.
MAX_ODD_CHUNKS = 0.5
Band = tuple[int, float, float]
#: (least raw bytes, lowest ratio, highest ratio) by ascending length; shorter texts have no band.
#: Wide enough for any prose, for lengths of which too few good texts are known.
BANDS: list[Band] = [(128, 0.35, 1.0), (512, 0.30, 0.90), (1024, 0.28, 0.80), (4096, 0.22, 0.72), (16384, 0.15, 0.70)]
#: Lengths at which learned bands begin, four to each doubling.
STEPS = [round(128 * 2 ** (n / 4)) for n in range(33)]
#: A learned band needs so many good texts of its length. It leaves out the share TAIL of them at either
#: end, and is then widened by the share SLACK of its limits, as other good texts differ a little.
LEAST_TEXTS = 50
TAIL = 0.0005
SLACK = 0.01

QUALITY_TYPE = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, "
    "n_repeat_words: bigint, base_failed: boolean, ratio: double, odd_chunks: double, kept: boolean>"
)

_SYMBOLS = np.isin(np.arange(256), [*b"#*$%&|<>"])
_SPACE = " \t\n\v\f\r"


def _repeated_words(hashes: np.ndarray, words) -> np.ndarray:
    """Per text, the words within windows that occur at least twice in it."""
    text = np.repeat(np.arange(len(words.first) - 1, dtype=np.uint64), np.diff(words.first))
    windows = hash_windows(hashes, REPEAT_WINDOW)
    windows ^= text[:len(windows)] * np.uint64(0xD6E8FEB86659FD93)
    within = np.flatnonzero(windows_within(words, REPEAT_WINDOW))
    ordered = np.sort(windows[within])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(twice):
        place = np.minimum(np.searchsorted(twice, windows[within]), len(twice) - 1)
        at = within[twice[place] == windows[within]]
        covered += np.bincount(at, minlength=len(covered))
        covered -= np.bincount(at + REPEAT_WINDOW, minlength=len(covered))
    upto = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    return upto[words.first[1:]] - upto[words.first[:-1]]


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def _band(raw: int, bands: list[Band]) -> Band:
    """The band of a raw length; any ratio is within that of the shortest texts."""
    n = bisect_right(bands, raw, key=lambda band: band[0])
    return bands[n - 1] if n else (0, 0.0, np.inf)


def _outside(raw: int, packed: int, bands: list[Band]) -> bool:
    """Whether a compressed size falls outside the band of its raw length."""
    _, low, high = _band(raw, bands)
    return not low <= packed / raw <= high


def _packed_beginnings(text: Column) -> Column:
    """Compressed sizes of each text's beginnings of the lengths in STEPS."""

    @F.arrow_udf("array<int>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packer = zstandard.ZstdCompressor(level=1)
        for column in batches:
            texts = (memoryview(text.as_buffer()) for text in column)
            sizes = [[len(packer.compress(t[:n])) for n in STEPS[:bisect_right(STEPS, len(t))]] for t in texts]
            yield pa.array(sizes, pa.list_(pa.int32()))

    return measure(text)


def fit_bands(documents: DataFrame, good: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> list[Band]:
    """Bands that all the documents keep to whose ids are in `good`, from their beginnings of each length in STEPS.

    Ratios fall with length, so a band reaches from the low ratios at its end
    to the high ones at its start. Lengths with fewer than LEAST_TEXTS texts
    keep the limits of BANDS. Compressed sizes are counted before they are
    ranked, so a length has no more of them than bytes.
    """
    texts = documents.join(sent_if_few(good.select(id_column).distinct()), id_column, "left_semi").where(F.col(text_column).isNotNull())
    start = F.substring(text_column, 1, STEPS[-1]).cast("binary")
    sizes = texts.select(F.posexplode(_packed_beginnings(start)).alias("step", "size"))
    counted = sizes.groupBy("step", "size").agg(F.count(F.lit(1)).alias("n"))
    ranked = counted.groupBy("step").agg(F.sum("n").alias("n"), F.percentile("size", [TAIL, 1 - TAIL], F.col("n")).alias("ends"))
    found = {row["step"]: row for row in ranked.collect()}
    learned = []
    for n, step in enumerate(STEPS):
        limits, longer = _band(step, BANDS)[1:], found.get(n + 1)
        if longer and longer["n"] >= LEAST_TEXTS:
            limits = longer["ends"][0] / STEPS[n + 1] * (1 - SLACK), found[n]["ends"][1] / step * (1 + SLACK)
        learned.append((step, *limits))
    return learned


def _compression(data: memoryview, packer: zstandard.ZstdCompressor, bands: list[Band]) -> tuple[float, float, bool]:
    """Ratio of a whole text, share of its chunks outside their band, and whether both pass."""
    if not len(data):
        return 0.0, 0.0, True
    packed = len(packer.compress(data))
    chunks = [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)] if len(data) > CHUNK_BYTES else []
    odd = sum(_outside(len(c), len(packer.compress(c)), bands) for c in chunks) / max(1, len(chunks))
    return packed / len(data), odd, not _outside(len(data), packed, bands) and odd < MAX_ODD_CHUNKS


def _measure(texts: Texts, packer: zstandard.ZstdCompressor, bands: list[Band]) -> pa.StructArray:
    words = find_words(texts, NOT_SPACE)
    n_words = np.diff(words.first)
    repeated = _repeated_words(hash_words(texts.data, words), words)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    whole = memoryview(texts.data)
    pieces = [whole[a:b] for a, b in zip(texts.offsets[:-1], texts.offsets[1:])]
    ratio, odd, fine = zip(*(_compression(piece, packer, bands) for piece in pieces))
    columns = {
        "n_words": n_words,
        "word_chars": texts.count(NOT_SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.count(_SYMBOLS[texts.data]),
        "n_dup_lines": np.array([_repeated_lines(str(piece, "utf-8")) for piece in pieces], np.int64),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "ratio": np.array(ratio),
        "odd_chunks": np.array(odd),
        "kept": ~failed & np.array(fine),
    }
    return pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def quality(text: Column, bands: list[Band] = BANDS) -> Column:
    """Counts, compression ratios and the verdict `kept` of each text, as one struct.

    Words are runs of characters other than ASCII white space. A null or empty
    text has no words and fails. Rejected are texts of fewer than MIN_WORDS
    words, texts with over MAX_REPEATED_PERCENT of their words in repeated
    eight-word windows, and texts outside their compression band. `fit_bands`
    learns the bands of a corpus.
    """

    @F.arrow_udf(QUALITY_TYPE)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packer = zstandard.ZstdCompressor(level=1)
        for column in batches:
            parts = [_measure(texts, packer, bands) for texts in text_slices(column)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))

    return measure(text)
