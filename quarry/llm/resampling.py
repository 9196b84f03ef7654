"""Importance resampling of documents towards the text of a target table.

Words and word pairs of all documents and of all target texts are counted in
hashed buckets. A document's weight is the mean gain of its features, the
logarithm of how much more common their buckets are in the target. Adding
Gumbel noise that depends on the id alone and taking the highest scores draws
documents without replacement, with chances that follow the weights. The lowest
score drawn is found by counting: each job counts all scores in equal parts of
an interval, which shrinks to the part where the wanted rank lies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import bound_batches
from quarry.llm.words import ALPHANUMERIC, Texts, find_words, text_slices, windows_within
from quarry.operators.ranking import numbered

BUCKETS = 10_000
PERCENT = 25
MIN_WORDS = 20
SEED = 7
#: Parts of an interval that one job counts.
PARTS = 256
#: Bytes of a word that are hashed for all words at once; the few longer words go on one by one.
SHORT_WORD = 64

# the CRC-32 of one byte, from an empty register
_TABLE = np.array([~zlib.crc32(bytes([i]), 0xFFFFFFFF) & 0xFFFFFFFF for i in range(256)], np.uint32)


def _crc(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of texts whose earlier bytes have the CRC-32 `before`, as zlib gives it."""
    crc, active = ~before, np.arange(len(start))
    for at in range(SHORT_WORD):
        active = active[start[active] + at < end[active]]
        if not len(active):
            return ~crc
        state = crc[active]
        crc[active] = _TABLE[(state ^ data[start[active] + at]) & 0xFF] ^ (state >> np.uint32(8))
    crc = ~crc
    for i in active[start[active] + SHORT_WORD < end[active]].tolist():
        crc[i] = zlib.crc32(data[start[i] + SHORT_WORD:end[i]], int(crc[i]))
    return crc


def feature_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word and word pair, and the number of the text it is from.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII
    characters. The bucket is the CRC-32 of the words joined by a space.
    """
    lower = texts.lower()
    words = find_words(lower, ALPHANUMERIC)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    single = _crc(lower.data, words.start, words.end, np.zeros(len(text), np.uint32))
    first = np.flatnonzero(windows_within(words, 2))
    state = ~single[first]
    spaced = ~(_TABLE[(state ^ np.uint32(0x20)) & 0xFF] ^ (state >> np.uint32(8)))
    pairs = _crc(lower.data, words.start[first + 1], words.end[first + 1], spaced)
    return np.concatenate([single, pairs]) % BUCKETS, np.concatenate([text, text[first]])


def bucket_counts(texts: DataFrame, text_column: str = "text") -> np.ndarray:
    """How often each bucket's features occur in all texts of a table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch["text"]):
                total += np.bincount(feature_buckets(part)[0], minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    bound_batches(texts.sparkSession)
    counted = texts.select(F.col(text_column).alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more common each bucket is in the target, each count raised by one."""
    ratio = ((target + 1.0) * (documents.sum() + BUCKETS)) / ((documents + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(text: Column, gains: np.ndarray) -> Column:
    """struct(n_features, weight) of each text; both are 0 for texts without words."""

    @F.arrow_udf("struct<n_features: bigint, weight: bigint>")
    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            sizes, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for texts in text_slices(column):
                bucket, row = feature_buckets(texts)
                n = np.bincount(row, minlength=len(texts.offsets) - 1)
                total = np.zeros(len(n), np.int64)
                order = np.argsort(row, kind="stable")
                some = n > 0
                if some.any():
                    total[some] = np.add.reduceat(gains[bucket[order]], (np.cumsum(n) - n)[some])
                sizes.append(n)
                weights.append(total // np.maximum(n, 1))
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(sizes)), pa.array(np.concatenate(weights))], names=["n_features", "weight"]
            )

    return weighed(text)


def noise(id_column: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel number that depends on the id and the seed alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_column.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share))).cast("bigint")


def lowest_drawn(rows: DataFrame, column: str, wanted: int) -> tuple[int, int]:
    """The `wanted`-th smallest value of a bigint column, and how many values are smaller."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    smaller = 0
    while low < high:
        step = (high - low) // PARTS + 1
        part = F.expr(f"({column} - {low}L) div {step}L")
        counts = rows.where(F.col(column).between(low, high)).groupBy(part.alias("part")).count().collect()
        for number, n in sorted(map(tuple, counts)):
            if smaller + n >= wanted:
                low, high = low + number * step, min(high, low + (number + 1) * step - 1)
                break
            smaller += n
    return low, smaller


def resample(
    documents: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED,
    id_column: str = "doc_id", text_column: str = "text", target_text: str = "text",
) -> DataFrame:
    """Per document its id, n_features, weight, score and rank among those drawn, else null.

    Drawn are `percent` of the documents with at least `min_words` words, the
    highest scores first, ties to the smaller id. Null and empty texts have no
    features, weight 0 and are never drawn. Ids are whole numbers, unique and
    not null; copies of a row are drawn together or not at all.
    """
    bound_batches(documents.sparkSession)
    gains = bucket_gains(bucket_counts(documents, text_column), bucket_counts(target, target_text))
    found = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), weigh(F.col(text_column), gains).alias("found"))
    scored = found.select(
        "doc_id", "found.n_features", "found.weight", (F.col("found.weight") + noise(F.col("doc_id"), seed)).alias("score")
    ).checkpoint()
    able = scored.where(F.col("n_features") >= 2 * min_words - 1).withColumn("below", -F.col("score"))
    wanted = percent * able.count() // 100
    drawn = F.lit(False)
    if wanted:
        below, better = lowest_drawn(able, "below", wanted)
        last_id, _ = lowest_drawn(able.where(F.col("below") == below), "doc_id", wanted - better)
        beats = (F.col("score") > -below) | ((F.col("score") == -below) & (F.col("doc_id") <= last_id))
        drawn = (F.col("n_features") >= 2 * min_words - 1) & beats
    ranked = numbered(scored.where(drawn), [F.desc("score"), F.asc("doc_id")], "rank")
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("bigint")))
