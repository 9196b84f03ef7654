"""Near-duplicate documents: an exact Jaccard join over word shingles.

Documents are linked when their sets of five-word shingles overlap by 75 % or
more of their union. The join loses no link and never compares all pairs:

1. Documents with equal sets form a class, of which one member goes on.
2. Two linked sets must share one of the first quarter of their shingles in
   any common order. The order puts rare shingles first, so text that many
   documents quote brings only documents together that consist of it.
3. Each document is compared with the smallest one it shares a shingle with,
   which joins most groups of copies at the cost of one comparison each.
4. What shares a shingle but is not connected yet meets in tiles, once where several
   shingles bring the same documents together: first each document in a few tiles, to
   pick its likeliest partner, which joins the rest of large groups; then all that is
   still unconnected, in all its tiles. Tiles are ordered by size, and documents of
   fitting size are compared by hashed bitmaps: the bits that differ bound the overlap
   from above.
5. Pairs that pass are compared again by bitmaps that grow with the set, a thirtieth of
   its size. Only those that may still reach the threshold have their sets intersected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import bound_batches
from quarry.llm.components import components
from quarry.llm.shared_files import passing_folder, short_lived_shuffles
from quarry.llm.words import NOT_SPACE, Texts, find_words, hash_windows, hash_words, text_slices

SHINGLE_WORDS = 5
#: Least overlap as a percentage of the union.
THRESHOLD = 75
#: A shingle counts as common when this many of the documents a task reads together have it. Which ones are
#: known affects the order in step 2 and so the speed, never the result.
COMMON_IN = 3
READ_TOGETHER = 3_000_000
MAX_COMMON = 1_000_000
#: Size of the bitmaps in tiles; long bitmaps have at least LONG_BITMAP_BITS per shingle.
BITMAP_BITS = 1024
LONG_BITMAP_BITS = 2
TILE_ROWS = 4096
#: Times that documents pick one partner before all pairs left are compared, and in how many tiles they do.
PICKING_ROUNDS = 2
PICKING_KEYS = 3
FILTER_BITS = 1 << 24

_DESCRIBED = pa.schema([
    ("id", pa.int64()), ("n", pa.int64()), ("digest", pa.binary()), ("bitmap", pa.binary()),
    ("long_bitmap", pa.binary()), ("common", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
])
_TILE_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_sets(texts: Texts, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles; a shorter text is one shingle."""
    lower = texts.lower()
    words = find_words(lower, NOT_SPACE)
    hashes = hash_words(lower.data, words)
    windows, sets = hash_windows(hashes, width), []
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if last - first >= width:
            found = np.sort(windows[first:last - width + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            sets.append(hash_windows(hashes[first:last], last - first)[:last > first])
    return sets


def _long_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of shingles fell on each place; their number is a power of two."""
    bits = max(BITMAP_BITS, 1 << (LONG_BITMAP_BITS * len(shingles)).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64)


def _folded(bitmap: np.ndarray, words: int) -> np.ndarray:
    """The bitmap that the same shingles have at a smaller size, in 64-bit words."""
    return np.bitwise_xor.reduce(bitmap.reshape(-1, words), axis=0)


def _common(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in at least COMMON_IN of the sets, and in how many."""
    shingles = np.concatenate(sets)
    place = (shingles >> np.uint64(42)).astype(np.int32)
    shingles = np.sort(shingles[np.bincount(place)[place] >= COMMON_IN])
    first = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]])[:len(shingles)])
    counts = np.diff(first, append=len(shingles))
    return shingles[first[counts >= COMMON_IN]], counts[counts >= COMMON_IN]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with its set's size, digest and bitmap; rows without an id list common shingles."""
    together, held = [], 0

    def common() -> pa.RecordBatch:
        shingles, counts = _common(together)
        return pa.RecordBatch.from_pydict(
            {
                "id": [None], "n": [0], "digest": [None], "bitmap": [None], "long_bitmap": [None],
                "common": [shingles.view(np.int64)], "counts": [counts],
            },
            _DESCRIBED,
        )

    for batch in batches:
        at = 0
        for texts in text_slices(batch["text"]):
            sets = shingle_sets(texts)
            ids = batch["id"][at:at + len(sets)]
            at += len(sets)
            bitmaps = [_long_bitmap(s) for s in sets]
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([_folded(b, BITMAP_BITS // 64).tobytes() for b in bitmaps], pa.binary()),
                pa.array([b.tobytes() for b in bitmaps], pa.binary()),
                pa.nulls(len(sets), pa.list_(pa.int64())), pa.nulls(len(sets), pa.list_(pa.int64())),
            ], schema=_DESCRIBED)
            together += sets
            held += sum(map(len, sets))
            if held >= READ_TOGETHER:
                yield common()
                together, held = [], 0
    if together:
        yield common()


class RareFirst:
    """The order in which shingles are tried: unknown ones by hash, then common ones by number of documents."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray):
        order = np.argsort(shingles)
        self.shingles, self.counts = shingles[order], counts[order]
        self.places = np.zeros(1 << 24, bool)
        self.places[(shingles >> np.uint64(40)).astype(np.int64)] = True

    def first(self, shingles: np.ndarray, n: int) -> np.ndarray:
        """The first `n` of a sorted set."""
        rare = np.ones(len(shingles), bool)
        maybe = np.flatnonzero(self.places[(shingles >> np.uint64(40)).astype(np.int64)])
        place = np.searchsorted(self.shingles, shingles[maybe])
        known = place < len(self.shingles)
        known[known] = self.shingles[place[known]] == shingles[maybe[known]]
        rare[maybe[known]] = False
        chosen = shingles[rare][:n]
        if len(chosen) < n:
            common, counts = shingles[maybe[known]], self.counts[place[known]]
            chosen = np.concatenate([chosen, common[np.lexsort((common, counts))][:n - len(chosen)]])
        return chosen


def _keys(documents: DataFrame, order: RareFirst, threshold: int) -> DataFrame:
    """(key, id) for the shingles of which linked documents share one; a task gives equal sets only once."""
    shared = documents.sparkSession.sparkContext.broadcast(order)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"]):
                ids, found = [], []
                for doc_id, shingles in zip(batch["id"][at:].to_pylist(), shingle_sets(texts)):
                    at += 1
                    digest = hashlib.blake2b(shingles, digest_size=16).digest()
                    if len(shingles) and digest not in seen:
                        seen.add(digest)
                        least = -(-threshold * len(shingles) // 100)
                        found.append(shared.value.first(shingles, len(shingles) - least + 1))
                        ids.append(np.full(len(found[-1]), doc_id))
                if found:
                    # 48 bits take less room in the shuffle; a chance match is only one comparison more
                    key = (np.concatenate(found) >> np.uint64(16)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(np.concatenate(ids))], names=["key", "id"])

    return documents.mapInArrow(keys, "key bigint, id bigint")


def _maybe_among(ids: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test of hashed ids that is true for all of `ids` and few others, from a bitmap of fixed size."""
    place = F.xxhash64("id").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (
        ids.select(place.alias("place"))
        .groupBy(F.shiftright("place", 5).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(place & 31 AS INT))")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(FILTER_BITS // 32, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = ids.sparkSession.sparkContext.broadcast(bits)

    def listed(hashes: np.ndarray) -> np.ndarray:
        place = hashes & (FILTER_BITS - 1)
        return (shared.value[place >> 5] >> (place & 31)) & 1 == 1

    return listed


def _whole_sets(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """(id, shingles) of the documents with these ids, and of few others.

    Choosing and hashing are one step, as each step in Python takes a process of its own per task.
    """
    listed = _maybe_among(ids)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, at = batch.filter(pa.array(listed(batch["hash"].to_numpy()))), 0
            for texts in text_slices(chosen["text"]):
                sets = pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())
                yield pa.RecordBatch.from_arrays([chosen["id"][at:at + len(sets)], sets], names=["id", "shingles"])
                at += len(sets)

    rows = documents.select("id", F.xxhash64("id").alias("hash"), "text")
    return rows.mapInArrow(hashed, "id bigint, shingles binary")


def _verified(pairs: DataFrame, documents: DataFrame, threshold: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets overlap enough, by intersection of the whole sets."""

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * both >= threshold * (len(a) + len(b) - both))
        return pa.array(found, pa.bool_())

    ids = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))
    sets = _whole_sets(ids, documents)
    left, right = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    return pairs.join(left, "a").join(right, "b").where(linked(F.col("set_a"), F.col("set_b"))).select("a", "b")


def _most_similar(n: np.ndarray, other: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """The highest percentage of overlap that sets of these sizes can have, given in how many bits they differ."""
    most = np.minimum((n + other - apart) // 2, np.minimum(n, other))
    return 100 * most / (n + other - most)


def _bitmaps(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _bits_apart(left: pa.Scalar, right: pa.Scalar) -> int:
    """In how many bits two long bitmaps differ, at the size of the shorter one."""
    a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
    words = min(len(a), len(b))
    return int(np.bitwise_count(_folded(a, words) ^ _folded(b, words)).sum(dtype=np.int64))


def _possible(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Those of the pairs (a, b) that may be linked by size and long bitmap."""

    @F.arrow_udf("boolean")
    def may_link(n: pa.Array, other: pa.Array, bitmap: pa.Array, others: pa.Array) -> pa.Array:
        apart = np.fromiter(map(_bits_apart, bitmap, others), np.int64, len(n))
        return pa.array(_most_similar(n.to_numpy(), other.to_numpy(), apart) >= threshold)

    left, right = (sets.select(F.col("id").alias(x), F.struct("n", "long_bitmap").alias(f"set_{x}")) for x in "ab")
    fits = may_link("set_a.n", "set_b.n", "set_a.long_bitmap", "set_b.long_bitmap")
    return pairs.join(left, "a").join(right, "b").where(fits).select("a", "b")


def _tile_pairs(
    rows: dict[str, np.ndarray], threshold: int, pick: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a tile that are not connected yet and may reach the threshold; `pick`: one for each document."""
    order = np.argsort(rows["n"], kind="stable")
    ids, n, cluster, block, bitmap = (rows[c][order] for c in ("id", "n", "cluster", "block", "bitmap"))
    two_blocks = block.min() != block.max()
    for i in range(len(ids) - 1):
        upto = np.searchsorted(n, n[i] * 100 // threshold, "right")
        other = slice(i + 1, max(i + 1, upto))
        fits = cluster[other] != cluster[i]
        if two_blocks:
            fits &= block[other] != block[i]
        at = np.flatnonzero(fits) + i + 1
        if len(at):
            similar = _most_similar(n[i], n[at], np.bitwise_count(bitmap[i] ^ bitmap[at]).sum(axis=-1, dtype=np.int64))
            at = at[similar >= (max(threshold, similar.max()) if pick else threshold)][:1 if pick else None]
            yield np.full(len(at), ids[i]), ids[at]


def _clusters(links: DataFrame, folder: str) -> DataFrame:
    return components(links, folder).withColumnRenamed("component", "cluster")


def _open_meetings(keys: DataFrame, clusters: DataFrame) -> DataFrame:
    """The rows (key, id) of keys whose documents are not all connected; of keys with the same documents, one.

    Equal sets of documents are told by their size and 128 bits of hashes. `keys` must be free of repeated rows.
    """
    documents = [F.count("*").alias("rows"), *(F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"hash_{i}") for i in range(2))]
    chosen = (
        keys.join(clusters, "id", "left").withColumn("cluster", F.coalesce("cluster", "id"))
        .groupBy("key").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high"), *documents)
        .where("low < high")
        .groupBy("rows", "hash_0", "hash_1").agg(F.min("key").alias("key"))
    )
    return keys.join(chosen.select("key"), "key", "left_semi")


def _unconnected_pairs(
    keys: DataFrame, sets: DataFrame, clusters: DataFrame, threshold: int, pick: bool = False
) -> DataFrame:
    """Candidate pairs of documents that share a key but no cluster; keys with many documents are split into tiles."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []

        def tiles(table: pa.Table) -> Iterator[pa.RecordBatch]:
            columns = {c: table[c].to_numpy() for c in ("key", "tile", "id", "n", "cluster", "block")}
            columns["bitmap"] = _bitmaps(table["bitmap"])
            changes = (np.diff(columns["key"]) != 0) | (np.diff(columns["tile"]) != 0)
            borders = [0, *(np.flatnonzero(changes) + 1), len(table)]
            for a, b in zip(borders[:-1], borders[1:]):
                for left, right in _tile_pairs({c: v[a:b] for c, v in columns.items()}, threshold, pick):
                    if len(left):
                        low, high = np.minimum(left, right), np.maximum(left, right)
                        yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], schema=_TILE_PAIRS)

        for batch in batches:
            table = pa.Table.from_batches([batch])
            if len(table):
                key, tile = table["key"].to_numpy(), table["tile"].to_numpy()
                earlier = np.flatnonzero((key != key[-1]) | (tile != tile[-1]))
                if len(earlier):  # the last tile may go on in the next batch
                    done = int(earlier[-1]) + 1
                    yield from tiles(pa.concat_tables([*waiting, table.slice(0, done)]))
                    waiting, table = [], table.slice(done)
                waiting.append(table)
        if waiting:
            yield from tiles(pa.concat_tables(waiting))

    placed = keys.join(clusters, "id", "left").select("key", "id", F.coalesce("cluster", "id").alias("cluster"))
    open_keys = (
        placed.groupBy("key")
        .agg(F.min("cluster").alias("low"), F.max("cluster").alias("high"), F.count("*").alias("rows"))
        .where("low < high")
        .select("key", F.ceil(F.col("rows") / TILE_ROWS).alias("blocks"))
    )
    met = placed.join(open_keys, "key")
    if pick:
        few = met.groupBy("id").agg(F.slice(F.array_sort(F.collect_set("key")), 1, PICKING_KEYS).alias("keys"))
        met = met.join(few.select("id", F.explode("keys").alias("key")), ["id", "key"])
    rows = met.join(sets.select("id", "n", "bitmap"), "id")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    tile = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
    rows = rows.select("key", tile.alias("tile"), "id", "n", "cluster", "block", "bitmap")
    tiles = rows.repartition("key", "tile").sortWithinPartitions("key", "tile")
    return tiles.mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(
    documents: DataFrame, threshold: int = THRESHOLD, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Per document its id, n_shingles, class_id and component_id.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. `class_id` is the smallest id of the documents with the same
    shingles, `component_id` the smallest id that can be reached by links.
    Null, empty and blank texts have no shingles and are linked with nothing.
    Ids must be unique and not null.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    with passing_folder(spark, "near-duplicates") as folder, short_lived_shuffles(spark):

        def staged(rows: DataFrame, name: str) -> DataFrame:
            rows.write.parquet(f"{folder}/{name}")
            return spark.read.parquet(f"{folder}/{name}")

        described = staged(
            texts.mapInArrow(
                _describe, "id bigint, n bigint, digest binary, bitmap binary, long_bitmap binary, "
                "common array<bigint>, counts array<bigint>",
            ), "described",
        )
        common = (
            described.where("id IS NULL")
            .select(F.explode(F.arrays_zip("common", "counts")).alias("c"))
            .groupBy(F.col("c.common").alias("shingle")).agg(F.sum("c.counts").alias("n"))
            .orderBy(F.desc("n"), "shingle").limit(MAX_COMMON).toArrow()
        )
        order = RareFirst(common["shingle"].to_numpy().view(np.uint64), common["n"].to_numpy())

        sets = described.where("id IS NOT NULL")
        classes = sets.where("n > 0").groupBy("digest").agg(F.min("id").alias("class_id"))
        members = staged(
            sets.join(classes, "digest", "left").select("id", "n", F.coalesce("class_id", "id").alias("class_id")), "members"
        )
        class_of = members.select("id", "class_id")

        # both uses below read the same shuffle, as their plans are equal up to here
        keys = _keys(texts, order, threshold).where("key IS NOT NULL AND id IS NOT NULL").repartition("key")
        met = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
        keys = staged(
            keys.join(met.select("key", "low"), "key").join(class_of, "id")
            .select("key", F.col("class_id").alias("id"), "low").distinct(),
            "keys",
        )
        nearest = (
            keys.groupBy("id", "low").agg(F.count("*").alias("n"))
            .join(class_of.select(F.col("id").alias("low"), F.col("class_id").alias("b")), "low")
            .where("id <> b")
            .groupBy(F.col("id").alias("a")).agg(F.max_by("b", F.struct("n", "b")).alias("b"))
        )
        links = staged(_verified(staged(_possible(nearest, sets, threshold), "nearest"), texts, threshold), "links")
        clusters = _clusters(links, f"{folder}/clusters")
        meeting = staged(_open_meetings(keys.select("key", "id"), clusters), "meeting")
        for turn in range(PICKING_ROUNDS + 1):
            if turn:
                clusters = _clusters(links, f"{folder}/clusters-{turn}")
            pairs = _unconnected_pairs(meeting, sets, clusters, threshold, pick=turn < PICKING_ROUNDS)
            more = _verified(staged(_possible(pairs, sets, threshold), f"pairs-{turn}"), texts, threshold)
            links = staged(links.unionByName(more), f"links-{turn}")
        connected = components(links, f"{folder}/components")
        found = members.join(connected.withColumnRenamed("id", "class_id"), "class_id", "left")
        return found.select(
            F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "class_id",
            F.coalesce("component", "class_id").alias("component_id"),
        ).checkpoint()
