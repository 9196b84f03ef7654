"""Mixing sources to target weights, with column expressions only.

Each source's texts, laid end to end, are cut into blocks of equal length. The
mix has as many blocks of a source as its target holds, in output shards of
equal size. A shard's number of blocks from each source is a multinomial draw
given the totals of the whole mix, so a source whose target is capped is never
taken more often than allowed. The slots of a source go through a pseudorandom
permutation of its block numbers, once for each pass over the source, and find
their blocks by a join on the number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: A source's words are taken this many times at most.
MAX_PASSES = 3
BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
SEED = 11
#: Documents whose places in a source are summed up in one task, and slots made in one task.
RUN_DOCUMENTS = 1 << 14
RUN_SLOTS = 1 << 15
PERMUTATION_ROUNDS = 24

_SPACE = r"\x20\x09-\x0D"


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    marks = F.regexp_replace(F.regexp_replace(text, f"[^{_SPACE}]+", "w"), f"[{_SPACE}]+", "")
    return F.coalesce(F.char_length(marks).cast("bigint"), F.lit(0).cast("bigint"))


def permuted(number: Column, size: Column, *seed: Column) -> Column:
    """A pseudorandom permutation of 0..size-1, by the swap-or-not shuffle.

    Each round pairs every number with a partner and swaps both or neither, so
    the result is a permutation for any size.
    """

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *seed), size) - at, size)
        swaps = F.xxhash64(F.greatest(at, partner), turn, *seed).bitwiseAND(F.lit(1)) == 1
        return F.when(swaps, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), number.cast("bigint"), swap)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Adds `number` and `target` to (source, source_size) rows.

    Targets share the sum of all sizes by weight. What a source's cap of
    `max_passes` times its size leaves over goes to the others by weight.
    The one row per source passes through a single task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn("number", (F.row_number().over(by_name) - 1).cast("bigint"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    cap = max_passes * F.col("source_size")
    rows = ranked.withColumns({"weight": weight.cast("bigint"), "cap": cap})
    # sources fill up in the order of cap / weight; the first that does not sets the level of all after it
    order, everything = Window.orderBy(F.col("cap") / F.col("weight"), "number"), Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rows = rows.withColumn("level", left / weights_left)
    open_levels = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.row_number().over(order), "level"))
    rows = rows.withColumn("open", open_levels)
    level = F.min("open").over(everything)["level"]
    target = F.least(F.col("cap").cast("double"), level * F.col("weight"))
    return rows.withColumn("target", F.coalesce(target, F.lit(0.0))).select("source", "number", "source_size", "target")


def _positions(sized: DataFrame) -> DataFrame:
    """Adds `start`, the words of all earlier documents of the same source, in runs that fit a task."""
    runs = F.lit(sized.count() // RUN_DOCUMENTS + 1)
    rows = sized.withColumn("run", F.pmod(F.xxhash64("doc_id"), runs))
    before = Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("number", "run").agg(F.sum("size").alias("total")).select(
        "number", "run", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("number", "run").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0))
    return rows.join(totals, ["number", "run"]).withColumn("start", start).drop("run", "offset")


def _slots(targets: DataFrame, block_words: int, seed: int) -> DataFrame:
    """One row per block of the mix: source number, block number, shard and place in the shard."""
    blocks = F.ceil(F.col("source_size") / block_words)
    taken = F.round(F.col("target") * blocks / F.col("source_size")).cast("bigint")
    counted = targets.where("source_size > 0").select("number", blocks.alias("blocks"), taken.alias("taken"))
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.select(
        "*", F.coalesce(F.sum("taken").over(before), F.lit(0)).alias("first"),
        F.sum("taken").over(Window.partitionBy()).alias("all"),
    ).where("taken > 0")
    runs = counted.withColumn("run", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("taken") - 1, F.lit(RUN_SLOTS).cast("bigint"))))
    last = F.least(F.col("run") + RUN_SLOTS, "taken") - 1
    # a fixed number of tasks: the runs are few bytes before they are unrolled, and Spark would join them all in one
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = runs.repartition(tasks, "number", "run").withColumn("slot", F.explode(F.sequence("run", last)))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    place = permuted(F.col("first") + F.col("slot"), F.col("all"), F.lit(seed))
    return slots.select(
        "number", permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), "number", turn).alias("block"),
        F.floor(place / SHARD_BLOCKS).alias("shard"), (place % SHARD_BLOCKS).alias("place"),
    )


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES, block_words: int = BLOCK_WORDS,
    seed: int = SEED, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the mix.

    The first result has one row per document: doc_id, size in words, source,
    source_size and target. The second has one row per piece of a document in
    a block of the mix: shard, place of the block, doc_id, first_word and
    words. Null sources form one source, the last; null and empty texts have
    size 0 and no place in the mix. Ids must be unique and not null. The same
    documents and seed give the same mix.
    """
    sized = documents.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), count_words(F.col(text_column)).alias("size")
    ).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, max_passes).checkpoint()
    described = sized.join(
        targets.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source"))
    ).drop("of_source")
    placed = _positions(described.where("size > 0").select("doc_id", "number", "size"))
    first, end = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = placed.withColumn("block", F.explode(F.sequence(first, end)))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    stop = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = pieces.select("number", "block", "doc_id", (begin - F.col("start")).alias("first_word"), (stop - begin).alias("words"))
    # Spark takes the slots for as few as the sources they are made from, and would broadcast them all
    mix = _slots(targets, block_words, seed).hint("merge").join(pieces, ["number", "block"])
    return described.drop("number"), mix.select("shard", "place", "doc_id", "first_word", "words")
