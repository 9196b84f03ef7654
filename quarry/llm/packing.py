"""Best-fit packing of documents into training sequences of fixed length.

Each document goes where the sum of the squared counts of open sequences per
residual gap becomes smallest, which keeps all gap sizes in supply and so
wastes little space. Every Spark task tokenizes and packs its own documents:
nothing is shuffled, and only the gaps of open sequences are held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import bound_batches
from quarry.llm.tokens import text_encoder

SEQUENCE_TOKENS = 1024
#: Tokens read ahead by a task; within them the longest pieces are placed first.
GROUP_TOKENS = 4 << 20
BATCH_BYTES = 4 << 20

PACKED = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


class OpenSequences:
    """Sum-of-squares packing of pieces into sequences of `size` tokens."""

    def __init__(self, size: int, first_id: int = 0):
        self.size, self.next_id = size, first_id
        self.by_gap: list[list[int]] = [[] for _ in range(size + 1)]
        self.counts = np.zeros(size + 1, np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """Sequence id and offset for a piece; ties go to the tightest gap, a new one opens only if none has room."""
        before = self.counts[length:]
        if before.any():
            after = self.counts[:self.size + 1 - length]
            growth = np.where(before > 0, after - before, np.iinfo(np.int64).max)
            gap = length + int(np.argmin(growth))
            sequence = self.by_gap[gap].pop()
            self.counts[gap] -= 1
        else:
            sequence, gap = self.next_id, self.size
            self.next_id += 1
        if gap > length:
            self.by_gap[gap - length].append(sequence)
            self.counts[gap - length] += 1
        return sequence, self.size - gap


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, but for a first that may be shorter."""
    head = n % size or min(n, size)
    return [(0, head), *((start, size) for start in range(head, n, size))] if n else []


def _pack(documents: list[tuple[int, bytes]], opened: OpenSequences) -> Iterator[pa.RecordBatch]:
    pieces = [
        (length, doc_id, piece, start, ids)
        for doc_id, ids in documents
        for piece, (start, length) in enumerate(cut(len(ids) // 4, opened.size))
    ]
    pieces.sort(key=lambda p: (-p[0], p[1], p[2]))
    rows, held = [], 0
    for length, doc_id, piece, start, ids in pieces:
        sequence, offset = opened.place(length)
        rows.append((doc_id, piece, start, length, ids[4 * start:4 * (start + length)], sequence, offset))
        held += 4 * length
        if held >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PACKED.types)], schema=PACKED)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PACKED.types)], schema=PACKED)


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence_id and offset.

    A document's ids are those of its text and then `end_id`; a null or empty
    text has the end id alone. Only documents of more than `size` ids are cut.
    `ids` holds little-endian unsigned 32-bit numbers. The pieces of a
    sequence fill it from offset 0 without gaps.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.uint32(end_id).tobytes()
        opened = OpenSequences(size, TaskContext.get().partitionId() << 40)
        group, held = [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["id"].to_pylist(), encoder.encode(batch["text"])):
                ids = ids.tobytes() + end
                group.append((doc_id, ids))
                held += len(ids) // 4
                if held >= GROUP_TOKENS:
                    yield from _pack(group, opened)
                    group, held = [], 0
        yield from _pack(group, opened)

    bound_batches(documents.sparkSession)
    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(
        pack,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint",
    )
