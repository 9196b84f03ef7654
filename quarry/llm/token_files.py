"""Token files: ids packed at fixed bit width, with random access by document.

A file holds the ids of many documents in ascending order of document id:

    magic            8 bytes
    blocks           BLOCK_IDS ids each (the last padded with zeros), `bits` bits per id,
                     every 64 ids in `bits` little-endian 64-bit words
    offsets          first byte of each block and the end of the last, 64-bit
    doc_ids, ends    id of each document and the number of ids up to its end, 64-bit
    footer           number of blocks, number of documents and bits, 64-bit, then the magic again

`bits` is the least that can hold every id of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import bound_batches
from quarry.llm.shared_files import open_store, own_file
from quarry.llm.tokens import text_encoder

MAGIC = b"QTOKENS1"
BLOCK_IDS = 1 << 16
BATCH_IDS = 4 << 20


def pack_ids(ids: np.ndarray, bits: int) -> np.ndarray:
    """Ids, a multiple of 64 of them, at `bits` bits each."""
    lanes = ids.astype(np.uint64).reshape(-1, 64)
    words = np.zeros((len(lanes), bits), "<u8")
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        words[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return words


def unpack_ids(data: bytes, bits: int) -> np.ndarray:
    """The ids of pack_ids()."""
    words = np.frombuffer(data, "<u8").reshape(-1, bits)
    lanes = np.empty((len(words), 64), np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        lanes[:, lane] = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            lanes[:, lane] |= words[:, word + 1] << np.uint64(64 - shift)
    return (lanes.reshape(-1) & np.uint64((1 << bits) - 1)).astype("<u4")


class TokenFileWriter:
    """Writes one token file; full blocks leave memory at once."""

    def __init__(self, out, vocabulary: int):
        self.out, self.bits = out, max(1, (vocabulary - 1).bit_length())
        self.out.write(MAGIC)
        self.offsets, self.doc_ids, self.ends = [len(MAGIC)], [], []
        self.waiting, self.n_waiting = [], 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.ends.append((self.ends[-1] if self.ends else 0) + len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._write(self.n_waiting // BLOCK_IDS)

    def _write(self, blocks: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        full = np.zeros(blocks * BLOCK_IDS, np.uint32)
        full[:len(ids)] = ids[:len(full)]
        self.out.write(pack_ids(full, self.bits).tobytes())
        self.offsets += [self.offsets[-1] + (i + 1) * BLOCK_IDS * self.bits // 8 for i in range(blocks)]
        self.waiting = [ids[len(full):]]
        self.n_waiting = len(self.waiting[0])

    def close(self) -> None:
        self._write(-(-self.n_waiting // BLOCK_IDS))
        for numbers in (self.offsets, self.doc_ids, self.ends, [len(self.offsets) - 1, len(self.ends), self.bits]):
            self.out.write(np.array(numbers, "<i8").tobytes())
        self.out.write(MAGIC)


class TokenFile:
    """Reads any documents of a token file without the rest of it."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        footer = source.read_at(32, size - 32)
        if footer[24:] != MAGIC:
            raise ValueError("not a token file")
        blocks, documents, self.bits = np.frombuffer(footer[:24], "<i8").tolist()
        index = np.frombuffer(source.read_at(8 * (blocks + 1 + 2 * documents), size - 32 - 8 * (blocks + 1 + 2 * documents)), "<i8")
        self.offsets, self.doc_ids, self.ends = np.split(index, [blocks + 1, blocks + 1 + documents])

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids number `first` to `last`, end exclusive."""
        if last <= first:
            return np.zeros(0, "<u4")
        a, b = first // BLOCK_IDS, -(-last // BLOCK_IDS)
        begin, end = int(self.offsets[a]), int(self.offsets[b])
        return unpack_ids(self.source.read_at(end - begin, begin), self.bits)[first - a * BLOCK_IDS:last - a * BLOCK_IDS]

    def document(self, n: int) -> np.ndarray:
        """All ids of the n-th document."""
        return self.ids(int(self.ends[n - 1]) if n else 0, int(self.ends[n]))


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Writes token files into an existing folder and returns their list: path, first_id, n_tokens.

    Files follow each other in ascending order of document id; each document's
    ids are those of its text and then `end_id`. A null or empty text has the
    end id alone. Ids must be unique and not null.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, encoder, end = None, text_encoder(tokenizer), np.array([end_id], "<u4")
        for batch in batches:
            for doc_id, ids in zip(batch["id"].to_pylist(), encoder.encode(batch["text"])):
                if writer is None:
                    path, first_id = own_file(folder, ".tokens"), doc_id
                    store, inner = open_store(path)
                    out = store.open_output_stream(inner)
                    writer = TokenFileWriter(out, encoder.tokenizer.get_vocab_size())
                writer.add(doc_id, np.concatenate([ids, end]))
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "first_id": [first_id], "n_tokens": [writer.ends[-1]]})

    bound_batches(documents.sparkSession)
    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return (
        rows.repartitionByRange("id").sortWithinPartitions("id")
        .mapInArrow(write, "path string, first_id bigint, n_tokens bigint")
        .checkpoint()
    )


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Documents of the listed token files: doc_id, start (ids of all documents before it) and ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                store, inner = open_store(path)
                with store.open_input_file(inner) as source:
                    file, n = TokenFile(source), 0
                    while n < len(file.ends):
                        begin = int(file.ends[n - 1]) if n else 0
                        upto = max(n + 1, int(np.searchsorted(file.ends, begin + BATCH_IDS, "right")))
                        ids = file.ids(begin, int(file.ends[upto - 1]))
                        starts = np.concatenate([[begin], file.ends[n:upto - 1]])
                        yield pa.RecordBatch.from_arrays([
                            pa.array(file.doc_ids[n:upto]), pa.array(starts + before),
                            pa.array([ids[a - begin:b - begin].tobytes() for a, b in zip(starts, file.ends[n:upto])], pa.binary()),
                        ], names=["doc_id", "start", "ids"])
                        n = upto

    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id bigint, start bigint, ids binary")
