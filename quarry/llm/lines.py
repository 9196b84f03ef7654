"""Line de-duplication across documents.

Lines that many documents share (menus, notices, boilerplate) are kept in one
document and dropped from the others. Each long line is reduced to a 128-bit
hash of its stripped, lower-cased text; documents are counted per hash, and
only the hashes of lines to drop travel back to the documents.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import bound_batches
from quarry.operators.joins import join_groups

MIN_LINE_CHARS = 40
MIN_DOCUMENTS = 5

_SPACE = " \t\n\v\f\r"


def _line_key(line: str, least: int) -> bytes | None:
    """Hash of a line without outer ASCII white space and with A-Z lower-cased; None for short lines."""
    line = line.strip(_SPACE)
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= least else None


def dedup_lines(
    documents: DataFrame, min_chars: int = MIN_LINE_CHARS, min_documents: int = MIN_DOCUMENTS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """`documents` with the column `lines`: struct(text, n_lines, n_dropped), replacing one of that name.

    `lines.text` holds the lines that stay, joined by newlines. A line of at
    least `min_chars` characters found in at least `min_documents` documents
    stays only in the document with the largest id, there with all its
    repeats. Null and empty texts are one empty line. Ids must be unique.
    """
    bound_batches(documents.sparkSession)

    @F.arrow_udf("array<binary>")
    def line_keys(texts: pa.Array) -> pa.Array:
        keys = ({_line_key(line, min_chars) for line in (text or "").split("\n")} for text in texts.to_pylist())
        return pa.array([sorted(k - {None}) for k in keys], pa.list_(pa.binary()))

    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
    def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, n_lines, n_dropped = [], [], []
        for text, keys in zip(texts.to_pylist(), dropped.to_pylist()):
            lines = (text or "").split("\n")
            keys = set(keys or ())
            rest = [line for line in lines if _line_key(line, min_chars) not in keys] if keys else lines
            kept.append("\n".join(rest))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(rest))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            names=["text", "n_lines", "n_dropped"],
        )

    found = documents.select(
        F.col(id_column).alias("id"), F.explode(line_keys(F.col(text_column))).alias("line")
    ).checkpoint()
    common = (
        found.groupBy("line")
        .agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_documents)
        .checkpoint()
    )
    dropped = (
        join_groups(found, common, "line")
        .where(F.col("id") != F.col("keeper"))
        .groupBy("id")
        .agg(F.collect_list("line").alias("lines"))
    )
    others = [documents[c] for c in documents.columns if c.lower() != "lines"]
    return documents.join(dropped, documents[id_column] == dropped["id"], "left").select(
        *others, without(documents[text_column], dropped["lines"]).alias("lines")
    )
