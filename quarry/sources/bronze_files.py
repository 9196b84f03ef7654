"""Landed events stored as JSON lines, one envelope per line.

The older ingest wrote `{"event_id": ..., "received_at": ..., "payload": {...}}`
lines into `dt=YYYY-MM-DD/hour=HH/` folders. Lines are read as text, so that
one that does not parse can be quarantined as it is, with its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.payload import JSON_OPTIONS, is_json_object_text

LINE_SCHEMA = "value string, dt string, hour string"
ENVELOPE = "event_id string, received_at string, payload string"


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of a folder of JSON-lines files, with their file and arrival folder."""
    return spark.read.schema(LINE_SCHEMA).text(path).select("*", F.col("_metadata.file_path").alias("file"))


def stream_event_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same as a stream of the files that arrive."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select("*", F.col("_metadata.file_path").alias("file"))


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Envelope fields of each line that is not blank; `reason` is 'corrupt' for lines that are no envelope.

    JSON functions write numbers anew, so the payload is cut out of the line
    as it was sent, if it is the envelope's last field; that the cut is the
    same value is checked.
    """
    line = F.col("value")
    envelope = F.from_json(line, ENVELOPE, JSON_OPTIONS)
    cut = F.regexp_extract(line, r'(?s)^.*?"payload"\s*:\s*(\{.*\})\s*\}\s*$', 1)
    same = F.get(F.from_json(F.concat(F.lit("["), cut, F.lit("]")), "array<string>", JSON_OPTIONS), F.lit(0))
    rows = lines.where(~line.rlike(r"^\s*$")).select(
        line.alias("line"), "file", "dt", "hour", F.when(is_json_object_text(line), envelope).alias("e"), cut.alias("cut"), same.alias("same")
    )
    whole = F.col("e.event_id").isNotNull() & F.col("e.received_at").isNotNull() & F.col("e.payload").isNotNull()
    return rows.select(
        "e.event_id", "e.received_at", F.when(F.col("same") == F.col("e.payload"), F.col("cut")).otherwise(F.col("e.payload")).alias("payload"),
        "dt", "hour", "file", "line", F.when(~F.coalesce(whole, F.lit(False)), "corrupt").alias("reason"),
    )
