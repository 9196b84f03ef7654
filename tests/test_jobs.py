"""Batch and streaming jobs on the small tables: laws of the loads and the ledger."""

import pytest
from pyspark.sql import functions as F
from quarry.plans import  trip_reports
from quarry.plans.price_reports import price_fact_table
from quarry.sources import tables
from quarry.streaming import trips as trip_streams


def test_counted_trips_are_remembered_on_disk(spark, tables_small, tmp_path):
    raw = tables.trip_records(spark, tables_small).filter(F.col("src_file") == "trips_2024-01.parquet")
    raw.write.parquet(f"{tmp_path}/inbox/delivery")
    settings = {name: spark.conf.get(name, None) for name in trip_streams.STATE_SETTINGS}
    trip_streams.start_zone_hour_counts(spark, f"{tmp_path}/inbox", raw.schema, f"{tmp_path}/counts", f"{tmp_path}/checkpoint").awaitTermination()
    assert list((tmp_path / "checkpoint" / "state").rglob("*.zip"))  # as RocksDB saves it
    assert {name: spark.conf.get(name, None) for name in settings} == settings


def test_event_lines_keep_corrupt_ones_and_payload_text(spark, tmp_path):
    from quarry.sources.bronze_files import parse_event_lines, read_event_lines

    # envelopes made up for the test: three good lines, a blank line, a truncated line and two values that are no envelope
    lines = [
        '{"event_id": "e1", "received_at": "2024-01-01T07:00:00+00:00", "payload": {"id": "A", "price": 1.50}}', "",
        '{"event_id": "e2", "received_at": "2024-01-01T07:00:01+00:00", "payload": {"x": {"payload": {"a": NaN}}} }',
        '{"payload": {"id": "B"}, "event_id": "e3", "received_at": "2024-01-01T07:00:02+00:00"}',
        '{"event_id": "e4", "received_at": "2024-01-01T07:00:02+00:00", "payload": {"id": "C", "pri', "[1, 2]", '{"id": 1}',
    ]
    folder = tmp_path / "dt=2024-01-01" / "hour=07"
    folder.mkdir(parents=True)
    (folder / "events.jsonl").write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = parse_event_lines(read_event_lines(spark, str(tmp_path))).collect()
    good = {r.event_id: r.payload for r in rows if r.reason is None}
    assert good == {"e1": '{"id": "A", "price": 1.50}', "e2": '{"x": {"payload": {"a": NaN}}}', "e3": '{"id":"B"}'}
    assert [r.line for r in rows if r.reason == "corrupt"] == lines[4:]
    assert {(r.dt, r.hour, r.file.rsplit("/", 1)[1]) for r in rows} == {("2024-01-01", "07", "events.jsonl")}
