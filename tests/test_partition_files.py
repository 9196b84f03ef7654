"""Tables partitioned by arrival hour stay in few files, however many tasks write them."""

from datetime import datetime, timezone

from quarry.sources.lake import Lake, append_to_partitions, folder_names
from quarry.streaming.requests import REQUEST_SCHEMA, land_requests


def _data_files(spark, folder):
    return [name for name in folder_names(spark, folder) if name.endswith(".parquet")]


def test_requests_of_an_hour_land_in_one_file(spark, tmp_path):
    # requests made up for this test
    rows = [(n, datetime(2024, 1, 2, 3 + n % 2, n, tzinfo=timezone.utc), '{"id": %d, "price": 1.5}' % n) for n in range(40)]
    lake = Lake(f"file:{tmp_path}/lake")
    batch = spark.createDataFrame(rows, REQUEST_SCHEMA).repartition(8)
    assert land_requests(batch, lake).count() == 40
    for hour in ("03", "04"):
        assert len(_data_files(spark, f"{lake.bronze_events}/dt=2024-01-02/hour={hour}")) == 1
    # once more: the events are handed on, but do not land twice
    assert land_requests(batch, lake).count() == 40
    assert spark.read.parquet(lake.bronze_events).count() == 40


def test_rows_without_a_partition_value_are_kept(spark, tmp_path):
    path = f"file:{tmp_path}/table"
    rows = spark.createDataFrame([(n, None if n % 3 else "a") for n in range(30)], "n int, part string")
    append_to_partitions(rows.repartition(4), path, ["part"])
    assert spark.read.parquet(path).where("part IS NULL").count() == 20
    assert spark.read.parquet(path).where("part = 'a'").count() == 10
