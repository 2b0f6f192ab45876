"""Slices meet their frame length in many tasks, each with whole series."""

from pyspark.sql import functions as F

from stridewise.operators import slices


def test_tasks_get_whole_series_when_the_frame_lengths_are_broadcast(spark):
    rows = [("a", f"L_{series}", "X", slice_id, 400) for slice_id in range(20) for series in range(100)]
    table = spark.createDataFrame(rows, "folder string, recording string, axis string, slice_id int, n_values int")
    frame = spark.createDataFrame([("a", "X", 2000)], "folder string, axis string, n_frame int")
    # Only the frame lengths are small enough to be broadcast.
    conf = {"spark.sql.autoBroadcastJoinThreshold": "10k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        found = slices.leading_slices(table, frame, ["folder"]).select("recording", F.spark_partition_id().alias("task")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(found) == 2000
    assert len(set(found)) == 100
    assert len({row.task for row in found}) > 1
