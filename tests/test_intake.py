"""Daily intake against the state of every day, worked out anew, and against the tables of the whole input."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from stridewise.plans import quality
from stridewise.session import scratch_path
from stridewise.sources import tables
from stridewise.streaming.intake import DailyIntake, daily_intake


def _rows(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def direct_log(lines, uploads):
    """Per day: what came in, and the states that everything up to then gives."""
    days = sorted({r[0] for r in lines} | {r[0].date() for r in uploads})
    found = []
    for day in days:
        seen = [u for u in uploads if u[0].date() <= day]
        current = {}
        for at, file_id, name in sorted(seen, key=lambda u: (u[0], u[1])):
            current[name] = file_id
        known, newest, states = {u[1] for u in seen}, set(current.values()), [0, 0, 0, 0]
        for arrived, file_id, _, faulty in lines:
            if arrived <= day:
                states[0 if file_id not in known else 1 if file_id not in newest else 2 if faulty else 3] += 1
        found.append((day, sum(u[0].date() == day for u in uploads), sum(r[0] == day for r in lines), len(current), *states))
    return found


@pytest.fixture(scope="module")
def landed(spark):
    """Made-up uploads and lines: late and repeated lines, late catalog entries, replaced uploads of one name."""
    at = lambda day, hour=12: datetime(2026, 1, day, hour, tzinfo=timezone.utc)
    uploads = [(at(3), 1, "a"), (at(5), 2, "a"), (at(5), 3, "a"), (at(9), 4, "b"), (at(2, 0), 5, "c"), (at(20), 6, "a"), (at(9, 23), 8, "d")]
    lines = [(at(1 + (file_id * 5 + n * n) % 21, n % 24), file_id, n, n % 5 == 0) for file_id in (1, 2, 3, 4, 5, 7) for n in range(1, 30)]
    files = spark.createDataFrame([(i, "f", name, t) for t, i, name in uploads], "file_id long, folder string, file_name string, uploaded_at timestamp")
    rows = [(i, "f", "x", n, None if bad else 1.0, 2.0, 3.0, t) for t, i, n, bad in lines]
    accel = spark.createDataFrame(rows + rows[::7], "file_id long, folder string, file_name string, line_no long, x_axis float, y_axis float, z_axis float, received_at timestamp")
    return accel, files, direct_log([(t.date(), i, n, bad) for t, i, n, bad in lines], uploads)


@pytest.mark.parametrize("stops", [[], [1, 4, 5, 6, 12, 19], [9, 9, 10]])
def test_log_and_tables_do_not_depend_on_stops(spark, landed, stops):
    accel, files, expected = landed
    intake = DailyIntake(spark, scratch_path(spark, "intake"))
    for day in stops:
        intake.run(accel, files, date(2026, 1, day))
        assert intake.finished()[1] <= date(2026, 1, day)
    # A run that stopped before its last entry doesn't count.
    spark.range(1).write.parquet(intake._place(intake.finished()[0] + 1, "counts"))
    assert intake.run(accel, files) and not intake.run(accel, files)
    assert _rows(intake.table("log"), ["*"]) == sorted(expected, key=repr)
    quarantine = quality.unusable_lines(accel, files)
    assert _rows(intake.table("quarantine"), quarantine.columns) == _rows(quarantine, quarantine.columns)


def test_stored_tables_equal_those_of_the_whole_input(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    accel, files = tables.accel_rows(spark, root), tables.recording_files(spark, root)
    intake = DailyIntake(spark, scratch_path(spark, "intake"))
    middle = files.agg(F.avg(F.unix_seconds("uploaded_at"))).first()[0]
    intake.run(accel, files, date(1970, 1, 1) + timedelta(days=int(middle // 86400)))
    intake.run(accel, files)
    for name, whole in (("uploads", quality.upload_upsert(spark, root)), ("quarantine", quality.quarantine_rows(spark, root))):
        assert _rows(intake.table(name), whole.columns) == _rows(whole, whole.columns)
    assert _rows(daily_intake(spark, root), ["*"]) == _rows(intake.table("log"), ["*"])
