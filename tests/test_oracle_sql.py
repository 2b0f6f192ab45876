"""Relational queries against their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pandas as pd
import pytest

from stridewise.plans import ingest, quality

CASES = {
    "read_recordings": (ingest.read_recordings, ingest.READ_RECORDINGS_SQL),
    "recording_key": (ingest.recording_key, ingest.RECORDING_KEY_SQL),
    "number_samples": (ingest.number_samples, ingest.NUMBER_SAMPLES_SQL),
    "ingest_recordings": (ingest.ingest_recordings, ingest.INGEST_RECORDINGS_SQL),
    "trim_head": (ingest.trim_head, ingest.TRIM_HEAD_SQL),
    "recording_inventory": (ingest.recording_inventory, ingest.RECORDING_INVENTORY_SQL),
    "arrival_order": (quality.arrival_order, quality.ARRIVAL_ORDER_SQL),
    "upload_upsert": (quality.upload_upsert, quality.UPLOAD_UPSERT_SQL),
    "quarantine_rows": (quality.quarantine_rows, quality.QUARANTINE_ROWS_SQL),
    "upload_reconciliation": (quality.upload_reconciliation, quality.UPLOAD_RECONCILIATION_SQL),
    "duplicate_deliveries": (quality.duplicate_deliveries, quality.DUPLICATE_DELIVERIES_SQL),
    "late_arrivals": (quality.late_arrivals, quality.LATE_ARRIVALS_SQL),
    "sample_rate_check": (quality.sample_rate_check, quality.SAMPLE_RATE_CHECK_SQL),
    "recording_quality_score": (quality.recording_quality_score, quality.RECORDING_QUALITY_SCORE_SQL),
    "unlabelled_recordings": (quality.unlabelled_recordings, quality.UNLABELLED_RECORDINGS_SQL),
}
TABLES = ("accel_rows", "recording_files", "datasets", "report_requests")


def _duckdb(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _normal(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            col = out[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = col.astype("datetime64[us]")
        out[c] = out[c].astype(object).where(out[c].notna(), None)
    return out.sort_values(list(out.columns), key=lambda s: s.map(lambda v: (v is None, str(v)))).reset_index(drop=True)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b or str(a) == str(b)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    query, sql = CASES[name]
    actual = query(spark, root).toPandas()
    expected = _duckdb(root, sql)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a, e = _normal(actual), _normal(expected)
    for col in a.columns:
        bad = [(x, y) for x, y in zip(a[col], e[col]) if not _same(x, y)]
        assert not bad, (col, bad[:3])
