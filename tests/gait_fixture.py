"""Small landing tables with awkward rows, and a direct pandas evaluation of them.

All rows are made up for the tests.  The pandas evaluation follows the rules
of the analysis step by step, one folder at a time, with a recursive
(not convolution-based) filter, so it shares no code path with the Spark jobs
except the Student-t tail, which has its own known-value test.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from stridewise.functions.butterworth import design
from stridewise.functions.student_t import two_sided_p

CUTOFF = {"X": 0.35, "Y": 0.7, "Z": 0.9}
T0 = datetime(2026, 3, 1, 12, 0, 0)


def _signal(rng, n, gain=1.0, phase=0.0):
    t = np.arange(n) / 10.0
    x = gain * (np.sin(2 * np.pi * 1.1 * t + phase) + 0.3 * rng.normal(size=n))
    y = 9.8 + gain * (np.cos(2 * np.pi * 1.1 * t + phase) + 0.3 * rng.normal(size=n))
    z = gain * (0.5 * np.sin(2 * np.pi * 2.2 * t) + 0.2 * rng.normal(size=n))
    return x.astype(np.float32), y.astype(np.float32), z.astype(np.float32)


def build_tables(seed: int = 7):
    """Landing tables (accel_rows, recording_files, datasets) as pandas frames."""
    rng = np.random.default_rng(seed)
    files, lines = [], []
    next_id = [1000]

    def upload(folder, name, n, gain=1.0, minutes=0, header=False, holes=False, rows=True, same_as=None):
        next_id[0] += 1
        fid = next_id[0]
        files.append(
            dict(file_id=fid, folder=folder, file_name=name, uploaded_at=T0 + timedelta(minutes=minutes),
                 device_model=None, app_version="1.0", sample_rate_hz=10.0)
        )
        if not rows:
            return fid
        x, y, z = same_as if same_as is not None else _signal(rng, n, gain, phase=rng.uniform(0, 3))
        start = 1
        if header:
            lines.append((fid, folder, name, 1, "time", None, None, None))
            start = 2
        for i in range(n):
            xi, yi, zi = float(x[i]), float(y[i]), float(z[i])
            if holes and i > 90 and i % 37 == 0:
                yi = None
            if holes and i > 90 and i % 41 == 0:
                yi = float("nan")
            lines.append((fid, folder, name, start + i, f"12:00:{i % 60:02d}.000", xi, yi, zi))
        return fid

    # A symmetric user with a header line, holes, an unlabelled file and a superseded upload.
    upload("user_a", "L_sensor_01.csv", 600)
    upload("user_a", "R_sensor_01.csv", 600, header=True)
    upload("user_a", "L_sensor_02.csv", 640, holes=True)
    upload("user_a", "R_sensor_02.csv", 200, minutes=1)  # truncated first upload
    upload("user_a", "R_sensor_02.csv", 610, minutes=5)  # the full one replaces it
    upload("user_a", "X_sensor_03.csv", 900)  # no side, but counts toward the frame length
    # An asymmetric user: the left foot moves five times as much.
    upload("user_b", "L_sensor_01.csv", 620, gain=5.0)
    upload("user_b", "R_sensor_01.csv", 600)
    upload("user_b", "L_sensor_02.csv", 590, gain=5.0)
    upload("user_b", "R_sensor_02.csv", 605)
    # Identical feet: every test has t = 0.
    same = _signal(rng, 600)
    upload("user_c", "L_sensor_01.csv", 600, same_as=same)
    upload("user_c", "R_sensor_01.csv", 600, same_as=same)
    # Left files only; one that vanishes (80 rows) and one too short to filter (172 rows).
    upload("user_d", "L_sensor_01.csv", 600)
    upload("user_d", "R_sensor_01.csv", 80)
    upload("user_d", "L_sensor_02.csv", 172)
    upload("user_d", "R_sensor_02.csv", 172)
    # Short files: one tested slice per side, too few for the test.
    upload("user_f", "L_sensor_01.csv", 300)
    upload("user_f", "R_sensor_01.csv", 300)
    # An upload that never lands, in a folder of unknown kind.
    upload("user_e", "L_sensor_01.csv", 0, rows=False)
    # A study with uneven cohorts, a key in both cohorts and lower-case side letter.
    upload("study_s", "L_sensor_normal_001.csv", 600)
    upload("study_s", "R_sensor_normal_001.csv", 600)
    upload("study_s", "L_sensor_normal_002.csv", 620)
    upload("study_s", "R_sensor_normal_002.csv", 630)
    upload("study_s", "L_sensor_injury_001.csv", 600)
    upload("study_s", "R_sensor_injury_001.csv", 600, gain=4.0)
    upload("study_s", "L_sensor_normal_injury_009.csv", 600)
    upload("study_s", "r_sensor_injury_002.csv", 600)
    # Lines of an upload missing from the catalog.
    for i in range(1, 120):
        lines.append((99999, "user_a", "L_sensor_09.csv", i, None, 0.1, 9.8, 0.0))

    accel = pd.DataFrame(lines, columns=["file_id", "folder", "file_name", "line_no", "time", "x_axis", "y_axis", "z_axis"])
    accel["received_at"] = T0 + timedelta(hours=2)
    # Some lines delivered twice.
    accel = pd.concat([accel, accel.iloc[100:160]], ignore_index=True)
    for c in ("x_axis", "y_axis", "z_axis"):
        accel[c] = accel[c].astype("float32")
    catalog = pd.DataFrame(files)
    datasets = pd.DataFrame(
        [
            (1, "user_a", "user"), (2, "user_b", "user"), (3, "user_c", "user"), (4, "user_d", "user"),
            (5, "user_e", None), (6, "study_s", "study"), (7, "user_empty", "user"), (8, "user_f", "user"),
        ],
        columns=["dataset_id", "folder", "kind"],
    )
    datasets["owner"] = "someone"
    datasets["created_at"] = T0
    datasets["description"] = None
    return accel, catalog, datasets


def write_tables(spark, root, accel, catalog, datasets):
    for name, frame in (("accel_rows", accel), ("recording_files", catalog), ("datasets", datasets)):
        spark.createDataFrame(frame).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


# ---- direct evaluation -------------------------------------------------------------------------


def _pass(b, a, x):
    y = np.empty_like(x)
    xs = [x[0]] * 4
    ys = [x[0]] * 3
    for i, v in enumerate(x):
        xs = [v] + xs[:3]
        out = sum(b[j] * xs[j] for j in range(4)) - sum(a[j + 1] * ys[j] for j in range(3))
        ys = [out] + ys[:2]
        y[i] = out
    return y


def recursive_filtfilt(x, cutoff):
    b, a = design(cutoff)
    x = np.asarray(x, dtype=float)
    ext = np.concatenate([2 * x[0] - x[12:0:-1], x, 2 * x[-1] - x[-2:-14:-1]])
    y = _pass(b, a, ext)
    y = _pass(b, a, y[::-1])[::-1]
    return y[12:-12]


def stem(name):
    return name.rsplit(".", 1)[0] if "." in name else name


def side_of(rec):
    return rec[0] if rec[:1] in ("L", "R") else None


def recordings(accel, catalog):
    """Per (folder, recording): side and ordered sample rows."""
    cur = catalog.sort_values(["uploaded_at", "file_id"]).groupby(["folder", "file_name"]).tail(1)
    cur = cur.assign(recording=cur.file_name.map(stem))
    lines = accel.drop_duplicates(["file_id", "line_no"]).merge(cur[["file_id", "recording"]], on="file_id")
    lines = lines.drop(columns=["folder"]).merge(cur[["file_id", "folder"]], on="file_id")
    out = {}
    for (folder, rec), g in lines.groupby(["folder", "recording"]):
        out[(folder, rec)] = g.sort_values(["file_id", "line_no"]).reset_index(drop=True)
    return out


def filtered_series(recs):
    """{(folder, recording, axis): filtered values} for series long enough to filter."""
    out = {}
    for (folder, rec), g in recs.items():
        kept = g.iloc[80:]
        for axis, col in (("X", "x_axis"), ("Y", "y_axis"), ("Z", "z_axis")):
            vals = kept[col].astype(float).dropna().to_numpy()
            m = len(vals)
            if m - 80 > 12:
                out[(folder, rec, axis)] = recursive_filtfilt(vals[: m - 80], CUTOFF[axis])
    return out


def slice_table(series, full=False):
    """{key: [(slice_id, n, variance)]} of analysed slices."""
    frame = {}
    for (folder, _, axis), v in series.items():
        frame[(folder, axis)] = max(frame.get((folder, axis), 0), len(v))
    out = {}
    for key, v in series.items():
        limit = frame[(key[0], key[2])] // 100
        rows = []
        for s in range(0, (len(v) - 1) // 20 + 1):
            if not full and s > limit:
                break
            chunk = v[s * 20 : (s + 1) * 20]
            rows.append((s, len(chunk), float(np.var(chunk, ddof=1)) if len(chunk) > 1 else None))
        out[key] = rows
    return out


def tested_values(rows):
    defined = [r for r in rows if r[2] is not None]
    if not defined:
        return []
    last = max(r[0] for r in defined)
    return [r[2] for r in defined if r[0] != last]


def ttest(left, right):
    """(t, df, p, status) of the pooled test of two lists of values."""
    nl, nr = len(left), len(right)
    df = nl + nr - 2
    if nl == 0 or nr == 0 or df < 1:
        return None, df, None, "insufficient"
    ml, mr = np.mean(left), np.mean(right)
    vl = np.var(left, ddof=1) if nl > 1 else 0.0
    vr = np.var(right, ddof=1) if nr > 1 else 0.0
    s2 = ((nl - 1) * vl + (nr - 1) * vr) / df
    if s2 == 0:
        return (None, df, None, "insufficient") if ml == mr else (None, df, 0.0, "ok")
    t = (ml - mr) / np.sqrt(s2 * (1 / nl + 1 / nr))
    return t, df, float(two_sided_p(t, df)), "ok"


def pair_tests(accel, catalog, datasets, full=False):
    """Rows (folder, cohort, pair_no, axis, left, right, n_left, n_right, t, df, p, status)."""
    recs = recordings(accel, catalog)
    series = filtered_series(recs)
    slices = slice_table(series, full)
    kinds = dict(zip(datasets.folder, datasets.kind))
    cands = {}
    for (folder, rec), g in recs.items():
        kind = kinds.get(folder)
        side = side_of(rec)
        if kind not in ("study", "user") or side is None or len(g) <= 80:
            continue
        cohorts = ["all"] if kind == "user" else [c for c in ("normal", "injury") if c in rec]
        for c in cohorts:
            cands.setdefault((folder, c, side), []).append(rec)
    out = []
    for folder, cohort in sorted({(f, c) for f, c, _ in cands}):
        left = sorted(cands.get((folder, cohort, "L"), []))
        right = sorted(cands.get((folder, cohort, "R"), []))
        for i in range(max(len(left), len(right))):
            lrec = left[i] if i < len(left) else None
            rrec = right[i] if i < len(right) else None
            for axis in "XYZ":
                lk, rk = (folder, lrec, axis), (folder, rrec, axis)
                lv = tested_values(slices[lk]) if lk in slices else None
                rv = tested_values(slices[rk]) if rk in slices else None
                nl = None if lrec is None else len(lv or [])
                nr = None if rrec is None else len(rv or [])
                if lrec is None or rrec is None:
                    row = (None, None, None, "unpaired")
                elif lk not in slices or rk not in slices:
                    row = (None, nl + nr - 2, None, "too_short")
                else:
                    row = ttest(lv, rv)
                t, df, p, status = row
                out.append((folder, cohort, i + 1, axis, lrec, rrec, nl, nr, t, df, p, status))
    cols = ["folder", "cohort", "pair_no", "axis", "left_recording", "right_recording", "n_left", "n_right",
            "t_stat", "df", "p_value", "status"]
    return pd.DataFrame(out, columns=cols), slices


VERDICT_ALPHA = {"X": 0.05, "Y": 0.01, "Z": 0.0001}
FINDING_ALPHA = {"X": 0.05, "Y": 0.05, "Z": 0.0001}


def detect(accel, catalog, datasets):
    """Rows (folder, verdict, conclusive, max_p_x.., finding_x..) for every user folder."""
    tests, slices = pair_tests(accel, catalog, datasets)
    recs = recordings(accel, catalog)
    out = []
    for folder in sorted(datasets.loc[datasets.kind == "user", "folder"]):
        maxp, finding = {}, {}
        for axis in "XYZ":
            rows = tests[(tests.folder == folder) & (tests.axis == axis) & (tests.status != "unpaired")]
            ps = rows.p_value.tolist()
            maxp[axis] = max(ps) if ps and all(p is not None and not np.isnan(p) for p in ps) else None
            totals = {"L": 0.0, "R": 0.0}
            for (f, rec, ax), srows in slices.items():
                side = side_of(rec)
                if f == folder and ax == axis and side and (f, rec) in recs:
                    totals[side] += sum(r[2] for r in srows if r[2] is not None)
            faster = "left" if totals["L"] > totals["R"] else "right"
            passed = maxp[axis] is not None and maxp[axis] > FINDING_ALPHA[axis]
            finding[axis] = "symmetric" if passed else faster
        symmetric = all(maxp[a] is not None and maxp[a] > VERDICT_ALPHA[a] for a in "XYZ")
        out.append((folder, "Symmetry" if symmetric else "Asymmetry", all(maxp[a] is not None for a in "XYZ"),
                    maxp["X"], maxp["Y"], maxp["Z"], finding["X"], finding["Y"], finding["Z"]))
    cols = ["folder", "verdict", "conclusive", "max_p_x", "max_p_y", "max_p_z", "finding_x", "finding_y", "finding_z"]
    return pd.DataFrame(out, columns=cols)
