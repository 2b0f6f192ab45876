"""Data-quality reports over the landing tables and the upload catalog.

Landed lines can repeat (a batch delivered twice), arrive late, go missing
(gaps in line numbers) or belong to uploads the catalog does not know; file
names can be ambiguous.  These reports find such cases so they can be
watched and explained; the analysis itself already copes with them.

Repeated deliveries are exact copies of a ``(file_id, line_no)`` row, so
"distinct rows" below means one row per ``(file_id, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridewise.sources import catalog, tables

# How long after its upload a line may land before it counts as late.
LATE_AFTER = "INTERVAL 1 HOUR"


def distinct_lines(accel_rows: DataFrame, *columns: str) -> DataFrame:
    """One row per ``(file_id, line_no)`` with ``copies``, the rows it had."""
    return accel_rows.groupBy("file_id", "line_no").agg(
        *[F.first(c).alias(c) for c in columns], F.count(F.lit(1)).cast("int").alias("copies")
    )


def arrival_order(spark: SparkSession, root: str) -> DataFrame:
    """Arrival rank against line rank of every distinct landed line."""
    lines = tables.accel_rows(spark, root).select("file_id", "line_no", "received_at")
    distinct = lines.repartition("file_id").dropDuplicates(["file_id", "line_no"])
    arrival = Window.partitionBy("file_id").orderBy("received_at", "line_no")
    in_file = Window.partitionBy("file_id").orderBy("line_no")
    return distinct.select(
        "file_id",
        "line_no",
        "received_at",
        F.row_number().over(arrival).alias("arrival_rank"),
        F.row_number().over(in_file).alias("line_rank"),
    ).withColumn("out_of_order", F.col("arrival_rank") != F.col("line_rank"))


def lines_per_upload(accel_rows: DataFrame) -> DataFrame:
    """Per landed ``file_id``: distinct line numbers and the largest one."""
    return accel_rows.groupBy("file_id").agg(
        F.count_distinct("line_no").alias("n_lines"), F.max("line_no").alias("max_line_no")
    )


def merge_uploads(*parts: DataFrame) -> DataFrame:
    """Merges batches of uploads (and earlier merge results) into a current-uploads table.

    Every part has ``folder``, ``file_name``, ``file_id``, ``uploaded_at`` and
    ``n_uploads``; a catalog batch has ``n_uploads = 1`` per row.  The merge
    keeps the latest upload per name (ties to the larger id) and adds up the
    upload counts.  It is associative and commutative, so batches can be
    applied in any order or grouping.
    """
    cols = ["folder", "file_name", "file_id", "uploaded_at", "n_uploads"]
    both = parts[0].select(*cols)
    for part in parts[1:]:
        both = both.unionByName(part.select(*cols))
    return both.groupBy("folder", "file_name").agg(
        F.max(F.struct("uploaded_at", "file_id")).alias("best"), F.sum("n_uploads").cast("int").alias("n_uploads")
    ).select("folder", "file_name", "best.file_id", "best.uploaded_at", "n_uploads")


def upload_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current-uploads table after merging every upload, with landed line counts."""
    files = tables.recording_files(spark, root)
    batch = files.select("folder", "file_name", "file_id", "uploaded_at", F.lit(1).alias("n_uploads"))
    current = merge_uploads(batch)
    counts = lines_per_upload(tables.accel_rows(spark, root)).select("file_id", "n_lines")
    return current.join(counts, "file_id", "left").select(
        "folder",
        "file_name",
        "file_id",
        "uploaded_at",
        "n_uploads",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
    )


def axes_missing(accel_rows: DataFrame) -> F.Column:
    def missing(c: str) -> F.Column:
        return F.col(c).isNull() | F.isnan(F.col(c))

    return sum(missing(c).cast("int") for c in ("x_axis", "y_axis", "z_axis"))


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct landed lines the analysis cannot fully use, with one reason each."""
    return unusable_lines(tables.accel_rows(spark, root), tables.recording_files(spark, root))


def unusable_lines(accel: DataFrame, uploads: DataFrame) -> DataFrame:
    """The quarantine table of the landed lines ``accel``, given all ``uploads`` so far."""
    files = uploads.select("file_id", F.lit(True).alias("known"))
    current = catalog.latest_per_name(uploads).select("file_id", F.lit(True).alias("is_current"))
    reason = (
        F.when(F.col("known").isNull(), F.lit("unknown_upload"))
        .when(F.col("is_current").isNull(), F.lit("superseded"))
        .when(F.col("missing") == 3, F.lit("no_values"))
        .when(F.col("missing") > 0, F.lit("partial_values"))
    )
    # Usable lines, by far the most, drop out before repeats are grouped.
    unusable = (
        accel.withColumn("missing", axes_missing(accel))
        .join(files.distinct(), "file_id", "left")
        .join(current, "file_id", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )
    return (
        distinct_lines(unusable, "folder", "file_name", "reason")
        .select("file_id", "line_no", "folder", "file_name", "reason", "copies")
    )


def write_quarantine(quarantined: DataFrame, path: str) -> None:
    """Writes the quarantine table partitioned by reason, replacing an earlier one."""
    quarantined.write.mode("overwrite").partitionBy("reason").parquet(path)


def upload_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every file id of the catalog or the landing table, with its reconciliation state."""
    catalog_ids = tables.recording_files(spark, root).select("file_id", F.lit(True).alias("in_catalog"))
    landed = lines_per_upload(tables.accel_rows(spark, root))
    state = (
        F.when(~F.col("in_catalog"), F.lit("no_catalog"))
        .when(F.col("n_lines") == 0, F.lit("no_lines"))
        .when(F.col("max_line_no") > F.col("n_lines"), F.lit("gaps"))
        .otherwise(F.lit("ok"))
    )
    return (
        catalog_ids.join(landed, "file_id", "full_outer")
        .select(
            "file_id",
            F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
            "max_line_no",
        )
        .withColumn("state", state)
    )


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Uploads with lines delivered more than once, and how much was repeated."""
    lines = distinct_lines(tables.accel_rows(spark, root))
    return (
        lines.groupBy("file_id")
        .agg(
            F.sum("copies").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.count_if(F.col("copies") > 1).alias("n_repeated_lines"),
        )
        .where(F.col("n_repeated_lines") > 0)
    )


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Uploads with lines that landed more than an hour after the upload."""
    files = tables.recording_files(spark, root).select("file_id", "folder", "file_name", "uploaded_at")
    lines = tables.accel_rows(spark, root).select("file_id", "line_no", "received_at")
    late = lines.join(files.select("file_id", "uploaded_at"), "file_id").where(
        F.col("received_at") > F.col("uploaded_at") + F.expr(LATE_AFTER)
    )
    agg = late.groupBy("file_id").agg(
        F.count_distinct("line_no").alias("n_late"),
        F.min("received_at").alias("first_late"),
        F.max("received_at").alias("last_late"),
    )
    return agg.join(files, "file_id").select(
        "file_id", "folder", "file_name", "uploaded_at", "n_late", "first_late", "last_late"
    )


# The sample rate the trims and slices assume.
EXPECTED_RATE_HZ = 10.0


def sample_rate_check(spark: SparkSession, root: str) -> DataFrame:
    """Every current upload flagged by its declared sample rate."""
    files = tables.recording_files(spark, root)
    current = catalog.latest_per_name(files).select("folder", "file_name", "file_id")
    rates = files.select("file_id", "sample_rate_hz")
    counts = lines_per_upload(tables.accel_rows(spark, root)).select("file_id", "n_lines")
    flag = (
        F.when(F.col("sample_rate_hz").isNull(), F.lit("missing"))
        .when(F.col("sample_rate_hz") == EXPECTED_RATE_HZ, F.lit("ok"))
        .otherwise(F.lit("other"))
    )
    return (
        current.join(rates, "file_id")
        .join(counts, "file_id", "left")
        .select(
            "folder",
            "file_name",
            "file_id",
            "sample_rate_hz",
            flag.alias("rate_flag"),
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_samples"),
        )
    )


# Acceleration at which the sensor saturates, in m/s².
SATURATION = 78.4


def recording_quality_score(spark: SparkSession, root: str) -> DataFrame:
    """Scores every current upload from 0 to 1, so that the worst can be recorded again.

    The score is 1 less the mean of five faults: lines that never landed, lines
    that landed repeatedly, empty cells, saturated cells, and the declared
    rate's distance from 10 Hz.  An upload without lines scores 0.
    """
    cells = [F.col(c) for c in ("x_axis", "y_axis", "z_axis")]
    empty = sum((F.coalesce(F.isnan(c), F.lit(False)) | c.isNull()).cast("int") for c in cells)
    saturated = sum(F.coalesce(~F.isnan(c) & (F.abs(c.cast("double")) >= SATURATION), F.lit(False)).cast("int") for c in cells)
    lines = (
        tables.accel_rows(spark, root)
        .where(F.col("line_no").isNotNull())
        .groupBy("file_id", "line_no")
        .agg(F.count(F.lit(1)).alias("times"), F.max(empty).alias("empty"), F.max(saturated).alias("saturated"))
    )
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("line_no").alias("last"),
        F.count_if(F.col("times") > 1).alias("repeated"),
        F.sum("empty").alias("empty"),
        F.sum("saturated").alias("saturated"),
    )
    uploads = tables.recording_files(spark, root)
    rates = uploads.groupBy("file_id").agg(F.max("sample_rate_hz").alias("rate"))
    rate_error = F.least(F.abs(F.coalesce("rate", F.lit(EXPECTED_RATE_HZ)) - EXPECTED_RATE_HZ) / EXPECTED_RATE_HZ, F.lit(1.0))
    faults = ["gap_share", "repeat_share", "empty_share", "saturated_share", "rate_error"]
    return (
        catalog.latest_per_name(uploads)
        .join(rates, "file_id")
        .join(per_file, "file_id", "left")
        .select(
            "folder",
            "file_name",
            "file_id",
            F.coalesce("n", F.lit(0)).alias("n_lines"),
            F.try_divide(F.col("last") - F.col("n"), F.col("last")).alias("gap_share"),
            (F.col("repeated") / F.col("n")).alias("repeat_share"),
            (F.col("empty") / (3 * F.col("n"))).alias("empty_share"),
            (F.col("saturated") / (3 * F.col("n"))).alias("saturated_share"),
            rate_error.alias("rate_error"),
        )
        .withColumn("score", F.coalesce(1 - sum(F.col(f) for f in faults) / len(faults), F.lit(0.0)))
    )


def unlabelled_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Current recordings of study and user folders that cannot be labelled, with the issue."""
    current = catalog.recording_key(tables.recording_files(spark, root))
    kinds = tables.datasets(spark, root).where(F.col("kind").isin("study", "user")).select("folder", "kind").distinct()
    study = F.col("kind") == "study"
    issues = F.array(
        F.when(F.col("side").isNull(), F.lit("no_side")),
        F.when(study & ~F.col("in_normal") & ~F.col("in_injury"), F.lit("no_cohort")),
        F.when(study & F.col("in_normal") & F.col("in_injury"), F.lit("both_cohorts")),
    )
    return (
        current.join(kinds, "folder")
        .select("folder", "recording", "kind", F.explode(F.filter(issues, lambda i: i.isNotNull())).alias("issue"))
        .select("folder", "recording", "issue", "kind")
        .distinct()
    )


# Characters the fixed-width key cut takes from a path, per folder kind.
FIXED_KEY_WIDTH = {"study": 19, "user": 11}
EXTENSION_WIDTH = 4


def fixed_width_key(spark: SparkSession, root: str) -> DataFrame:
    """The key a fixed-width cut of each path gives, against the file stem."""
    current = catalog.recording_key(tables.recording_files(spark, root))
    kinds = tables.datasets(spark, root).where(F.col("kind").isin("study", "user")).select("folder", "kind").distinct()
    width = F.when(F.col("kind") == "study", F.lit(FIXED_KEY_WIDTH["study"])).otherwise(
        F.lit(FIXED_KEY_WIDTH["user"])
    )
    path = F.concat(F.col("folder"), F.lit("/"), F.col("file_name"))
    end = F.length(path) - EXTENSION_WIDTH
    start = F.greatest(end - width + 1, F.lit(1))
    fixed = F.substring(path, start, F.greatest(end - start + 1, F.lit(0)))
    keyed = current.join(kinds, "folder").select(
        "folder", "file_name", fixed.alias("fixed_key"), F.col("recording").alias("stem")
    )
    sharing = keyed.groupBy("folder", "fixed_key").agg(F.count(F.lit(1)).cast("int").alias("n_sharing"))
    return keyed.join(sharing, ["folder", "fixed_key"]).select(
        "folder",
        "file_name",
        "fixed_key",
        "stem",
        (F.col("fixed_key") == F.col("stem")).alias("same_as_stem"),
        "n_sharing",
    )


# Reference SQL of the quality reports over the landing tables.
ARRIVAL_ORDER_SQL = """
SELECT file_id, line_no, received_at,
       CAST(row_number() OVER (PARTITION BY file_id ORDER BY received_at, line_no) AS INTEGER) AS arrival_rank,
       CAST(row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS INTEGER) AS line_rank,
       row_number() OVER (PARTITION BY file_id ORDER BY received_at, line_no)
         <> row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS out_of_order
FROM (SELECT file_id, line_no, any_value(received_at) AS received_at FROM accel_rows GROUP BY file_id, line_no)
"""

UPLOAD_UPSERT_SQL = """
WITH cur AS (
  SELECT folder, file_name, arg_max(file_id, (uploaded_at, file_id)) AS file_id, max(uploaded_at) AS uploaded_at,
         CAST(count(*) AS INTEGER) AS n_uploads
  FROM recording_files GROUP BY folder, file_name
),
landed AS (SELECT file_id, count(DISTINCT line_no) AS n_lines FROM accel_rows GROUP BY file_id)
SELECT c.folder, c.file_name, c.file_id, c.uploaded_at, c.n_uploads, coalesce(l.n_lines, 0) AS n_lines
FROM cur c LEFT JOIN landed l USING (file_id)
"""

QUARANTINE_ROWS_SQL = """
WITH lines AS (
  SELECT file_id, line_no, any_value(folder) AS folder, any_value(file_name) AS file_name,
         any_value((x_axis IS NULL OR isnan(x_axis))::INT + (y_axis IS NULL OR isnan(y_axis))::INT
                   + (z_axis IS NULL OR isnan(z_axis))::INT) AS missing,
         CAST(count(*) AS INTEGER) AS copies
  FROM accel_rows GROUP BY file_id, line_no
),
cur AS (SELECT arg_max(file_id, (uploaded_at, file_id)) AS file_id FROM recording_files GROUP BY folder, file_name),
reasons AS (
  SELECT l.*, CASE WHEN l.file_id NOT IN (SELECT file_id FROM recording_files) THEN 'unknown_upload'
                   WHEN l.file_id NOT IN (SELECT file_id FROM cur) THEN 'superseded'
                   WHEN missing = 3 THEN 'no_values'
                   WHEN missing > 0 THEN 'partial_values' END AS reason
  FROM lines l
)
SELECT file_id, line_no, folder, file_name, reason, copies FROM reasons WHERE reason IS NOT NULL
"""

UPLOAD_RECONCILIATION_SQL = """
WITH landed AS (SELECT file_id, count(DISTINCT line_no) AS n_lines, max(line_no) AS max_line_no
                FROM accel_rows GROUP BY file_id),
cat AS (SELECT DISTINCT file_id FROM recording_files)
SELECT coalesce(c.file_id, l.file_id) AS file_id, c.file_id IS NOT NULL AS in_catalog,
       coalesce(l.n_lines, 0) AS n_lines, l.max_line_no,
       CASE WHEN c.file_id IS NULL THEN 'no_catalog' WHEN coalesce(l.n_lines, 0) = 0 THEN 'no_lines'
            WHEN l.max_line_no > l.n_lines THEN 'gaps' ELSE 'ok' END AS state
FROM cat c FULL OUTER JOIN landed l ON c.file_id = l.file_id
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT file_id, sum(c) AS n_rows, count(*) AS n_distinct, count(*) FILTER (WHERE c > 1) AS n_repeated_lines
FROM (SELECT file_id, line_no, count(*) AS c FROM accel_rows GROUP BY file_id, line_no)
GROUP BY file_id HAVING count(*) FILTER (WHERE c > 1) > 0
"""

LATE_ARRIVALS_SQL = """
SELECT f.file_id, f.folder, f.file_name, f.uploaded_at, count(DISTINCT a.line_no) AS n_late,
       min(a.received_at) AS first_late, max(a.received_at) AS last_late
FROM accel_rows a JOIN recording_files f USING (file_id)
WHERE a.received_at > f.uploaded_at + INTERVAL 1 HOUR
GROUP BY f.file_id, f.folder, f.file_name, f.uploaded_at
"""

SAMPLE_RATE_CHECK_SQL = f"""
WITH cur AS ({catalog.CURRENT_UPLOADS_SQL}),
landed AS (SELECT file_id, count(DISTINCT line_no) AS n FROM accel_rows GROUP BY file_id)
SELECT c.folder, c.file_name, c.file_id, f.sample_rate_hz,
       CASE WHEN f.sample_rate_hz IS NULL THEN 'missing' WHEN f.sample_rate_hz = 10.0 THEN 'ok' ELSE 'other' END AS rate_flag,
       coalesce(l.n, 0) AS n_samples
FROM cur c JOIN recording_files f USING (file_id) LEFT JOIN landed l USING (file_id)
"""

UNLABELLED_RECORDINGS_SQL = f"""
WITH cur AS ({catalog.CURRENT_UPLOADS_SQL}),
k AS (SELECT DISTINCT folder, kind FROM datasets WHERE kind IN ('study', 'user')),
issues AS (
  SELECT c.folder, c.recording, 'no_side' AS issue, k.kind FROM cur c JOIN k USING (folder) WHERE c.side IS NULL
  UNION ALL
  SELECT c.folder, c.recording, 'no_cohort', k.kind FROM cur c JOIN k USING (folder)
  WHERE k.kind = 'study' AND NOT c.in_normal AND NOT c.in_injury
  UNION ALL
  SELECT c.folder, c.recording, 'both_cohorts', k.kind FROM cur c JOIN k USING (folder)
  WHERE k.kind = 'study' AND c.in_normal AND c.in_injury
)
SELECT DISTINCT folder, recording, issue, kind FROM issues
"""

RECORDING_QUALITY_SCORE_SQL = f"""
WITH cells AS (
  SELECT file_id, line_no, count(*) OVER (PARTITION BY file_id, line_no) AS times,
         row_number() OVER (PARTITION BY file_id, line_no) AS copy,
         [x_axis, y_axis, z_axis] AS v
  FROM accel_rows
),
files AS (
  SELECT file_id, count(*) AS n, max(line_no) AS last, count(*) FILTER (WHERE times > 1) AS repeated,
         sum(len(list_filter(v, lambda c: c IS NULL OR isnan(c)))) AS missing,
         sum(len(list_filter(v, lambda c: NOT isnan(c) AND abs(CAST(c AS DOUBLE)) >= {SATURATION}))) AS clipped
  FROM cells WHERE copy = 1 GROUP BY file_id
),
shares AS (
  SELECT c.folder, c.file_name, c.file_id, coalesce(n, 0) AS n_lines, (last - n) / last AS gap_share,
         repeated / n AS repeat_share, missing / (3 * n) AS empty_share, clipped / (3 * n) AS saturated_share,
         least(abs(coalesce(r.sample_rate_hz, 10) - 10) / 10, 1) AS rate_error
  FROM ({catalog.CURRENT_UPLOADS_SQL}) c
  JOIN (SELECT file_id, max(sample_rate_hz) AS sample_rate_hz FROM recording_files GROUP BY file_id) r USING (file_id)
  LEFT JOIN files USING (file_id)
)
SELECT *, coalesce(1 - (gap_share + repeat_share + empty_share + saturated_share + rate_error) / 5, 0) AS score
FROM shares
"""
