"""The symmetry detector: every user folder's recordings to a verdict and report.

A user folder holds one person's left- and right-foot recordings.  The
detector pairs them, tests each pair per axis, and turns the largest
p-value per axis into a verdict, per-axis findings and a short report.
Each folder's result depends only on its own recordings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.operators import decisions
from stridewise.plans.gait import GaitData, decide, detection_table, shared
from stridewise.session import stored

SCOPE = ["folder"]


def user_data(spark: SparkSession, root: str, **options) -> GaitData:
    """The analysis graph restricted to user folders."""
    return GaitData(spark, root, kinds=("user",), **options)


def _user_decision(data: GaitData):
    return decide(data.evaluation(), data.folders("user"))


def max_pvalue(spark: SparkSession, root: str) -> DataFrame:
    """Largest pair p-value per user folder and axis; undefined if any pair's is."""
    return _user_decision(user_data(spark, root)).max_p.select("folder", "axis", "n_pairs", "max_p")


def dominant_side(spark: SparkSession, root: str) -> DataFrame:
    """Summed slice variances of each foot per user folder and axis, and the larger foot."""
    return _user_decision(user_data(spark, root)).dominant.select(
        "folder", "axis", "left_total", "right_total", "faster_side"
    )


def symmetry_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Symmetry or Asymmetry per user folder, and whether all three axes were defined."""
    return _user_decision(user_data(spark, root)).verdict.select("folder", "verdict", "conclusive")


def axis_findings(spark: SparkSession, root: str) -> DataFrame:
    """Per user folder and axis: symmetric, or the foot that moves faster."""
    return _user_decision(user_data(spark, root)).findings.select(
        "folder", "axis", "max_p", "left_total", "right_total", "finding"
    )


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The numbered lines of every user folder's report."""
    return _user_decision(user_data(spark, root)).lines.select("folder", "line_no", "code", "text")


def pair_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """A report for each pair of a person's recordings, which shows the pairs that decide the verdict."""
    ev = user_data(spark, root).evaluation()
    return pair_reports(shared(ev.tests.where("cohort = 'all' and status != 'unpaired'")), ev.sliced)


def pair_reports(tests: DataFrame, sliced: DataFrame) -> DataFrame:
    """The report lines of every pair in ``tests``, judged as if the person had no other recordings.

    ``drives_verdict`` marks pairs that make the person's own verdict
    ``Asymmetry``: on some axis they have no p-value, or no pair passes.
    ``tests`` is read several times.
    """
    pair = ["folder", "pair_no"]
    pairs = tests.select(*pair, "left_recording", "right_recording").distinct()
    feet = pairs.select(*pair, F.explode(F.array("left_recording", "right_recording")).alias("recording"))
    max_p = decisions.max_pvalue(tests, pairs.select(*pair), pair)
    dominant = decisions.dominant_side(sliced.where("variance is not null").join(feet, ["folder", "recording"]), pairs.select(*pair), pair)
    findings = decisions.wide_findings(decisions.axis_findings(max_p, dominant, pair), pair)

    undefined = F.col("p_value").isNull()
    passed = tests.groupBy("folder", "axis").agg(F.bool_or(undefined | decisions.above_verdict_alpha("p_value")).alias("any_passed"))
    drives = tests.join(passed, ["folder", "axis"]).groupBy(*pair).agg(F.bool_or(undefined | ~F.col("any_passed")).alias("drives_verdict"))
    wide = pairs.join(decisions.symmetry_verdict(max_p, pair), pair).join(findings, pair).join(drives, pair)
    lines = decisions.report_lines(wide, [*pairs.columns, "verdict", "drives_verdict", "finding_x", "finding_y", "finding_z"])
    finding = F.coalesce(*[F.when(F.col("code") == f"axis_{axis}", F.col(f"finding_{axis}")) for axis in "xyz"])
    return lines.select(*pairs.columns, "line_no", "code", "text", "verdict", finding.alias("finding"), "drives_verdict")


def detection(data: GaitData) -> DataFrame:
    """Verdict, largest p-values, findings and report length per user folder of ``data``."""
    return detection_table(_user_decision(data), SCOPE)


def reports_and_verdicts(data: GaitData) -> tuple[DataFrame, DataFrame]:
    """What :func:`report_documents` and :func:`detect_symmetry` return, from one evaluation of ``data``."""
    decision = _user_decision(data)
    decision.wide = stored(decision.wide, "findings")
    reports = decisions.report_text(decisions.report_lines(decision.wide, SCOPE), SCOPE)
    return reports.select("folder", "report", "n_lines"), detection_table(decision, SCOPE)


def detect_symmetry(spark: SparkSession, root: str) -> DataFrame:
    """Verdict, largest p-values, findings and report length per user folder."""
    return detection(user_data(spark, root))


def verdict_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many user folders got each verdict, conclusive or not."""
    return detect_symmetry(spark, root).groupBy("verdict", "conclusive").agg(
        F.count(F.lit(1)).alias("n_folders")
    )


def alpha_sweep(spark: SparkSession, root: str) -> DataFrame:
    """User folders passing each threshold of a grid, per axis."""
    grid = F.array(*[F.lit(a) for a in ALPHA_GRID])
    max_p = _user_decision(user_data(spark, root)).max_p
    return (
        max_p.withColumn("alpha", F.explode(grid))
        .groupBy("axis", "alpha")
        .agg(
            F.count(F.lit(1)).alias("n_folders"),
            F.count_if(F.col("max_p").isNotNull() & (F.col("max_p") > F.col("alpha"))).alias("n_above"),
            F.count_if(F.col("max_p").isNull()).alias("n_undefined"),
        )
    )


# Thresholds on the largest p-value tried by the sweep.
ALPHA_GRID = (0.1, 0.05, 0.01, 0.001, 0.0001)


def report_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every user folder's report as one text, lines joined by newlines."""
    return decisions.report_text(_user_decision(user_data(spark, root)).lines, SCOPE).select("folder", "report", "n_lines")
