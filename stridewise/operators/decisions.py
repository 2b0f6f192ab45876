"""Decision rules of the symmetry detector and the text of its report.

* The verdict is ``Symmetry`` only when, on all three axes, the largest pair
  p-value is defined and strictly above the axis's verdict threshold.  An
  undefined p-value (too little data) fails, so it reads as ``Asymmetry``;
  ``conclusive`` says whether all three were defined.
* Each axis is then reported as ``symmetric`` when its largest p-value is
  above the axis's finding threshold, else by the foot with the larger total
  slice variance (``left`` only when strictly larger).  The finding threshold
  of the Y axis is looser than its verdict threshold, so Y can pass the
  verdict and still be reported for an asymmetric walk.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewise.operators.samples import AXES

# Thresholds on the largest p-value per axis: for the verdict, and for the per-axis finding.
VERDICT_ALPHA = {"X": 0.05, "Y": 0.01, "Z": 0.0001}
FINDING_ALPHA = {"X": 0.05, "Y": 0.05, "Z": 0.0001}

# What each axis measures, for the report.
AXIS_MOTION = {
    "X": "Forward and backward movement (X axis)",
    "Y": "Lifting up and down (Y axis)",
    "Z": "Movement toward and away from the body (Z axis)",
}


def _alpha(mapping: Mapping[str, float]) -> Column:
    expr = None
    for axis, value in mapping.items():
        expr = (F.when if expr is None else expr.when)(F.col("axis") == axis, F.lit(float(value)))
    return expr


def above_verdict_alpha(p_value: str) -> Column:
    """Whether a row's p-value is above its axis's verdict threshold; null fails."""
    return F.coalesce(F.col(p_value) > _alpha(VERDICT_ALPHA), F.lit(False))


def scope_axes(scopes: DataFrame) -> DataFrame:
    """Every scope row once per axis."""
    return scopes.withColumn("axis", F.explode(F.array(*[F.lit(a) for a in AXES])))


def max_pvalue(tests: DataFrame, scopes: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Per scope and axis: pairs tested and their largest p-value.

    ``max_p`` is null when there is no pair or any pair's p-value is null.
    """
    tested = tests.where(F.col("status") != "unpaired")
    agg = tested.groupBy(*scope, "axis").agg(
        F.count(F.lit(1)).cast("int").alias("n_pairs"),
        F.count("p_value").alias("n_defined"),
        F.max("p_value").alias("top"),
    )
    return (
        scope_axes(scopes)
        .join(agg, [*scope, "axis"], "left")
        .select(
            *scope,
            "axis",
            F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"),
            F.when((F.col("n_pairs") > 0) & (F.col("n_defined") == F.col("n_pairs")), F.col("top")).alias("max_p"),
        )
    )


def dominant_side(slices: DataFrame, scopes: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Per scope and axis: summed slice variances of each foot, and the larger one.

    ``slices`` are the analysed slices (last slice included) with a ``side``.
    """
    agg = slices.groupBy(*scope, "axis").agg(
        F.sum(F.when(F.col("side") == "L", F.col("variance"))).alias("left_sum"),
        F.sum(F.when(F.col("side") == "R", F.col("variance"))).alias("right_sum"),
    )
    left, right = F.coalesce("left_sum", F.lit(0.0)), F.coalesce("right_sum", F.lit(0.0))
    return (
        scope_axes(scopes)
        .join(agg, [*scope, "axis"], "left")
        .select(
            *scope,
            "axis",
            left.alias("left_total"),
            right.alias("right_total"),
            F.when(left > right, F.lit("left")).otherwise(F.lit("right")).alias("faster_side"),
        )
    )


def symmetry_verdict(max_p: DataFrame, scope: Sequence[str], alphas: Mapping[str, float] = VERDICT_ALPHA) -> DataFrame:
    passed = F.col("max_p").isNotNull() & (F.col("max_p") > _alpha(alphas))
    return max_p.groupBy(*scope).agg(
        F.when(F.count_if(passed) == len(AXES), F.lit("Symmetry")).otherwise(F.lit("Asymmetry")).alias("verdict"),
        (F.count("max_p") == len(AXES)).alias("conclusive"),
    )


def axis_findings(
    max_p: DataFrame, dominant: DataFrame, scope: Sequence[str], alphas: Mapping[str, float] = FINDING_ALPHA
) -> DataFrame:
    passed = F.col("max_p").isNotNull() & (F.col("max_p") > _alpha(alphas))
    return max_p.join(dominant, [*scope, "axis"]).select(
        *scope,
        "axis",
        "max_p",
        "left_total",
        "right_total",
        F.when(passed, F.lit("symmetric")).otherwise(F.col("faster_side")).alias("finding"),
    )


def wide_findings(findings: DataFrame, scope: Sequence[str]) -> DataFrame:
    """One row per scope with ``max_p_x`` .. ``max_p_z`` and ``finding_x`` .. ``finding_z``."""
    cols = []
    for axis in AXES:
        here = F.col("axis") == axis
        cols.append(F.max(F.when(here, F.col("max_p"))).alias(f"max_p_{axis.lower()}"))
        cols.append(F.max(F.when(here, F.col("finding"))).alias(f"finding_{axis.lower()}"))
    return findings.groupBy(*scope).agg(*cols)


def _axis_line(axis: str) -> Column:
    finding = F.col(f"finding_{axis.lower()}")
    detail = (
        F.when(finding == "symmetric", F.lit("no difference found."))
        .when(finding == "left", F.lit("stronger changes of pace on the left."))
        .otherwise(F.lit("stronger changes of pace on the right."))
    )
    return F.concat(F.lit(f"{AXIS_MOTION[axis]}: "), finding, F.lit(" - "), detail)


def _line(code: str, text: Column | str) -> Column:
    return F.struct(F.lit(code).alias("code"), (F.lit(text) if isinstance(text, str) else text).alias("text"))


TITLE = "Your walking recordings, left against right"
CLOSING = "Record a few more walks to confirm this result."


def report_lines(wide: DataFrame, scope: Sequence[str]) -> DataFrame:
    """The report of every scope as numbered lines with stable codes.

    ``wide`` has ``verdict`` and ``finding_x`` .. ``finding_z``.  A symmetric
    walk gets 4 lines, an asymmetric one 9, with one line per axis.
    """
    even = F.array(
        _line("title", TITLE),
        _line("result", "Verdict: Symmetry"),
        _line("reassurance", "None of the three directions sets one foot apart."),
        _line("closing", CLOSING),
    )
    uneven = F.array(
        _line("title", TITLE),
        _line("result", "Verdict: Asymmetry"),
        _line("notice", "The recordings differ between the feet. By direction:"),
        _line("axis_x", _axis_line("X")),
        _line("axis_y", _axis_line("Y")),
        _line("axis_z", _axis_line("Z")),
        _line(
            "causes",
            "The recordings show that the feet differ, not why: shoes, ground and how the phones were strapped count too.",
        ),
        _line("advice", "Take this report to a physician if the difference stays or a step hurts."),
        _line("closing", CLOSING),
    )
    lines = F.when(F.col("verdict") == "Symmetry", even).otherwise(uneven)
    return wide.select(*scope, F.posexplode(lines).alias("idx", "line")).select(
        *scope,
        (F.col("idx") + 1).cast("int").alias("line_no"),
        F.col("line.code").alias("code"),
        F.col("line.text").alias("text"),
    )


def report_text(lines: DataFrame, scope: Sequence[str]) -> DataFrame:
    """The report lines of every scope joined by newlines, with no final newline."""
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    return lines.groupBy(*scope).agg(
        F.array_join(F.transform(ordered, lambda s: s["text"]), "\n").alias("report"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
    )
