"""Study-wide analytics built on the pair tests.

* ``cutoff_sweep`` re-runs the study with every axis filtered at each cutoff
  of a grid, to see how the cutoff choice moves the cohort results;
  ``learned_cutoffs`` picks, per axis, the cutoff whose tests best tell the
  injury cohort from the normal one.
* ``approx_*_quantiles`` summarise tested slice variances and pair p-values
  with mergeable quantile sketches.
* ``learned_alpha`` learns the p-value threshold that best separates injury
  pairs from normal pairs; ``cohort_classifier`` trains a logistic model
  on slice-variance features of recordings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridewise.operators import filtering, slices
from stridewise.operators.ranking import running_sums
from stridewise.operators.samples import AXES
from stridewise.plans.gait import GaitData, evaluate, shared
from stridewise.plans.study import SIGNIFICANCE, study_data

# Cutoffs tried by the sweep, as fractions of the Nyquist frequency.
CUTOFF_GRID = tuple(round(0.1 * k, 1) for k in range(1, 10))
# Relative rank error of the quantile sketches (1 / accuracy).
QUANTILE_ACCURACY = 10_000
QUARTILES = (0.25, 0.5, 0.75)
DECILES = tuple(round(0.1 * k, 1) for k in range(1, 10))
SWEEP_SCOPE = ["folder", "cutoff"]


def sweep_tests(spark: SparkSession, root: str, grid=CUTOFF_GRID) -> DataFrame:
    """Pair tests of study folders with every axis filtered at each cutoff of ``grid``.

    The scope is ``(folder, cutoff)``: frame lengths and pairs do not depend
    on the cutoff, so each cutoff is an independent copy of the study that
    shares the trimmed series.  The slices are stored, so the filter runs once.
    """
    data = study_data(spark, root)
    cutoffs = {axis: tuple(grid) for axis in AXES}
    filtered = filtering.lowpass_all(data.prepared, cutoffs, keys=("folder", "recording", "side"))
    slice_table = shared(slices.slice_stats(filtered, ("folder", "recording", "side", "cutoff")))
    per_cutoff = F.explode(F.array(*[F.lit(float(c)) for c in grid])).alias("cutoff")
    series = data.lengths.select("*", per_cutoff)
    recordings = data.with_kind(data.counts).select("*", per_cutoff)
    return evaluate(slice_table, series, recordings, SWEEP_SCOPE).tests


def cutoff_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Tested and significant pairs per study folder, cohort, axis and cutoff."""
    tests = sweep_tests(spark, root).where(F.col("cohort").isin("normal", "injury"))
    ok = F.col("status") == "ok"
    return tests.groupBy("folder", "cohort", "axis", "cutoff").agg(
        F.count_if(ok).cast("int").alias("n_tested"),
        F.count_if(ok & (F.col("p_value") <= SIGNIFICANCE)).cast("int").alias("n_significant"),
    )


def learned_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """Per axis, the cutoff whose tests best separate the injury from the normal cohort.

    For every cutoff of the grid, over all study folders: the share of
    tested injury pairs found significant minus the share of tested normal
    pairs found significant.  The cutoff with the largest separation wins;
    ties go to the higher cutoff, which keeps more of the signal.
    """
    sweep = cutoff_sweep(spark, root)
    totals = sweep.groupBy("axis", "cutoff").agg(
        *[
            F.sum(F.when(F.col("cohort") == c, F.col(m))).alias(f"{c}_{m}")
            for c in ("normal", "injury")
            for m in ("n_tested", "n_significant")
        ]
    )
    injury_share = F.try_divide(F.col("injury_n_significant"), F.col("injury_n_tested"))
    normal_share = F.try_divide(F.col("normal_n_significant"), F.col("normal_n_tested"))
    scored = totals.select(
        "axis",
        "cutoff",
        F.col("normal_n_tested").cast("bigint").alias("n_normal"),
        F.col("injury_n_tested").cast("bigint").alias("n_injury"),
        injury_share.cast("double").alias("injury_share_significant"),
        normal_share.cast("double").alias("normal_share_significant"),
        (injury_share - normal_share).cast("double").alias("separation"),
    )
    best = Window.partitionBy("axis").orderBy(F.desc_nulls_last("separation"), F.desc("cutoff"))
    default = F.create_map(*[x for a, c in filtering.DEFAULT_CUTOFFS.items() for x in (F.lit(a), F.lit(c))])
    return (
        scored.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") == 1)
        .select(
            "axis",
            "cutoff",
            default[F.col("axis")].alias("default_cutoff"),
            "separation",
            "injury_share_significant",
            "normal_share_significant",
            "n_normal",
            "n_injury",
        )
    )


def approx_variance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of tested slice variances per cohort, side and axis."""
    data = study_data(spark, root)
    tested = data.evaluation().tested.where(F.col("side").isNotNull())
    labels = F.array(*[F.when(F.col("recording").contains(c), F.lit(c)) for c in ("normal", "injury")])
    labelled = tested.select("*", F.explode(F.filter(labels, lambda c: c.isNotNull())).alias("cohort"))
    q = F.percentile_approx("variance", list(QUARTILES), QUANTILE_ACCURACY)
    return (
        labelled.groupBy("cohort", "side", "axis")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("cohort", "side", "axis", "n", *[F.col("q")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(QUARTILES)])
    )


def approx_pvalue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of pair p-values per cohort and axis, study and user folders."""
    tests = GaitData(spark, root, kinds=("study", "user")).evaluation().tests
    ok = tests.where(F.col("status") == "ok")
    return ok.groupBy("cohort", "axis").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("p_value", list(DECILES), QUANTILE_ACCURACY).alias("deciles"),
    )


def learned_alpha(spark: SparkSession, root: str) -> DataFrame:
    """Per axis, the p-value threshold that best separates injury from normal pairs.

    A pair is called different when ``p_value <= alpha``.  Every distinct
    p-value is a candidate; running counts over the sorted p-values give the
    balanced accuracy of each in one pass.  Accuracies are compared as whole
    numbers over a common divisor, so that equal ones tie; the smallest
    p-value wins a tie.
    """
    tests = study_data(spark, root).evaluation().tests
    train = tests.where((F.col("status") == "ok") & F.col("cohort").isin("normal", "injury"))
    per_value = train.groupBy("axis", "p_value").agg(
        F.count_if(F.col("cohort") == "injury").alias("injury_here"),
        F.count_if(F.col("cohort") == "normal").alias("normal_here"),
    )
    counts = train.groupBy("axis").agg(
        F.count_if(F.col("cohort") == "normal").alias("n_normal"),
        F.count_if(F.col("cohort") == "injury").alias("n_injury"),
    )
    called = running_sums(per_value, ["axis"], "p_value", {"injury_called": F.col("injury_here"), "normal_called": F.col("normal_here")})
    passed = F.col("n_normal") - F.col("normal_called")
    right = F.col("injury_called").cast("decimal(19,0)") * F.col("n_normal") + passed.cast("decimal(19,0)") * F.col("n_injury")
    accuracy = (F.try_divide(F.col("injury_called"), F.col("n_injury")) + F.try_divide(passed, F.col("n_normal"))) / 2
    candidate = F.struct(right.alias("right"), (-F.col("p_value")).alias("minus_p"), accuracy.alias("balanced_accuracy"))
    best = called.join(counts, "axis").groupBy("axis").agg(F.max(candidate).alias("best"))
    top = best.select("axis", (-F.col("best.minus_p")).alias("alpha"), "best.balanced_accuracy")
    axes = train.sparkSession.range(1).select(F.explode(F.array(*[F.lit(a) for a in AXES])).alias("axis"))
    both = (F.col("n_normal") > 0) & (F.col("n_injury") > 0)
    return (
        axes.join(counts, "axis", "left")
        .join(top, "axis", "left")
        .select(
            "axis",
            F.when(both, F.col("alpha")).alias("alpha"),
            F.when(both, F.col("balanced_accuracy")).alias("balanced_accuracy"),
            F.coalesce("n_normal", F.lit(0)).cast("bigint").alias("n_normal"),
            F.coalesce("n_injury", F.lit(0)).cast("bigint").alias("n_injury"),
        )
    )


# Share of study pairs held out from training the classifier, chosen by hash.
HOLDOUT_SHARE = 0.3


def recording_features(spark: SparkSession, root: str) -> DataFrame:
    """Per labelled study recording: slice-variance features and the injury label.

    Per axis, the log of the mean tested slice variance of the recording and
    of its paired recording on the other foot, and their difference.  A
    recording whose key names both cohorts, or neither, is left out.
    """
    ev = study_data(spark, root).evaluation()
    mean_var = ev.tested.groupBy("folder", "recording", "axis").agg(F.avg("variance").alias("mean_var"))
    wide = mean_var.groupBy("folder", "recording").agg(
        *[F.max(F.when(F.col("axis") == a, F.log(F.col("mean_var")))).alias(f"own_{a}") for a in AXES]
    )
    paired = ev.pairs.where(F.col("status") == "paired")
    partners = paired.select("folder", "cohort", "pair_no", F.col("left_recording").alias("recording"), F.col("right_recording").alias("partner")).unionByName(
        paired.select("folder", "cohort", "pair_no", F.col("right_recording").alias("recording"), F.col("left_recording").alias("partner"))
    )
    single = partners.where(~(F.col("recording").contains("normal") & F.col("recording").contains("injury")))
    other = wide.select(F.col("folder"), F.col("recording").alias("partner"), *[F.col(f"own_{a}").alias(f"partner_{a}") for a in AXES])
    feats = single.join(wide, ["folder", "recording"]).join(other, ["folder", "partner"])
    for a in AXES:
        feats = feats.withColumn(f"diff_{a}", F.col(f"own_{a}") - F.col(f"partner_{a}"))
    cols = [f"{k}_{a}" for k in ("own", "partner", "diff") for a in AXES]
    return feats.where(F.greatest(*[F.isnull(c).cast("int") for c in cols]) == 0).select(
        "folder",
        "recording",
        "cohort",
        "pair_no",
        (F.col("cohort") == "injury").cast("double").alias("label"),
        *cols,
    )


def cohort_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Injury-or-normal predictions for study recordings from a logistic model.

    The model is trained with Spark ML on about 70% of the labelled study
    pairs, chosen by a hash, and applied to all recordings; ``split`` tells
    training rows from the held-out ones, on which accuracy is judged.  Both
    feet of a pair share their features, so they are on the same side.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = recording_features(spark, root)
    cols = [c for c in feats.columns if c.startswith(("own_", "partner_", "diff_"))]
    held_out = (F.abs(F.xxhash64("folder", "cohort", "pair_no")) % 1000) < int(HOLDOUT_SHARE * 1000)
    data = feats.withColumn("split", F.when(held_out, F.lit("test")).otherwise(F.lit("train")))
    abs_diffs = [F.abs(F.col(f"diff_{a}")).alias(f"absdiff_{a}") for a in AXES]
    data = data.select("*", *abs_diffs)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols + [f"absdiff_{a}" for a in AXES], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    ).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "folder",
        "recording",
        "cohort",
        "split",
        vector_to_array("probability")[1].alias("p_injury"),
        F.when(F.col("prediction") == 1.0, F.lit("injury")).otherwise(F.lit("normal")).alias("predicted"),
    )
