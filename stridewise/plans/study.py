"""The cohort study: labelled recordings of study folders to p-value tables.

A study folder holds recordings of a ``normal`` and an ``injury`` cohort,
told apart by their names.  Within each cohort the i-th left recording is
paired with the i-th right one and each pair is tested per axis; the result
is a table with one row per pair number and one p-value column per cohort
and axis.  Normal pairs are never compared with injury pairs.  Each
folder's result depends only on its own recordings, however large it is.

Intermediate tables (frame length, slices, pairs, tests) are offered over
all folders, as the same steps serve the detector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.operators import discoveries, normality, pace, pairing, ranking, samples, slices
from stridewise.operators.decisions import above_verdict_alpha, scope_axes
from stridewise.operators.samples import AXES, split_axes, trim_head
from stridewise.operators.ttest import t_pvalue
from stridewise.plans.gait import GaitData, shared

COHORT_AXES = [(c, a) for c in ("normal", "injury") for a in AXES]
PVALUE_COLUMNS = [f"{c}_{a}" for c, a in COHORT_AXES]
TEST_COLUMNS = [
    "folder", "cohort", "pair_no", "axis", "left_recording", "right_recording",
    "n_left", "n_right", "t_stat", "df", "p_value", "status",
]
SLICE_COLUMNS = ["folder", "recording", "side", "axis", "slice_id", "n", "variance"]
SIGNIFICANCE = 0.05  # p-value at or below which a pair counts as a left-right difference


def study_data(spark: SparkSession, root: str, **options) -> GaitData:
    """The analysis graph restricted to study folders."""
    return GaitData(spark, root, kinds=("study",), **options)


def frame_length(spark: SparkSession, root: str) -> DataFrame:
    """Longest filtered series per folder and axis."""
    return slices.frame_length(GaitData(spark, root).lengths, ["folder"])


def assign_slices(spark: SparkSession, root: str) -> DataFrame:
    """Filtered values with their slice id, leading slices only."""
    data = GaitData(spark, root)
    frame = slices.frame_length(data.lengths, ["folder"])
    limit = F.floor(F.col("n_frame") / slices.FRAME_PER_SLICE)
    return (
        data.filtered.withColumn("slice_id", F.floor(F.col("pos") / slices.SLICE_SIZE).cast("int"))
        .join(frame, ["folder", "axis"])
        .where(F.col("slice_id") <= limit)
        .select("folder", "recording", "axis", "pos", "slice_id", "value")
    )


def slice_variance(spark: SparkSession, root: str) -> DataFrame:
    """Count and sample variance of every analysed slice."""
    return GaitData(spark, root).evaluation().sliced.select(*SLICE_COLUMNS)


def drop_last_slice(spark: SparkSession, root: str) -> DataFrame:
    """The slice variances the t-test uses."""
    return GaitData(spark, root).evaluation().tested.select(*SLICE_COLUMNS)


def label_side(spark: SparkSession, root: str) -> DataFrame:
    """Filtered series of left or right recordings, with their length."""
    return (
        GaitData(spark, root)
        .lengths.where(F.col("side").isNotNull())
        .select("folder", "recording", "axis", "side", F.col("n_values"))
    )


def label_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Recordings of study folders per cohort label in their key."""
    data = study_data(spark, root)
    study = data.with_kind(data.counts).where(F.col("kind") == "study")
    return pairing.cohorts_of(study).select("folder", "recording", "cohort", "side")


def pair_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Left and right recordings paired by position within folder and cohort."""
    data = GaitData(spark, root)
    candidates = pairing.candidates(data.with_kind(data.counts), ["folder"])
    return pairing.pair_by_position(candidates, ["folder"]).select(
        "folder", "cohort", "pair_no", "left_recording", "right_recording", "status"
    )


def pair_pace(spark: SparkSession, root: str) -> DataFrame:
    """The walking pace of each pair's left and right recordings, and how far the two are apart."""
    data = GaitData(spark, root)
    # One checkpoint, so that the samples are shuffled once for both.
    paces = pace.pace(data.prepared.where("axis = 'X'")).withColumn("row_kind", F.lit("pace"))
    both = shared(paces.unionByName(samples.recording_counts(data.samples).withColumn("row_kind", F.lit("recording")), allowMissingColumns=True))
    candidates = pairing.candidates(data.with_kind(both.where("row_kind = 'recording'")), ["folder"])
    pairs = pairing.pair_by_position(candidates, ["folder"]).where("status = 'paired'")
    for side in ("left", "right"):
        own = both.where("row_kind = 'pace'").select("folder", F.col("recording").alias(f"{side}_recording"), F.col("pace").alias(f"{side}_pace"))
        pairs = pairs.join(own, ["folder", f"{side}_recording"], "left")
    left, right = F.col("left_pace"), F.col("right_pace")
    ratio = F.when(left.isNotNull() & right.isNotNull(), F.greatest(left, right) / F.least(left, right))
    return pairs.select("folder", "cohort", "pair_no", "left_recording", "right_recording", "left_pace", "right_pace", ratio.alias("pace_ratio"))


def pair_ttest(spark: SparkSession, root: str) -> DataFrame:
    """The t-test of every pair and axis, in study and user folders."""
    return GaitData(spark, root).evaluation().tests.select(*TEST_COLUMNS)


def adjusted_pvalues(spark: SparkSession, root: str) -> DataFrame:
    """All tests with p-values adjusted for their number, so that false alarms stay a small share of all alarms."""
    tests = GaitData(spark, root).evaluation().tests.where("status = 'ok'").select("folder", "cohort", "pair_no", "axis", "p_value")
    return discoveries.adjust(shared(tests), "axis").select(
        "folder", "cohort", "pair_no", "axis", "p_value", "adjusted_p", (F.col("adjusted_p") <= SIGNIFICANCE).alias("significant")
    )


def slices_full_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Pair t-tests over slices covering each whole filtered series."""
    return GaitData(spark, root).evaluation(coverage="full").tests.select(*TEST_COLUMNS)


def pair_by_trial(spark: SparkSession, root: str) -> DataFrame:
    """Pair t-tests with left and right matched by trial number."""
    cols = [c if c != "pair_no" else "trial" for c in TEST_COLUMNS]
    return GaitData(spark, root).evaluation(pairing_by="trial").tests.select(*cols)


def pvalue_table_of(tests: DataFrame, keys=("folder",)) -> DataFrame:
    """One row per pair number with a p-value column per cohort and axis."""
    keys = list(keys)
    cells = [
        F.max(F.when((F.col("cohort") == c) & (F.col("axis") == a), F.col("p_value"))).alias(f"{c}_{a}")
        for c, a in COHORT_AXES
    ]
    study = tests.where(F.col("cohort").isin("normal", "injury"))
    return study.groupBy(*keys, "pair_no").agg(*cells)


def pvalue_table(spark: SparkSession, root: str) -> DataFrame:
    """Six-column p-value table of every study folder."""
    return pvalues(study_data(spark, root))


def pvalues(data: GaitData) -> DataFrame:
    """The p-value table of the study folders of ``data``."""
    return pvalue_table_of(data.evaluation().tests).select("folder", "pair_no", *PVALUE_COLUMNS)


def cohort_study(spark: SparkSession, root: str) -> DataFrame:
    """The whole study job's result table (see :func:`run_cohort_study` to write it)."""
    return pvalue_table(spark, root)


def cohort_contrast(spark: SparkSession, root: str) -> DataFrame:
    """Whether injured people walk less evenly than others, per study folder and axis."""
    ev = study_data(spark, root).evaluation()
    return contrast(ev.tests, ev.summary)


def imbalances(tests: DataFrame, summary: DataFrame) -> DataFrame:
    """Tested pairs with their ``imbalance`` on each axis.

    That is the difference of the feet's mean slice variances relative to
    their sum, so it depends neither on which foot moves more nor on how
    strongly the person walks.
    """
    pairs = tests.where("status = 'ok'")
    for side in ("left", "right"):
        pairs = pairs.join(summary.select("folder", F.col("recording").alias(f"{side}_recording"), "axis", F.col("mean").alias(side)), ["folder", f"{side}_recording", "axis"])
    return pairs.withColumn("imbalance", F.abs(F.col("left") - F.col("right")) / (F.col("left") + F.col("right")))


def contrast(tests: DataFrame, summary: DataFrame) -> DataFrame:
    """A t-test of the normal pairs' imbalances against those of the injury pairs, per folder and axis.

    A negative ``t_stat`` means that injury pairs are less even.
    """
    uneven = imbalances(tests.where(F.col("cohort").isin("normal", "injury")), summary)
    own = {cohort: F.when(F.col("cohort") == cohort, F.col("imbalance")) for cohort in ("normal", "injury")}
    groups = uneven.groupBy("folder", "axis").agg(
        *[F.count(value).alias(f"n_{cohort}") for cohort, value in own.items()],
        *[F.avg(value).alias(f"mean_{cohort}") for cohort, value in own.items()],
        *[F.coalesce(F.var_samp(value), F.lit(0.0)).alias(f"var_{cohort}") for cohort, value in own.items()],
    )
    n, m, df = F.col("n_normal"), F.col("n_injury"), F.col("df")
    pooled = F.when((n > 0) & (m > 0) & (df > 0), ((n - 1) * F.col("var_normal") + (m - 1) * F.col("var_injury")) / df)
    t_stat = F.when(pooled > 0, (F.col("mean_normal") - F.col("mean_injury")) / F.sqrt(pooled * (1 / n + 1 / m)))
    tested = groups.withColumn("df", n + m - 2).withColumn("t_stat", t_stat)
    p_value = F.when(F.col("t_stat").isNotNull(), t_pvalue(F.col("t_stat"), df.cast("double")))
    return tested.select("folder", "axis", "n_normal", "n_injury", "mean_normal", "mean_injury", "t_stat", "df", p_value.alias("p_value"))


def compare_with_study(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each person's imbalance is among the study's normal and injured walkers."""
    data = GaitData(spark, root, kinds=("study", "user"))
    ev = data.evaluation()
    return ranked_in_study(shared(imbalances(ev.tests, ev.summary).select("folder", "axis", "cohort", "imbalance")), data.folders("user"))


def ranked_in_study(pairs: DataFrame, people: DataFrame) -> DataFrame:
    """Each person's mean ``imbalance`` per axis, and the share of normal and of injury pairs that are more even.

    ``pairs`` holds those of people, of cohort ``all``, and those of studies.
    It is read several times.  A person without tested pairs has no imbalance.
    """
    own = pairs.where("cohort = 'all'").groupBy("folder", "axis").agg(F.count("*").alias("n_pairs"), F.avg("imbalance").alias("imbalance"))
    cohorts = F.explode(F.array(F.lit("normal"), F.lit("injury"))).alias("cohort")
    asked = own.select("folder", "axis", cohorts, F.col("imbalance").alias("value"))
    known = pairs.where(F.col("cohort").isin("normal", "injury")).select("axis", "cohort", F.col("imbalance").alias("value"))
    shares = ranking.shares_below(known, asked, ["axis", "cohort"], pairing.RANKED_IN_ONE_TASK)
    above = shares.groupBy("folder", "axis").agg(*[F.max(F.when(F.col("cohort") == c, F.col("share"))).alias(f"above_{c}") for c in ("normal", "injury")])
    rows = scope_axes(people).join(own, ["folder", "axis"], "left").join(above, ["folder", "axis"], "left")
    return rows.select("folder", "axis", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), "imbalance", "above_normal", "above_injury")


def variance_normality(spark: SparkSession, root: str) -> DataFrame:
    """Whether each series' slice variances are normally distributed, as the t-test assumes."""
    tested = GaitData(spark, root).evaluation().tested.where("side is not null")
    return normality.normality(tested, ["folder", "recording", "axis"], "variance")


def with_row_counts(table: DataFrame) -> DataFrame:
    counts = table.groupBy("folder").agg(F.count(F.lit(1)).cast("int").alias("n_rows"))
    return table.join(counts, "folder")


def write_pvalues_rows(spark: SparkSession, root: str) -> DataFrame:
    """The p-value table with each folder's row count."""
    return with_row_counts(pvalue_table(spark, root)).select("folder", "pair_no", *PVALUE_COLUMNS, "n_rows")


def cohort_pvalue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per study folder, cohort and axis: pairs, tested pairs and significant ones."""
    tests = study_data(spark, root).evaluation().tests
    return summarize_tests(tests.where(F.col("cohort").isin("normal", "injury")), ["folder", "cohort", "axis"])


def summarize_tests(tests: DataFrame, keys) -> DataFrame:
    ok = F.col("status") == "ok"
    significant = ok & (F.col("p_value") <= SIGNIFICANCE)
    return tests.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_pairs"),
        F.count_if(ok).cast("int").alias("n_tested"),
        F.count_if(significant).cast("int").alias("n_significant"),
        F.try_divide(F.count_if(significant), F.count_if(ok)).cast("double").alias("share_significant"),
        F.min(F.when(ok, F.col("p_value"))).alias("min_p"),
        F.max(F.when(ok, F.col("p_value"))).alias("max_p"),
    )


def detector_validation(spark: SparkSession, root: str) -> DataFrame:
    """How often the detector's verdict is right on pairs whose cohort is known."""
    return validate_verdicts(study_data(spark, root).evaluation().tests)


def validate_verdicts(tests: DataFrame) -> DataFrame:
    """Judges every labelled pair as the detector judges a person, and counts right and wrong verdicts.

    An injury pair should be called asymmetric and a normal one symmetric.  A
    pair without a p-value on some axis is inconclusive.  There is a row per
    folder and one, of level ``all``, over all folders.
    """
    labelled = tests.where(F.col("cohort").isin("normal", "injury") & (F.col("status") != "unpaired"))
    pairs = labelled.groupBy("folder", "cohort", "pair_no").agg(
        F.bool_and(F.col("p_value").isNotNull()).alias("conclusive"), F.bool_and(above_verdict_alpha("p_value")).alias("symmetric")
    )
    injury, symmetric, conclusive = F.col("cohort") == "injury", F.col("symmetric"), F.col("conclusive")
    outcomes = {
        "injury_found": conclusive & injury & ~symmetric,
        "injury_missed": conclusive & injury & symmetric,
        "normal_passed": conclusive & ~injury & symmetric,
        "normal_flagged": conclusive & ~injury & ~symmetric,
        "inconclusive": ~conclusive,
    }
    by_folder = shared(pairs.groupBy("folder").agg(*[F.count_if(hit).alias(name) for name, hit in outcomes.items()]))
    total = by_folder.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in outcomes])
    both = by_folder.select(F.lit("folder").alias("level"), "folder", *outcomes).unionByName(
        total.select(F.lit("all").alias("level"), F.lit("").alias("folder"), *outcomes)
    )
    return both.select(
        "*",
        F.try_divide(F.col("injury_found"), F.col("injury_found") + F.col("injury_missed")).alias("sensitivity"),
        F.try_divide(F.col("normal_passed"), F.col("normal_passed") + F.col("normal_flagged")).alias("specificity"),
    )


def plot_series(spark: SparkSession, root: str) -> DataFrame:
    """Data of the filtered-signal figures: one per cohort, panels by axis and side."""
    data = GaitData(spark, root, kinds=("study", "user"))
    sided = data.filtered.where(F.col("side").isNotNull()).join(data.kinds, "folder")
    figure = F.when(F.col("kind") == "user", F.array(F.lit("all"))).otherwise(
        F.filter(
            F.array(*[F.when(F.col("recording").contains(c), F.lit(c)) for c in ("normal", "injury")]),
            lambda c: c.isNotNull(),
        )
    )
    panel_row = F.when(F.col("axis") == "X", 0).when(F.col("axis") == "Y", 1).otherwise(2)
    panel_col = F.when(F.col("side") == "L", 0).otherwise(1)
    return sided.select(
        "folder",
        F.explode(figure).alias("figure"),
        panel_row.cast("int").alias("panel_row"),
        panel_col.cast("int").alias("panel_col"),
        "recording",
        "axis",
        "pos",
        "value",
    )


def align_recordings(spark: SparkSession, root: str) -> DataFrame:
    """A folder's recordings side by side per axis and sample number."""
    series = split_axes(trim_head(GaitData(spark, root).samples))
    entries = F.collect_list(F.struct("recording", "value"))
    return series.groupBy("folder", "axis", "sample_no").agg(F.map_from_entries(entries).alias("values"))
