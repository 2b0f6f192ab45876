"""The shared analysis graph: landing tables to slice statistics and test results.

:class:`GaitData` builds, lazily, every intermediate table of the analysis
over one folder of landing tables.  All of it is one logical plan per query;
building a table only describes it, and Spark runs it when a result is
written or collected.

The scope-level half (:func:`evaluate`, :func:`decide`) is written against a
list of *scope* columns.  For the ordinary jobs the scope is ``folder``; the
as-of history evaluates ``(folder, snapshot)`` and the cutoff sweep
``(folder, cutoff)`` with the same code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.operators import decisions, filtering, pairing, samples, slices, ttest
from stridewise.session import checkpoint_dir
from stridewise.sources import catalog, csv_folders, tables

REC = ("folder", "recording")


class GaitData:
    """Every table of the analysis over the landing tables in ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        cutoffs: Mapping[str, float] = filtering.DEFAULT_CUTOFFS,
        chunk_size: int = filtering.DEFAULT_CHUNK,
        kinds: Sequence[str] | None = None,
        folders: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root
        self.cutoffs = dict(cutoffs)
        self.chunk_size = chunk_size
        self.only_kinds = tuple(kinds) if kinds else None
        self.only_folders = folders

    @classmethod
    def from_frames(
        cls,
        accel_rows: DataFrame,
        recording_files: DataFrame,
        datasets: DataFrame | None,
        **options,
    ) -> GaitData:
        """The graph over given DataFrames instead of tables in a folder.

        ``datasets`` may be left out when no folder kinds are used.
        """
        data = cls(accel_rows.sparkSession, "", **options)
        data.__dict__.update(accel_rows=accel_rows, recording_files=recording_files)
        if datasets is not None:
            data.__dict__["datasets"] = datasets
        return data

    @classmethod
    def from_summaries(cls, summaries: DataFrame, datasets: DataFrame, **options) -> GaitData:
        """The graph over stored rows of ``summaries``, for results that need no samples."""
        data = cls(summaries.sparkSession, "", **options)
        data.__dict__.update(summaries=summaries, datasets=datasets)
        return data

    @classmethod
    def from_csv(cls, spark: SparkSession, path: str, kind: str, **options) -> GaitData:
        """The graph over recording files in ``path/<folder>/``, all folders being of ``kind``.

        Files of a folder with the same recording key form one recording, in
        the order of their names.
        """
        return cls.from_frames(*csv_folders.csv_tables(spark, path, kind), **options)

    @cached_property
    def accel_rows(self) -> DataFrame:
        return tables.accel_rows(self.spark, self.root)

    @cached_property
    def recording_files(self) -> DataFrame:
        return tables.recording_files(self.spark, self.root)

    @cached_property
    def datasets(self) -> DataFrame:
        return tables.datasets(self.spark, self.root)

    @cached_property
    def kinds(self) -> DataFrame:
        """Distinct ``(folder, kind)`` of study and user folders."""
        return self.datasets.where(F.col("kind").isin("study", "user")).select("folder", "kind").distinct()

    def folders(self, kind: str) -> DataFrame:
        """Folders of ``kind``, within the folder restriction if there is one."""
        folders = tables.folders_of_kind(self.datasets, kind)
        if self.only_folders is not None:
            folders = folders.join(self.only_folders.select("folder").distinct(), "folder", "left_semi")
        return folders

    @cached_property
    def current(self) -> DataFrame:
        """Current upload per file name, labelled (see :func:`catalog.recording_key`).

        With ``kinds`` given, only uploads of folders of those kinds are kept.
        The restriction is applied here, on the small catalog, so the landing
        lines of other folders drop out in the first join instead of being
        shuffled by folder later.
        """
        current = catalog.recording_key(self.recording_files)
        if self.only_kinds:
            wanted = self.datasets.where(F.col("kind").isin(*self.only_kinds)).select("folder").distinct()
            current = current.join(wanted, "folder", "left_semi")
        if self.only_folders is not None:
            current = current.join(self.only_folders.select("folder").distinct(), "folder", "left_semi")
        return current

    @cached_property
    def samples(self) -> DataFrame:
        return samples.samples_table(self.accel_rows, self.current)

    @cached_property
    def prepared(self) -> DataFrame:
        """Trimmed axis series ready to filter, with ``pos``, ``m`` and ``n_values``."""
        return samples.prepared_series(self.samples)

    @cached_property
    def series(self) -> DataFrame:
        """One row per filtered series with its side and length (from the slice table)."""
        return series_lengths(self.slices, REC)

    @cached_property
    def filtered(self) -> DataFrame:
        """Low-passed series with ``side`` and ``n_values``."""
        return filtering.lowpass(self.prepared, self.cutoffs, keys=(*REC, "side"), chunk_size=self.chunk_size)

    @cached_property
    def summaries(self) -> DataFrame:
        """Slice statistics and per-recording counts, computed in one pass and kept.

        Both come from the same shuffle of the samples, and several consumers
        (series lengths, frame join, tests, foot totals, pairing) read them,
        each pruning other columns, so Spark would not recognise their
        subtrees as one.  Checkpointing the union runs the shuffle and the
        filter once; it is about twenty times smaller than the samples.
        """
        slice_rows = slices.slice_stats(self.filtered, (*REC, "side")).withColumn("row_kind", F.lit("slice"))
        recording_rows = samples.recording_counts(self.samples).withColumn("row_kind", F.lit("recording"))
        return shared(slice_rows.unionByName(recording_rows, allowMissingColumns=True))

    @cached_property
    def slices(self) -> DataFrame:
        """Count and variance of every slice of every filtered series."""
        return self.summaries.where(F.col("row_kind") == "slice").select(
            *REC, "side", "axis", "slice_id", "n", "variance", "n_values"
        )

    @cached_property
    def recordings(self) -> DataFrame:
        """Per current recording: side, sample counts and kept values per axis."""
        return self.summaries.where(F.col("row_kind") == "recording").select(
            *REC, "side", "n_samples", "n_empty", "m_x", "m_y", "m_z"
        )

    @cached_property
    def counts(self) -> DataFrame:
        """The same as ``recordings``, for queries that need no filtered values: the filter doesn't run."""
        return shared(samples.recording_counts(self.samples))

    @cached_property
    def lengths(self) -> DataFrame:
        """The same as ``series``, from ``counts``: filtering keeps the length of a series."""
        return samples.series_lengths(self.counts)

    def with_kind(self, recordings: DataFrame) -> DataFrame:
        """Recordings with at least one sample after the head trim, with folder kind."""
        usable = recordings.where(F.col("n_samples") > samples.HEAD_TRIM).select("folder", "recording", "side")
        return usable.join(self.kinds, "folder")

    @cached_property
    def analysed(self) -> DataFrame:
        """Current recordings that can be paired, with folder kind."""
        return self.with_kind(self.recordings)

    def evaluation(self, coverage: str = "leading", pairing_by: str = "position") -> Evaluation:
        return evaluate(self.slices, self.series, self.analysed, ["folder"], coverage, pairing_by)


def shared(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's checkpoint folder.

    Consumers read the written files, so the work behind ``df`` runs once
    however many branches use it, and its lineage is cut: a lost executor
    costs a re-read, not a re-run of the filter.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def series_lengths(prepared: DataFrame, keys: Sequence[str]) -> DataFrame:
    return prepared.groupBy(*keys, "axis").agg(
        F.first("side").alias("side"), F.max("n_values").cast("int").alias("n_values")
    )


@dataclass
class Evaluation:
    """Scope-level results: frame lengths, analysed slices, their means per series, pairs and tests."""

    scope: list[str]
    frame: DataFrame
    sliced: DataFrame
    tested: DataFrame
    summary: DataFrame
    pairs: DataFrame
    tests: DataFrame


def evaluate(
    slice_table: DataFrame,
    series: DataFrame,
    recordings: DataFrame,
    scope: Sequence[str],
    coverage: str = "leading",
    pairing_by: str = "position",
) -> Evaluation:
    """Slices, pairs and t-tests per scope.

    ``slice_table``: ``scope``, ``recording``, ``side``, ``axis``, ``slice_id``,
    ``n``, ``variance``, ``n_values``.  ``series``: ``scope``, ``recording``,
    ``axis``, ``n_values``.  ``recordings``: ``scope``, ``recording``, ``side``,
    ``kind`` of the recordings that may be paired.
    """
    scope = list(scope)
    frame = slices.frame_length(series, scope)
    if coverage == "leading":
        sliced = slices.leading_slices(slice_table, frame, scope)
    elif coverage == "full":
        sliced = slices.all_slices(slice_table)
    else:
        raise ValueError(f"coverage must be 'leading' or 'full', got {coverage!r}")
    tested = slices.tested_slices(sliced)
    summary = ttest.series_summary(series, tested, scope)
    cands = pairing.candidates(recordings, scope)
    if pairing_by == "position":
        pairs, by = pairing.pair_by_position(cands, scope), "pair_no"
    elif pairing_by == "trial":
        pairs, by = pairing.pair_by_trial(cands, scope), "trial"
    else:
        raise ValueError(f"pairing_by must be 'position' or 'trial', got {pairing_by!r}")
    tests = ttest.pair_ttest(pairs, summary, scope, by)
    return Evaluation(scope, frame, sliced, tested, summary, pairs, tests)


@dataclass
class Decision:
    max_p: DataFrame
    dominant: DataFrame
    verdict: DataFrame
    findings: DataFrame
    wide: DataFrame
    lines: DataFrame


def decide(ev: Evaluation, scopes: DataFrame) -> Decision:
    """Verdict, per-axis findings and report lines for every row of ``scopes``."""
    scope = ev.scope
    max_p = decisions.max_pvalue(ev.tests, scopes, scope)
    analysed = ev.sliced.where(F.col("variance").isNotNull())
    dominant = decisions.dominant_side(analysed, scopes, scope)
    verdict = decisions.symmetry_verdict(max_p, scope)
    findings = decisions.axis_findings(max_p, dominant, scope)
    wide = verdict.join(decisions.wide_findings(findings, scope), scope)
    lines = decisions.report_lines(wide, scope)
    return Decision(max_p, dominant, verdict, findings, wide, lines)


def detection_table(dec: Decision, scope: Sequence[str]) -> DataFrame:
    """Verdict, p-values, findings and report length per scope."""
    n_lines = F.when(F.col("verdict") == "Symmetry", F.lit(4)).otherwise(F.lit(9)).cast("int")
    return dec.wide.select(
        *scope,
        "verdict",
        "conclusive",
        "max_p_x",
        "max_p_y",
        "max_p_z",
        "finding_x",
        "finding_y",
        "finding_z",
        n_lines.alias("n_lines"),
    )
