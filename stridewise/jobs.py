"""Batch jobs that read the landing tables and write their results.

    python -m stridewise.jobs ingest   <tables> <out>
    python -m stridewise.jobs update   <tables> <out>
    python -m stridewise.jobs quality  <tables> <out>
    python -m stridewise.jobs study    <tables> <out>
    python -m stridewise.jobs detector <tables> <out>

``ingest`` writes all samples anew, ``update`` only those of folders that got
uploads or lines since its last run.  ``quality`` writes the table of current
uploads and that of lines which the analysis can't use.

``<tables>`` is a folder with one Parquet table per landing table.  With
``--csv`` the study and the detector read plain recording files instead, from
``<tables>/<folder>/<recording>.csv``.  Each job replaces the outputs of the
folders it covers.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from stridewise.plans import detector, ingest, quality, study
from stridewise.plans.gait import GaitData
from stridewise.session import stored
from stridewise.sources import sinks, tables
from stridewise.streaming.incremental import IncrementalIngest


def run_ingest(spark: SparkSession, root: str, out: str) -> None:
    """Writes the typed samples table of current recordings, partitioned by folder."""
    ingest.write_samples(ingest.ingest_recordings(spark, root), out)


def incremental(spark: SparkSession, out: str) -> IncrementalIngest:
    """The samples table that ``update`` keeps under ``out``."""
    return IncrementalIngest(spark, os.path.join(out, "samples"), os.path.join(out, "state"))


def run_update(spark: SparkSession, root: str, out: str) -> None:
    """Brings the samples table under ``out`` up to date with all that has landed."""
    incremental(spark, out).run(tables.accel_rows(spark, root), tables.recording_files(spark, root), None)


def run_quality(spark: SparkSession, root: str, out: str) -> None:
    """Writes ``out/current_uploads`` and ``out/quarantine``."""
    quality.upload_upsert(spark, root).write.mode("overwrite").parquet(os.path.join(out, "current_uploads"))
    quality.write_quarantine(quality.quarantine_rows(spark, root), os.path.join(out, "quarantine"))


def run_cohort_study(spark: SparkSession, root: str, out: str, csv: bool = False) -> DataFrame:
    """Writes one p-value CSV per study folder under ``out``, and returns the p-value table."""
    data = GaitData.from_csv(spark, root, "study") if csv else study.study_data(spark, root)
    table = stored(study.pvalues(data), "p-values")
    sinks.write_pvalue_files(table, out, data.folders("study"))
    return table


def run_detector(spark: SparkSession, root: str, out: str, csv: bool = False) -> DataFrame:
    """Writes every user folder's report under ``out/reports`` and the verdicts to ``out/verdicts``, which it returns."""
    data = GaitData.from_csv(spark, root, "user") if csv else detector.user_data(spark, root)
    reports, verdicts = detector.reports_and_verdicts(data)
    sinks.write_report_files(reports, os.path.join(out, "reports"))
    verdicts.write.mode("overwrite").parquet(os.path.join(out, "verdicts"))
    return spark.read.parquet(os.path.join(out, "verdicts"))


JOBS = {"ingest": run_ingest, "update": run_update, "quality": run_quality, "study": run_cohort_study, "detector": run_detector}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables")
    parser.add_argument("out")
    parser.add_argument("--csv", action="store_true", help="read folders of CSV files (study and detector)")
    args = parser.parse_args(argv)
    if args.csv and args.job not in ("study", "detector"):
        parser.error(f"{args.job} reads landing tables only")
    spark = SparkSession.builder.appName(f"stridewise-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.tables, args.out, **({"csv": True} if args.csv else {}))


if __name__ == "__main__":
    main()
