"""Delivered CSV files: ingest into typed tables with a quarantine, and the
end-to-end job from a delivery to a submission.

``ingest`` writes the five typed tables, the quarantine and the per-file
line report as committed stages of one run folder; the submission job adds
the feature tables, the fold report and the submission file to the same
run.  A restart finds the committed stages and resumes after the last one,
reading back exactly what was written, so the result is the same.
"""

from __future__ import annotations

from dataclasses import dataclass


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.plans.model_jobs import FOLDS, SEED
from scopecast.plans.runs import code_fingerprint, run_store
from scopecast.plans.submission_jobs import persisted_model
from scopecast.session import output_root
from scopecast.sources import csv_lines as csv
from scopecast.sources.records import csv_records
from scopecast.sources.storage import StageStore, fingerprint
from scopecast.sources.tables import EmissionInputs, read_table


def _deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "csv_deliveries")


def layout_rows(spark: SparkSession, base_dir: str, layout: str) -> DataFrame:
    """Typed rows of every delivered file of one layout."""
    checked = csv.data_lines(_deliveries(spark, base_dir), [layout])
    return csv.typed_rows(checked, layout)


def csv_company_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded lines of delivered train-company files, typed (both targets included)."""
    return layout_rows(spark, base_dir, "companies")


def csv_holdout_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded lines of delivered holdout-company files, typed."""
    return layout_rows(spark, base_dir, "holdout")


def csv_sector_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded lines of delivered sector revenue files, typed (codes stay text)."""
    return layout_rows(spark, base_dir, "sectors")


def csv_activity_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded lines of delivered environmental activity files, typed."""
    return layout_rows(spark, base_dir, "activities")


def csv_goal_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded lines of delivered development-goal files, typed."""
    return layout_rows(spark, base_dir, "goals")


@dataclass
class Ingested:
    store: StageStore
    typed: dict[str, DataFrame]
    quarantine: DataFrame
    report: DataFrame

    def inputs(self) -> EmissionInputs:
        """The typed tables in the roles of the emissions input tables."""
        t = {k: v.drop("file_name", "line_no") for k, v in self.typed.items()}
        return EmissionInputs(train=t["companies"], holdout=t["holdout"], sectors=t["sectors"],
                              activities=t["activities"], goals=t["goals"])


def delivery_store(spark: SparkSession, base_dir: str) -> StageStore:
    return run_store(spark, "delivery", base_dir, ["csv_deliveries"],
                     {"folds": FOLDS, "seed": SEED})


def ingest(spark: SparkSession, base_dir: str, store: StageStore | None = None) -> Ingested:
    """Parse every delivered file once and write the typed tables, the
    quarantine and the line report (each a committed stage)."""
    store = store or delivery_store(spark, base_dir)
    deliveries = _deliveries(spark, base_dir)
    # Parsed lines lie apart by layout and outcome, so each table reads only its own.
    parsed = store.parquet("parsed_lines", lambda: csv.data_lines(deliveries).withColumn(
        "loaded", F.col("reason").isNull().cast("int")), partition_by=["layout", "loaded"])
    loaded, rejected = parsed.where("loaded = 1"), parsed.where("loaded = 0")
    typed = {layout: store.parquet(f"typed_{layout}", lambda layout=layout: csv.typed_rows(loaded, layout))
             for layout in csv.LAYOUTS}
    quarantine = store.parquet("quarantine", lambda: csv.rejected_lines(rejected))
    report = store.parquet("line_report", lambda: csv.line_report(deliveries, parsed))
    return Ingested(store, typed, quarantine, report)


def load_csv_files(spark: SparkSession, path: str, layout: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined records of headed CSV files, whose quoted fields may hold line breaks.

    Both are committed tables with the file and first line of each record.  A quote
    that never closes costs its own record, with all that follows it in the file, and no other.
    """
    key = fingerprint(spark, "csv-files", {"path": path, "layout": layout, "code": code_fingerprint()}, [path])
    store = StageStore(spark, f"{output_root(spark)}/csv-files/{key}")
    names = [name for name, _ in csv.LAYOUTS[layout]]

    def parsed() -> DataFrame:
        """Typed values of loaded records and the text of rejected ones, so neither is stored twice."""
        checked = csv.data_lines(csv_records(spark, path).withColumn("layout", F.lit(layout)), [layout], few_files=True)
        loads = F.col("reason").isNull()
        return checked.select("file_name", "line_no", F.when(~loads, F.col("text")).alias("text"), "reason", *[
            F.when(loads, c).alias(name) for name, c in zip(names, csv.typed_columns(layout))])

    records = store.parquet("records", parsed)
    return (records.where(F.col("reason").isNull()).select("file_name", "line_no", *names),
            store.parquet("quarantine", lambda: csv.rejected_lines(records)))


def ingest_csv_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the delivery and report, per file, data lines, loaded and
    rejected lines and skipped blank lines."""
    return ingest(spark, base_dir).report.select(
        "file_name", "data_lines", "loaded", "rejected", "blank_lines")


def csv_rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined delivery lines with the first reason each failed, as
    written beside the typed tables."""
    return ingest(spark, base_dir).quarantine.select("file_name", "line_no", "line", "reason")


def delivery_to_submission(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the delivered files alone: ingest, build and persist features,
    validate and fit both targets, write the submission; returns the
    predictions of the delivered holdout companies."""
    store = delivery_store(spark, base_dir)
    ingested = ingest(spark, base_dir, store)
    return persisted_model(ingested.inputs(), store).predictions
