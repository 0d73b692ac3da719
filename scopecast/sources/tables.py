"""Declared schemas of the input tables and loaders for their files.

Schemas are declared, never inferred: revenue is a double (scientific
notation and values above 2^31 stay exact), sector codes are text ('01' is
not 1) and the region code ``NA`` is a value, not a missing marker.

A table is read from ``<name>.parquet`` under a folder, or, when there is no
parquet copy, from ``<name>.csv`` (a headed, quoted CSV file or a folder of
them).  CSV columns are found by their header name, so column order in the
file does not matter, and each value is cast to its declared type; a value
that does not fit its type stops the job rather than turning into NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scopecast.sources.records import csv_records, quote_count, record_fields

COMPANY_COLUMNS = [
    ("entity_id", T.LongType()),
    ("region_code", T.StringType()),
    ("region_name", T.StringType()),
    ("country_code", T.StringType()),
    ("country_name", T.StringType()),
    ("revenue", T.DoubleType()),
    ("overall_score", T.DoubleType()),
    ("environmental_score", T.DoubleType()),
    ("social_score", T.DoubleType()),
    ("governance_score", T.DoubleType()),
]
TARGET_COLUMNS = [
    ("target_scope_1", T.DoubleType()),
    ("target_scope_2", T.DoubleType()),
]
SECTOR_COLUMNS = [
    ("entity_id", T.LongType()),
    ("nace_level_1_code", T.StringType()),
    ("nace_level_1_name", T.StringType()),
    ("nace_level_2_code", T.StringType()),
    ("nace_level_2_name", T.StringType()),
    ("revenue_pct", T.DoubleType()),
]
ACTIVITY_COLUMNS = [
    ("entity_id", T.LongType()),
    ("activity_type", T.StringType()),
    ("activity_code", T.StringType()),
    ("env_score_adjustment", T.DoubleType()),
]
GOAL_COLUMNS = [
    ("entity_id", T.LongType()),
    ("sdg_id", T.IntegerType()),
    ("sdg_name", T.StringType()),
]
INTENSITY_COLUMNS = [
    ("nace_level_2_code", T.StringType()),
    ("scope_1_factor", T.DoubleType()),
    ("scope_2_factor", T.DoubleType()),
]
DELIVERY_COLUMNS = [
    ("file_name", T.StringType()),
    ("line_no", T.LongType()),
    ("line", T.StringType()),
]


def struct_of(columns) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


SCHEMAS = {
    "company_train": struct_of(COMPANY_COLUMNS + TARGET_COLUMNS),
    "company_holdout": struct_of(COMPANY_COLUMNS),
    "sector_revenue": struct_of(SECTOR_COLUMNS),
    "env_activities": struct_of(ACTIVITY_COLUMNS),
    "sdg_commitments": struct_of(GOAL_COLUMNS),
    "sector_intensity": struct_of(INTENSITY_COLUMNS),
    "csv_deliveries": struct_of(DELIVERY_COLUMNS),
}

TARGETS = [name for name, _ in TARGET_COLUMNS]
MODEL_TABLES = ["company_train", "company_holdout", "sector_revenue", "env_activities", "sdg_commitments"]


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV file (or folder of them) into ``schema``'s columns.

    Every field is read as text and matched to the declared columns by its
    header name; an empty field is NULL, while text such as ``NA`` stays a
    value.  Quoted fields may hold line breaks.  Casts are strict: a number that
    does not parse raises instead of becoming NULL, and so do a quote that never closes
    and a record with too few or too many fields.  A declared column missing from the header
    is an error.  All files of a folder must have the same header; another order stops the job.
    """
    names = spark.read.option("header", True).option("escape", '"').csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise ValueError(f"{path}: header lacks declared column(s) {missing}")
    records = csv_records(spark, path).select(
        "file_name", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line"))
    fields = record_fields(F.col("line"))
    header = F.array(*[F.lit(n) for n in names])
    fault = (F.when(quote_count(F.col("line")) % 2 == 1, F.lit("a quote never closes"))
             .when((F.col("line_no") == 1) & (fields != header), F.lit("the header differs from the first file's"))
             .when(F.size(fields) != len(names), F.lit(f"not {len(names)} fields")))
    checked = F.when(fault.isNotNull(), F.raise_error(
        F.concat("file_name", F.lit(", line "), F.col("line_no").cast("string"), F.lit(": "), fault)))
    # A header gives null only after its check, so the filter cannot skip that.
    rows = (records.where(F.rlike("line", F.lit(r"\S")))
            .select(checked.when(F.col("line_no") > 1, fields).alias("_fields")).where(F.col("_fields").isNotNull()))
    return rows.select(*[F.nullif(F.col("_fields")[names.index(f.name)], F.lit("")).alias(f.name)
                         for f in schema.fields]).select(*[_typed(f) for f in schema.fields])


def _typed(field: T.StructField):
    """Declared-type value of a text field; text that does not parse raises,
    whatever the session's ANSI setting."""
    text = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return text.alias(field.name)
    value = F.trim(text).try_cast(field.dataType)
    return (F.when(text.isNotNull() & value.isNull(),
                   F.raise_error(F.concat(F.lit(f"{field.name}: not a {field.dataType.simpleString()}: "),
                                          text)))
            .otherwise(value).cast(field.dataType).alias(field.name))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema:
    ``<name>.parquet`` when present, else ``<name>.csv``."""
    base = base_dir.rstrip("/")
    parquet = f"{base}/{name}.parquet"
    csv = f"{base}/{name}.csv"
    if not _exists(spark, parquet) and _exists(spark, csv):
        return read_csv(spark, csv, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(parquet)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


@dataclass(frozen=True)
class EmissionInputs:
    """The five tables of the emissions task (plus the factor catalogue).

    Any of them may come from parquet files or from delivered CSV files; the
    feature and model jobs only see DataFrames with the declared columns.
    ``base_dir`` is the folder the tables were opened from, if there is one.
    """

    train: DataFrame
    holdout: DataFrame
    sectors: DataFrame
    activities: DataFrame
    goals: DataFrame
    intensity: DataFrame | None = None
    base_dir: str | None = None


def load_inputs(spark: SparkSession, base_dir: str,
                with_intensity: bool = True) -> EmissionInputs:
    """Lazily open the emissions tables stored under ``base_dir``."""
    return EmissionInputs(
        train=read_table(spark, base_dir, "company_train"),
        holdout=read_table(spark, base_dir, "company_holdout"),
        sectors=read_table(spark, base_dir, "sector_revenue"),
        activities=read_table(spark, base_dir, "env_activities"),
        goals=read_table(spark, base_dir, "sdg_commitments"),
        intensity=(read_table(spark, base_dir, "sector_intensity")
                   if with_intensity else None),
        base_dir=base_dir,
    )
