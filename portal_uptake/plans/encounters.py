"""Clean raw encounter rows and aggregate them by patient id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    when,
)

from portal_uptake.functions.dates import DATE_FORMATS, fitting_format, parse_date
from portal_uptake.functions.text import null_to_nan, trimmed
from portal_uptake.session import materialize
from portal_uptake.sources.tables import read_encounter_rows


def detect_date_formats(df: DataFrame) -> tuple[str, ...] | None:
    """Infer the date format from the extract's first date, falling back to all formats if none matches.

    Returns None if the extract has no date strings.
    """
    if not _has_string_dates(df):
        return None
    dated_rows = df.filter(col("enc_date").isNotNull()).select(
        "source_order", "enc_date"
    )
    sample_row = dated_rows.first()
    if sample_row is None:
        return None
    # Any dated row gives an upper bound on source_order, which lets Parquet skip most of a sorted extract.
    first_dated_row = (
        dated_rows.filter(col("source_order") <= sample_row.source_order)
        .orderBy("source_order")
        .limit(1)
    )
    detected_format = first_dated_row.select(fitting_format(col("enc_date"))).first()[0]
    return (detected_format,) if detected_format else DATE_FORMATS


def clean_encounters(
    df: DataFrame,
    *,
    date_formats: Sequence[str] | None = None,
    legacy_nan: bool = False,
) -> DataFrame:
    """Trim the ids of conformed encounter rows, parse their dates and add the ``counted`` flag.

    A row is counted if it has a key or if the extract has no key column. Date strings are preserved in
    ``date_text`` and parsed with ``date_formats``, which are detected if not provided.
    """
    patient_id = null_to_nan(col("patient_id")) if legacy_nan else col("patient_id")
    # Joins make Spark push a null check on the id down to the scan, duplicating the whole id expression
    # several times. Exploding a single-element array blocks that predicate pushdown.
    columns = {"patient_id": explode(array(trimmed(patient_id)))}
    if "counted" not in df.columns:
        has_keys = "encounter_key" in df.columns
        columns["counted"] = col("encounter_key").isNotNull() if has_keys else lit(True)
    return with_parsed_dates(df, date_formats).withColumns(columns)


def with_parsed_dates(
    df: DataFrame, date_formats: Sequence[str] | None = None
) -> DataFrame:
    """Apply only the date parsing step of ``clean_encounters``, which avoids reading the ids."""
    if not _has_string_dates(df):
        return df
    formats = date_formats or detect_date_formats(df) or DATE_FORMATS
    return df.withColumns(
        {"date_text": col("enc_date"), "enc_date": parse_date(col("enc_date"), formats)}
    )


def aggregate_by_patient(encounters: DataFrame) -> DataFrame:
    """Aggregate cleaned encounters by non-null patient id into counts and, if available, the latest date.

    The counts and date use a single aggregation, whose map-side combine reduces a catch-all id to one row per task.
    """
    aggregates = [
        count("*").alias("row_count"),
        count_if("counted").alias("encounter_count"),
    ]
    if "enc_date" in encounters.columns:
        aggregates.append(F.max("enc_date").alias("last_encounter_date"))
    return (
        encounters.filter(col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(*aggregates)
    )


def aggregate_delivery(encounters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute ``aggregate_by_patient`` totals and ``undated_rows`` per ``file_no`` in one pass over a cleaned delivery.

    ``misfit_rows`` counts the undated rows whose date string failed to parse; ``first_misfit`` is the first such string.
    """
    undated_cols = (
        when(col("enc_date").isNull(), col(name)).alias(name)
        for name in ("file_no", "date_text")
    )
    partial_totals = materialize(
        encounters.groupBy("patient_id", *undated_cols).agg(
            count("*").alias("rows"),
            count_if("counted").alias("counted"),
            F.max("enc_date").alias("latest"),
            F.min("record_no").alias("first_record"),
        )
    )
    by_patient = partial_totals.filter(col("patient_id").isNotNull()).groupBy(
        "patient_id"
    )
    is_parse_failure = col("date_text").isNotNull()
    by_file = partial_totals.filter(col("file_no").isNotNull()).groupBy("file_no")
    return (
        by_patient.agg(
            F.sum("rows").alias("row_count"),
            F.sum("counted").alias("encounter_count"),
            F.max("latest").alias("last_encounter_date"),
        ),
        by_file.agg(
            F.sum("rows").alias("undated_rows"),
            F.sum(when(is_parse_failure, col("rows")).otherwise(0)).alias(
                "misfit_rows"
            ),
            min_by("date_text", when(is_parse_failure, col("first_record"))).alias(
                "first_misfit"
            ),
        ),
    )


def load_encounters(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Load cleaned encounters from ``data_dir`` as a lazy DataFrame for downstream reports."""
    return clean_encounters(read_encounter_rows(spark, data_dir, *extra))


def load_encounters_without_dates(
    spark: SparkSession, data_dir: str, *extra: str
) -> DataFrame:
    """Load cleaned encounters without dates, skipping format detection for reports that do not need them."""
    return clean_encounters(
        read_encounter_rows(spark, data_dir, *extra).drop("enc_date")
    )


def encounter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each encounter's date, parsed with the format of the extract's first date; parse failures are null."""
    return with_parsed_dates(read_encounter_rows(spark, data_dir)).select(
        "source_order", "enc_date"
    )


def encounter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, encounter count and latest date per patient id, including ids not in the patient extract."""
    return aggregate_by_patient(load_encounters(spark, data_dir))


def _has_string_dates(df: DataFrame) -> bool:
    return ("enc_date", "string") in df.dtypes


REPORTS = (encounter_dates, encounter_rollup)
