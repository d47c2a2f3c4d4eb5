"""Patient history built from the base extract and subsequent weekly extracts.

A patient's *versions* are the cleaned base row (the oldest, with a null ``extracted_at``) and the first update
received for each ``extracted_at``. Updates with a null id or timestamp are excluded.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc_nulls_last,
    element_at,
    explode,
    from_json,
    greatest,
    inline,
    lag,
    lead,
    lit,
    lower,
    sequence,
    struct,
    when,
    zeroifnull,
)

from portal_uptake.columns import CLEAN_CATEGORIES, CLEAN_COLUMNS, DEMOGRAPHICS
from portal_uptake.functions.categories import activated_flag
from portal_uptake.functions.dates import month_start
from portal_uptake.functions.text import MISSING
from portal_uptake.operators.as_of import join_as_of
from portal_uptake.operators.dedup import keep_first
from portal_uptake.operators.runs import find_runs
from portal_uptake.plans.encounters import load_encounters
from portal_uptake.plans.groups import activation_rate, explode_dimensions
from portal_uptake.plans.patients import clean_rows, load_patients
from portal_uptake.session import materialize
from portal_uptake.sources.tables import read_patient_rows, read_update_rows

VERSION_COLUMNS = (*CLEAN_COLUMNS, "extracted_at", "source_order")


def is_valid_update() -> Column:
    return col("patient_id").isNotNull() & col("extracted_at").isNotNull()


def clean_updates(update_rows: DataFrame) -> DataFrame:
    """Clean conformed update rows, dropping those with a null id or timestamp."""
    return clean_rows(update_rows.filter(is_valid_update())).select(*VERSION_COLUMNS)


def as_base_versions(patients: DataFrame) -> DataFrame:
    """Convert cleaned base rows to versions with a null ``extracted_at``, so they precede all updates."""
    source_order = (
        col("source_order")
        if "source_order" in patients.columns
        else lit(None).cast("bigint")
    )
    versions = patients.withColumns(
        {"extracted_at": lit(None).cast("timestamp_ntz"), "source_order": source_order}
    )
    return versions.select(*VERSION_COLUMNS)


def build_patient_versions(
    patient_rows: DataFrame, update_rows: DataFrame
) -> DataFrame:
    """Build deduplicated patient versions from conformed rows in a single shuffle."""
    candidates = _build_version_candidates(patient_rows, update_rows)
    return keep_first(candidates, ["patient_id", "extracted_at"], ["source_order"])


def latest_versions(
    candidates: DataFrame, per: Sequence[str] = ("patient_id",)
) -> DataFrame:
    """Return the row with the latest ``extracted_at`` per key, breaking ties by lowest ``source_order``."""
    return keep_first(
        candidates, per, [desc_nulls_last("extracted_at"), "source_order"]
    )


def build_status_intervals(versions: DataFrame) -> DataFrame:
    """Collapse each patient's consecutive versions with the same portal status into intervals, ignoring case."""
    statuses = materialize(
        versions.filter(col("patient_id").isNotNull()).select(
            "patient_id", "extracted_at", lower("portal_status").alias("status")
        )
    )
    return find_runs(
        statuses, key="patient_id", time="extracted_at", value="status"
    ).select(
        "patient_id",
        col("run_no").cast("int").alias("spell_no"),
        "status",
        activated_flag(col("status")).alias("activated_flag"),
        col("run_start").alias("valid_from"),
        col("run_end").alias("valid_to"),
        col("run_length").alias("versions"),
    )


def get_field_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """For each patient in ``new``, return one row per field whose value differs from ``old``."""
    fields = (*CLEAN_CATEGORIES, "activated_flag")

    def pack_fields(patients: DataFrame, name: str) -> DataFrame:
        return patients.select("patient_id", struct(*fields).alias(name))

    def build_comparison(field: str) -> Column:
        value_cols = (
            col(side)[field].cast("string").alias(f"{side}_value")
            for side in ("old", "new")
        )
        return struct(lit(field).alias("field"), *value_cols)

    change_kind = (
        when(col("old_value").isNull(), "new patient")
        .when(col("old_value") == MISSING, "filled")
        .when(col("new_value") == MISSING, "lost")
        .otherwise("changed")
    )
    return (
        pack_fields(new, "new")
        .join(pack_fields(old, "old"), "patient_id", "left")
        .select("patient_id", inline(array(*map(build_comparison, fields))))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .withColumn("change_kind", change_kind)
    )


def monthly_trend(
    candidates: DataFrame, dimensions: Sequence[str] = DEMOGRAPHICS
) -> DataFrame:
    """Compute month-end patient and activation counts per group for each month with an update.

    To avoid one row per patient per month, counts are running totals of deltas: each version increments its
    groups in the month it takes effect and decrements them in the month it is superseded.
    Window partition and array sizes are bounded by the number of months.
    """
    candidates = candidates.withColumn("month", month_start(col("extracted_at")))
    months = sorted(
        row.month for row in candidates.select("month").dropna().distinct().collect()
    )
    calendar = from_json(
        lit(json.dumps([month.isoformat() for month in months])), "array<date>"
    )
    # Months are numbered from 1, and base rows belong to month 0.
    candidates = candidates.withColumn(
        "month", zeroifnull(array_position(calendar, col("month")))
    )

    count_cols = ["patients", "activated", "gained", "lost"]
    deltas = _build_group_deltas(
        latest_versions(candidates, per=["patient_id", "month"]), dimensions
    )
    group_window = Window.partitionBy("dimension", "label").orderBy("month")
    running_totals = (
        explode_dimensions(deltas, dimensions, ["month", *count_cols])
        .groupBy("dimension", "label", greatest("month", lit(1)).alias("month"))
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumns(
            {name: F.sum(name).over(group_window) for name in ("patients", "activated")}
        )
        .withColumn(
            "holds_through",
            lead("month", default=len(months) + 1).over(group_window) - 1,
        )
        .filter((col("patients") > 0) & (col("month") <= col("holds_through")))
    )
    is_change_month = col("month_no") == col("month")
    return running_totals.withColumn(
        "month_no", explode(sequence("month", "holds_through"))
    ).select(
        element_at(calendar, col("month_no").cast("int")).alias("report_month"),
        "dimension",
        "label",
        "patients",
        "activated",
        activation_rate(),
        *(
            when(is_change_month, col(name)).otherwise(0).alias(name)
            for name in ("gained", "lost")
        ),
    )


def join_status_as_of_encounter(
    encounters: DataFrame, versions: DataFrame
) -> DataFrame:
    """Join each cleaned encounter to the patient's portal status as of the encounter date."""
    statuses = versions.select(
        "patient_id",
        "portal_status",
        "activated_flag",
        col("extracted_at").alias("version_at"),
    )
    return join_as_of(
        encounters.select("source_order", "patient_id", "enc_date"),
        materialize(statuses),
        key="patient_id",
        event_id="source_order",
        event_time="enc_date",
        version_time="version_at",
    )


def load_version_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all cleaned base rows and updates, including duplicates, as input for ``latest_versions``."""
    return _build_version_candidates(
        read_patient_rows(spark, data_dir), read_update_rows(spark, data_dir)
    )


def load_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_patient_versions(
        read_patient_rows(spark, data_dir), read_update_rows(spark, data_dir)
    )


def patient_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's portal status history with validity intervals."""
    return build_status_intervals(load_versions(spark, data_dir))


def patient_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field-level changes from the base table to the latest updates, to explain shifts in the summaries."""
    latest_updates = latest_versions(clean_updates(read_update_rows(spark, data_dir)))
    return get_field_changes(load_patients(spark, data_dir), latest_updates)


def activation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-end activation per group, with the activations gained and lost during the month."""
    return monthly_trend(load_version_candidates(spark, data_dir))


def activation_at_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter with the patient's portal status as of the encounter date."""
    return join_status_as_of_encounter(
        load_encounters(spark, data_dir), load_versions(spark, data_dir)
    )


def _build_version_candidates(
    patient_rows: DataFrame, update_rows: DataFrame
) -> DataFrame:
    return as_base_versions(clean_rows(patient_rows)).unionByName(
        clean_updates(update_rows)
    )


def _build_group_deltas(versions: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Emit a positive delta when each month-end version takes effect and a negative one when it is superseded."""
    window = Window.partitionBy("patient_id").orderBy("month")
    flag = col("activated_flag")
    prev_flag = col("flag_before")
    is_base = col("month") == 0
    names = ("month", "patients", "activated", "gained", "lost")
    addition = (
        col("month"),
        lit(1),
        flag,
        flag * (1 - prev_flag),
        prev_flag * (1 - flag),
    )
    retraction = (col("replaced_in"), lit(-1), -flag, lit(0), lit(0))
    deltas = (
        struct(*(value.alias(name) for name, value in zip(names, delta)))
        for delta in (addition, retraction)
    )
    return (
        versions.withColumn(
            "flag_before", when(is_base, flag).otherwise(lag(flag, 1, 0).over(window))
        )
        .withColumn("replaced_in", lead("month").over(window))
        .select(*dimensions, inline(array(*deltas)))
        .filter(col("month").isNotNull())
    )


REPORTS = (
    patient_status_history,
    patient_changes,
    activation_trend,
    activation_at_encounter,
)
