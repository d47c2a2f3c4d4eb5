"""Encounter recency reporting and patient prioritization for portal outreach."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff, desc, lit

from portal_uptake.functions.categories import bucketize
from portal_uptake.operators.numbering import number_rows
from portal_uptake.plans.groups import activation_rate, count_cells
from portal_uptake.plans.master import load_master
from portal_uptake.plans.periods import REPORTING_DAY

# Recency bands as (maximum days since the last encounter, label).
_RECENCY_BANDS = ((-1, "future"), (90, "0-90"), (365, "91-365"), (730, "366-730"))


def rates_by_recency(master: DataFrame, reporting_day: date) -> DataFrame:
    """Compute patient counts and activation rates per recency band and encounter count group."""
    recency = coalesce(
        bucketize(_days_since_last_encounter(reporting_day), _RECENCY_BANDS, "731+"),
        lit("no date"),
    )
    counts = count_cells(
        master.withColumn("recency", recency), ["recency", "encounter_count_group"]
    )
    return counts.select("*", activation_rate())


def prioritize_outreach(
    master: DataFrame, reporting_day: date, days: int = 365
) -> DataFrame:
    """Rank non-activated patients whose last encounter falls in the ``days``-day window ending on ``reporting_day``."""
    eligible = master.filter(
        (col("activated_flag") == 0)
        & _days_since_last_encounter(reporting_day).between(0, days - 1)
    )
    return number_rows(
        eligible.select(
            "patient_id",
            "portal_status",
            "birth_year_bin",
            "encounter_count",
            "last_encounter_date",
        ),
        [desc("encounter_count"), desc("last_encounter_date"), "patient_id"],
        "priority",
    )


def activation_by_recency(
    spark: SparkSession, data_dir: str, reporting_day: date = REPORTING_DAY
) -> DataFrame:
    """Report activation rates by encounter recency and frequency."""
    return rates_by_recency(load_master(spark, data_dir), reporting_day)


def outreach_list(
    spark: SparkSession, data_dir: str, reporting_day: date = REPORTING_DAY
) -> DataFrame:
    """Patients seen in the past year who have not activated the portal, most frequent visitors first."""
    return prioritize_outreach(load_master(spark, data_dir), reporting_day)


def _days_since_last_encounter(reporting_day: date) -> Column:
    return datediff(lit(reporting_day), col("last_encounter_date").cast("date"))


REPORTS = (activation_by_recency, outreach_list)
