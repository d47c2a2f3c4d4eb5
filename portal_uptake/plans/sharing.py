"""A k-anonymized patient-level table for sharing outside the study team."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when

from portal_uptake.plans.groups import count_cells, summed_counts
from portal_uptake.plans.master import load_master_without_dates
from portal_uptake.session import materialize, new_work_folder, rows_per_task
from portal_uptake.sources.csv_outputs import write_table

log = logging.getLogger(__name__)

# Quasi-identifiers included in the release, in priority order: the last one is suppressed first.
SHARED_LABELS = (
    "birth_year_bin",
    "omb_race",
    "smoking_group",
    "sex_assigned_at_birth",
    "omb_ethnicity",
    "encounter_count_group",
)


@dataclass(frozen=True)
class Release:
    """One row per released patient, plus counts of patients who had labels suppressed or were withheld entirely."""

    rows: DataFrame
    lost_labels: int
    withheld: int


def release_patients(
    patients: DataFrame, labels: Sequence[str] = SHARED_LABELS, min_group: int = 11
) -> Release:
    """Suppress trailing ``labels`` until every released group has at least ``min_group`` patients.

    Patients in smaller groups have their last remaining label set to null and are regrouped among themselves. Any
    still below the threshold with all labels suppressed are withheld. Rows are regenerated from group counts, so
    row order leaks no patient information.
    """
    cell_counts = groups = materialize(count_cells(patients, labels))
    meets_threshold = col("patients") >= min_group
    levels = [groups.filter(meets_threshold)]
    for num_labels in reversed(range(len(labels))):
        groups = (
            groups.filter(~meets_threshold)
            .groupBy(*labels[:num_labels])
            .agg(*summed_counts())
        )
        levels.append(groups.filter(meets_threshold))
    released = materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), levels)
    )

    group_sizes = released.groupBy(*labels).agg(F.sum("patients").alias("patients"))
    suppressed = when(col(labels[-1]).isNull(), col("patients"))
    min_size, num_released, num_suppressed = group_sizes.agg(
        F.min("patients"), F.sum("patients"), F.sum(suppressed)
    ).first()
    if min_size is not None and min_size < min_group:
        raise ValueError(
            f"A combination of labels describes only {min_size} patients, so nothing is released."
        )
    num_withheld = (cell_counts.agg(F.sum("patients")).first()[0] or 0) - (
        num_released or 0
    )
    return Release(
        _expand_to_patient_rows(released, labels), num_suppressed or 0, num_withheld
    )


def shareable_patient_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_group: int = 11,
) -> DataFrame:
    """Return a patient table without ids or dates, with at least ``min_group`` patients per label combination.

    Also writes the result as CSV under ``output_dir`` and logs how many patients had labels suppressed or were withheld.
    """
    release = release_patients(
        load_master_without_dates(spark, data_dir), min_group=min_group
    )
    write_table(
        release.rows,
        f"{output_dir or new_work_folder(spark, 'outputs')}/shareable_patient_table",
    )
    log.info(
        "%d patients lost labels and %d were withheld",
        release.lost_labels,
        release.withheld,
    )
    return release.rows


def _expand_to_patient_rows(groups: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Expand group counts into patient rows. Large groups are first chunked and repartitioned to avoid skew."""
    chunk_size = rows_per_task(groups.sparkSession)
    return (
        groups.selectExpr(
            *labels,
            "stack(2, 1, activated, 0, patients - activated) AS (activated_flag, rows)",
        )
        .filter("rows > 0")
        .withColumn("done", explode(sequence(lit(0), col("rows") - 1, lit(chunk_size))))
        .repartition(
            groups.sparkSession.sparkContext.defaultParallelism,
            *labels,
            "activated_flag",
            "done",
        )
        .withColumn(
            "copy",
            explode(
                sequence(lit(1), least(col("rows") - col("done"), lit(chunk_size)))
            ),
        )
        .select(*labels, "activated_flag")
    )


REPORTS = (shareable_patient_table,)
