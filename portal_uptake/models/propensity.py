"""Cross-fitted propensity scores: each patient's activation probability from a model trained on the other folds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from portal_uptake.columns import DEMOGRAPHICS
from portal_uptake.functions.categories import bucketize
from portal_uptake.models.logistic import fit_logistic, score_held_out, with_terms
from portal_uptake.operators.joins import join_lookup
from portal_uptake.operators.numbering import number_rows
from portal_uptake.plans.encounters import load_encounters_without_dates
from portal_uptake.plans.groups import explode_dimensions, count_cells, summed_counts
from portal_uptake.plans.master import build_master
from portal_uptake.plans.patients import clean_rows, deduplicate_patients
from portal_uptake.session import materialize
from portal_uptake.sources.tables import read_patient_rows

log = logging.getLogger(__name__)

# Encounter count buckets as (inclusive upper bound, label), doubling in width.
_VISIT_BANDS = ((0, "0"), (1, "1"), (3, "2-3"), (7, "4-7"), (15, "8-15"), (31, "16-31"))
_FEATURES = (*DEMOGRAPHICS, "visit_band")


def cross_fitted_scores(master: DataFrame, n_folds: int = 5) -> tuple[DataFrame, Row]:
    """Return out-of-fold scores and error metrics. ``master`` must have ``source_order``, which assigns the folds.

    The metrics are ``held_out_error``, the mean squared error of the scores, and ``age_only_error``, the same
    error for a baseline that predicts the activation rate of each patient's birth-year bin.
    """
    patients = materialize(
        master.select(
            "patient_id",
            pmod("source_order", lit(n_folds)).cast("int").alias("fold"),
            "activated_flag",
            *DEMOGRAPHICS,
            bucketize(col("encounter_count"), _VISIT_BANDS, "32+").alias("visit_band"),
        )
    )
    cell_keys = ["fold", *_FEATURES]
    cells = materialize(count_cells(patients, cell_keys))
    terms = number_rows(
        explode_dimensions(cells, _FEATURES, keep=[]).distinct(),
        ["dimension", "label"],
        "term",
    )
    cells = with_terms(cells, terms, _FEATURES)
    scored_cells = materialize(
        score_held_out(cells, fit_logistic(cells, terms.count(), n_folds))
    )
    scores = join_lookup(patients, scored_cells.select(*cell_keys, "score"), cell_keys)
    return scores.select(
        "patient_id", "fold", "activated_flag", "score"
    ), _compute_error_metrics(scored_cells)


def activation_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each patient's out-of-fold activation probability for targeting outreach, and log the model's error."""
    patients = deduplicate_patients(clean_rows(read_patient_rows(spark, data_dir)))
    scores, metrics = cross_fitted_scores(
        build_master(patients, load_encounters_without_dates(spark, data_dir))
    )
    log.info(
        "Mean squared error: %s held out, %s by age alone",
        metrics.held_out_error,
        metrics.age_only_error,
    )
    return scores


def _compute_error_metrics(scored_cells: DataFrame) -> Row:
    n_patients = col("patients")
    activated = col("activated")
    score = col("score")
    squared_error = activated * (1 - score) ** 2 + (n_patients - activated) * score**2
    age_totals = scored_cells.groupBy("birth_year_bin").agg(
        *summed_counts(), F.sum(squared_error).alias("error")
    )
    return age_totals.agg(
        (F.sum("error") / F.sum(n_patients)).alias("held_out_error"),
        (F.sum(activated * (1 - activated / n_patients)) / F.sum(n_patients)).alias(
            "age_only_error"
        ),
    ).first()


REPORTS = (activation_propensity,)
