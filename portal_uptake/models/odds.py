"""Adjusted odds ratios for activation: the effect of each characteristic, controlling for the others."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from portal_uptake.columns import DEMOGRAPHICS
from portal_uptake.models.logistic import INTERCEPT, fit_logistic, with_terms
from portal_uptake.operators.numbering import number_rows
from portal_uptake.plans.groups import (
    explode_dimensions,
    count_cells,
    largest_group_value,
    summed_counts,
    with_dimension_totals,
)
from portal_uptake.plans.patients import load_patients
from portal_uptake.session import materialize


def adjusted_odds_ratios(
    patients: DataFrame, dimensions: Sequence[str] = DEMOGRAPHICS
) -> DataFrame:
    """Fit a ridge logistic regression and return each label's odds ratio against its dimension's most common label.

    The ridge penalty keeps the ratios of rare labels finite and near 1. If all patients have the same activation
    flag, the odds are undefined and the ratios are null.
    """
    cells = materialize(count_cells(patients, dimensions))
    by_label = explode_dimensions(cells, dimensions, ["patients"]).groupBy(
        "dimension", "label"
    )
    labels = number_rows(
        by_label.agg(F.sum("patients").alias("patients")),
        ["dimension", "label"],
        "term",
    )
    n_terms = labels.count()
    labels = with_dimension_totals(
        labels, largest_group_value("label").alias("largest")
    )
    labels = materialize(
        labels.withColumn("is_reference", col("label") == col("largest"))
    )
    label_cols = ["dimension", "label", "patients", "is_reference"]

    totals = cells.agg(*summed_counts()).first()
    if totals.activated in (0, totals.patients):
        null_double = lit(None).cast("double")
        return labels.select(
            *label_cols,
            null_double.alias("odds_ratio"),
            null_double.alias("baseline_odds"),
        )

    # Reference labels are not encoded, so the ridge penalty keeps their coefficients at exactly 0.
    encoded = with_terms(cells, labels.filter(~col("is_reference")), dimensions)
    odds = np.exp(fit_logistic(encoded, n_terms)[0])
    ratios = patients.sparkSession.createDataFrame(
        pa.table({"term": np.arange(len(odds)), "odds_ratio": odds})
    )
    baseline = lit(float(odds[INTERCEPT])).alias("baseline_odds")
    return labels.join(ratios, "term").select(*label_cols, "odds_ratio", baseline)


def activation_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each characteristic's association with activation, controlling for the others."""
    return adjusted_odds_ratios(load_patients(spark, data_dir))


REPORTS = (activation_odds_model,)
