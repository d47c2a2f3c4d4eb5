import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from portal_uptake.columns import DEMOGRAPHICS
from portal_uptake.models import logistic
from portal_uptake.models.odds import activation_odds_model, adjusted_odds_ratios
from portal_uptake.models.propensity import activation_propensity, cross_fitted_scores
from portal_uptake.session import BROADCAST_BYTES, temporary_settings
from tests.support import (
    assert_same_rows,
    group_rows,
    compute_activation_rate,
    sql_rows,
)


def test_odds_model_minimises_penalised_loss(spark, data_dir, master_rows):
    terms = {row[:2]: row for row in activation_odds_model(spark, data_dir).collect()}

    def residual(patient):
        patient_terms = [
            terms[dimension, patient[dimension]] for dimension in DEMOGRAPHICS
        ]
        odds = patient_terms[0].baseline_odds * math.prod(
            term.odds_ratio for term in patient_terms
        )
        return odds / (1 + odds) - patient.activated_flag

    # The loss is convex, so a zero gradient for the intercept and every term implies the global minimum.
    assert sum(map(residual, master_rows)) == pytest.approx(0, abs=1e-6)
    for dimension in DEMOGRAPHICS:
        groups = sorted(
            group_rows(master_rows, dimension).items(),
            key=lambda group: (-len(group[1]), group[0]),
        )
        assert len(groups) == sum(key[0] == dimension for key in terms)
        for rank, ((label,), patients) in enumerate(groups):
            term = terms[dimension, label]
            assert (term.patients, term.is_reference) == (len(patients), rank == 0)
            if term.is_reference:
                assert term.odds_ratio == 1
            else:
                assert sum(map(residual, patients)) + math.log(
                    term.odds_ratio
                ) == pytest.approx(0, abs=1e-6)


def test_odds_are_null_when_all_patients_are_activated(spark):
    patients = spark.createDataFrame(
        [("a", 1), ("b", 1)], "group string, activated_flag int"
    )
    expected = [
        ("group", "a", 1, True, None, None),
        ("group", "b", 1, False, None, None),
    ]
    assert_same_rows(adjusted_odds_ratios(patients, ["group"]).collect(), expected)


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_odds_model_converges_with_high_cardinality_labels(spark, broadcast_limit):
    patients = spark.range(12_000, numPartitions=2).selectExpr(
        "string(id % 2000) AS code",
        "string(id % 7) AS site",
        "int(pmod(hash(id), 9) < id % 7 + id % 2) AS activated_flag",
    )
    with temporary_settings(spark, {BROADCAST_BYTES: broadcast_limit}):
        terms = {
            row[:2]: row
            for row in adjusted_odds_ratios(patients, ["code", "site"]).collect()
        }
    gradients = Counter({key: math.log(term.odds_ratio) for key, term in terms.items()})
    for code, site, flag in patients.collect():
        odds = (
            terms["code", code].baseline_odds
            * terms["code", code].odds_ratio
            * terms["site", site].odds_ratio
        )
        gradients.update(
            dict.fromkeys(
                [("code", code), ("site", site), "intercept"], odds / (1 + odds) - flag
            )
        )
    free_gradients = [
        grad
        for key, grad in gradients.items()
        if key == "intercept" or not terms[key].is_reference
    ]
    assert len(free_gradients) == 2006 and max(map(abs, free_gradients)) < 1e-6


def test_raises_when_model_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_NEWTON_STEPS", 1)
    patients = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 0)], "group string, activated_flag int"
    )
    with pytest.raises(ArithmeticError):
        adjusted_odds_ratios(patients, ["group"])


def test_every_patient_is_scored_by_fold_and_features(spark, data_dir, master_rows):
    scored = activation_propensity(spark, data_dir).collect()
    expected = [
        (row.patient_id, row.source_order % 5, row.activated_flag)
        for row in sql_rows("kept_rows", data_dir)
    ]
    assert_same_rows([row[:3] for row in scored], expected)
    assert all(0 <= row.score <= 1 for row in scored)
    scored_by_id = {row.patient_id: row for row in scored}
    for feature_group in group_rows(
        master_rows, *DEMOGRAPHICS, "encounter_count"
    ).values():
        rows = [scored_by_id[patient.patient_id] for patient in feature_group]
        assert len(group_rows(rows, "fold", "score")) == len(group_rows(rows, "fold"))


def test_held_out_scores_are_calibrated_and_outperform_age_baseline(
    spark, sample_dir, caplog
):
    caplog.set_level("INFO", "portal_uptake")
    scored = activation_propensity(spark, sample_dir).collect()
    patients = sql_rows("patients_clean", sample_dir)
    age_groups = group_rows(patients, "birth_year_bin").values()
    age_only_brier_score = sum(
        len(group)
        * compute_activation_rate(group)
        * (1 - compute_activation_rate(group))
        for group in age_groups
    ) / len(patients)
    brier_score = np.mean([(row.score - row.activated_flag) ** 2 for row in scored])
    assert np.mean([row.score for row in scored]) == pytest.approx(
        compute_activation_rate(patients), abs=0.02
    )
    assert brier_score < age_only_brier_score
    assert caplog.records[-1].args == pytest.approx((brier_score, age_only_brier_score))


@pytest.mark.parametrize("others_flag", ["id % 3 = 0", "true"])
def test_held_out_targets_do_not_leak_into_fold_scores(spark, others_flag):
    def score_first_fold(held_out_flag):
        master = spark.range(100).selectExpr(
            "string(id) AS patient_id",
            "id AS source_order",
            "id % 7 AS encounter_count",
            f"int(if(id % 5 = 0, {held_out_flag}, {others_flag})) AS activated_flag",
        )
        labelled = master.withColumns(
            {name: (col("source_order") % 4).cast("string") for name in DEMOGRAPHICS}
        )
        return (
            cross_fitted_scores(labelled)[0]
            .filter("fold = 0")
            .select("patient_id", "score")
            .collect()
        )

    assert dict(score_first_fold("true")) == pytest.approx(
        dict(score_first_fold("false")), abs=1e-6
    )
