"""Activation by race, ethnicity and sex, with multiple imputation of missing labels pooled by Rubin's rules.

Labels are assumed missing at random given activation, the patient's first reported race, age and visit
frequency. Activation must be included, or imputation would bias every group towards the overall rate. Each
imputation draws the label distribution of each imputation class from its posterior, then allocates the class's
unlabelled patients (Rubin, The Bayesian Bootstrap, 1981). Rates only need counts, so counts are sampled
directly and the cost of an imputation does not grow with the number of patients.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    avg,
    ceil,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_samp,
    xxhash64,
    zeroifnull,
)

from portal_uptake.functions.statistics import t_critical, wilson_interval
from portal_uptake.functions.text import MISSING
from portal_uptake.operators.joins import join_lookup
from portal_uptake.plans.groups import explode_dimensions
from portal_uptake.plans.master import load_master_without_dates
from portal_uptake.session import materialize

_IMPUTED_COLUMNS = ("omb_race", "omb_ethnicity", "sex_assigned_at_birth")

# Columns for matching donors to recipients, in priority order. Trailing ones are dropped if there are too few donors.
_MATCH_COLUMNS = (
    "activated_flag",
    "first_race",
    "birth_year_bin",
    "encounter_count_group",
)

# A small donor pool that shares a label by chance would understate the imputation uncertainty.
_MIN_DONORS = 20

LABELS_PER_DRAW = 10_000


def imputed_rates(
    master: DataFrame,
    dimensions: Sequence[str] = _IMPUTED_COLUMNS,
    n_imputations: int = 20,
    seed: int = 0,
    labels_per_draw: int = LABELS_PER_DRAW,
) -> DataFrame:
    """Return observed statistics and the pooled rate with its 95% interval for each dimension and observed label.

    ``patients`` is the group's mean size after imputation, and ``missing_information`` is the fraction of the
    rate's variance that is due to missing labels.
    """
    if n_imputations < 5:
        raise ValueError("Pooled intervals need at least five imputations.")
    counts = materialize(
        explode_dimensions(master, dimensions, _MATCH_COLUMNS)
        .groupBy("dimension", "label", *_MATCH_COLUMNS)
        .agg(count("*").alias("patients"))
    )
    observed = counts.filter(col("label") != MISSING)
    unlabelled = counts.filter(col("label") == MISSING)
    imputed = _draw_imputed_counts(
        _count_donors_per_class(observed, unlabelled, labels_per_draw),
        n_imputations,
        seed,
    )

    repeated_counts = array_repeat("patients", n_imputations).alias("counts")
    completed = (
        observed.select(
            "dimension", "label", "activated_flag", "patients", repeated_counts
        )
        .unionByName(
            imputed.select("dimension", "label", "activated_flag", "counts"),
            allowMissingColumns=True,
        )
        .select("*", posexplode("counts").alias("imputation", "count"))
        .groupBy("dimension", "label", "imputation")
        .agg(
            F.sum("patients").alias("observed_patients"),
            F.sum(col("patients") * col("activated_flag")).alias("observed_activated"),
            F.sum("count").alias("size"),
            (F.sum(col("count") * col("activated_flag")) / F.sum("count")).alias(
                "rate"
            ),
        )
    )
    return _pool_imputations(completed, n_imputations)


def imputed_activation_rates(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Report pooled activation rates and intervals by race, ethnicity and sex, imputing the Missing group."""
    return imputed_rates(load_master_without_dates(spark, data_dir), seed=seed)


def _count_donors_per_class(
    observed: DataFrame, unlabelled: DataFrame, labels_per_draw: int
) -> DataFrame:
    """For each class of ``recipients``, count ``donors`` per label in the most specific pool that is large enough.

    Recipients with the same activation flag and donor pool form one class, so each pool appears at most twice.
    """
    match_key = array(
        "dimension", *(col(name).cast("string") for name in _MATCH_COLUMNS)
    )
    pooled = observed.withColumn("pool", _explode_donor_pools(match_key))
    donors = materialize(
        pooled.groupBy("pool", "label").agg(F.sum("patients").alias("donors"))
    )
    pools = (
        donors.groupBy("pool")
        .agg(
            ceil(count("*") / labels_per_draw).alias("blocks"),
            F.sum("donors").alias("donors"),
        )
        .filter((col("donors") >= _MIN_DONORS) | (F.size("pool") == 1))
    )
    classes = (
        join_lookup(
            unlabelled.withColumn("pool", _explode_donor_pools(match_key)),
            pools,
            ["pool"],
        )
        .groupBy(*unlabelled.columns)
        .agg(max_by(struct("pool", "blocks"), F.size("pool")).alias("closest"))
        .groupBy("dimension", "activated_flag", "closest.pool", "closest.blocks")
        .agg(F.sum("patients").alias("recipients"))
        .withColumn("class", array_append("pool", col("activated_flag").cast("string")))
    )
    return join_lookup(donors, classes, ["pool"]).withColumn(
        "block", pmod(xxhash64("label"), "blocks")
    )


def _explode_donor_pools(match_key: Column) -> Column:
    """Explode the match key into one row per prefix: the exact-match pool and every broader pool containing it."""
    return explode(
        array(
            *(
                F.slice(match_key, 1, n_matched + 1)
                for n_matched in range(len(_MATCH_COLUMNS) + 1)
            )
        )
    )


def _draw_imputed_counts(donors: DataFrame, n_imputations: int, seed: int) -> DataFrame:
    """Add ``counts``: the number of the class's recipients assigned to the label in each imputation.

    Recipients are allocated to blocks of labels first, then within each block. This has the same distribution as
    a single draw, and no task has to hold more than one block.
    """
    blocks = donors.groupBy("class", "block").agg(
        F.sum("donors").alias("donors"),
        array_repeat(F.max("recipients"), n_imputations).alias("counts"),
    )
    block_counts = _split_counts(blocks, ["class"], "block", seed).select(
        "class", "block", "counts"
    )
    labels = donors.select(
        "class", "block", "dimension", "activated_flag", "label", "donors"
    )
    return _split_counts(
        labels.join(block_counts, ["class", "block"]), ["class", "block"], "label", seed
    )


def _split_counts(
    df: DataFrame, group_cols: Sequence[str], category_col: str, seed: int
) -> DataFrame:
    """Split each group's ``counts`` across its rows using a Dirichlet-multinomial draw weighted by ``donors``."""

    def sample_counts(table: pa.Table) -> pa.Table:
        if len(table) == 1:
            return table
        table = table.sort_by(category_col)
        rng = np.random.default_rng(table["seed"][0].as_py() % 2**64)
        totals = table["counts"][0].as_py()
        samples = rng.multinomial(
            totals, rng.dirichlet(table["donors"].to_numpy(), len(totals))
        )
        field = table.schema.field("counts")
        return table.set_column(
            table.column_names.index("counts"),
            field,
            pa.array(list(samples.T), field.type),
        )

    # Seed per group so that draws are deterministic regardless of partitioning or recomputation.
    seeded = df.withColumn("seed", xxhash64(lit(seed), *group_cols))
    return seeded.groupBy(*group_cols).applyInArrow(sample_counts, seeded.schema)


def _pool_imputations(completed: DataFrame, n_imputations: int) -> DataFrame:
    rate, size = col("rate"), col("size")
    pooled = completed.groupBy(
        "dimension", "label", "observed_patients", "observed_activated"
    ).agg(
        avg(size).alias("size"),
        avg(rate).alias("rate"),
        avg(rate * (1 - rate) / size).alias("within"),
        ((1 + 1 / n_imputations) * var_samp(rate)).alias("between"),
    )
    variance = col("within") + col("between")
    missing_info = col("missing_information")
    pooled = pooled.withColumn(
        "missing_information", zeroifnull(try_divide("between", variance))
    )
    # A Wilson interval on the effective sample size stays within [0, 1], even for small groups.
    effective_size = size * (1 - missing_info)
    low, high = wilson_interval(rate * effective_size, effective_size, col("t"))
    return pooled.withColumn(
        "t", t_critical(missing_info**2 / (n_imputations - 1))
    ).select(
        "dimension",
        "label",
        "observed_patients",
        (col("observed_activated") / col("observed_patients")).alias("observed_rate"),
        size.alias("patients"),
        rate.alias("activation_rate"),
        sqrt(variance).alias("standard_error"),
        low.alias("rate_low"),
        high.alias("rate_high"),
        missing_info,
    )


REPORTS = (imputed_activation_rates,)
