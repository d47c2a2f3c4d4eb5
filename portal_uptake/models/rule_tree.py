"""Fit a small regression tree to derive interpretable demographic rules for high and low activation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    least,
    lit,
    sort_array,
    try_divide,
    when,
)

from portal_uptake.columns import DEMOGRAPHICS
from portal_uptake.operators.joins import join_lookup
from portal_uptake.operators.numbering import number_rows
from portal_uptake.plans.groups import (
    activation_rate,
    explode_dimensions,
    count_cells,
    summed_counts,
)
from portal_uptake.plans.patients import load_patients
from portal_uptake.session import store

# Maps each dimension to the output column that lists a rule's labels.
_LABEL_LIST_COLUMNS = dict(
    zip(
        DEMOGRAPHICS,
        ("birth_year_bins", "omb_races", "omb_ethnicities", "smoking_groups", "sexes"),
    )
)


def learn_rules(
    patients: DataFrame, max_rules: int = 8, min_percent: int = 1
) -> DataFrame:
    """Greedily split patients into at most ``max_rules`` leaves, each with at least ``min_percent`` of the total.

    Each rule lists its patients' labels for the dimensions it was split on. A null list matches any label.
    """
    cells = store(count_cells(patients, DEMOGRAPHICS).withColumn("leaf", lit(0)))
    total_patients = cells.agg(F.sum("patients")).first()[0] or 0
    leaf_dimensions: list[set[str]] = [set()]
    while len(leaf_dimensions) < max_rules:
        labels = explode_dimensions(
            cells, DEMOGRAPHICS, ["leaf", "patients", "activated"]
        )
        labels = (
            labels.groupBy("leaf", "dimension", "label")
            .agg(*summed_counts())
            .select("*", activation_rate())
        )
        split = _find_best_split(
            labels, min_size=max(total_patients * min_percent / 100, 1)
        )
        if split is None:
            break
        within_threshold = col("activation_rate") <= split.activation_rate
        in_new_leaf = (
            within_threshold if split.label is None else col("label") == split.label
        )
        reassigned = labels.filter(
            (col("leaf") == split.leaf)
            & (col("dimension") == split.dimension)
            & in_new_leaf
        )
        reassigned = reassigned.select(
            "leaf",
            col("label").alias(split.dimension),
            lit(len(leaf_dimensions)).alias("new_leaf"),
        )
        cells = join_lookup(cells, reassigned, ["leaf", split.dimension], "left")
        cells = store(
            cells.withColumn("leaf", coalesce("new_leaf", "leaf")).drop("new_leaf")
        )
        leaf_dimensions[split.leaf].add(split.dimension)
        leaf_dimensions.append(set(leaf_dimensions[split.leaf]))

    def collect_rule_labels(dimension: str) -> Column:
        is_restricted = col("leaf").isin(
            [leaf for leaf, dims in enumerate(leaf_dimensions) if dimension in dims]
        )
        labels = sort_array(collect_set(when(is_restricted, col(dimension))))
        return when(is_restricted, labels).alias(_LABEL_LIST_COLUMNS[dimension])

    rules = cells.groupBy("leaf").agg(
        *map(collect_rule_labels, DEMOGRAPHICS), *summed_counts()
    )
    ranked = number_rows(
        rules.select("*", activation_rate()),
        [desc("activation_rate"), "leaf"],
        "rule_no",
    )
    return ranked.select(
        col("rule_no").cast("int"),
        *_LABEL_LIST_COLUMNS.values(),
        "patients",
        "activation_rate",
    )


def activation_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to eight demographic rules that split patients into high- and low-activation groups."""
    return learn_rules(load_patients(spark, data_dir))


def _find_best_split(label_stats: DataFrame, min_size: float) -> Row | None:
    """Return the ``leaf`` and ``dimension`` split that most reduces squared error, or None if none does.

    A split separates either a single ``label`` or, when ``label`` is null, all labels at or below an
    ``activation_rate`` threshold. The optimal subset is always a threshold split, but ``min_size`` can exclude it.
    All labels are scored, including rare ones. Labels with equal rates are pre-aggregated, so each window
    partition contains only distinct rates: at most about n^(2/3) for n patients.
    """
    dimension_window = Window.partitionBy("leaf", "dimension")
    cumulative_window = dimension_window.orderBy("activation_rate")
    rate_counts = label_stats.groupBy("leaf", "dimension", "activation_rate").agg(
        *summed_counts()
    )
    cumulative_counts = rate_counts.withColumns(
        {
            name: F.sum(name).over(cumulative_window)
            for name in ("patients", "activated")
        }
    )
    # One row per leaf and dimension.
    leaf_totals = (
        rate_counts.groupBy("leaf", "dimension")
        .agg(*summed_counts())
        .toDF("leaf", "dimension", "size", "all_activated")
    )
    left_size = col("patients")
    right_size = col("size") - col("patients")
    rate_diff = col("activated") / left_size - try_divide(
        col("all_activated") - col("activated"), right_size
    )
    return (
        cumulative_counts.unionByName(label_stats, allowMissingColumns=True)
        .join(broadcast(leaf_totals), ["leaf", "dimension"])
        .withColumn("gain", rate_diff**2 * left_size * right_size / col("size"))
        .filter((least(left_size, right_size) >= min_size) & (col("gain") > 0))
        .orderBy(desc("gain"), "leaf", "dimension", "activation_rate", "label")
        .first()
    )


REPORTS = (activation_rule_tree,)
