"""Data quality reports explaining encounters that the patient master drops, double-counts or misdates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    lit,
    lower,
    nullif,
    regexp_replace,
    when,
    zeroifnull,
)

from portal_uptake.functions.dates import month_start, parse_date
from portal_uptake.operators.components import connected_components
from portal_uptake.operators.joins import Lookup, join_lookup
from portal_uptake.plans.encounters import (
    load_encounters,
    load_encounters_without_dates,
    aggregate_by_patient,
)
from portal_uptake.plans.patients import get_distinct_patient_ids
from portal_uptake.session import materialize
from portal_uptake.sources.tables import read_patient_rows

LATE_AFTER_DAYS = 30


def loose_id(patient_id: Column) -> Column:
    """Normalize an id to ignore spreadsheet changes (case, trailing ``.0``, leading zeros). Return null if empty."""
    return nullif(regexp_replace(lower(patient_id), r"\A0+|\.0\z", ""), lit(""))


def find_orphan_ids(encounters: DataFrame, patient_ids: DataFrame) -> DataFrame:
    """Return totals for ids with no patient record, suggesting a patient if exactly one matches the normalized id."""
    return _find_orphan_totals(aggregate_by_patient(encounters), patient_ids)


def _find_orphan_totals(totals: DataFrame, patient_ids: DataFrame) -> DataFrame:
    normalized_id = loose_id(col("patient_id"))
    match_candidates = patient_ids.groupBy(normalized_id.alias("loose_id")).agg(
        F.count("*").alias("candidates"), F.min("patient_id").alias("candidate")
    )
    return (
        _flag_known_patients(totals, patient_ids)
        .filter(~col("listed"))
        .join(match_candidates, normalized_id == col("loose_id"), "left")
        .select(
            "patient_id",
            "row_count",
            "encounter_count",
            "last_encounter_date",
            zeroifnull("candidates").alias("candidates"),
            when(col("candidates") == 1, col("candidate")).alias("likely_patient_id"),
        )
    )


def find_repeated_keys(encounters: DataFrame) -> DataFrame:
    """Find duplicate encounter keys and classify each as a resend, a patient conflict or a date conflict.

    A key-only count finds the duplicates first, so the distinct counts run only on their rows.
    """
    keyed_rows = encounters.filter(col("encounter_key").isNotNull())
    keyed_rows = keyed_rows.select(
        "encounter_key", "source_order", "patient_id", "enc_date"
    )
    duplicate_kind = (
        when(col("patient_ids") > 1, "several patients")
        .when(col("dates") > 1, "several dates")
        .otherwise("resent")
    )
    duplicate_keys = _find_duplicate_keys(keyed_rows)
    return (
        Lookup.of(duplicate_keys.drop("rows"))
        .join_to(keyed_rows, ["encounter_key"], "left_semi", key_counts=duplicate_keys)
        .groupBy("encounter_key")
        .agg(
            F.count("*").alias("row_count"),
            F.min("source_order").alias("first_source_order"),
            count_distinct("patient_id").alias("patient_ids"),
            count_distinct("enc_date").alias("dates"),
        )
        .withColumn("kind", duplicate_kind)
    )


def reconcile_encounters(encounters: DataFrame, patient_ids: DataFrame) -> DataFrame:
    """Count rows per ``received_at`` month in mutually exclusive categories, plus undated and late-arriving rows."""
    arrival_lag_days = datediff(
        col("received_at").cast("date"), col("enc_date").cast("date")
    )
    # Pre-aggregate to one row per id and month so that catch-all ids cannot skew the join.
    monthly_counts = encounters.groupBy(
        month_start(col("received_at")).alias("received_month"), "patient_id"
    ).agg(
        F.count("*").alias("rows"),
        count_if("counted").alias("counted"),
        count_if(col("enc_date").isNull()).alias("undated"),
        count_if(arrival_lag_days > LATE_AFTER_DAYS).alias("late"),
    )
    row_count = col("rows")
    is_null_id = col("patient_id").isNull()
    is_known_patient = col("listed")

    def sum_if(count: Column, condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    return (
        _flag_known_patients(monthly_counts, patient_ids)
        .groupBy("received_month")
        .agg(
            F.sum(row_count).alias("rows_read"),
            sum_if(row_count, is_null_id).alias("null_id_rows"),
            sum_if(row_count, ~is_null_id & ~is_known_patient).alias("orphan_rows"),
            sum_if(row_count - col("counted"), is_known_patient).alias("keyless_rows"),
            sum_if(col("counted"), is_known_patient).alias("counted_rows"),
            F.sum("undated").alias("undated_rows"),
            F.sum("late").alias("late_rows"),
        )
    )


def find_recoverable_dates(encounters: DataFrame, patient_ids: DataFrame) -> DataFrame:
    """Find patients whose latest date would be later if unparsed dates were retried with all supported formats."""
    fallback_date = when(col("enc_date").isNull(), parse_date(col("date_text")))
    latest = col("last_encounter_date")
    latest_recovered = col("recovered_date")
    return (
        encounters.withColumn("recovered", fallback_date)
        .groupBy("patient_id")
        .agg(
            F.max("enc_date").alias("last_encounter_date"),
            F.max("recovered").alias("recovered_date"),
            F.count("recovered").alias("recovered_rows"),
        )
        .filter(
            latest_recovered.isNotNull()
            & (latest.isNull() | (latest_recovered > latest))
        )
        .join(patient_ids, "patient_id")
    )


def repair_totals(encounters: DataFrame, patient_ids: DataFrame) -> DataFrame:
    """Return patients whose totals change after remapping malformed ids, deduplicating keys and trying all date formats."""
    totals_by_id = materialize(aggregate_by_patient(encounters))
    id_mapping = (
        _find_orphan_totals(totals_by_id, patient_ids)
        .select("patient_id", "likely_patient_id")
        .dropna()
    )
    rows = encounters.select(
        "source_order", "patient_id", "encounter_key", "enc_date", "date_text"
    )
    rows = rows.filter(col("patient_id").isNotNull())
    has_original_id = col("likely_patient_id").isNull()
    # Grouping by key first distributes a catch-all id's distinct count across all tasks.
    totals_by_key = (
        join_lookup(
            rows,
            id_mapping,
            ["patient_id"],
            "left",
            totals_by_id.withColumnRenamed("row_count", "rows"),
        )
        .groupBy(
            coalesce("likely_patient_id", "patient_id").alias("patient_id"),
            "encounter_key",
        )
        .agg(
            F.count(when(has_original_id, col("encounter_key"))).alias("counted"),
            F.max(when(has_original_id, col("enc_date"))).alias("strict_date"),
            F.max(coalesce("enc_date", parse_date(col("date_text")))).alias("any_date"),
        )
    )
    totals = totals_by_key.groupBy("patient_id").agg(
        F.sum("counted").alias("encounter_count"),
        F.count("encounter_key").alias("repaired_count"),
        F.max("strict_date").alias("last_encounter_date"),
        F.max("any_date").alias("repaired_date"),
    )
    is_same_date = col("last_encounter_date").eqNullSafe(col("repaired_date"))
    changed_totals = totals.filter(
        (col("encounter_count") != col("repaired_count")) | ~is_same_date
    )
    return changed_totals.join(patient_ids, "patient_id")


def link_ids(encounters: DataFrame) -> DataFrame:
    """Group patient ids into connected components, linked transitively by shared encounter keys.

    Each id that shares a key is linked only to that key's minimum id. This gives the same components as
    linking all pairs, with one edge per id.
    """
    keyed_rows = encounters.select(
        "encounter_key", "patient_id", "source_order"
    ).dropna()
    # Only duplicate keys can link ids, so unique keys are reduced to a count per id.
    duplicate_keys = _find_duplicate_keys(keyed_rows)
    duplicate_lookup = Lookup.of(
        duplicate_keys.selectExpr("encounter_key", "encounter_key AS repeated_key")
    )
    flagged_rows = duplicate_lookup.join_to(
        keyed_rows, ["encounter_key"], "left", key_counts=duplicate_keys
    )
    id_key_counts = materialize(
        flagged_rows.groupBy("patient_id", "repeated_key").count()
    )
    duplicates = id_key_counts.filter(col("repeated_key").isNotNull())
    min_id_per_key = duplicates.groupBy("repeated_key").agg(
        F.min("patient_id").alias("a")
    )
    links = join_lookup(duplicates, min_id_per_key, ["repeated_key"]).select(
        "a", col("patient_id").alias("b")
    )
    edges = links.filter(col("a") != col("b")).distinct()

    # All ids that share a key are in the same component, so count the key once, under its minimum id.
    deduplicated_key_counts = links.filter(col("a") == col("b")).select("a", lit(1))
    unique_key_counts = id_key_counts.filter(col("repeated_key").isNull()).select(
        "patient_id", "count"
    )
    keys_per_node = (
        unique_key_counts.union(deduplicated_key_counts)
        .toDF("node", "keys")
        .groupBy("node")
        .agg(F.sum("keys").alias("keys"))
    )
    nodes = materialize(connected_components(edges).join(keys_per_node, "node", "left"))
    component_totals = nodes.groupBy("component").agg(
        F.min("node").alias("family_id"),
        F.count("*").alias("family_size"),
        F.sum("keys").alias("family_encounters"),
    )
    return join_lookup(nodes, component_totals, ["component"]).select(
        col("node").alias("patient_id"), "family_id", "family_size", "family_encounters"
    )


def orphan_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids whose encounters the master drops for having no patient record, with the likely patient match."""
    return find_orphan_ids(
        load_encounters(spark, data_dir), _load_patient_ids(spark, data_dir)
    )


def repeated_encounter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate encounter keys, which inflate the encounter counts."""
    return find_repeated_keys(load_encounters(spark, data_dir))


def encounter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many encounter rows the master counts or drops, by load month and drop reason."""
    return reconcile_encounters(
        load_encounters(spark, data_dir, "received_at"),
        _load_patient_ids(spark, data_dir),
    )


def date_format_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patients whose latest encounter date is too early or null because the extract mixes date formats."""
    return find_recoverable_dates(
        load_encounters(spark, data_dir), _load_patient_ids(spark, data_dir)
    )


def repaired_encounter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the combined effect of resends, malformed ids and mixed date formats on each affected patient's totals."""
    return repair_totals(
        load_encounters(spark, data_dir), _load_patient_ids(spark, data_dir)
    )


def linked_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patient ids that share encounter keys and therefore probably belong to the same person."""
    return link_ids(load_encounters_without_dates(spark, data_dir))


def _find_duplicate_keys(keyed_rows: DataFrame) -> DataFrame:
    return materialize(
        keyed_rows.groupBy("encounter_key")
        .agg(F.count("*").alias("rows"))
        .filter(col("rows") > 1)
    )


def _flag_known_patients(totals: DataFrame, patient_ids: DataFrame) -> DataFrame:
    # Spark would push a semi- or anti-join below the aggregate, sending all rows of a catch-all id to one task.
    flagged_totals = totals.join(
        patient_ids.withColumn("listed", lit(True)), "patient_id", "left"
    )
    return flagged_totals.fillna({"listed": False})


def _load_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_patient_ids(read_patient_rows(spark, data_dir))


REPORTS = (
    orphan_encounters,
    repeated_encounter_keys,
    encounter_reconciliation,
    date_format_loss,
    repaired_encounter_totals,
    linked_patient_ids,
)
