"""Raking (iterative proportional fitting) to weight portal users to the overall patient population."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from portal_uptake.operators.joins import Lookup, fits_broadcast, join_lookup
from portal_uptake.plans.groups import count_cells
from portal_uptake.plans.patients import load_patients
from portal_uptake.session import materialize, rows_per_task, scratch_tables, store


def rake(patients: DataFrame, dimensions: Sequence[str], sweeps: int) -> DataFrame:
    """Compute a raking ``weight`` for each activated patient.

    Each sweep rescales the weights one dimension at a time, so that each label's weights sum to its patient
    count. Patients with the same labels share a weight, so the sweeps run on aggregated cells: in a single task
    if they fit, and otherwise as one aggregation and join per step.
    """
    patients = materialize(patients.select("patient_id", "activated_flag", *dimensions))
    cells = materialize(count_cells(patients, dimensions))
    run_sweeps = (
        _sweep_in_one_task
        if cells.count() <= rows_per_task(cells.sparkSession)
        else _sweep_with_joins
    )
    weights = (
        run_sweeps(cells, dimensions, sweeps)
        .filter(col("activated") > 0)
        .select(*dimensions, "weight")
    )
    activated = patients.filter(col("activated_flag") == 1)
    return join_lookup(activated, weights, dimensions).select("patient_id", "weight")


def raked_portal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weights that match activated patients to the age, race and sex distributions of all patients."""
    dimensions = ("birth_year_bin", "omb_race", "sex_assigned_at_birth")
    return rake(load_patients(spark, data_dir), dimensions, sweeps=20)


def _sweep_with_joins(
    cells: DataFrame, dimensions: Sequence[str], sweeps: int
) -> DataFrame:
    cells = cells.withColumn("weight", lit(1.0))
    factor = try_divide(F.sum("patients"), F.sum(col("weight") * col("activated")))
    # A dimension's factor table has one row per label in every step, so check its broadcast size only once.
    label_counts = {
        name: materialize(cells.groupBy(name).agg(count("*").alias("rows")))
        for name in dimensions
    }
    is_small = {name: fits_broadcast(label_counts[name]) for name in dimensions}
    with scratch_tables(cells.sparkSession) as scratch:
        for name in list(dimensions) * sweeps:
            factors = cells.groupBy(name).agg(
                coalesce(factor, lit(1.0)).alias("factor")
            )
            joined = Lookup(factors, is_small[name]).join_to(
                cells, [name], key_counts=label_counts[name]
            )
            cells = scratch(
                joined.withColumn("weight", col("weight") * col("factor")).drop(
                    "factor"
                )
            )
        return store(cells)


def _sweep_in_one_task(
    cells: DataFrame, dimensions: Sequence[str], sweeps: int
) -> DataFrame:
    def rake_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_batches = list(batches)
        if not all_batches:
            return
        table = pa.concat_batches(all_batches)
        patients = table["patients"].to_numpy()
        activated = table["activated"].to_numpy()
        label_codes = [
            table[dimension].dictionary_encode().indices.to_numpy()
            for dimension in dimensions
        ]
        weights = np.ones(len(table))
        for codes in label_codes * sweeps:
            target = np.bincount(codes, patients)
            current = np.bincount(codes, weights * activated)
            weights *= np.divide(
                target, current, out=np.ones_like(target), where=current > 0
            )[codes]
        yield table.append_column("weight", pa.array(weights))

    return cells.coalesce(1).mapInArrow(
        rake_partition, cells.withColumn("weight", lit(1.0)).schema
    )


REPORTS = (raked_portal_weights,)
