"""Ingest CSV deliveries into the raw Parquet tables that all reports read.

Each table or daily update partition is published atomically, and existing data is never overwritten.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, localtimestamp

from portal_uptake.sources import files
from portal_uptake.sources.deliveries import Delivery, read_delivery_encounters
from portal_uptake.sources.layouts import PATIENTS, VISITS, Layout
from portal_uptake.sources.tables import table_path

# Raw column names that differ from the study's field names.
_PATIENT_COLUMNS = {
    "patient_id": "durable_key",
    "birth_year_bin": "patient_birth_year_bin",
}
_ENCOUNTER_COLUMNS = {"patient_id": "patient_durable_key", "enc_date": "encounter_date"}


def ingest_patients(
    spark: SparkSession, csv_path: str, data_dir: str, layout: Layout = PATIENTS
) -> None:
    """Create ``patients_raw`` in ``data_dir`` from CSV, recording the input order in ``source_order``."""
    delivery = _open_delivery(spark, csv_path, layout)
    df = (
        delivery.rows()
        .select("source_order", *delivery.supplied_fields)
        .withColumnsRenamed(_PATIENT_COLUMNS)
    )
    write_table_atomically(df, data_dir, table_path(data_dir, "patients_raw"))


def ingest_encounters(
    spark: SparkSession, csv_path: str, data_dir: str, layout: Layout = VISITS
) -> None:
    """Create ``encounters_raw`` in ``data_dir`` from CSV, with the current timestamp as ``received_at``.

    The table always has clinic and type columns. ``source_order`` records the input order, and ``counted`` flags
    the rows that a study run on the same files would count.
    """
    delivery = _open_delivery(spark, csv_path, layout)
    fields = [
        f.name
        for f in layout.fields
        if f.name != "enc_date" or f.name in delivery.supplied_fields
    ]
    df = read_delivery_encounters(delivery).select("source_order", *fields, "counted")
    df = df.withColumnsRenamed(_ENCOUNTER_COLUMNS).withColumn(
        "received_at", localtimestamp()
    )
    write_table_atomically(df, data_dir, table_path(data_dir, "encounters_raw"))


def ingest_updates(
    spark: SparkSession,
    csv_path: str,
    data_dir: str,
    extracted_on: date,
    layout: Layout = PATIENTS,
) -> None:
    """Append a subsequent patient extract to ``patient_updates`` as a new ``extracted_on`` partition."""
    extracted_at = lit(extracted_on).cast("timestamp_ntz").alias("extracted_at")
    df = (
        _open_delivery(spark, csv_path, layout)
        .rows()
        .select("source_order", *layout.field_names, extracted_at)
    )
    partition_path = (
        f"{table_path(data_dir, 'patient_updates')}/extracted_on={extracted_on}"
    )
    write_table_atomically(
        df.withColumnsRenamed(_PATIENT_COLUMNS), data_dir, partition_path
    )


def write_table_atomically(df: DataFrame, data_dir: str, path: str) -> None:
    """Write a new Parquet table to a staging directory in ``data_dir``, then move it to ``path``."""
    if files.exists(df.sparkSession, path):
        raise FileExistsError(f"{path} has been ingested already.")
    staging_path = f"{data_dir}/_incoming-{uuid.uuid4().hex}"
    df.write.parquet(staging_path)
    files.move(df.sparkSession, staging_path, path)


def _open_delivery(spark: SparkSession, csv_path: str, layout: Layout) -> Delivery:
    delivery = Delivery.open(spark, csv_path, layout)
    delivery.require_all_readable()
    return delivery
