"""Audit a delivery of CSV files before it is used in a study run."""

from __future__ import annotations

from pyspark.sql import SparkSession

from portal_uptake.plans.label_quality import compute_source_drift
from portal_uptake.session import create_local_dataframe
from portal_uptake.sources.csv_outputs import write_table
from portal_uptake.sources.deliveries import Delivery, DeliveryTotals
from portal_uptake.sources.layouts import PATIENTS, Layout


def audit_delivery(
    spark: SparkSession, path: str, layout: Layout, output_dir: str
) -> DeliveryTotals:
    """Write ``header_matches`` and ``file_audit`` as CSV, plus ``file_drift`` for patient files."""
    delivery = Delivery.open(spark, path, layout)
    delivery.log_problems()
    write_table(delivery.header_matches(), f"{output_dir}/header_matches")
    write_table(delivery.audit(), f"{output_dir}/file_audit")
    if layout.name == PATIENTS.name:
        drift = compute_source_drift(delivery.rows(), "file_no")
        file_names = create_local_dataframe(
            spark,
            [(file.file_no, file.name) for file in delivery.files],
            "file_no long, file string",
        )
        write_table(file_names.join(drift, "file_no"), f"{output_dir}/file_drift")
    return delivery.totals
