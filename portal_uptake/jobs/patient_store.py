"""A persisted table of cleaned patients, with upserts from subsequent extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portal_uptake.operators.joins import semi_join
from portal_uptake.plans.history import (
    as_base_versions,
    clean_updates,
    is_valid_update,
    latest_versions,
)
from portal_uptake.session import materialize
from portal_uptake.sources.stored_tables import BatchStore, MergeOnReadTable


class PatientStore:
    """Stores the latest version of each patient.

    Precedence depends only on ``extracted_at`` and ``source_order``, so a late-arriving row never overwrites a
    newer one, and the result is independent of batch order, batch boundaries and redelivered rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergeOnReadTable(spark, f"{path}/patients", _merge_versions)
        self._quarantine = BatchStore(spark, f"{path}/quarantine")

    def create_once(self, patients: DataFrame) -> None:
        """Create the table from cleaned patients if it does not exist."""
        self._table.create_once(as_base_versions(patients))

    def merge(self, batch_no: int, update_rows: DataFrame) -> None:
        """Upsert a batch of conformed update rows. Rows missing an id or timestamp are quarantined."""
        if self._table.needs(batch_no):
            self._quarantine.write_once(
                batch_no, update_rows.filter(~is_valid_update())
            )
            self._table.apply(batch_no, latest_versions(clean_updates(update_rows)))

    def preview(self, update_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the before and after rows for the patients in a batch, without applying the merge."""
        updates = materialize(latest_versions(clean_updates(update_rows)))
        before = materialize(
            self._table.read(lambda df: semi_join(df, updates.select("patient_id")))
        )
        return before, latest_versions(before.unionByName(updates))

    def read(self) -> DataFrame:
        """Return the ten cleaned columns plus ``extracted_at``, which is null for base rows."""
        return self._table.read().drop("source_order")

    def read_quarantine(self) -> DataFrame | None:
        return self._quarantine.read()


def _merge_versions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    # For small change sets, Spark broadcasts the changed ids, so unchanged patients are not shuffled.
    changed_ids = changes.select("patient_id")
    candidate_versions = stored.join(
        changed_ids, "patient_id", "left_semi"
    ).unionByName(changes)
    return stored.join(changed_ids, "patient_id", "left_anti").unionByName(
        latest_versions(candidate_versions)
    )
