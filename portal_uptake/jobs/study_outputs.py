"""Read the outputs of a completed study run for downstream processing and control totals."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from portal_uptake.columns import CLEAN_COLUMNS
from portal_uptake.jobs.file_report import FILE_REPORT, FILE_REPORT_SCHEMA
from portal_uptake.jobs.study import STATUS_FILE
from portal_uptake.operators.numbering import row_index_in_task
from portal_uptake.plans.summaries import STUDY_SUMMARIES
from portal_uptake.sources import files
from portal_uptake.sources.csv_outputs import read_csv_output

# Data types of the non-string output columns.
_TYPES = {
    "activated_flag": "int",
    "encounter_count": "bigint",
    "last_encounter_date": "timestamp_ntz",
    "n": "bigint",
    "activation_rate": "double",
}


class IncompleteRunError(RuntimeError):
    """Raised when a run is not marked complete, so its outputs may be partial or mixed with another run's."""


class StudyOutputs:
    """Reader for the five output tables in a directory whose latest run completed."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        status = json.loads(
            files.read_text(spark, f"{output_dir}/{STATUS_FILE}") or "{}"
        )
        if status.get("state") != "complete":
            raise IncompleteRunError(
                f"No study run has finished in {output_dir}; start it again."
            )
        self.spark = spark
        self.output_dir = output_dir
        self.columns = {
            "patients_clean": list(CLEAN_COLUMNS),
            "patient_master": status["master_columns"],
            **{
                name: [dimension, "n", "activation_rate"]
                for name, dimension in STUDY_SUMMARIES.items()
            },
        }

    def read(self, name: str) -> DataFrame:
        """Read one output with its schema. CSV cannot distinguish the id ``''`` from null, so both are read as null."""
        schema = ", ".join(
            f"{column} {_TYPES.get(column, 'string')}" for column in self.columns[name]
        )
        return read_csv_output(self.spark, f"{self.output_dir}/{name}", schema)

    def summaries(self) -> DataFrame:
        """Union the three summaries, adding each row's ``position`` in its file."""
        dfs = (
            self.read(name).select(
                lit(name).alias("summary"),
                col(dimension).alias("label"),
                "n",
                "activation_rate",
                (row_index_in_task() + 1).cast("int").alias("position"),
            )
            for name, dimension in STUDY_SUMMARIES.items()
        )
        return reduce(DataFrame.unionByName, dfs)

    def file_report(self) -> DataFrame:
        """Return the processing outcome of each input file. See ``FileOutcome`` for the columns."""
        return read_csv_output(
            self.spark, f"{self.output_dir}/{FILE_REPORT}", FILE_REPORT_SCHEMA
        )

    def control_totals(self) -> DataFrame:
        """Compute each output's row count, column count and control column sum from the written files."""
        return reduce(DataFrame.unionByName, map(self._measure, self.columns))

    def _measure(self, name: str) -> DataFrame:
        df = read_csv_output(self.spark, f"{self.output_dir}/{name}")
        control_col = next(
            column
            for column in ("n", "encounter_count", "activated_flag")
            if column in df.columns
        )
        return df.agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            zeroifnull(F.sum(col(control_col).cast("bigint"))).alias("control_total"),
        )
