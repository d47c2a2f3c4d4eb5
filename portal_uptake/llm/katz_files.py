"""Save and load trained Katz models, so that later runs can score other corpora."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import SparkSession

from portal_uptake.llm.katz import KatzModel, NgramLevel
from portal_uptake.llm.packed_tables import PackedTable
from portal_uptake.sources import files

_METADATA_FILE = "model.json"


def save_model(model: KatzModel, model_dir: str) -> None:
    """Write the model's tables as Parquet to a new directory. Metadata is written last, as a completion marker."""

    def save_table(table: PackedTable, name: str) -> dict[str, object]:
        table.parts.write.parquet(f"{model_dir}/{name}")
        return {
            "name": name,
            "partitions": table.partitions,
            "value_columns": table.value_columns,
        }

    metadata = {
        "tokens": model.tokens,
        "distinct_tokens": model.distinct_tokens,
        "word_ids": save_table(model.word_ids, "word_ids"),
        "levels": [
            {
                "counts": save_table(level.counts, f"counts_{length}"),
                "discounts": level.discounts.tolist(),
                "contexts": save_table(level.contexts, f"contexts_{length}"),
            }
            for length, level in enumerate(model.levels, start=1)
        ],
    }
    files.write_text(
        model.word_ids.parts.sparkSession,
        f"{model_dir}/{_METADATA_FILE}",
        json.dumps(metadata, indent=2),
    )


def load_model(spark: SparkSession, model_dir: str) -> KatzModel:
    metadata_json = files.read_text(spark, f"{model_dir}/{_METADATA_FILE}")
    if metadata_json is None:
        raise FileNotFoundError(f"There is no complete model in {model_dir}.")

    def load_table(name: str, partitions: int, value_columns: int) -> PackedTable:
        return PackedTable(
            spark.read.parquet(f"{model_dir}/{name}"), partitions, value_columns
        )

    metadata = json.loads(metadata_json)
    levels = [
        NgramLevel(
            load_table(**level["counts"]),
            np.array(level["discounts"]),
            load_table(**level["contexts"]),
        )
        for level in metadata["levels"]
    ]
    return KatzModel(
        load_table(**metadata["word_ids"]),
        levels,
        metadata["tokens"],
        metadata["distinct_tokens"],
    )
