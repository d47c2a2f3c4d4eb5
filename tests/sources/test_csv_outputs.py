import csv
from datetime import datetime

import pytest
from pyspark.sql.functions import desc

from portal_uptake.sources.csv_outputs import (
    read_csv_output,
    write_sorted_file,
    write_table,
)
from tests.support import assert_same_rows

EDGE_CASE_VALUES = [
    "007",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "NA",
    "#é",
]


def test_values_round_trip_through_spark_and_python_readers(spark, tmp_path):
    rows = [
        (text, datetime(2024, 3, 10, 2, 30, 0, i))
        for i, text in enumerate(EDGE_CASE_VALUES)
    ] + [(None, None)]
    df = spark.createDataFrame(rows, "text string, moment timestamp_ntz")
    write_table(df, str(tmp_path))
    assert_same_rows(read_csv_output(spark, str(tmp_path), df.schema).collect(), rows)

    texts = []
    for part_file in tmp_path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            texts += [record["text"] for record in csv.DictReader(csv_file)]
    assert sorted(texts) == sorted([*EDGE_CASE_VALUES, ""])


def test_write_sorted_file_overwrites_existing_parts_with_single_file(spark, tmp_path):
    write_table(spark.range(100, 200), str(tmp_path))
    write_sorted_file(spark.range(20), str(tmp_path), [desc("id")])
    (part_file,) = tmp_path.glob("*.csv")
    assert part_file.read_text().split() == ["id", *map(str, reversed(range(20)))]


@pytest.mark.parametrize("target", ["", "patients.csv"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "patients.csv").write_text("precious")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "patients.csv").read_text() == "precious"
