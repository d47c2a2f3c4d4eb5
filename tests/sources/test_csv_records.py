"""Test the parallel CSV reader against Python's csv module, using synthetic edge-case data."""

import csv
import gzip
import io
import random
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import array, col, spark_partition_id

from portal_uptake.functions.csv_text import count_fields, unescape_field, parse_record
from portal_uptake.session import temporary_settings
from portal_uptake.sources.csv_records import CsvFiles
from tests.support import assert_same_rows

CSV_FRAGMENTS = [
    "a",
    "é",
    "\U0001f600",
    " ",
    ",",
    '"',
    '""',
    "\\",
    "\n",
    "\n\n",
    "\r\n",
    '",\n"',
    "long " * 30,
]
# Characters with special meaning in Spark's CSV parser.
CSV_FRAGMENTS += ["\x00", "\uffff", "\ufffe", "\ufffef", "#"]


def random_csv(rng, num_records):
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    for _ in range(num_records):
        buffer.write(line_ending * rng.choice([0, 0, 0, 2]))
        writer.writerow(
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(4)))
            for _ in range(rng.randint(1, 4))
        )
    return buffer.getvalue()


def parse_csv_text(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def get_file_name(uri):
    return unquote(uri.rpartition("/")[2])


def collect_records(files):
    """Collect all records as (file name, record number, fields) tuples."""
    file_names = {file.file_no: get_file_name(file.name) for file in files.files}
    record = parse_record(col("text"), "a string, b string, c string, d string")
    fields = array(*(unescape_field(record[name]) for name in "abcd"))
    records = (
        files.read()
        .records.select("file_no", "record_no", fields, count_fields(col("text")))
        .collect()
    )
    return [
        (file_names[file_no], i, [field or "" for field in row[:width]])
        for file_no, i, row, width in records
    ]


@pytest.mark.parametrize(
    "variant",
    [
        {},
        {"spark.sql.files.maxPartitionBytes": "400"},
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.codegen.wholeStage": "false",
        },
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        },
    ],
    ids=[
        "whole files",
        "tiny splits",
        "splits packed into tasks",
        "no generated stages",
        "tiny batches",
    ],
)
def test_records_are_independent_of_split_boundaries(spark, tmp_path, variant):
    rng = random.Random(len(str(variant)))
    contents = {
        f"{i}.csv": random_csv(rng, count)
        for i, count in enumerate([260, 40, 9, 3, 2, 1, 0] + [4] * 9)
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode(rng.choice(["utf-8", "utf-8-sig"])))
    tables = {name: parse_csv_text(text) or [[]] for name, text in contents.items()}
    expected = [
        (name, i, record)
        for name, table in tables.items()
        for i, record in enumerate(table)
        if i
    ]

    with temporary_settings(spark, variant):
        files = CsvFiles(spark, tmp_path)
        assert_same_rows(collect_records(files), expected)
        result = files.read()
    assert not result.unclosed and len(files.files) == len(contents)
    for file in files.files:
        assert (
            files.first_records(file, 30)
            == parse_csv_text(contents[get_file_name(file.name)])[:30]
        )
        assert (
            result.counts.get(file.file_no, 0)
            == len(tables[get_file_name(file.name)]) - 1
        )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text("a,b\n" + '1,"two\nlines"\n3,4\n' * 2000)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        records_df = CsvFiles(spark, tmp_path).read().records
        partition_ids = [
            partition_id
            for (partition_id,) in records_df.select(spark_partition_id()).collect()
        ]
    assert (
        len(partition_ids) == 4000
        and max(map(partition_ids.count, set(partition_ids))) < 600
    )


def test_reads_multipart_and_compressed_files(spark, tmp_path):
    lines = ['"a\n', 'b",c\n'] + [
        line for i in range(6) for line in (f'{i},"x\n', 'y"\n')
    ]
    (tmp_path / "cut up é.csv.parts").mkdir()
    for i, line in enumerate(lines):
        (tmp_path / "cut up é.csv.parts" / f"piece{i}").write_text(line)
    (tmp_path / "100%.csv.gz").write_bytes(gzip.compress("".join(lines).encode()))

    files = CsvFiles(spark, tmp_path)
    expected = [
        (name, i + 1, [str(i), "x\ny"])
        for name in ("cut up é.csv", "100%.csv.gz")
        for i in range(6)
    ]
    assert_same_rows(collect_records(files), expected)
    assert [files.first_records(file, 1) for file in files.files] == [
        [["a\nb", "c"]]
    ] * 2


@pytest.mark.parametrize("split_bytes", [9, 25, 60, 10_000])
def test_embedded_and_trailing_quotes_in_unquoted_fields_are_literal(
    spark, tmp_path, split_bytes
):
    text = 'id,note\n1,"called,\nno answer\ntwice"\n2,height 5\'11"\n3,5" tall\n4,a"",b","c\n"\n5, "x\n6,O"Neil\n'
    (tmp_path / "a.csv").write_text(text)
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        actual = collect_records(CsvFiles(spark, tmp_path))
    assert (
        sorted(actual)
        == [("a.csv", i, record) for i, record in enumerate(parse_csv_text(text)) if i]
        and len(actual) == 6
    )


def test_file_with_unclosed_quote_yields_no_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n1,x\n2,"never closed\n3,y\n')
    (tmp_path / "b.csv").write_text("id,note\n4,z\n")
    files = CsvFiles(spark, tmp_path)
    assert files.read().unclosed == {1} and collect_records(files) == [
        ("b.csv", 1, ["4", "z"])
    ]


@pytest.mark.parametrize("split_bytes", ["700k", "3m", "64m"])
def test_large_multiline_field_stays_in_one_record(spark, tmp_path, split_bytes):
    note = ("x" * 999 + "\n") * 10_000
    (tmp_path / "a.csv").write_text(f'id,note\n1,"{note}"\n2,short\n')
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert sorted(collect_records(CsvFiles(spark, tmp_path))) == [
            ("a.csv", 1, ["1", note]),
            ("a.csv", 2, ["2", "short"]),
        ]


def test_both_passes_use_same_splits_without_changing_session_config(spark, tmp_path):
    (tmp_path / "file.csv").write_text("a\n" * 500)
    original_conf = spark.conf.getAll
    records_df = CsvFiles(spark, tmp_path).read().records
    assert spark.conf.getAll == original_conf and records_df.sparkSession is spark
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert sorted(row.record_no for row in records_df.collect()) == list(
            range(1, 500)
        )
