"""Small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row place size group block words lines spans shard slot page host kept n_tokens window rows col".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, adding ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def read_sample_rows(sample_dir, table="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{sample_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def random_text(seed, num_words):
    """Generate random words, so that texts with different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghiklmnoprstuéñ", k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").translate(_ASCII_LOWER))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\nthree\n\nthree\n",
    "no\u00a0break\u2028line\u0085next\x1cfield\u200bzero \x00 nul",
    "ΟΔΟΣ İstanbul ǅ ẞ e\u0301 \u0301alone 한국어 \u1112\u1161\u11ab 日本語 👩\u200d👩\u200d👧 \U0010ffff",
    "it's we'll I'M 'tis 12345 ½ ² #$%&|<> </w> a</w>",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "a" * 3000,
    "ab " * 1500,
    random_text("long", 30_000),
]
EDGE_CASE_ROWS = list(enumerate(EDGE_CASE_TEXTS, start=-2))
# A duplicate row, a duplicate id and a null id.
EDGE_CASE_ID_ROWS = [(2**62, random_text("twice", 60))] * 2 + [
    (3, random_text("other", 60)),
    (None, random_text("no id", 60)),
]


def deduplicate_by_id(rows):
    """Return one row per non-null id, keeping the row whose text sorts first."""
    sorted_rows = sorted(
        rows,
        key=lambda row: (row[1] is not None, (row[1] or "").encode()),
        reverse=True,
    )
    return sorted(
        {doc_id: text for doc_id, text in sorted_rows if doc_id is not None}.items()
    )
