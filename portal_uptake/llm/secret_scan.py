"""Secret detection using fixed regex patterns and formats learned from labelled examples."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    length,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from portal_uptake.llm.documents import (
    Columns,
    rows_to_columns,
    split_batches,
    map_blocks,
    select_texts,
    replace_text,
)
from portal_uptake.llm.secret_formats import Automaton, infer_automaton

# Maps each kind to (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
LEARNED_KIND = "format"

# Candidates for scoring: 16 or more token characters, not starting or ending with a dot.
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}"
# Bits per character under a uniform baseline model: 95 printable characters plus the end marker.
_BASELINE_BITS_PER_CHAR = math.log2(96)


class Span(NamedTuple):
    """The code point range [``start``, ``end``) of a secret. Learned-format spans include the format label and score."""

    kind: str
    start: int
    end: int
    format: str | None = None
    bits: float | None = None


@dataclass(frozen=True)
class LearnedFormats:
    """Automata for secret and non-secret strings, keyed by training label."""

    secret: dict[str, Automaton]
    harmless: dict[str, Automaton]

    def score(self, value: str) -> tuple[float, str | None]:
        """Return the score and label of the most likely secret format.

        The score is the log-likelihood ratio, in bits, against the best non-secret model, including the baseline.
        """
        secret_log_probs = (
            (automaton.log2_probability(value), label)
            for label, automaton in self.secret.items()
        )
        best_log_prob, label = max(secret_log_probs, default=(-math.inf, None))
        if best_log_prob == -math.inf:
            return best_log_prob, None
        harmless_log_probs = [
            automaton.log2_probability(value) for automaton in self.harmless.values()
        ]
        return (
            best_log_prob
            - max([-_BASELINE_BITS_PER_CHAR * (len(value) + 1), *harmless_log_probs]),
            label,
        )


def label_examples(docs: DataFrame) -> DataFrame:
    """Extract training examples from the corpus, with columns ``label``, ``value`` and ``is_secret``.

    Fixed-pattern matches are labelled as secrets of the pattern's kind. Other candidates that are all letters or all
    digits are labelled as non-secret words or numbers.
    """

    def label_batch(batch: pa.RecordBatch) -> Columns:
        secrets = {
            (kind, match[group])
            for _, kind, match, group in _iter_fixed_pattern_matches(batch["text"])
        }
        candidates = {
            match[0]
            for _, match in _iter_regex_matches(batch["text"], _CANDIDATE_PATTERN)
        } - {value for _, value in secrets}
        rows = [(kind, value, True) for kind, value in secrets]
        rows += [("word", value, False) for value in candidates if value.isalpha()]
        rows += [("number", value, False) for value in candidates if value.isdigit()]
        return rows_to_columns(rows, "label", "value", "is_secret")

    return map_blocks(
        select_texts(docs).select("text"),
        label_batch,
        "label string, value string, is_secret boolean",
    )


def learn_formats(
    examples_df: DataFrame, max_examples: int = 2000, max_example_length: int = 256
) -> LearnedFormats:
    """Infer one automaton per label. ``examples_df`` should have the ``label_examples`` schema and few distinct labels.

    Each is fitted on a deterministic sample of at most ``max_examples`` distinct values of up to ``max_example_length``
    characters. Rows with nulls are ignored. The limits apply only to training; a scan scores every candidate.
    """
    valid_df = (
        examples_df.select("label", "value", "is_secret")
        .dropna()
        .filter(length("value") <= max_example_length)
    )
    sampled_df = valid_df.groupBy(
        "is_secret", "label", pmod(xxhash64("value"), lit(max_examples))
    ).agg(min_by("value", xxhash64("value")).alias("value"))
    samples = defaultdict(list)
    for row in sampled_df.collect():
        samples[row.is_secret, row.label].append(row.value)
    formats = LearnedFormats({}, {})
    for (is_secret, label), sample in samples.items():
        (formats.secret if is_secret else formats.harmless)[label] = infer_automaton(
            sample
        )
    return formats


def find_secrets(
    docs: DataFrame,
    formats: LearnedFormats,
    min_bits: float = 10.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id`` and secret ``spans``, ordered by start and then kind. Requires no shuffle.

    Each fixed pattern contributes its leftmost non-overlapping matches. A candidate adds a span of kind ``format`` if
    it scores at least ``min_bits``. Returns one row per input row, even for null or duplicate ids. A null or empty
    text has no spans.
    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.

    An assignment's span covers only its value. With ``whole_matches`` it starts at the key, such as ``password``.
    """
    schema = "doc_id long, spans array<struct<kind string, start long, end long, format string, bits double>>"
    return map_blocks(
        select_texts(docs),
        lambda batch: {
            "doc_id": batch["doc_id"],
            "spans": _find_spans(batch["text"], formats, min_bits, whole_matches),
        },
        schema,
    )


def redact_secrets(
    docs: DataFrame,
    formats: LearnedFormats,
    min_bits: float = 10.0,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace secrets with ``mask``, merging overlapping spans. Preserves all rows and columns; null texts stay null."""

    @arrow_udf("string")
    def redact_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            (pa.record_batch({"text": array}) for array in arrays), "text"
        ):
            texts_with_spans = zip(
                batch["text"].to_pylist(), _find_spans(batch["text"], formats, min_bits)
            )
            yield pa.array(
                [
                    _mask_spans(text, spans, mask) if spans else text
                    for text, spans in texts_with_spans
                ],
                pa.string(),
            )

    return replace_text(
        docs.select(struct("*").alias("row")), redact_texts(make_valid_utf8("row.text"))
    )


def _find_spans(
    texts: pa.Array,
    formats: LearnedFormats,
    min_bits: float,
    whole_matches: bool = False,
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for row_index, kind, match, group in _iter_fixed_pattern_matches(texts):
        spans_by_row[row_index].append(
            Span(kind, *match.span(0 if whole_matches else group))
        )
    for row_index, match in _iter_regex_matches(texts, _CANDIDATE_PATTERN):
        bits, label = formats.score(match[0])
        if bits >= min_bits:
            spans_by_row[row_index].append(
                Span(LEARNED_KIND, *match.span(), label, bits)
            )
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _iter_fixed_pattern_matches(
    texts: pa.Array,
) -> Iterator[tuple[int, str, re.Match, int]]:
    for kind, (pattern, group, min_length) in PATTERNS.items():
        for row_index, match in _iter_regex_matches(texts, pattern):
            if len(match[group]) >= min_length:
                yield row_index, kind, match, group


def _iter_regex_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) for every match, prefiltering the texts with Arrow's much faster regex engine."""
    regex = re.compile(pattern, re.ASCII)
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    for row_index, text in zip(
        row_indices.to_pylist(), texts.take(row_indices).to_pylist()
    ):
        for match in regex.finditer(text):
            yield row_index, match


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], mask]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
