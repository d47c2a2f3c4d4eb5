"""Exact substring deduplication: remove long byte sequences that occur earlier in the corpus, using suffix arrays.

A window is a substring of ``window`` bytes, and its anchor (minimizer) is the shorter substring within it that has the
lowest hash. Identical windows have identical anchors. Texts are therefore split into pieces (runs of consecutive
windows that share an anchor), which are partitioned by anchor into shards that can be suffix-sorted independently.

A counting pass runs first to reduce shard size and skew. Duplicate pieces are shuffled only once, since every window
of a later copy is a repeat. A piece with a unique anchor has nothing to match against and is not shuffled at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    length,
    lit,
    octet_length,
    sequence,
    size,
    struct,
)
from xxhash import xxh3_64_intdigest

from portal_uptake.llm.arrays import (
    get_bytes_and_offsets,
    hash_columns,
    mark_run_starts,
)
from portal_uptake.llm.documents import (
    Columns,
    rows_to_columns,
    map_batches,
    map_blocks,
    deduplicate_by_id,
    select_texts,
)
from portal_uptake.llm.induced_sorting import sort_suffixes_descending
from portal_uptake.llm.packed_tables import (
    Block,
    Entries,
    to_count_entries,
    look_up,
    with_block_id,
    only_repeated,
    pack,
    reduce_by_key,
    unpack,
)
from portal_uptake.llm.spilling_queue import SpillSpace
from portal_uptake.session import scratch_tables, get_shared_folder, store

_SLICE_WINDOWS = 1 << 15
_SPANS_TYPE = "array<struct<start long, end long>>"


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 100,
    sort_bytes: int = 4 * 1024 * 1024,
    queue_bytes: int = 64 * 1024 * 1024,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then offset. Matches are computed on the original input, may overlap, and
    never cross document boundaries. Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (byte offsets, end
    exclusive) and the ``kept`` bytes, which may end in the middle of a character.

    Shards of any size are streamed and sorted in batches of about ``sort_bytes``. Each sort queue holds ``queue_bytes``
    in memory and spills the rest to the shared folder. Neither setting affects the result.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Rows with a null id are dropped,
    and duplicate ids are resolved by keeping the row whose text sorts first.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if window < 8:
        raise ValueError("The window must have at least 8 bytes.")
    spark = docs.sparkSession
    texts = select_texts(deduplicate_by_id(docs))
    with scratch_tables(spark) as scratch:
        with scratch_tables(spark) as inner_scratch:
            classified = scratch(
                _classify_pieces(
                    inner_scratch(_build_piece_blocks(texts, window)), window
                )
            )
        pieces = scratch(_fetch_piece_bytes(classified, texts))
        is_skewed = col("anchor_count") * window > sort_bytes
        spill_space = SpillSpace(get_shared_folder(spark), queue_bytes)
        spans = (
            classified.select("doc_id", inline("copied"))
            .unionByName(
                _find_repeats_by_suffix_sort(
                    pieces.filter(~is_skewed), window, sort_bytes, spill_space
                )
            )
            .unionByName(
                _find_repeats_at_skewed_anchors(pieces.filter(is_skewed), window)
            )
        )
        spans = store(
            spans.groupBy("doc_id").agg(
                collect_list(struct("start", "end")).alias("spans")
            )
        )
    schema = f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary"
    return map_blocks(texts.join(spans, "doc_id", "left"), _remove_spans, schema)


def _build_piece_blocks(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into pieces and return document blocks with each piece's anchor, digest and window count.

    Anchor hashes are truncated to a bit width based on the corpus size. A collision only adds pieces to a shard.
    """
    corpus_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    anchor_mask = np.uint64((1 << min(corpus_bytes.bit_length() + 6, 63)) - 1)

    def split_into_pieces(block: pa.RecordBatch) -> Columns:
        data, offsets = get_bytes_and_offsets(block["text"])
        changes, anchors = _find_anchor_changes(data, window)
        window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        bounds = np.sort(np.concatenate([changes, offsets, window_ends]))
        bounds = bounds[mark_run_starts(bounds)]
        doc_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        is_valid = bounds[:-1] < window_ends[doc_idx]
        starts = bounds[:-1][is_valid]
        n_windows = np.diff(bounds)[is_valid]
        content = memoryview(data)
        slices = (
            content[start:end]
            for start, end in zip(
                starts.tolist(), (starts + n_windows + window - 1).tolist()
            )
        )
        digests = np.fromiter(
            map(xxh3_64_intdigest, slices), np.uint64, len(starts)
        ) >> np.uint64(1)
        anchors = (
            anchors[np.searchsorted(changes, starts, side="right") - 1] & anchor_mask
        )
        return {
            "doc_ids": [block["doc_id"].to_pylist()],
            "pieces": [np.bincount(doc_idx[is_valid], minlength=len(block))],
            "keys": [pack(np.array([anchors, digests]).view(np.int64))],
            "windows": [pack(n_windows[None])],
        }

    return with_block_id(
        map_blocks(
            texts,
            split_into_pieces,
            "doc_ids array<long>, pieces array<long>, keys binary, windows binary",
        )
    )


def _find_anchor_changes(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, and the new anchor hashes. Ties pick the leftmost anchor."""
    anchor_bytes = 8 * max(window // 20, 1)
    n_candidates = window - anchor_bytes + 1
    changes = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_position = -1
    for offset in range(0, len(data) - window + 1, _SLICE_WINDOWS):
        chunk = data[offset : offset + _SLICE_WINDOWS + window - 1]
        count = len(chunk) - anchor_bytes + 1
        words = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,)).copy()
        hashes = hash_columns(
            (words[shift : shift + count] for shift in range(0, anchor_bytes, 8)), count
        )
        minima = (hashes >> np.uint64(33) << np.uint64(32)).view(np.int64) | np.arange(
            count
        )
        width = 1
        while step := min(width, n_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        positions = minima & 0xFFFFFFFF
        change_idx = np.flatnonzero(np.diff(positions, prepend=prev_position - offset))
        changes.append(offset + change_idx)
        anchors.append(hashes[positions[change_idx]])
        prev_position = offset + positions[-1]
    return np.concatenate(changes), np.concatenate(anchors)


def _classify_pieces(blocks: DataFrame, window: int) -> DataFrame:
    """Return each document's duplicate spans (``copied``) and candidate pieces to suffix-sort (``contested``)."""

    def locate_pieces(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        (n_windows,), n_pieces = unpack(block["windows"]), np.array(block["pieces"])
        window_offsets = np.append(0, np.cumsum(n_windows))
        starts = window_offsets[:-1] - np.repeat(
            window_offsets[np.cumsum(n_pieces) - n_pieces], n_pieces
        )
        return np.repeat(block["doc_ids"], n_pieces), starts, n_windows

    def to_occurrence_entries(block: Block) -> Entries:
        doc_ids, starts, _ = locate_pieces(block)
        return unpack(block["keys"]), np.array([np.ones_like(starts), doc_ids, starts])

    def merge_occurrences(values: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
        counts, doc_ids, starts = values
        first_doc = np.minimum.reduceat(doc_ids, group_starts)
        in_first_doc = doc_ids == np.repeat(
            first_doc, np.diff(group_starts, append=len(doc_ids))
        )
        first_start = np.minimum.reduceat(
            np.where(in_first_doc, starts, np.iinfo(np.int64).max), group_starts
        )
        return np.array([np.add.reduceat(counts, group_starts), first_doc, first_start])

    def get_keys(block: Block) -> list[np.ndarray]:
        keys = unpack(block["keys"])
        return [keys[:1], keys]

    def classify(block: Block, lookup_results: list[np.ndarray]) -> Columns:
        (anchor_counts,), (occurrence_counts, first_doc, first_start) = lookup_results
        doc_ids, starts, n_windows = locate_pieces(block)
        is_dup = (occurrence_counts > 0) & (
            (doc_ids != first_doc) | (starts != first_start)
        )
        candidates = np.flatnonzero(~is_dup & (anchor_counts > occurrence_counts))
        is_run_start = mark_run_starts(is_dup, doc_ids)
        first_idx = np.flatnonzero(is_dup & is_run_start)
        last_idx = np.flatnonzero(is_dup & np.roll(is_run_start, -1))

        def group_by_doc(indices: np.ndarray, **fields: np.ndarray) -> pa.Array:
            offsets = np.searchsorted(indices, np.append(0, np.cumsum(block["pieces"])))
            return pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
            )

        ends = starts + n_windows + window - 1
        anchors = unpack(block["keys"])[0]
        columns = {
            "start": starts,
            "end": ends,
            "anchor": anchors,
            "anchor_count": anchor_counts,
        }
        return {
            "doc_id": block["doc_ids"],
            "copied": group_by_doc(
                first_idx, start=starts[first_idx], end=ends[last_idx]
            ),
            "contested": group_by_doc(
                candidates,
                **{name: column[candidates] for name, column in columns.items()},
            ),
        }

    total = blocks.select(explode("pieces")).agg(F.sum("col")).first()[0] or 0
    anchors = reduce_by_key(
        blocks,
        lambda block: to_count_entries(unpack(block["keys"])[:1]),
        total,
        finish=only_repeated,
    )
    pieces = reduce_by_key(
        blocks, to_occurrence_entries, 2 * total, 3, merge_occurrences, only_repeated
    )
    pieces_type = "array<struct<start long, end long, anchor long, anchor_count long>>"
    return look_up(
        blocks,
        [anchors, pieces],
        get_keys,
        classify,
        f"doc_id long, copied {_SPANS_TYPE}, contested {pieces_type}",
    )


def _fetch_piece_bytes(classified: DataFrame, texts: DataFrame) -> DataFrame:
    def extract_bytes(block: pa.RecordBatch) -> Columns:
        data, offsets = get_bytes_and_offsets(block["text"])
        doc_idx = block["contested"].value_parent_indices().to_numpy()
        pieces = block["contested"].flatten()
        starts, ends = (
            (offsets[doc_idx] + pieces.field(name).to_numpy()).tolist()
            for name in ("start", "end")
        )
        content = data.tobytes()
        return {
            name: pieces.field(name) for name in ("start", "anchor", "anchor_count")
        } | {
            "doc_id": block["doc_id"].take(doc_idx),
            "bytes": [content[start:end] for start, end in zip(starts, ends)],
        }

    candidates = classified.select("doc_id", "contested").filter(size("contested") > 0)
    schema = "anchor long, anchor_count long, doc_id long, start long, bytes binary"
    return map_blocks(texts.join(candidates, "doc_id"), extract_bytes, schema)


def _find_repeats_by_suffix_sort(
    pieces: DataFrame, window: int, sort_bytes: int, spill_space: SpillSpace
) -> DataFrame:
    """Return the spans of all but each window's first occurrence. Identical windows are adjacent in suffix order."""

    def find_repeats(group: pa.Table) -> Columns:
        # Sort so that positions in the concatenated text follow corpus order.
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = get_bytes_and_offsets(group["bytes"].combine_chunks())
        text = np.insert(data.astype(np.int16) + 1, offsets[1:], 0)
        offsets = offsets + np.arange(len(offsets))

        is_repeat = np.zeros(len(text), bool)
        earliest = len(text) - 1
        for positions, lcp in sort_suffixes_descending(text, spill_space):
            positions = np.append(earliest, positions)
            first_occurrences = np.minimum.reduceat(
                positions, np.flatnonzero(np.append(True, lcp < window))
            )
            is_repeat[positions] = True
            is_repeat[first_occurrences] = False
            earliest = first_occurrences[-1]

        # Ignore suffixes that start less than a full window before the end of their piece.
        counts = np.column_stack(
            [np.diff(offsets) - window, np.full(len(group), window)]
        )
        is_repeat &= np.repeat(np.tile([True, False], len(group)), counts.ravel())
        starts, ends = (
            np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
        )
        row_idx = np.searchsorted(offsets, starts, side="right") - 1
        shift = group["start"].to_numpy()[row_idx] - offsets[row_idx]
        return {
            "doc_id": group["doc_id"].to_numpy()[row_idx],
            "start": starts + shift,
            "end": ends + shift + window - 1,
        }

    total_bytes = pieces.agg(F.sum(length("bytes"))).first()[0] or 0
    shards = pieces.repartition(
        total_bytes // (sort_bytes * 3 // 4) + 1, "anchor"
    ).sortWithinPartitions("anchor")
    schema = "doc_id long, start long, end long"
    return map_batches(
        shards,
        lambda batches: map(find_repeats, _rebatch_by_anchor(batches, sort_bytes)),
        schema,
    )


def _rebatch_by_anchor(
    batches: Iterable[pa.RecordBatch], sort_bytes: int
) -> Iterator[pa.Table]:
    """Regroup pieces that are sorted by anchor into tables of about ``sort_bytes``, never splitting an anchor."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if sum(part["bytes"].nbytes for part in buffered) >= sort_bytes:
            split_idx = np.searchsorted(
                batch["anchor"].to_numpy(),
                buffered[-1]["anchor"][-1].as_py(),
                side="right",
            )
            if split_idx < len(batch):
                yield pa.Table.from_batches([*buffered, batch.slice(0, split_idx)])
                buffered, batch = [], batch.slice(split_idx)
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_repeats_at_skewed_anchors(pieces: DataFrame, window: int) -> DataFrame:
    """Find repeats for anchors with too many pieces for one task by exploding to windows and grouping by content."""
    exploded = pieces.withColumn(
        "step", explode(sequence(lit(0), length("bytes") - window))
    )
    windows = exploded.selectExpr(
        "doc_id",
        "start + step AS start",
        f"substring(bytes, step + 1, {window}) AS bytes",
    )
    earliest = (
        windows.groupBy("bytes")
        .agg(F.min(struct("doc_id", "start")).alias("place"))
        .select("place.*")
    )
    duplicates = windows.join(earliest, ["doc_id", "start"], "left_anti")
    return duplicates.select("doc_id", "start", (col("start") + window).alias("end"))


def _remove_spans(block: pa.RecordBatch) -> Columns:
    rows = []
    texts = block["text"].cast(pa.binary()).to_pylist()
    for doc_id, text, spans in zip(
        block["doc_id"].to_pylist(), texts, block["spans"].to_pylist()
    ):
        bounds = [0]
        for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
            if len(bounds) > 1 and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], end)
            else:
                bounds += [start, end]
        kept_bytes = b"".join(
            text[start:end]
            for start, end in zip(bounds[::2], [*bounds[1::2], len(text)])
        )
        rows.append(
            (doc_id, len(text), list(zip(bounds[1::2], bounds[2::2])), kept_bytes)
        )
    return rows_to_columns(rows, "doc_id", "n_bytes", "removed", "kept")
