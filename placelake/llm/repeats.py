"""Exact substring deduplication: remove every long repeated byte string in a corpus using sparse suffix arrays.

1. Every window of ``min_bytes`` has a content-defined anchor (see :mod:`.anchors`), so only the suffixes at anchors,
   about one in 170 for 400 bytes, have to be sorted, and only against those with the same prefix.
2. Anchors are counted without shuffling text. The segments around repeated anchors are extracted and shuffled.
3. Tasks sort the suffixes at the anchors, and the reversed text before them, by comparing hashes
   (see :mod:`.suffix_sort`). Two windows are equal if their common prefixes in both suffix arrays are long enough.
4. The matched spans are joined back to their documents.

To handle skew, an anchor shared by many documents is never sorted in one task: see :func:`_split_skewed_groups`.
Repeated runs of words are found by the same steps, after encoding each word as a fixed-length hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from placelake.llm.anchors import anchor_length, find_segments
from placelake.llm.batches import (
    binary_array,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    run_starts,
    rebatch_by_group,
)
from placelake.llm.frames import (
    document_key,
    pack,
    shuffle_cleanup,
    text_or_empty,
    unpack,
)
from placelake.llm.suffix_sort import sort_suffixes
from placelake.runtime import (
    join_skewed,
    limit_batch_bytes,
    create_scratch_folder,
    short_lived_scratch,
    materialize,
    materialize_and_count,
    union_all,
)

_BANDS = 7
_CODE_BYTES = 8
_CODE_SEED = 42


def _locate_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if segment_batches := list(
            map(pa.record_batch, find_segments(*flat_bytes(batch["text"]), window))
        ):
            segments = pa.concat_batches(segment_batches)
            yield segments.set_column(0, "key", batch["key"].take(segments["row"]))


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flat_bytes(batch["text"])
        candidates = pa.Table.from_struct_array(batch["wanted"].flatten())
        for chunk in candidates.append_column(
            "row", batch["wanted"].value_parent_indices()
        ).to_batches(4096):
            starts = offsets[chunk["row"].to_numpy()] + chunk["start"].to_numpy()
            slices = [
                data[i : i + length].tobytes()
                for i, length in zip(starts.tolist(), chunk["length"].to_pylist())
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(chunk["row"]),
                    "bytes": pa.array(slices, pa.binary()),
                }
                | {
                    name: chunk[name]
                    for name in ("group", "start", "anchor", "crowded")
                }
            )


def _match_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """For each segment that shares a window with another in its group, yield the span covering all such windows."""
    for segments in rebatch_by_group(batches, "group"):
        (text, offsets), count = flat_bytes(segments["bytes"]), len(segments)
        anchor = segments["anchor"].to_numpy()
        is_first = run_starts(segments["group"].to_numpy())
        pos = offsets[:-1] + anchor
        order, lcp_after = sort_suffixes(text, pos, offsets[1:], is_first)
        rev_order, lcp_before = sort_suffixes(
            text[::-1].copy(), len(text) - pos, len(text) - offsets[:-1], is_first
        )
        rev_rank = np.argsort(rev_order)[order]
        left_extent, right_extent = np.zeros((2, count), np.int64)
        for before in range(max(window - lcp_after.max(), 0), lcp_before.max() + 1):
            # Adjacent suffixes with a long enough common prefix form an equivalence class; equal windows share both.
            classes = (
                np.cumsum(lcp_after < window - before) * (count + 1)
                + np.cumsum(lcp_before < before)[rev_rank]
            )
            by_class = np.argsort(classes, kind="stable")
            pairs = np.flatnonzero(np.diff(classes[by_class]) == 0)
            repeated = order[by_class[np.concatenate([pairs, pairs + 1])]]
            left_extent[repeated], right_extent[repeated] = before, np.maximum(
                right_extent[repeated], window - before
            )
        center = segments["start"].to_numpy() + anchor
        spans = pa.record_batch(
            {
                "key": segments["key"],
                "start": center - left_extent,
                "end": center + right_extent,
            }
        )
        yield spans.filter(right_extent > 0)


def _split_skewed_groups(
    skewed: DataFrame, window: int, band: int
) -> tuple[DataFrame, DataFrame]:
    """Split skewed groups into resolved spans and smaller groups of segments, preserving every match.

    Identical segments are repeats over their full length and are deduplicated. The distinct segments are split into
    bands of ``band`` windows by distance from the anchor. Equal windows fall into the same band, and all of a
    band's windows share ``window - band + 1`` bytes, which form a longer and therefore more selective anchor.
    """
    keys = ["group", "anchor", "bytes"]
    distinct = skewed.groupBy(keys).agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("first")
    )
    distinct = materialize(distinct, "distinct")
    duplicates = join_skewed(
        skewed, distinct.filter("copies > 1").select(keys), keys, "left_semi"
    )
    bands_expr = (
        f"sequence((anchor + {window} - length(bytes)) div {band}, anchor div {band})"
    )
    bands = distinct.selectExpr(
        *keys, "first.*", f"explode({bands_expr}) AS band"
    ).selectExpr(
        "*",
        f"anchor - band * {band} AS core",
        f"greatest(anchor - (band + 1) * {band} + 1, 0) AS skipped",
    )
    regrouped = bands.selectExpr(
        "key",
        f"substring(bytes, skipped + 1, core - skipped + {window}) AS bytes",
        f"xxhash64(`group`, band, substring(bytes, core + 1, {window - band + 1})) AS `group`",
        "start + skipped AS start",
        "core - skipped AS anchor",
    )
    return (
        materialize(
            duplicates.selectExpr("key", "start", "start + length(bytes) AS end"),
            "copies",
        ),
        regrouped,
    )


def _drop_singleton_groups(segments: DataFrame, max_group: int) -> DataFrame:
    """Drop single-segment groups and flag groups larger than ``max_group`` as ``crowded``."""
    sizes = segments.groupBy("group").count().filter("count > 1")
    return join_skewed(
        segments,
        sizes.select("group", (F.col("count") > max_group).alias("crowded")),
        "group",
    )


def _repeated_spans(texts: DataFrame, window: int, max_group: int) -> DataFrame:
    """Return spans ``(key, start, end)`` covering exactly the repeated windows of ``(key, text)``. They may overlap."""
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    fields = "group long, start long, length long, anchor long, periodic_length long"
    anchors = materialize(
        texts.mapInArrow(
            partial(_locate_segments, window=window), f"{key_ddl}, {fields}"
        ),
        "anchors",
    )
    spans = [
        anchors.filter("periodic_length > 0").selectExpr(
            "key", "start", "start + periodic_length AS end"
        )
    ]
    candidates = (
        _drop_singleton_groups(anchors, max_group)
        .groupBy("key")
        .agg(
            F.collect_set(
                F.struct("start", "length", "group", "anchor", "crowded")
            ).alias("wanted")
        )
    )
    # Overlapping segments compress well when stored in sorted order.
    segments = join_skewed(
        texts, candidates.withColumn("wanted", F.sort_array("wanted")), "key"
    ).mapInArrow(
        _extract_segments,
        f"{key_ddl}, bytes binary, group long, start long, anchor long, crowded boolean",
    )
    sortable = []
    band = window - anchor_length(window) + 1
    while True:
        segments, n_skewed = materialize_and_count(
            segments, "stretches", F.col("crowded")
        )
        sortable.append(segments.filter(~F.col("crowded")).drop("crowded"))
        if not n_skewed:
            break
        band = -(-band // _BANDS)
        duplicate_spans, regrouped = _split_skewed_groups(
            segments.filter("crowded"), window, band
        )
        spans.append(duplicate_spans)
        segments = _drop_singleton_groups(regrouped, max_group)
    by_group = union_all(sortable).repartition("group").sortWithinPartitions("group")
    spans.append(
        by_group.mapInArrow(
            partial(_match_segments, window=window), f"{key_ddl}, start long, end long"
        )
    )
    return union_all(spans)


def _repeated_word_spans(texts: DataFrame, window: int, max_group: int) -> DataFrame:
    """Run :func:`_repeated_spans` with the window and spans measured in words."""
    encoded = texts.withColumn("text", F.arrow_udf(_hash_words, "binary")("text"))
    return _repeated_spans(encoded, window * _CODE_BYTES, max_group).selectExpr(
        "key",
        f"(start + {_CODE_BYTES - 1}) div {_CODE_BYTES} AS start",
        f"end div {_CODE_BYTES} AS end",
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offset of each word in a :func:`flat_bytes` buffer."""
    in_word = _is_word_byte(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    """Encode each text as its concatenated word hashes. Each distinct word in the batch is hashed once."""
    data, offsets = flat_bytes(texts)
    starts, ends = _word_bounds(data, offsets)
    words = binary_array(
        data[_is_word_byte(data)], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    digests = b"".join(
        xxh64_digest(word, _CODE_SEED) for word in words.dictionary.to_pylist()
    )
    codes = np.frombuffer(digests, np.uint64)[words.indices.to_numpy()]
    return binary_array(codes, np.searchsorted(starts, offsets) * _CODE_BYTES)


def _flat_spans(
    data: np.ndarray, offsets: np.ndarray, spans: pa.ListArray
) -> tuple[np.ndarray, ...]:
    """Return each span's row index and its start and end in the :func:`flat_bytes` buffer, sorted by start."""
    row = spans.value_parent_indices().to_numpy()
    flat = spans.flatten()
    first, last, in_words = (
        flat.field(name).to_numpy(zero_copy_only=False)
        for name in ("start", "end", "in_words")
    )
    start = offsets[row] + first
    end = offsets[row] + last
    if in_words.any():
        word_starts, word_ends = _word_bounds(data, offsets)
        base = np.searchsorted(word_starts, offsets[row[in_words]])
        start[in_words], end[in_words] = (
            word_starts[base + first[in_words]],
            word_ends[base + last[in_words] - 1],
        )
    order = np.argsort(start)
    return row[order], start[order], end[order]


def _remove_spans(
    texts: pa.Array, spans: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    """Merge each text's overlapping or adjacent spans, and return the merged spans and the remaining bytes."""
    data, offsets = flat_bytes(texts)
    row, start, end = _flat_spans(data, offsets, spans)
    for _ in range(3 if whole_characters else 0):
        start -= (start > offsets[row]) & (data[start] >> 6 == 0b10)
        end += (end < offsets[row + 1]) & (data.take(end, mode="clip") >> 6 == 0b10)
    end = np.maximum.accumulate(end)
    is_run_start = run_starts(row) | (start > np.roll(end, 1))
    row, start, end = (
        row[is_run_start],
        start[is_run_start],
        end[np.roll(is_run_start, -1)],
    )
    bounds = np.searchsorted(row, np.arange(len(offsets)))
    retained = [
        b"".join(
            data[a:b]
            for a, b in zip(
                [text_start, *end[first:last]], [*start[first:last], text_end]
            )
        )
        for text_start, text_end, first, last in zip(
            offsets, offsets[1:], bounds, bounds[1:]
        )
    ]
    merged = pa.StructArray.from_arrays(
        [start - offsets[row], end - offsets[row]], ["start", "end"]
    )
    return pa.StructArray.from_arrays(
        [list_array(merged, bounds), pa.array(retained, pa.binary())], ["spans", "kept"]
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    whole_characters: bool = False,
    max_group: int = 1000,
    min_words: int | None = None,
    keep_word_runs: bool = False,
) -> DataFrame:
    """Add ``removed_spans`` and the remaining ``kept_bytes`` to each row of ``(doc_id, text)``.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` that also occurs at another position, in any
    text, overlapping or not. All occurrences are removed, so no tie-breaking is needed. Spans are maximal byte ranges
    ``[start, end)``; ``whole_characters`` extends them to character boundaries. ``max_group`` limits the number of
    suffixes sorted together and does not affect the result.

    With ``min_words``, repeated runs of that many words are also removed, from first word to last, regardless of byte
    length or the whitespace between words. Words are compared by their 64-bit hashes. Both rules are evaluated
    independently on the original input. With ``keep_word_runs``, only the ``min_bytes`` rule removes text, and an
    additional ``word_run_spans`` column reports the byte ranges covered by repeated word runs.

    Null text is treated as empty. Long texts are scanned in chunks. Duplicate rows match each other and are all
    returned; ``doc_id`` may be null or non-unique. Output columns replace existing columns of the same name, and empty
    input produces empty output.
    """
    if min_bytes < 1 or max_group < 2:
        raise ValueError("min_bytes must be at least 1 and max_group at least 2")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be at least 1")
    if keep_word_runs and min_words is None:
        raise ValueError("keep_word_runs needs min_words")
    limit_batch_bytes(docs.sparkSession)
    rows = pack(docs, key=document_key())
    text = text_or_empty("row.text").cast("binary")
    searches = {False: partial(_repeated_spans, window=min_bytes)}
    if min_words:
        searches[True] = partial(_repeated_word_spans, window=min_words)
    with shuffle_cleanup(docs.sparkSession):
        keyed = rows.select("key", text.alias("text"))
        folder = create_scratch_folder(docs.sparkSession, "matches")
        for in_words, search in searches.items():
            # Release each search's intermediate tables before the next one starts.
            with short_lived_scratch():
                matches = search(keyed, max_group=max_group).withColumn(
                    "in_words", F.lit(in_words)
                )
                matches.write.mode("append").parquet(folder)
        spans = docs.sparkSession.read.schema(matches.schema).parquet(folder)
        spans = materialize(
            spans.groupBy("key").agg(
                F.collect_set(F.struct("start", "end", "in_words")).alias("spans")
            ),
            "spans",
        )

    @F.arrow_udf("spans array<struct<start: long, end: long>>, kept binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return _remove_spans(texts, span_lists, whole_characters)

    def build_removal_expr(spans_col: Column) -> Column:
        return remove_spans_udf(F.when(F.size(spans_col) > 0, text), spans_col)

    spans_to_remove = (
        F.filter("spans", lambda span: ~span.in_words)
        if keep_word_runs
        else F.col("spans")
    )
    removal_cols = {"cut": build_removal_expr(spans_to_remove)}
    kept_bytes = F.when(F.size("cut.spans") > 0, F.col("cut.kept")).otherwise(text)
    output_cols = {"removed_spans": F.col("cut.spans"), "kept_bytes": kept_bytes}
    if keep_word_runs:
        removal_cols["word_runs"] = build_removal_expr(
            F.filter("spans", lambda span: span.in_words)
        )
        output_cols["word_run_spans"] = F.col("word_runs.spans")
    return unpack(
        join_skewed(rows, spans, "key", "left").withColumns(removal_cols), output_cols
    )
