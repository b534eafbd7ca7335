"""Exact substring deduplication: use suffix arrays to remove every passage that occurs more than once in a corpus.

A suffix array of the full corpus would not fit in one task, so suffixes are partitioned first. Texts are split into
fragments by anchor (see ``anchors``), such that suffixes sharing their first ``length`` bytes have the same anchor.
Fragments with a unique anchor contain no repeats and are not shuffled, and identical fragments are deduplicated. Each
task sorts the suffixes of its anchors' fragments (see ``suffixes``) and marks adjacent matches. A skewed anchor with
too many distinct fragments for one task, such as a licence line, is recursively repartitioned using longer anchors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_validate_utf8,
    unhex,
    when,
    zip_with,
)

from bounceback.llm.anchors import find_anchor_occurrences, build_fragments
from bounceback.llm.arrays import concat_ranges, run_start_mask
from bounceback.llm.frames import (
    nest_columns,
    materialize,
    materialize_with_cleanup,
    unnest_columns,
)
from bounceback.llm.parcels import (
    BlockAggregation,
    bucket_count,
    partition_into_blocks,
    apply_per_bucket,
    map_with_global_counts,
)
from bounceback.llm.suffixes import repeat_start_mask
from bounceback.llm.texts import Texts, text_bytes, total_bytes

# Target bytes per suffix sort. Anchors whose fragments exceed CROWDED_BYTES are treated as skewed and repartitioned.
_SORT_BATCH_BYTES = 1 << 19
CROWDED_BYTES = 2 << 20


def _digest(content: Column) -> Column:
    return substring(unhex(sha2(content, 256)), 1, 16)


def _find_shared_fragments(pieces: DataFrame, length: int, slack: int) -> DataFrame:
    """Return fragments whose anchor occurs more than once, each with its ``start`` offset within its ``piece``."""

    def build_anchor_aggregation(block: pa.Table) -> BlockAggregation:
        texts = Texts.of(block["text"])
        copies = block["copies"].to_numpy()
        occurrences = find_anchor_occurrences(texts, length, slack)

        def extract_fragments(totals: np.ndarray) -> pa.Table:
            text_indices, starts, ends, anchors = build_fragments(
                texts, occurrences.where(totals[:, 0] > 1)
            )
            columns = {
                "piece": block["piece"].take(text_indices),
                "start": starts - texts.offsets[text_indices],
                "copies": copies[text_indices],
                "anchor": anchors.view(np.int64),
                "text": pa.array(texts.between(starts, ends + length - 1), pa.binary()),
            }
            return pa.table(columns)

        return BlockAggregation(
            occurrences.anchors, copies[occurrences.owners, None], extract_fragments
        )

    size = total_bytes(pieces)
    schema = "piece binary, start long, copies long, anchor long, text binary"
    return map_with_global_counts(
        partition_into_blocks(pieces, size),
        build_anchor_aggregation,
        np.dtype((np.uint8, (1,))),
        2 * size / (slack + 2),
        schema,
    )


def _find_spans_by_suffix_sort(pieces: DataFrame, length: int) -> DataFrame:
    """Find repeated spans by suffix sorting. Pieces that share a window must have the same ``anchor``."""

    def find_bucket_spans(_: int, rows: pa.Table) -> pa.Table:
        texts = Texts.of(rows["text"])
        is_repeat = repeat_start_mask(texts, length)
        duplicate_indices = np.flatnonzero(rows["copies"].to_numpy() > 1)
        is_repeat[
            concat_ranges(
                texts.offsets[duplicate_indices],
                np.diff(texts.offsets)[duplicate_indices] - length + 1,
            )
        ] = True
        window_starts = np.flatnonzero(is_repeat)
        text_indices = np.searchsorted(texts.offsets, window_starts, "right") - 1
        is_span_start = run_start_mask(text_indices) | (
            np.diff(window_starts, prepend=0) > length
        )
        text_indices = text_indices[is_span_start]
        first_starts = window_starts[is_span_start]
        last_starts = window_starts[np.roll(is_span_start, -1)]
        low = first_starts - texts.offsets[text_indices]
        high = last_starts + length - texts.offsets[text_indices]
        return pa.table(
            {"piece": rows["piece"].take(text_indices), "low": low, "high": high}
        )

    num_buckets = bucket_count(
        pieces.sparkSession,
        pieces.agg(F.sum("size")).first()[0] or 0,
        _SORT_BATCH_BYTES,
    )
    bucketed = pieces.select(
        "piece",
        "copies",
        "text",
        pmod("anchor", lit(num_buckets)).cast("int").alias("bucket"),
    )
    return apply_per_bucket(
        bucketed, find_bucket_spans, "piece binary, low long, high long"
    )


def _find_covering_spans(pieces: DataFrame, length: int, slack: int) -> DataFrame:
    """Return possibly overlapping spans, from ``low`` to ``high``, that cover the repeats in each ``piece``.

    The input's ``copies`` column holds each piece's occurrence count.
    """
    fragments = materialize(
        _find_shared_fragments(pieces, length, slack).withColumn(
            "fragment", _digest(col("text"))
        )
    )
    unique_fragments = fragments.groupBy(
        col("fragment").alias("piece"), "anchor", "text"
    ).agg(F.sum("copies").alias("copies"))
    unique_fragments = materialize(
        unique_fragments.withColumn("size", F.length("text"))
    )
    skewed_anchors = materialize(
        unique_fragments.groupBy("anchor")
        .agg(F.sum("size").alias("size"))
        .where(col("size") > CROWDED_BYTES)
    )
    if slack == 0 or skewed_anchors.isEmpty():
        spans = _find_spans_by_suffix_sort(unique_fragments, length)
    else:
        skewed_fragments = materialize(
            unique_fragments.join(skewed_anchors, "anchor", "left_semi").select(
                "piece", "copies", "text"
            )
        )
        spans = _find_spans_by_suffix_sort(
            unique_fragments.join(skewed_anchors, "anchor", "left_anti"), length
        )
        spans = spans.unionByName(
            _find_covering_spans(skewed_fragments, length, slack // 4)
        )
    fragment_spans = fragments.join(
        materialize(spans).withColumnRenamed("piece", "fragment"), "fragment"
    )
    return fragment_spans.selectExpr(
        "piece", "start + low AS low", "start + high AS high"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each piece's overlapping or adjacent spans into a ``spans`` array.

    Starts and ends are sorted independently, so there is a gap wherever an end precedes the next start.
    """
    sorted_bounds = (
        sort_array(collect_list(column)).alias(name)
        for column, name in (("low", "starts"), ("high", "ends"))
    )
    starts = expr("filter(starts, (at, i) -> coalesce(at > get(ends, i - 1), true))")
    ends = expr("filter(ends, (at, i) -> coalesce(at < get(starts, i + 1), true))")
    merged = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return (
        spans.groupBy("piece")
        .agg(*sorted_bounds)
        .select("piece", merged.alias("spans"))
    )


def _with_repeat_spans(documents: DataFrame, length: int) -> DataFrame:
    if length < 1:
        raise ValueError("the length must be positive")
    piece_key = _digest(
        concat(concat_ws("", "doc_id", lit(":")).cast("binary"), text_bytes())
    )
    pieces = documents.select(
        piece_key.alias("piece"),
        lit(1).cast("long").alias("copies"),
        text_bytes().alias("text"),
    )
    spans = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _merge_spans(_find_covering_spans(pieces, length, 2 * length // 3)),
    )
    joined = nest_columns(documents, piece=piece_key).join(spans, "piece", "left")
    return joined.withColumn("spans", coalesce("spans", array()))


def find_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Add or replace ``spans``, the maximal ranges of ``text`` covered by duplicated substrings of ``length`` bytes.

    Each span has a ``start`` and an exclusive ``end``, as UTF-8 byte offsets. All occurrences are marked, including the
    first, overlapping ones, and those within the same text. Matches never cross document boundaries. Texts that are
    null, empty or shorter than ``length`` have no spans. Duplicate rows count as repeats of each other, even if their
    ``doc_id`` values are null or equal. Empty input produces empty output.
    """
    return unnest_columns(_with_repeat_spans(documents, length), "spans")


def _text_outside_spans(content: Column) -> Column:
    starts = array_prepend(col("spans.end"), lit(0).cast("long"))
    ends = array_append(col("spans.start"), F.length(content).cast("long"))
    return zip_with(
        starts,
        ends,
        lambda start, end: substr(content, start + 1, end - start).cast("string"),
    )


def bytes_outside_spans() -> Column:
    """Concatenate the bytes of ``text`` outside its ``spans``. The result may not be valid UTF-8."""
    return array_join(_text_outside_spans(text_bytes()), "").cast("binary")


def remove_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, and drop rows left empty or with only whitespace.

    A multi-byte character split by a span boundary is removed entirely. Rows without spans, including those with null
    or empty text, are returned unchanged.
    """

    def trim_partial_characters(segment: Column) -> Column:
        return coalesce(
            try_validate_utf8(segment),
            btrim(make_valid_utf8(segment), lit("\N{REPLACEMENT CHARACTER}")),
        )

    has_no_spans = F.size("spans") == 0
    text = col("row.text")
    remaining_text = array_join(
        transform(_text_outside_spans(text.cast("binary")), trim_partial_characters), ""
    )
    updated_row = col("row").withField(
        "text", when(has_no_spans, text).otherwise(remaining_text)
    )
    return unnest_columns(
        _with_repeat_spans(documents, length)
        .withColumn("row", updated_row)
        .where(has_no_spans | text.rlike(r"\S"))
    )
