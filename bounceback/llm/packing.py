"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length.

Bin packing is planned globally from the histogram of piece lengths, whose row count is bounded by the sequence length
(see ``bins``). Each piece is then assigned a position by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bounceback.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from bounceback.llm.bins import best_fit_decreasing, pack_dominant_sets
from bounceback.llm.frames import (
    nest_columns,
    materialize,
    unnest_columns,
    with_exclusive_prefix_sums,
)
from bounceback.llm.texts import Texts, text_bytes
from bounceback.llm.tokens import ENCODE_BATCH_BYTES, broadcast_encoder
from bounceback.operators.joins import broadcast_if_small
from bounceback.session import shuffle_partitions

_PLACEMENT_INT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_PLACEMENT_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _PLACEMENT_INT_COLUMNS), ("dominant", pa.bool_())]
)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split the result into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start`` and ``length`` in tokens, and ``ids`` as little-endian
    uint32 values. A null or empty text produces one piece containing only the end id. All rows are tokenized, including
    those with null or duplicate ids. Other columns are ignored.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in Texts.of(batch["text"]).slices(ENCODE_BATCH_BYTES):
                ids, offsets = encoder().encode(texts)
                token_counts = np.diff(offsets) + 1
                piece_counts = -(-token_counts // capacity)
                doc_indices = list_parent_indices(piece_counts)
                piece_indices = concat_ranges(0, piece_counts)
                lengths = np.minimum(
                    token_counts[doc_indices] - piece_indices * capacity, capacity
                )
                columns = {
                    "doc_id": batch["doc_id"].take(row_offset + doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
                    ),
                }
                yield pa.record_batch(columns)
                row_offset += len(texts)

    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _plan_placements(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build the placement table, mapping each rank range of a piece length to its slots in same-layout sequences."""
    dominant_bins, remaining = pack_dominant_sets(histogram, capacity)
    placements = []
    next_rank = Counter()
    next_sequence_id = 0
    for i, bins in enumerate(
        [*dominant_bins, *best_fit_decreasing(remaining, capacity)]
    ):
        offset = 0
        for length, per_sequence in bins.content:
            placements.append(
                (
                    length,
                    next_rank[length],
                    per_sequence * bins.count,
                    per_sequence,
                    next_sequence_id,
                    offset,
                    i < len(dominant_bins),
                )
            )
            next_rank[length] += per_sequence * bins.count
            offset += per_sequence * length
        next_sequence_id += bins.count
    return pa.Table.from_pylist(
        [
            dict(zip(_PLACEMENT_SCHEMA.names, placement, strict=True))
            for placement in placements
        ],
        _PLACEMENT_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id``, an ``offset`` with no gaps between pieces, and a ``dominant`` flag.

    Dominant sequences are part of an optimal packing; the rest are filled by best-fit decreasing. Pieces of equal
    ``length`` are ordered by a hash of ``doc_id`` and ``piece``, then by their other columns, so results are
    deterministic. Duplicate rows are placed separately, empty input produces empty output, and existing output columns
    are replaced.

    Raises ``ValueError`` if a length is null or outside 1 to ``capacity``, which ``tokenize_and_chunk`` never produces.
    """
    spark = pieces.sparkSession
    salt = pmod(xxhash64("doc_id", "piece"), lit(shuffle_partitions(spark)))
    items = materialize(
        nest_columns(pieces, length=col("length").cast("long"), stripe=salt, one=lit(1))
    )
    histogram = dict(
        items.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length between 1 and {capacity}"
        )
    placements = broadcast_if_small(
        spark.createDataFrame(_plan_placements(histogram, capacity))
    )
    ranked = with_exclusive_prefix_sums(
        items, {"rank": "one"}, by=["length"], order=["stripe", "row"]
    )
    assigned = ranked.join(placements, "length").where(
        "rank - first_rank BETWEEN 0 AND pieces - 1"
    )
    position_columns = {
        "sequence_id": expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        "offset": expr("first_offset + (rank - first_rank) % per_sequence * length"),
    }
    return unnest_columns(
        assigned.withColumns(position_columns), "sequence_id", "offset", "dominant"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, keeping the pieces' ``doc_ids`` and ``offsets`` for masking."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    sequences = packed_pieces.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        ids,
        expr("pieces.doc_id AS doc_ids"),
        expr("pieces.offset AS offsets"),
    )
