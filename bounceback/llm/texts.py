"""Batches of texts stored as a contiguous UTF-8 byte array for processing within a task.

Words are delimited by ASCII whitespace (the space and control characters 9 to 13). Hashes of words and word n-grams
are 64-bit.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, length, lit

from bounceback.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_GAMMA,
    to_binary_array,
    uint64_windows,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# These batch sizes keep NumPy's temporary arrays in the CPU cache.
SLICE_BYTES = 1 << 19
WORDS_PER_BATCH = 1 << 14

# Rough average, used only to choose the number of buckets for a job.
BYTES_PER_WORD = 6


class Texts:
    """Concatenated texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a batch from a string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = (
                column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
            )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return self.between(self.offsets[:-1], self.offsets[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the bytes in each ``[start, end)`` range."""
        return (
            self.data[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        )

    def slices(self, slice_bytes: int = SLICE_BYTES) -> Iterator["Texts"]:
        """Yield consecutive batches of about ``slice_bytes`` bytes without splitting texts. Yields at least one."""
        boundaries = np.flatnonzero(np.diff(self.offsets[:-1] // slice_bytes)) + 1
        for start, end in zip([0, *boundaries], [*boundaries, len(self)], strict=True):
            offsets = self.offsets[start : end + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(
            self.data | (self.data - ord("A") < 26).view(np.uint8) * 32, self.offsets
        )


class Words:
    """The words in a batch of texts. Text ``i`` contains the word indices ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: Texts):
        self.data = texts.data
        self.inside = (texts.data != ord(" ")) & (texts.data - 9 > 4)
        continues_word = np.zeros(len(texts.data) + 1, bool)
        continues_word[1:-1] = self.inside[1:] & self.inside[:-1]
        continues_word[texts.offsets] = False
        self.starts = np.flatnonzero(self.inside & ~continues_word[:-1])
        self.lengths = (
            np.flatnonzero(self.inside & ~continues_word[1:]) + 1 - self.starts
        )
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def column(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(self.data[self.inside], lengths_to_offsets(self.lengths))

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the position-dependent hashes of its eight-byte chunks."""
        byte_windows = uint64_windows(self.data)

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(
                    byte_windows[starts] & LOW_BYTE_MASKS.take(remaining, mode="clip")
                )
                + remaining.view(np.uint64)
            )

        hashes = np.empty(len(self.starts), np.uint64)
        for batch_start in range(0, len(hashes), WORDS_PER_BATCH):
            batch = slice(batch_start, batch_start + WORDS_PER_BATCH)
            hashes[batch] = hash_chunks(self.starts[batch], self.lengths[batch])
            long_words = batch_start + np.flatnonzero(self.lengths[batch] > 8)
            extra_chunks = (self.lengths[long_words] - 1) >> 3
            word_idx = np.repeat(long_words, extra_chunks)
            chunk_offsets = concat_ranges(1, extra_chunks) << 3
            np.add.at(
                hashes,
                word_idx,
                hash_chunks(
                    self.starts[word_idx] + chunk_offsets,
                    self.lengths[word_idx] - chunk_offsets,
                ),
            )
        return hashes

    def window_hashes(self, width: int, window_counts: np.ndarray) -> np.ndarray:
        """Hash the first ``window_counts[i]`` windows of ``width`` words in each text, truncated at the text's end."""
        padded_offsets = lengths_to_offsets(self.counts + width)
        padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], self.counts)] = self.hashes()
        combined = np.zeros(padded_offsets[-1], np.uint64)
        for offset in range(width):
            combined *= GOLDEN_GAMMA
            combined += padded_hashes[offset : offset + len(combined)]
        return mix64(combined[concat_ranges(padded_offsets[:-1], window_counts)])


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def total_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return df.agg(F.sum(length(text_bytes()))).first()[0] or 0


def map_texts(
    func: Callable[[Texts], pa.Array], data_type: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one slice of texts at a time."""

    def apply_to_slices(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for texts in Texts.of(column).slices(slice_bytes)]
        )

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(apply_to_slices, data_type).asNondeterministic()(text_bytes())
