"""Text tokenization using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from bounceback.llm.arrays import lengths_to_offsets, concat_ranges
from bounceback.llm.texts import Texts, Words

TOKEN_ID_DTYPE = np.dtype("<u4")

# Recommended encoder batch size. With smaller batches, word cache lookups would dominate the run time.
ENCODE_BATCH_BYTES = 4 << 20

_REMEMBERED_BYTES = 12 << 20
_WORDS_PER_CALL = 1_000
_WHITESPACE_PROBE_TEXT = " It's  12\tÉTÉS,\n\nend.\r\n\x0b\x0c'll ́a ! ? b "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer wrapper with special tokens, padding and truncation disabled.

    If the tokenizer discards whitespace, a text's token ids are the concatenation of its words' ids. Each distinct word
    is then encoded once and cached, which is much faster. The cache is bounded and does not affect the output.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        probe = _WHITESPACE_PROBE_TEXT.encode()
        self._word_by_word = self._whole(probe) == list(
            chain.from_iterable(map(self._whole, probe.split()))
        )
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, TOKEN_ID_DTYPE)
        self._lengths = np.empty(0, np.int32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._word_by_word:
            encoded = [np.array(self._whole(text), TOKEN_ID_DTYPE) for text in texts]
            return np.concatenate(
                [np.empty(0, TOKEN_ID_DTYPE), *encoded]
            ), lengths_to_offsets([len(ids) for ids in encoded])
        words = Words(texts)
        dict_encoded = words.column().dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        pa.default_memory_pool().release_unused()
        dict_indices = dict_encoded.indices.to_numpy()
        starts = lengths_to_offsets(self._lengths)[cache_indices][dict_indices]
        lengths = self._lengths[cache_indices][dict_indices]
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _whole(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        while self._words.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            self._words = self._words[: len(self._words) // 2]
            self._lengths = self._lengths[: len(self._words)]
            self._ids = self._ids[: self._lengths.sum()]
        matches = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._remember(distinct_words.take(misses))
        return cache_indices

    def _remember(self, words: pa.Array) -> None:
        ids, lengths = [self._ids], [self._lengths]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = [
                word.decode(errors="replace")
                for word in Texts.of(words[start : start + _WORDS_PER_CALL])
            ]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, int), minlength=len(batch)
                ).astype(np.int32)
            )
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a getter for the per-process encoder. Only the driver needs the file."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        state = broadcast.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]

    return get_encoder
