"""Test token counts against tokenizing each full text directly."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from bounceback.llm import jobs, lengths, tokens
from tests.llm.corpora import make_documents_df, generate_text, make_texts
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_regardless_of_cache_state(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(name))
    encoder = tokens.Encoder(tokenizer.to_str())
    rng = random.Random(0)
    fragments = [
        *" \n\t\x0b\x1c\x85\xa0 ́\x00'.!7eΣİ😀",
        "'s",
        "'LL",
        "<|endoftext|>",
        "漢字",
        "Word",
        "  ",
    ]
    for _ in range(8):
        texts = [
            None,
            "",
            generate_text(rng, 200, "de"),
            *("".join(rng.choices(fragments, k=30)) for _ in range(50)),
        ]
        ids, offsets = encoder.encode(make_texts(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_length_histogram_matches_reference(spark, corpus, corpus_rows):
    tokenizer = Tokenizer.from_file(
        tokens.resolve_tokenizer_path(jobs.TOKENIZER_FILENAME)
    )
    counts = np.array(
        [
            len(tokenizer.encode(row["text"] or "", add_special_tokens=False))
            for row in corpus_rows
        ]
    )
    expected = []
    for length in set(counts):
        longer_counts = counts[counts > length]
        stats = (
            np.mean(counts <= length),
            sum(counts.clip(0, length)),
            len(counts),
            sum(counts),
        )
        expected.append(
            (
                length,
                sum(counts == length),
                len(longer_counts),
                sum(longer_counts),
                *stats,
            )
        )
    assert_same_rows(jobs.token_lengths(spark, corpus), expected)


def test_quantiles_and_truncation_losses_between_and_beyond_observed_lengths(spark):
    histogram = lengths.length_histogram(
        make_df(spark, "n_tokens long", [(None,), (10,), (10,), (5000,)])
    )
    quantiles = lengths.length_quantiles(histogram, [0, 0.25, 0.26, 0.75, 1])
    assert_same_rows(
        quantiles, [(0.0, 0), (0.25, 0), (0.26, 10), (0.75, 10), (1.0, 5000)]
    )
    losses = lengths.truncation_losses(histogram, [0, 9, 10, 4096, 9999])
    expected = [
        (0, 3, 5020, 0),
        (9, 3, 4993, 27),
        (10, 1, 4990, 30),
        (4096, 1, 904, 4116),
        (9999, 0, 0, 5020),
    ]
    assert_same_rows(losses, expected)


def test_count_tokens_overwrites_only_its_output_column(spark):
    counts_df = lengths.count_tokens(
        make_documents_df(spark, ["a b"], clashing=True),
        tokens.resolve_tokenizer_path(jobs.TOKENIZER_FILENAME),
    )
    assert_same_rows(counts_df.select("n_tokens", "length"), [(2, "mine")])
