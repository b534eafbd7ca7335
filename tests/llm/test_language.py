"""Test language identification against a byte-by-byte reference coder and on held-out texts."""

import random
import zlib
from collections import Counter, defaultdict
from math import log2

import pytest

from bounceback.llm import jobs
from bounceback.llm.language import (
    code_lengths,
    identify_languages,
    filter_by_language_score,
    train_language_models,
)
from tests.llm.corpora import make_documents_df, generate_text, make_texts

TRAINING_TEXTS = {
    "en": ["abracadabra", "a cab", "the cat sat on the mat"],
    "fr": ["été à la mer", "la la"],
}


def reference_code_length(training: list[str], text: bytes, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for sample in map(str.encode, training):
        for pos, byte in enumerate(sample):
            for length in range(min(pos, order) + 1):
                counts_by_context[sample[pos - length : pos]][byte] += 1
    bits = 0.0
    for pos, byte in enumerate(text):
        excluded = set()
        for length in reversed(range(min(pos, order) + 1)):
            if counts := counts_by_context.get(text[pos - length : pos]):
                total = len(counts) + sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                )
                bits -= log2((counts[byte] or len(counts)) / total)
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


def make_labelled_df(spark, training):
    return make_documents_df(
        spark,
        [
            {"lang": lang, "text": text}
            for lang, texts in training.items()
            for text in texts
        ],
    )


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_coder(spark, order):
    texts = [
        b"",
        b"abracadabra",
        "à la carte, zut!".encode(),
        b"",
        b"the cab la" * 7000,
        b"t",
        b"",
    ]
    actual = code_lengths(
        train_language_models(make_labelled_df(spark, TRAINING_TEXTS), order),
        make_texts(texts),
    )
    for text, bits in zip(texts, actual, strict=True):
        assert list(bits) == pytest.approx(
            [
                reference_code_length(samples, text, order)
                for samples in TRAINING_TEXTS.values()
            ]
        )


def test_size_limited_model_probabilities_sum_to_one(spark):
    models = train_language_models(
        make_labelled_df(spark, TRAINING_TEXTS), max_cells=80
    )
    assert models.code_bits[:-1].size <= 80
    extended_bits = code_lengths(
        models, make_texts([b"abr" + bytes([byte]) for byte in range(256)])
    )
    assert list(
        (2 ** (code_lengths(models, make_texts([b"abr"])) - extended_bits)).sum(axis=0)
    ) == pytest.approx([1, 1])


@pytest.mark.parametrize("max_cells", [0, 600])
def test_low_resource_language_is_fully_learned_when_table_is_full(spark, max_cells):
    rng = random.Random(2)
    training = {
        lang: [generate_text(rng, 200, lang) for _ in range(20)]
        for lang in ("de", "en")
    }
    training["ru"] = [generate_text(rng, 20, "ru")]
    models = train_language_models(
        make_labelled_df(spark, training), max_cells=max_cells
    )
    assert (
        models.languages == list(training) and models.code_bits[:-1].size == max_cells
    )
    texts = [generate_text(rng, 30, lang) for lang in training]
    for text, bits in zip(texts, code_lengths(models, make_texts(texts)), strict=True):
        assert list(bits) == pytest.approx(
            [
                reference_code_length(samples, text.encode(), 3)
                for samples in training.values()
            ]
        )
    predictions = identify_languages(
        filter_by_language_score(make_documents_df(spark, texts), models), models
    )
    assert {row.text: row.lang_pred for row in predictions.collect()} == dict(
        zip(texts, training, strict=True)
    )


def test_sampling_covers_languages_with_only_duplicate_rows(spark):
    rows = [
        {"doc_id": 7, "lang": lang, "text": texts[0]}
        for lang, texts in TRAINING_TEXTS.items()
    ] * 200
    assert train_language_models(
        make_documents_df(spark, rows), sample_rows=2
    ).languages == list(TRAINING_TEXTS)


def test_classifies_held_out_texts_and_marks_letterless_texts_undetermined(
    spark, corpus, corpus_rows
):
    predictions = jobs.predicted_languages(spark, corpus).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert (
        len(predictions) == len(corpus_rows)
        and sum(row.held_out for row in predictions) > 30
    )
    for row in corpus_rows:
        result = by_id[row["doc_id"]]
        assert result.held_out == (
            row["doc_id"] is not None and zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
        )
        assert 0 <= result.score <= 1
        if not any(map(str.isalpha, row["text"] or "")):
            assert (result.lang_pred, result.score) == ("und", 0)
        else:
            assert result.lang_pred in (
                [row["lang"]] if row["lang"] else ["de", "en", "ru"]
            )


def test_breaks_ties_alphabetically_and_overwrites_only_output_columns(spark):
    models = train_language_models(
        make_labelled_df(spark, {"b": ["same same"], "a": ["same same"]})
    )
    (row,) = identify_languages(
        make_documents_df(spark, ["same"], clashing=True), models
    ).collect()
    assert (row.lang_pred, row.score, row["row"], row["a.b"]) == (
        "a",
        pytest.approx(0.5),
        "mine",
        "mine",
    )


def test_rejects_unknown_scripts_unless_models_are_empty(spark):
    docs = make_documents_df(spark, ["the cat", "漢字かな交じり文", "123", None])
    assert [
        row.doc_id
        for row in filter_by_language_score(
            docs, train_language_models(make_labelled_df(spark, TRAINING_TEXTS))
        ).collect()
    ] == [0]
    empty_models = train_language_models(docs)
    assert [
        row.doc_id for row in filter_by_language_score(docs, empty_models).collect()
    ] == [0, 1]
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs, empty_models).collect()
    } == {("und", 0)}
