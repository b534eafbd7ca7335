"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bounceback.llm.texts import Texts

SYLLABLES = {
    "en": ["th", "ing", "er", "ou", "sh", "ed", "wh", "ly"],
    "de": ["sch", "ung", "ä", "keit", "pf", "ein", "tz", "ß"],
    "ru": ["ова", "ть", "при", "ни", "ско", "же"],
}

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "key",
    "bucket",
    "shard",
    "SLOT",
    "score",
    "spans",
    "piece",
    "copies",
    "target",
    "rank",
    "stripe",
    "host",
    "kept",
    "component_id",
    "n_tokens",
    "length",
    "offset",
    "a.b",
)

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words from a language's syllables."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in a text."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_documents_table(
    rows: Iterable[dict | str | None], clashing: bool = False
) -> pa.Table:
    """Build an Arrow table of documents from dicts or plain texts. ``doc_id`` defaults to the zero-based row index."""
    records = (
        {"doc_id": i} | (row if isinstance(row, dict) else {"text": row})
        for i, row in enumerate(rows)
    )
    table = pa.Table.from_pylist(list(records), DOCUMENT_SCHEMA)
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array(["mine"] * len(table), pa.string()))
    return table


def make_documents_df(
    spark: SparkSession, rows: Iterable[dict | str | None], clashing: bool = False
) -> DataFrame:
    """Return the result of ``make_documents_table`` as a DataFrame."""
    return spark.createDataFrame(make_documents_table(rows, clashing))


def write_source(folder: Path, table: pa.Table, name: str = "documents") -> str:
    """Write a table to a source folder as three Parquet files and return the folder's path."""
    (folder / f"{name}.parquet").mkdir()
    for part in range(3):
        rows = table.take(pa.array(range(part, len(table), 3), pa.int64()))
        pq.write_table(rows, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)


def make_texts(values: Sequence[bytes | str | None]) -> Texts:
    """Wrap values in the ``Texts`` representation used inside Spark tasks."""
    return Texts.of(pa.array(values, pa.binary()))


def make_edge_case_rows() -> list[dict]:
    """Generate a corpus with exact and near duplicates, shared passages, and null, empty, long and repeated rows."""
    rng = random.Random(1)
    languages = rng.choices(list(SYLLABLES), k=150)
    rows = [
        {"text": generate_text(rng, rng.randint(25, 160), lang), "lang": lang}
        for lang in languages
    ]
    passage = generate_text(rng, 60)
    rows += [dict(row) for row in rows[:6] + rows[:2]]
    rows += [
        row | {"text": apply_random_edits(rng, row["text"], 1)} for row in rows[4:20]
    ]
    rows += [
        {
            "text": f"{generate_text(rng, 50)} {passage}\n{generate_text(rng, 40)}",
            "lang": "en",
        }
        for _ in range(4)
    ]
    edge_cases = [
        None,
        None,
        "",
        "",
        " \t\n\x0b\x0c\r",
        "12 + 34 = 46 ***",
        "one",
        "ONE",
        "a b c",
        "a\xa0b\x1fc \x00",
        "😀 é",
    ]
    rows += [
        {"text": text}
        for text in (
            *edge_cases,
            "a" * 900,
            "ouch " * 300,
            "same line\n" * 30,
            "漢字かな交じり文" * 4,
        )
    ]
    rows.append({"text": generate_text(rng, 120_000, "de"), "lang": "de"})
    sources = ["web", "web", "web", "Books", "é", "code", None]
    rows = [
        {"doc_id": 3 * i - 20, "source": rng.choice(sources)} | row
        for i, row in enumerate(rows)
    ]
    rows += [rows[30], {"doc_id": None, "text": generate_text(rng, 70), "lang": "en"}]
    return [
        dict.fromkeys(DOCUMENT_SCHEMA.names)
        | row
        | {"n_chars": row["text"] and len(row["text"]) or None}
        for row in rows
    ]


def utf8(row: dict) -> bytes:
    """Encode a row's text as UTF-8, treating null as an empty string."""
    return (row["text"] or "").encode()
