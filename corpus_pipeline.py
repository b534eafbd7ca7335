"""Turn a raw corpus into packed training sequences using the ``bounceback.llm`` operators.

    spark-submit corpus_pipeline.py <source folder> <new output folder>

Each stage takes the session, the previous stage's full output, and the source folder. Its result is materialized as
Parquet in the cluster's shared folder, so no stage is recomputed. Every stage except the last preserves its input
columns, regardless of their names, and every stage returns empty output for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from bounceback.llm import jobs, language, mixing, packing, passages, similarity
from bounceback.llm.frames import materialize_with_cleanup
from bounceback.llm.tokens import resolve_tokenizer_path
from bounceback.session import start_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the labelled rows."""
    return language.filter_by_language_score(docs, language.train_language_models(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ID, per cluster of exact and near duplicates. Rows with a null ID are kept."""
    return similarity.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 200 bytes, drop documents emptied as a result, and recompute ``n_chars``."""
    return passages.remove_repeats(docs).withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its ID, to match the source weights. Null counts as a source."""
    weights = mixing.cyclic_weights(jobs.SOURCE_WEIGHTS)
    return mixing.mix_documents(
        docs, weights, size=mixing.word_count(), volume=jobs.MIX_VOLUME
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every chunk with its token IDs and sequence position. A document sampled twice is packed twice."""
    chunks = packing.tokenize_and_chunk(
        docs,
        resolve_tokenizer_path(jobs.TOKENIZER_FILENAME),
        jobs.SEQUENCE_TOKENS,
        jobs.EOS_TOKEN_ID,
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")), jobs.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a source folder and return the packed chunks."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on the source folder given on the command line and write the training sequences."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(start_session(), args.source)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
