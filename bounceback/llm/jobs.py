"""Jobs that run each operator with production settings on a source folder's ``documents`` and ``embeddings`` tables.

Each job returns an audit report of metrics and checksums instead of the texts and token ids themselves.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    lit,
    sha2,
    xxhash64,
)

from bounceback.llm import (
    language,
    lengths,
    mixing,
    neighbours,
    packing,
    passages,
    perplexity,
    pitman_yor,
    quality,
    sharding,
    similarity,
)
from bounceback.llm.texts import text_bytes
from bounceback.llm.tokens import resolve_tokenizer_path
from bounceback.sources.scratch import scratch_folder

NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16

NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5

TOKENIZER_FILENAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read a source folder's corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(f"{source}/documents.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` modulo ``num_folds`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, training on 75% of the corpus and flagging the rest as ``held_out``."""
    docs_df = read_documents(spark, source)
    held_out = _in_fold(2, 4)
    models = language.train_language_models(docs_df.where(~held_out))
    predictions_df = language.identify_languages(
        docs_df.select("doc_id", "text"), models
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, sorted by content hash so duplicates are adjacent.

    The full documents are written as shards to scratch storage, and the report is built by reading them back.
    """
    content = text_bytes()
    folder = f"{scratch_folder(spark)}/shards"
    size = length(content).cast("long") + ROW_OVERHEAD_BYTES
    docs_df = read_documents(spark, source)
    sharded_df = sharding.assign_shards(
        docs_df, NUM_SHARDS, size=size, key=xxhash64(content), tie_break=col("doc_id")
    )
    sharding.write_shards(sharded_df, folder)
    written_df = spark.read.schema(sharded_df.schema).parquet(folder)
    report_df = written_df.select(
        "doc_id",
        size.alias("size"),
        crc32(content).alias("text_crc32"),
        "shard",
        "slot",
    )
    return report_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return similarity.near_duplicate_groups(read_documents(spark, source))


def token_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Return a histogram of document token counts, with totals, quantiles and truncated totals at each length."""
    counts_df = lengths.count_tokens(
        read_documents(spark, source).select("text"),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
    )
    return lengths.length_histogram(counts_df)


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20, excluding itself."""
    vectors_df = spark.read.parquet(f"{source}/embeddings.parquet")
    queries_df = vectors_df.where(col("vec_id") % QUERY_ID_STRIDE == 0)
    return neighbours.search_index(
        neighbours.build_index(vectors_df), queries_df, NUM_NEIGHBOURS
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document is in duplicate spans of at least 200 bytes, with a checksum of the rest."""
    spans_df = passages.find_repeats(
        read_documents(spark, source).select("doc_id", "text")
    )
    return spans_df.select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        expr(
            "aggregate(spans, 0L, (removed, span) -> removed + span.end - span.start) AS n_removed"
        ),
        F.size("spans").cast("long").alias("n_spans"),
        sha2(passages.bytes_outside_spans(), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report the words sampled per document for a mix of 150% of the corpus, with at most two epochs per source."""
    sizes_df = read_documents(spark, source).select(
        "doc_id", "source", mixing.word_count().alias("size")
    )
    plan_df = mixing.plan_mix(
        sizes_df,
        mixing.cyclic_weights(SOURCE_WEIGHTS),
        size=col("size"),
        volume=MIX_VOLUME,
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's quality signals and filter decision, using its ``source`` column as the host."""
    evaluated_df = quality.evaluate_documents(
        read_documents(spark, source), host=col("source")
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated_df.select(
        "doc_id",
        *quality.SIGNALS,
        "base_failed",
        "kept",
        failed_rules,
        "host",
        "host_rate",
    )


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's likelihood, training on 90% of the corpus and flagging the rest as ``held_out``."""
    docs_df = read_documents(spark, source)
    held_out = _in_fold(0, 10)
    model = pitman_yor.train_model(docs_df.where(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return perplexity.score_documents(docs_df, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and report each chunk's position and token id checksum."""
    chunks_df = packing.tokenize_and_chunk(
        read_documents(spark, source),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
    packed_df = packing.pack_pieces(chunks_df, SEQUENCE_TOKENS)
    return packed_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
