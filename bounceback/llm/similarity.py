"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

1. Count shingles globally to find how many of each document's shingles occur in other documents. This bounds the size
   of any match, so documents that cannot match are pruned. Identical texts are deduplicated.
2. Index the remaining sets by segment. Each set probes the shortest posting lists that are guaranteed to contain its
   smaller matches (see ``segments``).
3. Verify each set against pivots, the most central sets in its posting lists. This connects a cluster of near
   duplicates to its original with only a few edges per member.
4. Compare only the sets still outside their pivot's component with the rest of the posting list. A bitmap filter prunes
   most candidates before they are written or verified. No pair that could merge two components is missed, and the pairs
   within a large component are never enumerated.
"""

from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    expr,
    max_by,
    row_number,
    sha2,
    unhex,
    when,
    xxhash64,
)

from bounceback.llm.arrays import list_sums, lengths_to_offsets
from bounceback.llm.components import (
    connected_components,
    compose_components,
    with_component,
)
from bounceback.llm.frames import (
    nest_columns,
    materialize,
    materialize_with_cleanup,
    unnest_columns,
)
from bounceback.llm.parcels import (
    BLOCK_BYTES,
    BlockAggregation,
    partition_into_blocks,
    map_with_global_counts,
)
from bounceback.llm.segments import (
    COUNTERS_DTYPE,
    PARITY_WORDS,
    Signatures,
    parity_bitmaps,
    shingle_sets,
)
from bounceback.llm.texts import (
    BYTES_PER_WORD,
    Texts,
    map_texts,
    text_bytes,
    total_bytes,
)

_SIGNATURES_PER_SHINGLE = 3

# Number of pivots each set is verified against in the first pass. Other candidates are deferred, never dropped.
_FIRST_PIVOTS = 3

# Longer posting lists are split into chunks of this size, so the join with sets outside the pivot's component is
# spread across tasks.
ENTRIES_PER_LIST_CHUNK = 5_000


def _prefilter_documents(
    documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each document's ``size`` and ``reach`` (maximum size of a match), and null its text if it cannot match.

    ``centrality`` is the mean log document frequency of its shingles. Any edit to a widely duplicated text lowers it.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def count_shingles(block: pa.Table) -> BlockAggregation:
        hashes, sizes = shingle_sets(Texts.of(block["text"]), width)

        def finalize(doc_freqs: np.ndarray) -> pa.Table:
            shared_counts = list_sums(doc_freqs[:, 0] > 1, lengths_to_offsets(sizes))
            max_match_sizes = (
                shared_counts * (denominator + numerator) // numerator - sizes
            )
            text = pc.if_else(
                (sizes > 0) & (shared_counts * denominator >= sizes * numerator),
                block["text"],
                None,
            )
            centrality = list_sums(
                np.log(doc_freqs[:, 0]), lengths_to_offsets(sizes), np.float64
            ) / np.maximum(sizes, 1)
            stats = {"size": sizes, "reach": max_match_sizes, "centrality": centrality}
            return pa.table({"doc_id": block["doc_id"], **stats, "text": text})

        return BlockAggregation(hashes, np.ones((len(hashes), 1), bool), finalize)

    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    num_bytes = total_bytes(texts)
    schema = "doc_id long, size long, reach long, centrality double, text binary"
    return map_with_global_counts(
        partition_into_blocks(texts, num_bytes),
        count_shingles,
        np.dtype((np.uint32, (1,))),
        num_bytes / BYTES_PER_WORD,
        schema,
    )


def _build_index_entries(sets: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Build the posting and probe entries for each ``list`` of the inverted index."""

    def count_signatures(block: pa.Table) -> BlockAggregation:
        hashes, sizes = shingle_sets(Texts.of(block["text"]), width)
        signatures = Signatures(
            hashes, sizes, block["reach"].to_numpy() >= sizes, threshold
        )

        def finalize(totals: np.ndarray) -> pa.Table:
            doc_indices, list_keys, is_probe = signatures.entries(totals)
            doc_columns = {
                name: block[name].take(doc_indices) for name in ("doc_id", "centrality")
            }
            return pa.table(
                {"list": list_keys.view(np.int64), "probing": is_probe, **doc_columns}
            )

        return BlockAggregation(signatures.keys, signatures.weights(), finalize)

    num_bytes = total_bytes(sets)
    texts = sets.select("doc_id", "reach", "centrality", "text")
    blocks = partition_into_blocks(
        texts, num_bytes, BLOCK_BYTES // _SIGNATURES_PER_SHINGLE
    )
    schema = "list long, probing boolean, doc_id long, centrality double"
    return materialize(
        map_with_global_counts(
            blocks,
            count_signatures,
            COUNTERS_DTYPE,
            num_bytes / BYTES_PER_WORD * _SIGNATURES_PER_SHINGLE,
            schema,
        )
    )


def _deduplicate_texts(candidates: DataFrame, width: int) -> DataFrame:
    """Return one row per distinct text, with its smallest id and its ``parities`` bitmap."""

    def compute_bitmaps(texts: Texts) -> pa.Array:
        return pa.array(
            list(parity_bitmaps(*shingle_sets(texts, width))), pa.list_(pa.int64())
        )

    sets = candidates.groupBy("digest", "size", "reach", "centrality", "text").agg(
        F.min("doc_id").alias("doc_id")
    )
    return sets.withColumn("parities", map_texts(compute_bitmaps, "array<long>"))


def _is_candidate_pair(threshold: Fraction) -> Column:
    """Build the size and bitmap filter that any similar pair of sets, aliased ``one`` and ``other``, must pass."""
    numerator, denominator = threshold.as_integer_ratio()
    hamming_distance = " + ".join(
        f"bit_count(one.parity_{i} ^ other.parity_{i})" for i in range(PARITY_WORDS)
    )
    bitmap_filter = f"{denominator + numerator}L * ({hamming_distance}) <= {denominator - numerator} * (one.size + other.size)"
    return expr(
        f"one.size <= other.reach AND other.size <= one.reach AND {bitmap_filter}"
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the (``one``, ``other``) pairs that meet the Jaccard threshold, comparing words rather than hashes."""

    def extract_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(width)), strict=False)) or {
            tuple(words)
        }

    def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        cached_shingles = lru_cache(maxsize=4)(extract_shingles)
        results = []
        for left, right in zip(
            map(cached_shingles, Texts.of(left_texts)),
            map(cached_shingles, Texts.of(right_texts)),
            strict=True,
        ):
            overlap = len(left & right)
            results.append(overlap >= threshold * (len(left) + len(right) - overlap))
        return pa.array(results, pa.bool_())

    pairs = pairs.selectExpr(
        "greatest(one, other) AS one", "least(one, other) AS other"
    ).distinct()
    for side in ("one", "other"):
        pairs = pairs.join(
            sets.selectExpr(f"doc_id AS {side}", f"text AS {side}_text").hint("merge"),
            side,
        )
    return pairs.where(
        arrow_udf(is_similar, "boolean")("one_text", "other_text")
    ).select("one", "other")


def _with_pivots(entries: DataFrame) -> DataFrame:
    """Add each list's most central indexed set as ``pivot``, keeping only lists with both probes and postings."""
    posting_centrality = when(~col("probing"), col("centrality"))
    lists = entries.groupBy("list").agg(
        max_by("doc_id", posting_centrality).alias("pivot"),
        F.max("probing").alias("probed"),
    )
    return entries.drop("centrality").join(
        materialize(lists.where("probed AND pivot IS NOT NULL").drop("probed")), "list"
    )


def _pivot_pairs(
    entries: DataFrame, sketches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each set with its most frequent pivots. Unrelated sets co-occur only in the lists of empty segments."""
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("count"), "pivot")
    )
    pivot_counts = entries.where("doc_id != pivot").groupBy("doc_id", "pivot").count()
    top_pivots = (
        pivot_counts.withColumn("place", rank)
        .where(col("place") <= _FIRST_PIVOTS)
        .join(sketches, "doc_id")
    )
    pairs = top_pivots.alias("one").join(
        sketches.alias("other"),
        expr("one.pivot = other.doc_id") & _is_candidate_pair(threshold),
    )
    return pairs.selectExpr("one.doc_id AS one", "other.doc_id AS other")


def _remaining_pairs(
    entries: DataFrame, sketches: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return cross-component candidate pairs. At least one side must be outside the component of the list's pivot."""
    labelled = with_component(
        with_component(entries, "doc_id", components, "component"),
        "pivot",
        components,
        "main",
    )
    labelled = materialize(
        labelled.selectExpr(
            "list", "probing", "doc_id", "component", "component != main AS outside"
        )
    )
    num_chunks = ceil(count("*") / ENTRIES_PER_LIST_CHUNK).alias("pieces")
    mixed_lists = materialize(
        labelled.groupBy("list")
        .agg(num_chunks, F.max("outside").alias("mixed"))
        .where("mixed")
    )
    members = materialize(labelled.join(mixed_lists, "list").join(sketches, "doc_id"))
    replicated = members.where("outside").selectExpr(
        "*", "explode(sequence(0, pieces - 1)) AS piece", "probing AS side"
    )
    salted = members.selectExpr(
        "*", "pmod(xxhash64(doc_id), pieces) AS piece", "NOT probing AS side"
    )
    joined = replicated.alias("one").join(
        salted.alias("other"), ["list", "piece", "side"]
    )
    # A pair appears twice if both sets are outside the pivot's component. Keep the row where ``one`` is the probe.
    is_new = expr(
        "one.component != other.component AND (one.probing OR NOT other.outside)"
    )
    pairs = joined.where(is_new & _is_candidate_pair(threshold))
    return pairs.selectExpr("one.doc_id AS one", "other.doc_id AS other")


def _cluster_documents(
    documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    prefiltered = materialize(
        _prefilter_documents(documents, width, threshold).withColumn(
            "digest", unhex(sha2("text", 256))
        )
    )
    candidates = prefiltered.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    sets = materialize(_deduplicate_texts(candidates, width))
    parity_columns = (f"parities[{i}] AS parity_{i}" for i in range(PARITY_WORDS))
    sketches = sets.selectExpr("doc_id", "size", "reach", *parity_columns)
    duplicate_edges = candidates.selectExpr("digest", "doc_id AS one").join(
        sets.selectExpr("digest", "doc_id AS other"), "digest"
    )

    entries = materialize(_with_pivots(_build_index_entries(sets, width, threshold)))
    pivot_edges = _verified(
        _pivot_pairs(entries, sketches, threshold), sets, width, threshold
    )
    components = connected_components(
        pivot_edges.unionByName(duplicate_edges.drop("digest"))
    )
    cross_edges = _verified(
        _remaining_pairs(entries, sketches, components, threshold),
        sets,
        width,
        threshold,
    )
    for side in ("one", "other"):
        cross_edges = with_component(cross_edges, side, components, side)
    components = compose_components(components, connected_components(cross_edges))
    return with_component(
        prefiltered.selectExpr("doc_id", "size AS n_shingles"),
        "doc_id",
        components,
        "component_id",
    )


def near_duplicate_groups(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Each document is represented by its distinct shingles of ``width`` words, with ASCII letters lowercased. A shorter
    document forms a single shingle. Two documents are connected if their Jaccard similarity is at least ``threshold``.

    Null or blank texts have no shingles and match nothing. Rows with the same id are treated as one node, but all are
    returned. Rows with a null id match nothing and get a null component. Empty input produces empty output, and other
    columns are ignored.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    return materialize_with_cleanup(
        documents.sparkSession,
        lambda: _cluster_documents(documents, width, exact_threshold),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one row with the smallest id in each of the ``near_duplicate_groups``, plus null-id rows, all unchanged."""
    duplicates = near_duplicate_groups(documents, width, threshold).where(
        "doc_id != component_id"
    )
    nested = nest_columns(
        documents, doc_id=col("doc_id").cast("long"), content=xxhash64(text_bytes())
    )
    canonical = nested.where("doc_id IS NOT NULL").join(
        duplicates, "doc_id", "left_anti"
    )
    ranked = canonical.withColumn(
        "copy", row_number().over(Window.partitionBy("doc_id").orderBy("content"))
    )
    return unnest_columns(ranked.where("copy = 1")).union(
        documents.where("doc_id IS NULL")
    )
