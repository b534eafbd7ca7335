"""Test that shards are sorted, contiguous and balanced, including under key skew."""

import zlib
from collections import Counter
from operator import itemgetter
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from bounceback.llm import jobs
from bounceback.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import DOCUMENT_SCHEMA, make_documents_df, utf8
from tests.support import assert_same_rows

ORDER_OPTIONS = {"size": "bytes", "key": "group", "tie_break": "id"}


def assert_contiguous_slots(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


@pytest.mark.parametrize("partitions", [4, 30])
def test_shards_are_sorted_and_balanced_with_skewed_key(spark, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    df = session.range(9000).selectExpr(
        "id", "1 + id DIV 9 AS bytes", "if(id % 3 = 0, 777, id * id) AS group"
    )
    sharded_df = assign_shards(
        df, 7, **{name: col(column) for name, column in ORDER_OPTIONS.items()}
    )
    actual = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert_contiguous_slots(actual)
    assert [(row.group, row.id) for row in actual] == sorted(
        (row.group, row.id) for row in df.collect()
    )
    sizes = [
        sum(row.bytes for row in actual if row.shard == shard) for shard in range(7)
    ]
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, rel=0.004)


def test_small_groups_are_colocated_with_one_shuffle_and_no_python_udfs(spark):
    df = spark.range(6000).selectExpr("id", "1 AS bytes", "xxhash64(id DIV 7) AS group")
    sharded_df = assign_shards(
        df,
        5,
        tolerance=0.01,
        **{name: col(column) for name, column in ORDER_OPTIONS.items()}
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert sharded_df.select("group", "shard").distinct().count() == 858


def test_all_edge_case_rows_are_assigned_to_shards(spark, corpus, corpus_rows):
    actual = jobs.balanced_shards(spark, corpus).collect()
    expected = [
        (row["doc_id"], len(utf8(row)) + 16, zlib.crc32(utf8(row)), "bytes")
        for row in corpus_rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert_contiguous_slots(actual)
    assert {row.shard for row in actual} <= set(range(40))


def test_written_shards_contain_all_documents_and_match_report(
    spark, corpus, corpus_rows
):
    with patch("bounceback.llm.sharding.write_shards", wraps=write_shards) as write_spy:
        report_df = jobs.balanced_shards(spark, corpus).select(
            "doc_id", "text_crc32", "shard", "slot"
        )
    write_spy.assert_called_once()
    written_rows = [
        row.asDict()
        for row in spark.read.parquet(write_spy.call_args.args[1]).collect()
    ]
    get_document_fields = itemgetter(*DOCUMENT_SCHEMA.names)
    assert_same_rows(
        list(map(get_document_fields, written_rows)),
        list(map(get_document_fields, corpus_rows)),
    )
    assert_same_rows(
        report_df,
        [
            (row["doc_id"], zlib.crc32(utf8(row)), row["shard"], row["slot"])
            for row in written_rows
        ],
    )


def test_shard_boundaries_are_within_half_max_document_size_of_target(
    spark, larger_sample
):
    report_pdf = jobs.balanced_shards(spark, larger_sample).toArrow().to_pandas()
    target_size = report_pdf["size"].sum() / 40
    cumulative_sizes = report_pdf.groupby("shard")["size"].sum().cumsum()
    assert (
        abs(cumulative_sizes - target_size * (cumulative_sizes.index + 1)).max()
        <= report_pdf["size"].max() / 2
    )


def test_null_keys_sort_first_and_shards_are_written_to_folders(spark, tmp_path):
    df = make_documents_df(
        spark, [{"n_chars": 5}, {"n_chars": None}, {"n_chars": -5}], clashing=True
    )
    sharded_df = assign_shards(
        df, 3, size=lit(1), key=col("n_chars"), tie_break=lit(None)
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "shard", "slot", "key"
    )
    assert_same_rows(
        written_df, [(1, 0, 0, "mine"), (2, 1, 0, "mine"), (0, 2, 0, "mine")]
    )


def test_rows_with_null_size_are_assigned_to_shards(spark):
    assert_contiguous_slots(
        assign_shards(
            spark.range(9), 3, size=lit(None), key=col("id"), tie_break=lit(0)
        ).collect()
    )
