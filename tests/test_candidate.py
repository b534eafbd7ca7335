"""Tests for diffing candidate models against production models."""

from bounceback import session
from bounceback.plans import candidate
from bounceback.sources.warehouse import Warehouse
from tests.support import make_df, to_sorted_rows


def test_diff_rows_compares_all_columns_with_null_safe_equality(spark):
    before_df = make_df(
        spark,
        "a string, b string",
        [("x", None), (None, None), ("y", "z"), ("y", "z"), ("y", "z")],
    )
    after_df = make_df(
        spark, "a string, b string", [(None, "x"), (None, None), ("y", "z")]
    )
    expected = [
        ("x", None, "removed", 1),
        (None, "x", "added", 1),
        ("y", "z", "removed", 2),
    ]
    assert to_sorted_rows(candidate.diff_rows(before_df, after_df)) == to_sorted_rows(
        expected
    )


def test_compare_models_scales_partitions_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "GROUPED_ROWS_PER_TASK", 100)
    monkeypatch.setattr(candidate, "_MODELS", ["marts.numbers"])
    no_coalesce_spark = session.clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    warehouses = [
        Warehouse(no_coalesce_spark, str(tmp_path / name))
        for name in ("released", "proposed")
    ]
    for warehouse, row_count in zip(warehouses, (300, 700), strict=True):
        warehouse.name_layer("marts")
        warehouse.save("marts.numbers", no_coalesce_spark.range(row_count))
    report_df = candidate.compare_models(*warehouses).select(
        "same_rows", "removed_rows", "added_rows"
    )
    assert to_sorted_rows(report_df) == [(300, 0, 400)]
    assert len(warehouses[1].table("diffs.numbers").inputFiles()) == 10
