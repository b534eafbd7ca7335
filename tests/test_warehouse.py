"""Tests for table publishing and scratch storage."""

from pathlib import Path

import pytest

from bounceback.sources import warehouse as warehouse_module
from bounceback.sources.scratch import (
    SHARED_FOLDER_SETTING,
    scratch_folder,
    short_lived_scratch,
    stored,
)
from bounceback.sources.warehouse import Warehouse
from tests.support import make_df, to_sorted_rows


def test_written_rows_are_invisible_until_published(spark, tmp_path):
    writer = Warehouse(spark, str(tmp_path))
    original_df = writer.save("marts.numbers", spark.range(1))
    staged_files = writer.write("marts.numbers", spark.range(5))
    assert Warehouse(spark, str(tmp_path)).table("marts.numbers").count() == 1
    assert writer.unused_folders() == writer.paths(staged_files)

    writer.publish({"marts.numbers": staged_files}, {"reason": "more"})
    reader = Warehouse(spark, str(tmp_path))
    assert (
        reader.table("marts.numbers").count(),
        reader.note("reason"),
        original_df.count(),
    ) == (5, "more", 1)


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, tmp_path):
    first_writer = Warehouse(spark, str(tmp_path))
    second_writer = Warehouse(spark, str(tmp_path))
    first_writer.publish({}, {"writer": 1})
    with pytest.raises(FileExistsError):
        second_writer.publish({}, {"writer": 2})
    assert Warehouse(spark, str(tmp_path)).note("writer") == 1


def test_finds_latest_version_without_listing_all_versions(
    spark, tmp_path, monkeypatch
):
    writer = Warehouse(spark, str(tmp_path))
    for i in range(40):
        writer.publish({}, {"number": i})
    monkeypatch.delattr(warehouse_module.filesystem, "last_matching")
    assert Warehouse(spark, str(tmp_path)).note("number") == 39


def test_keyed_table_is_compacted_when_deltas_reach_size_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "TRIFLING_BYTES", 0)
    warehouse = Warehouse(spark, str(tmp_path))
    folder_counts = []
    for row_count in (50_000, 10, 30_000):
        staged_files = warehouse.write("marts.latest", spark.range(row_count))
        warehouse.publish(
            {"marts.latest": warehouse.upserted("marts.latest", staged_files, ["id"])}
        )
        folder_counts.append(len(warehouse.files("marts.latest").folders))
    assert (folder_counts, warehouse.table("marts.latest").count()) == (
        [1, 2, 1],
        50_000,
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match="marts.nothing"):
        Warehouse(spark, str(tmp_path)).table("marts.nothing")


def test_upserts_replace_rows_by_key_and_respect_folder_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS", 3)
    warehouse = Warehouse(spark, str(tmp_path))
    expected = {}
    for batch_id, keys in enumerate(
        [["a", "b", None], ["a", "c"], ["a", None], [], ["b"]]
    ):
        rows = dict.fromkeys(keys, batch_id)
        staged_files = warehouse.write(
            "marts.latest", make_df(spark, "key string, batch int", rows.items())
        )
        warehouse.publish(
            {"marts.latest": warehouse.upserted("marts.latest", staged_files, ["key"])}
        )
        expected |= rows
        assert to_sorted_rows(warehouse.table("marts.latest")) == to_sorted_rows(
            expected.items()
        )
        assert len(warehouse.files("marts.latest").folders) <= 3


def test_small_batches_do_not_rewrite_a_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS", 2)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.save("marts.latest", spark.range(50_000).selectExpr("id", "0 AS batch"))
    (base_folder,) = warehouse.files("marts.latest").folders
    for batch_id in (1, 2, 3):
        batch_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id} AS batch"
        )
        staged_files = warehouse.write("marts.latest", batch_df)
        warehouse.publish(
            {"marts.latest": warehouse.upserted("marts.latest", staged_files, ["id"])}
        )

    assert warehouse.files("marts.latest").folders[:-1] == [base_folder]
    filtered_df = warehouse.table("marts.latest", only=lambda df: df.where("id < 6"))
    assert to_sorted_rows(filtered_df) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 0),
    ]
    assert warehouse.table("marts.latest").count() == 50_000


def test_appended_folders_are_compacted_per_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS", 2)
    warehouse = Warehouse(spark, str(tmp_path))
    rows = [("a", 2008), ("a", 2008), ("b", None)]
    for _ in range(4):
        staged_files = warehouse.write(
            "raw.log",
            make_df(spark, "entry string, year int", rows),
            partition_by=["year"],
        )
        warehouse.publish({"raw.log": warehouse.appended("raw.log", staged_files)})
    assert to_sorted_rows(warehouse.table("raw.log")) == to_sorted_rows(rows * 4)
    assert len(warehouse.files("raw.log").folders) <= 4


def test_short_lived_scratch_deletes_only_its_own_folders(spark):
    outer_folder = scratch_folder(spark)
    with short_lived_scratch():
        inner_folder = scratch_folder(spark)
        assert Path(inner_folder).exists()
    assert [
        Path(folder).exists()
        for folder in (outer_folder, inner_folder, scratch_folder(spark))
    ] == [True, False, True]


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_uri = Path(spark.conf.get(SHARED_FOLDER_SETTING)).as_uri()
    files = stored(spark.range(3)).inputFiles()
    assert files and all(file.startswith(shared_uri) for file in files)
