"""Tests that batches too large to broadcast give the same results without table rewrites. Claims are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from bounceback.operators import joins, recurring
from bounceback.plans import incremental
from bounceback.sources import warehouse as warehouse_module
from bounceback.sources.warehouse import Warehouse
from bounceback.streaming.claims import stream_fct_admission
from tests.support import assert_same_rows, run_reference_query, claim, write_tables


@pytest.fixture
def source(tmp_path, monkeypatch):
    """Write two yearly batches treated as large. The second has new claims (some duplicated) and two corrections."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(warehouse_module, "TRIFLING_BYTES", 0)

    def make_claim(claim_id, year):
        fields = {
            "segment": claim_id % 2 or None,
            "clm_pmt_amt": Decimal(year),
            "loaded_at": datetime(year, 1, 1),
        }
        return claim(f"P{claim_id // 3}", str(claim_id), 20080101, 20080105, **fields)

    ids_by_year = {
        2008: [*range(10_000), 1],
        2009: [*range(10_000, 20_000), 10_000, 10_001, 0, 1],
    }
    claims = [
        make_claim(claim_id, year)
        for year in ids_by_year
        for claim_id in ids_by_year[year]
    ]
    return write_tables(tmp_path / "source", inpatient_claims=claims)


@pytest.mark.parametrize("max_hashes", [-1, 100])
def test_new_segments_do_not_rewrite_staging_table(
    spark, source, tmp_path, monkeypatch, max_hashes
):
    monkeypatch.setattr(recurring, "MAX_BROADCAST_HASHES", max_hashes)
    merged_df = incremental.incremental_staging_merge(
        spark, source, str(tmp_path / "segments")
    )
    assert_same_rows(
        merged_df, run_reference_query(source, "incremental_staging_merge")
    )
    warehouse = Warehouse(spark, str(tmp_path / "segments"))
    assert warehouse.unused_folders() == []
    catalog_df = spark.table(
        f"{warehouse.name_layer('staging')}.current_claim_segments"
    )
    assert_same_rows(catalog_df.select(*merged_df.columns), merged_df)


def test_new_stays_do_not_rewrite_streaming_table(spark, source, tmp_path):
    stays = stream_fct_admission(spark, source, str(tmp_path / "stays")).toArrow()
    expected = run_reference_query(source, "stream_fct_admission")
    assert (stays.schema.names, stays.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(stays, expected)
    assert Warehouse(spark, str(tmp_path / "stays")).unused_folders() == []
