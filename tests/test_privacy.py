"""Tests for the on-disk contents of masked tables and extracts."""

from collections import Counter
from math import sqrt

import pyarrow.parquet as pq
import pytest

from bounceback.privacy import extracts, masking
from bounceback.sources.schemas import FEEDS, RAW_TABLES, SUMMARY_TABLES
from bounceback.sources.tables import InputTables
from bounceback.sources.warehouse import Warehouse
from tests.awkward import HOT_MEMBER_ID
from tests.support import assert_same_rows, claim, to_sorted_rows, write_tables


def _read_stored_values(directory):
    tables = (
        pq.ParquetFile(path).read().to_pydict()
        for path in directory.rglob("part-*.parquet")
    )
    return {
        str(value) for table in tables for column in table.values() for value in column
    }


def test_masked_tables_are_joinable_without_leaking_ids_or_salt(
    spark, awkward, tmp_path
):
    salt = "made-up-for-this-test"  # Not a real secret.
    masking.masked_beneficiaries(spark, awkward, str(tmp_path), salt)
    warehouse = Warehouse(spark, str(tmp_path))
    id_by_token = dict(to_sorted_rows(warehouse.table(masking.TOKEN_MAP)))
    for table_name in (masking.MASKED_MEMBERS, masking.MASKED_STAYS):
        masked_df = warehouse.table(table_name)
        assert not {"beneficiary_id", "claim_id", "birth_date", "county_cd"} & set(
            masked_df.columns
        )
        assert {
            token for (token,) in to_sorted_rows(masked_df.select("member_token"))
        } <= set(id_by_token)

    assert {HOT_MEMBER_ID, "P010"} <= _read_stored_values(
        tmp_path / "restricted"
    ) - _read_stored_values(tmp_path / "masked")
    assert not any(salt in value for value in _read_stored_values(tmp_path))
    assert not any(
        salt.encode() in path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    )


def test_each_tenant_directory_contains_only_its_states(spark, awkward, tmp_path):
    extracts.tenant_extracts(spark, awkward, str(tmp_path))
    tenant_dirs = list(tmp_path.rglob("extract=*"))
    tenant_states = [
        sorted(set(to_sorted_rows(pq.read_table(path, columns=["tenant", "state_cd"]))))
        for path in tenant_dirs
    ]
    assert sorted(tenant_states) == [
        [("", "1")],
        [("North", "01")],
        [("a/b = é", "02")],
        [("north", "01")],
    ]
    assert len({path.name.lower() for path in tenant_dirs}) == 4


def test_revoking_state_removes_its_rows_and_preserves_tenant_path(spark, tmp_path):
    state_by_member = {"in first": "01", "in second": "02"}

    def run_extract(*states):
        source = write_tables(
            tmp_path / f"{len(states)} states",
            inpatient_claims=[
                claim(member_id, "1", 20080101, None) for member_id in state_by_member
            ],
            beneficiary_2008=[
                {"desynpuf_id": member_id, "sp_state_code": state}
                for member_id, state in state_by_member.items()
            ],
            health_plans=[
                {"plan_id": i, "tenant": "North", "state_cd": state}
                for i, state in enumerate(states)
            ],
        )
        assert extracts.tenant_extracts(
            spark, source, str(tmp_path / "target")
        ).count() == len(states)
        (tenant_dir,) = (tmp_path / "target" / "extracts").iterdir()
        return tenant_dir, _read_stored_values(tenant_dir) & set(state_by_member)

    tenant_dirs, stored_ids = zip(
        run_extract("01", "02"), run_extract("02"), run_extract(), strict=True
    )
    assert len(set(tenant_dirs)) == 1 and stored_ids == (
        set(state_by_member),
        {"in second"},
        set(),
    )


def test_sample_contains_full_history_of_sampled_members(spark, awkward, tmp_path):
    actual_counts = to_sorted_rows(
        extracts.member_sample(spark, awkward, str(tmp_path), fraction=0.5)
    )
    sampled_ids = {row[0] for row in actual_counts}
    expected_counts = Counter()
    assert sampled_ids and None not in sampled_ids
    for table in RAW_TABLES:
        expected = [
            row
            for row in to_sorted_rows(pq.read_table(f"{awkward}/{table}.parquet"))
            if row[0] in sampled_ids
        ]
        assert_same_rows(InputTables(spark, str(tmp_path))[table], expected)
        expected_counts.update(
            (row[0], "summaries" if table in SUMMARY_TABLES.values() else table)
            for row in expected
        )
    sources = ["summaries", *(feed.table for feed in FEEDS)]
    assert_same_rows(
        actual_counts,
        [
            (member_id, *(expected_counts[member_id, source] for source in sources))
            for member_id in sampled_ids
        ],
    )


def test_sampling_matches_fraction_and_is_stable_as_data_grows(spark):
    def get_sampled_ids(num_members):
        ids_df = spark.range(num_members).selectExpr("lpad(hex(id), 16, '0') AS person")
        return {
            member_id
            for (member_id,) in to_sorted_rows(
                ids_df.where(extracts.is_sampled("person", 0.05, seed=1))
            )
        }

    small_sample = get_sampled_ids(10_000)
    large_sample = get_sampled_ids(100_000)
    assert abs(len(large_sample) - 5_000) <= 4 * sqrt(0.0475 * 100_000)
    assert small_sample == {
        member_id for member_id in large_sample if int(member_id, 16) < 10_000
    }


def test_sample_cannot_overwrite_its_source(spark, awkward):
    with pytest.raises(ValueError, match="target of its own"):
        extracts.member_sample(spark, awkward, awkward)
