"""Tests for CSV ingestion. All rows are synthetic, and some are intentionally malformed."""

import gzip
from datetime import datetime
from decimal import Decimal

import pytest

from bounceback.ingest import flat, inference, loading
from bounceback.sources.landing import open_landing
from bounceback.sources.tables import InputTables
from bounceback.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_df,
    write_landing_file,
    extract_archive_to_landing,
    to_sorted_rows,
    write_tables,
)

_CLAIM_CSV_LINES = [
    'CLM_PMT_AMT,remarks,"Clm_Id", segment ,clm_drg_cd,clm_id',
    '10.5,"late, again",001, 1 ,0389,ignored',
    "NA,,002,null,NULL,",
    "",
    "1.234,,003,x,,",
    "1,,004,2147483648,,",
    "1,,005,1,,,",
    '1,"open,006,1,,',
]


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing zone"
    write_landing_file(landing_dir, "inpatient_claims/plain.csv", _CLAIM_CSV_LINES)
    write_landing_file(landing_dir, "inpatient_claims/header only.csv", ["clm_id"])
    write_landing_file(
        landing_dir,
        "lab_results/a.csv",
        ["Test Name,value,reason,code", "iron,1.5,x,007", "salt,2,,7"],
    )
    write_landing_file(
        landing_dir, "lab_results/b.csv", ["value,test name", "3,zinc", "high,tin"]
    )
    (landing_dir / "inpatient_claims/packed.csv.gz").write_bytes(
        gzip.compress("﻿segment,clm_id\r\n2,001\r\n".encode())
    )
    return str(landing_dir)


def test_raw_load_maps_columns_by_name_and_quarantines_bad_lines(
    spark, landing, tmp_path
):
    target = str(tmp_path / "warehouse")
    loaded_at = datetime(2011, 3, 13, 2, 30)
    for _ in range(2):
        assert to_sorted_rows(loading.raw_load(spark, landing, target, loaded_at)) == [
            ("inpatient_claims/header only.csv", "inpatient_claims", 0, 0),
            ("inpatient_claims/packed.csv.gz", "inpatient_claims", 1, 0),
            ("inpatient_claims/plain.csv", "inpatient_claims", 2, 4),
        ]
    tables = InputTables(spark, target)
    claims_df = tables["inpatient_claims"].select(
        "clm_id", "segment", "clm_pmt_amt", "clm_drg_cd", "loaded_at"
    )
    assert to_sorted_rows(claims_df) == [
        ("001", 1, Decimal("10.50"), "0389", loaded_at),
        ("001", 2, None, None, loaded_at),
        ("002", None, None, None, loaded_at),
    ]
    assert tables["carrier_claims"].isEmpty()
    reasons = [
        ("bad_value", "clm_pmt_amt"),
        ("bad_value", "segment"),
        ("malformed", None),
        ("malformed", None),
    ]
    rejected_df = tables.warehouse.table("rejected.inpatient_claims").drop("file_path")
    assert_same_rows(
        rejected_df,
        [
            (line, *reason)
            for line, reason in zip(_CLAIM_CSV_LINES[4:], reasons, strict=True)
        ],
    )


@pytest.mark.parametrize("folder", ["nowhere", "."])
def test_invalid_landing_path_raises_without_writing_tables(spark, tmp_path, folder):
    with pytest.raises(FileNotFoundError, match="no folder of landed files"):
        loading.raw_load(spark, str(tmp_path / folder), str(tmp_path))
    assert Warehouse(spark, str(tmp_path)).is_new


def test_files_split_across_partitions_match_archive(spark, sample, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    loaded_df = loading.load_inpatient_claims(
        session, extract_archive_to_landing(sample, tmp_path)
    )
    assert_same_rows(loaded_df, run_reference_query(sample, "load_inpatient_claims"))


def test_each_file_is_appended_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    target = str(tmp_path / "warehouse")
    write_landing_file(
        landing_dir, "carrier_claims/a.csv", ["clm_id,hcpcs_cd", "1,A", "1,A", "broken"]
    )
    assert loading.load_carrier_claims(spark, str(landing_dir), target).count() == 2
    write_landing_file(landing_dir, "carrier_claims/b.csv", ["hcpcs_cd,clm_id", "B,1"])
    for _ in range(2):
        loaded_df = loading.load_carrier_claims(spark, str(landing_dir), target)
        assert to_sorted_rows(loaded_df.select("clm_id", "hcpcs_cd")) == [
            ("1", "A"),
            ("1", "A"),
            ("1", "B"),
        ]
    assert Warehouse(spark, target).table("rejected.carrier_claims").count() == 1


def test_positional_load_skips_header_without_parsing(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "prescription_drug_events/a.csv",
        ['"anything', "p,1,20080230,007,30,30,0,1.5", "p,2"],
    )
    loaded_df = loading.load_drug_events_by_position(spark, str(tmp_path))
    assert to_sorted_rows(loaded_df) == [
        ("p", "1", 20080230, "007", 30, 30, Decimal(0), Decimal("1.50"))
    ]


def test_rejects_malformed_and_out_of_range_numbers(spark, tmp_path):
    ints = {
        "+1": True,
        "-2147483648": True,
        "00000000000007": True,
        "2147483648": False,
        '" 1"': False,
        "1.0": False,
    }
    amounts = {"-0.5": True, "9" * 16 + ".99": True} | dict.fromkeys(
        ["9" * 17, ".5", "5.", "1e3", "١"], False
    )
    cases = {f"{value},": valid for value, valid in ints.items()} | {
        f",{value}": valid for value, valid in amounts.items()
    }
    lines = enumerate(["segment,clm_pmt_amt", *cases], 1)
    archive = [
        {"file_path": "inpatient_claims/a.csv", "line_no": line_no, "line_text": text}
        for line_no, text in lines
    ]
    rejected_df = loading.load_rejected_lines(
        spark, write_tables(tmp_path, landed_lines=archive)
    )
    assert_same_rows(
        rejected_df.select("line_text"),
        [(line,) for line, valid in cases.items() if not valid],
    )


def test_infers_empty_template_from_first_file_in_directory(spark, landing, tmp_path):
    target = str(tmp_path / "warehouse")
    inference.infer_raw_schemas(spark, landing, target)
    template_df = Warehouse(spark, target).table("templates.inferred_lab_results")
    assert (
        template_df.schema.simpleString()
        == "struct<test_name:string,value:decimal(38,9),reason_:string,code:string>"
    )
    assert template_df.isEmpty()


def test_inferred_load_merges_schemas_without_data_loss(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    target = str(tmp_path / "warehouse")
    oversized_number = "1" * 39
    write_landing_file(
        landing_dir,
        "labs/a.csv",
        ['code," note",dose,count,serial', "12,x,0.1234567891,1,1", "broken"],
    )
    write_landing_file(
        landing_dir,
        "labs/b.csv",
        ["Code,note,count,serial,later", f"0389,y,2.5,{oversized_number},z"],
    )
    inference.load_inferred_tables(spark, str(landing_dir), target)
    warehouse = Warehouse(spark, target)
    loaded_df = warehouse.table("raw.inferred_labs").drop("file_path")
    assert loaded_df.columns == ["code", "note", "dose", "count", "serial", "later"]
    assert to_sorted_rows(loaded_df) == [
        ("0389", "y", None, 2.5, oversized_number, "z"),
        ("12", "x", Decimal("0.1234567891"), 1, "1", None),
    ]
    assert to_sorted_rows(warehouse.table("rejected.inferred_labs")) == [
        ("labs/a.csv", "broken", "malformed", None)
    ]


@pytest.mark.parametrize("form", ["plain", "gzipped", "archived"])
def test_empty_first_line_is_header_and_whitespace_line_is_rejected(
    spark, tmp_path, form
):
    landing_dir = tmp_path / "landing"
    file_path = "prescription_drug_events/a.csv"
    lines = [
        "",
        "p,1,20080101,007,30,30,0,1.5",
        "   ",
        "",
        "p,2,20080101,007,30,30,0,1.5",
    ]
    if form == "archived":
        archive = [
            {"file_path": file_path, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, 1)
        ]
        write_tables(landing_dir, landed_lines=archive)
    elif form == "gzipped":
        (landing_dir / file_path).parent.mkdir(parents=True)
        (landing_dir / f"{file_path}.gz").write_bytes(
            gzip.compress("\n".join(lines).encode())
        )
    else:
        write_landing_file(landing_dir, file_path, lines)
    loaded_df = loading.load_drug_events_by_position(
        spark, str(landing_dir), str(tmp_path / "warehouse")
    )
    rejected_df = Warehouse(spark, str(tmp_path / "warehouse")).table(
        "rejected.prescription_drug_events"
    )
    assert (
        to_sorted_rows(loaded_df.select("pde_id")),
        to_sorted_rows(rejected_df.select("line_text")),
    ) == ([("1",), ("2",)], [("   ",)])


def test_reads_header_without_scanning_whole_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("bounceback.sources.landing.SMALL_FILE_BYTES", 1000)
    (tmp_path / "labs").mkdir()
    compressed = gzip.compress(
        "\n".join(map(str, range(1_000_000))).encode(), compresslevel=1
    )
    (tmp_path / "labs" / "cut off.csv.gz").write_bytes(compressed[:-1000])
    assert to_sorted_rows(open_landing(spark, str(tmp_path)).headers) == [
        ("labs/cut off.csv.gz", "0")
    ]


def test_already_loaded_file_is_not_reopened(spark, tmp_path):
    file_path = tmp_path / "landing" / "carrier_claims" / "a.csv.gz"
    file_path.parent.mkdir(parents=True)
    for content in (gzip.compress(b"clm_id\n1\n"), b"no longer readable"):
        file_path.write_bytes(content)
        assert (
            loading.load_carrier_claims(
                spark, str(tmp_path / "landing"), str(tmp_path / "warehouse")
            ).count()
            == 1
        )


def test_flat_folder_routes_files_by_first_matching_pattern(spark, tmp_path):
    for file_name in ("Bills_1A.csv", "BILLS_1B.csv", "bills-1C.csv", "notes.txt"):
        write_landing_file(tmp_path, file_name, ["clm_id", "1", "1", "too,many"])
    patterns = {
        "bills_*a.csv": "inpatient_claims",
        "bills_*": "carrier_claims",
        "*C.csv": "carrier_claims",
    }
    assert to_sorted_rows(
        flat.load_flat_folder(spark, str(tmp_path), patterns=patterns)
    ) == [
        ("BILLS_1B.csv", "bills_*", "carrier_claims", 2, 1, 4),
        ("Bills_1A.csv", "bills_*a.csv", "inpatient_claims", 2, 1, 2),
        ("bills-1C.csv", "*C.csv", "carrier_claims", 2, 1, 4),
        ("notes.txt", None, None, 0, 0, None),
    ]


@pytest.mark.parametrize(("loaded", "left"), [("a", "b"), ("ab", "")])
def test_skips_archived_lines_of_already_loaded_files(spark, tmp_path, loaded, left):
    lines = [
        {
            "file_path": f"carrier_claims/{name}.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for name in "ab"
        for line_no, text in enumerate(["clm_id", name], 1)
    ]
    loaded_files_df = make_df(
        spark, "file_path string", [(f"carrier_claims/{name}.csv",) for name in loaded]
    )
    landing = open_landing(
        spark,
        write_tables(tmp_path, landed_lines=lines),
        ["carrier_claims"],
        loaded_files_df,
    )
    assert to_sorted_rows(landing.body) == [
        (f"carrier_claims/{name}.csv", name) for name in left
    ]
