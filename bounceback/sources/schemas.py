"""Schema definitions for all input tables.

IDs and codes are strings to preserve leading zeros. Dates in the raw tables are yyyyMMdd integers.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
YMD = IntegerType()
MONEY = DecimalType(18, 2)

# Maps each chronic condition to its raw flag column in the yearly member summary.
CONDITION_COLUMNS = {
    "alzheimers": "sp_alzhdmta",
    "chf": "sp_chf",
    "ckd": "sp_chrnkidn",
    "cancer": "sp_cncr",
    "copd": "sp_copd",
    "depression": "sp_depressn",
    "diabetes": "sp_diabetes",
    "ischemic_heart": "sp_ischmcht",
    "osteoporosis": "sp_osteoprs",
    "ra_oa": "sp_ra_oa",
    "stroke_tia": "sp_strketia",
}

# Months of hospital, medical, HMO and drug coverage in the yearly member summary.
COVERAGE_COLUMNS = (
    "bene_hi_cvrage_tot_mons",
    "bene_smi_cvrage_tot_mons",
    "bene_hmo_cvrage_tot_mons",
    "plan_cvrg_mos_num",
)

SUMMARY_TABLES = {
    2008: "beneficiary_2008",
    2009: "beneficiary_2009",
    2010: "beneficiary_2010",
}


def numbered_columns(prefix: str, count: int) -> tuple[str, ...]:
    """Return the column names ``<prefix>_1`` through ``<prefix>_<count>``."""
    return tuple(f"{prefix}_{i}" for i in range(1, count + 1))


@dataclass(frozen=True)
class Feed:
    """A raw claims table and its column names for the fields common to all feeds."""

    table: str
    claim_type: str
    service_date: str
    amount: str
    diagnoses: tuple[str, ...] = ()


INPATIENT = Feed(
    "inpatient_claims",
    "inpatient",
    "clm_from_dt",
    "clm_pmt_amt",
    numbered_columns("icd9_dgns_cd", 10),
)
OUTPATIENT = Feed(
    "outpatient_claims",
    "outpatient",
    "clm_from_dt",
    "clm_pmt_amt",
    numbered_columns("icd9_dgns_cd", 4),
)
CARRIER = Feed(
    "carrier_claims",
    "carrier",
    "clm_from_dt",
    "clm_pmt_amt",
    numbered_columns("icd9_dgns_cd", 4),
)
DRUG = Feed("prescription_drug_events", "drug", "srvc_dt", "tot_rx_cst_amt")
FEEDS = (INPATIENT, OUTPATIENT, CARRIER, DRUG)


def _build_schema(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SUMMARY_COLUMNS = {
    "desynpuf_id": TEXT,
    "bene_birth_dt": YMD,
    "bene_death_dt": YMD,
    "bene_sex_ident_cd": TEXT,
    "bene_race_cd": TEXT,
    "bene_esrd_ind": TEXT,
    "sp_state_code": TEXT,
    "bene_county_cd": TEXT,
    **dict.fromkeys(COVERAGE_COLUMNS, INT),
    **dict.fromkeys(CONDITION_COLUMNS.values(), INT),
}

_FEED_COLUMNS = {
    INPATIENT.table: {
        "desynpuf_id": TEXT,
        "clm_id": TEXT,
        "segment": INT,
        "clm_from_dt": YMD,
        "clm_thru_dt": YMD,
        "prvdr_num": TEXT,
        "clm_pmt_amt": MONEY,
        "nch_prmry_pyr_clm_pd_amt": MONEY,
        "at_physn_npi": TEXT,
        "op_physn_npi": TEXT,
        "clm_admsn_dt": YMD,
        "admtng_icd9_dgns_cd": TEXT,
        "clm_pass_thru_per_diem_amt": MONEY,
        "nch_bene_ip_ddctbl_amt": MONEY,
        "nch_bene_pta_coinsrnc_lblty_am": MONEY,
        "nch_bene_blood_ddctbl_lblty_am": MONEY,
        "clm_utlztn_day_cnt": INT,
        "nch_bene_dschrg_dt": YMD,
        "clm_drg_cd": TEXT,
        **dict.fromkeys(INPATIENT.diagnoses, TEXT),
        **dict.fromkeys(numbered_columns("icd9_prcdr_cd", 6), TEXT),
    },
    OUTPATIENT.table: {
        "desynpuf_id": TEXT,
        "clm_id": TEXT,
        "segment": INT,
        "clm_from_dt": YMD,
        "clm_thru_dt": YMD,
        "prvdr_num": TEXT,
        "clm_pmt_amt": MONEY,
        "at_physn_npi": TEXT,
        **dict.fromkeys(OUTPATIENT.diagnoses, TEXT),
        "hcpcs_cd": TEXT,
    },
    CARRIER.table: {
        "desynpuf_id": TEXT,
        "clm_id": TEXT,
        "clm_from_dt": YMD,
        "clm_thru_dt": YMD,
        "clm_pmt_amt": MONEY,
        "prf_physn_npi": TEXT,
        **dict.fromkeys(CARRIER.diagnoses, TEXT),
        "hcpcs_cd": TEXT,
    },
    DRUG.table: {
        "desynpuf_id": TEXT,
        "pde_id": TEXT,
        "srvc_dt": YMD,
        "prod_srvc_id": TEXT,
        "qty_dspnsd_num": INT,
        "days_suply_num": INT,
        "ptnt_pay_amt": MONEY,
        "tot_rx_cst_amt": MONEY,
    },
}

# Schemas of the seven raw tables as delivered by upstream systems.
FILE_SCHEMAS = {
    **{table: _build_schema(_SUMMARY_COLUMNS) for table in SUMMARY_TABLES.values()},
    **{table: _build_schema(columns) for table, columns in _FEED_COLUMNS.items()},
}
RAW_TABLES = tuple(FILE_SCHEMAS)

# Schemas of all input tables as stored. Claim feeds add a ``loaded_at`` ingestion timestamp.
TABLE_SCHEMAS = {
    **FILE_SCHEMAS,
    **{
        table: _build_schema({**columns, "loaded_at": TimestampNTZType()})
        for table, columns in _FEED_COLUMNS.items()
    },
    "landed_lines": _build_schema(
        {"file_path": TEXT, "line_no": LongType(), "line_text": TEXT}
    ),
    "plan_enrollment": _build_schema(
        {
            "enrollment_id": LongType(),
            "desynpuf_id": TEXT,
            "plan_id": LongType(),
            "start_date": DateType(),
            "end_date": DateType(),
        }
    ),
    "health_plans": _build_schema(
        {
            "plan_id": LongType(),
            "plan_name": TEXT,
            "plan_type": TEXT,
            "tenant": TEXT,
            "state_cd": TEXT,
        }
    ),
    "code_lists": _build_schema(
        {"list_kind": TEXT, "category": TEXT, "code_type": TEXT, "code": TEXT}
    ),
    "risk_categories": _build_schema(
        {"category": TEXT, "weight": DecimalType(6, 3), "outranked_by": TEXT}
    ),
    "discharge_dispositions": _build_schema(
        {"desynpuf_id": TEXT, "clm_id": TEXT, "disposition": TEXT}
    ),
    "exclusion_codes": _build_schema({"reason": TEXT, "code_type": TEXT, "code": TEXT}),
    "measure_weights": _build_schema({"term": TEXT, "weight": DecimalType(6, 3)}),
    "drug_classes": _build_schema({"prod_srvc_id": TEXT, "therapeutic_class": TEXT}),
}
