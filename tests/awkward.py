"""Small input tables dense with data quality issues. All members, claims and malformed lines are synthetic.

IDs, codes and dates are drawn from small pools, so ties, overlaps and duplicate keys are common. The data is skewed:
one member ID accounts for a third of the claims.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random
from typing import Any

from pyspark.sql.types import StructField

from bounceback.sources.schemas import (
    CONDITION_COLUMNS,
    FEEDS,
    FILE_SCHEMAS,
    INPATIENT,
    MONEY,
    SUMMARY_TABLES,
    TEXT,
)

HOT_MEMBER_ID = "0000000000000000"

# The last two strings sort in opposite orders in UTF-8 and UTF-16.
_EDGE_CASE_STRINGS = ["", " 1", "a", "A", "é", "～", "\U0001f600"]
_MEMBER_IDS = [f"P{i:03d}" for i in range(70)] + _EDGE_CASE_STRINGS
_CODES = [
    "0389",
    "389",
    "V10",
    "v10",
    "410",
    "410.",
    " 410",
    *(f"C{i}" for i in range(14)),
]
_EDGE_CASE_DATES = [
    20080230,
    2008022,
    0,
    99999999,
    -20080101,
    20081301,
    20090229,
    20080229,
    10000101,
    15821010,
    99991231,
]
_AMOUNTS = [
    "0.00",
    "-25.50",
    "100.10",
    "100.10",
    "7300.00",
    "61000.99",
    "9999999999.99",
]
_LOAD_TIMESTAMPS = [
    datetime(2008, 3, 9, 2, 30),
    datetime(2008, 12, 31, 23, 59, 59, 999999),
    datetime(2010, 7, 1),
    datetime(2010, 11, 7, 1, 30),
    datetime(2010, 12, 1),
    datetime(2011, 3, 25),
]
_EDGE_CASE_NUMBERS = ["1.5", "1.234", "+7", "007", "2147483648"]
_EDGE_CASE_CSV_FIELDS = [
    "NA",
    '"NULL"',
    " null ",
    '""',
    "x",
    *_EDGE_CASE_NUMBERS,
    '"1,2"',
    '"a ""b"""',
    "1e3",
]


class _EdgeCaseGenerator(Random):
    def day(self) -> date:
        return date(2007, 12, 1) + timedelta(
            self.randrange(19) * 60 + self.randrange(40)
        )

    def ymd(self, day: date) -> int:
        return (
            self.choice(_EDGE_CASE_DATES)
            if self.random() < 0.05
            else int(f"{day:%Y%m%d}")
        )

    def person(self) -> str:
        return HOT_MEMBER_ID if self.random() < 1 / 3 else self.choice(_MEMBER_IDS)

    def with_nulls(self, row: dict[str, Any]) -> dict[str, Any]:
        return {
            column: None if self.random() < 0.05 else value
            for column, value in row.items()
        }

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def any_value(self, field: StructField, day: date) -> Any:
        if field.dataType == TEXT:
            return self.choice(_CODES + [None] * len(_CODES) * field.name[-1].isdigit())
        if field.dataType == MONEY:
            return Decimal(self.choice(_AMOUNTS))
        if field.name.endswith("_dt"):
            return self.ymd(day + timedelta(self.randint(-1, 3)))
        return self.choice([-1, 0, 1, 1, 2, 2, 12, 12, 99])

    def summary(self, member_id: str) -> dict[str, Any]:
        row = {
            field.name: self.any_value(field, self.day())
            for field in FILE_SCHEMAS[SUMMARY_TABLES[2008]]
        }
        birth_year = self.choice([1912, 1920, 1924, 1932, 1944, 1952, 1964, 1992, 2012])
        row |= {
            "bene_birth_dt": self.ymd(
                date(birth_year, *self.choice([(2, 29), (7, 1)]))
            ),
            "bene_death_dt": self.ymd(self.day()) if self.random() < 0.2 else None,
            "bene_sex_ident_cd": self.choice(["1", "1", "2", "2", "0", " 1"]),
            "bene_race_cd": self.choice("1245"),
            "bene_esrd_ind": self.choice("00Yy"),
            "sp_state_code": self.choice(["01", "01", "01", "02", "02", "1", ""]),
        }
        return self.with_nulls(row) | {"desynpuf_id": member_id}

    def summaries(self) -> dict[str, list[dict]]:
        baseline = {
            member_id: self.summary(member_id)
            for member_id in [HOT_MEMBER_ID, *_MEMBER_IDS[5:]]
        }
        return {
            table: self.with_repeats(
                [
                    self.choice([row, row, self.summary(member_id)])
                    for member_id, row in baseline.items()
                    if self.random() < 0.8
                ]
            )
            for table in SUMMARY_TABLES.values()
        }

    def claim(
        self, table: str, member_id: str, claim_id: str, day: date
    ) -> dict[str, Any]:
        row = {field.name: self.any_value(field, day) for field in FILE_SCHEMAS[table]}
        overrides = {
            "desynpuf_id": member_id,
            "clm_id": claim_id,
            "segment": self.choice([1, 1, 2]),
            "clm_admsn_dt": self.ymd(day + timedelta(self.choice([0, 0, 0, 1]))),
            "nch_bene_dschrg_dt": self.ymd(
                day + timedelta(self.choice([-31, -2, -1, 0, 1, 1, 2, 3, 5, 40]))
            ),
        }
        lagged_load_ts = datetime.combine(day, datetime.min.time()) + timedelta(
            self.choice([3, 20, 91, 117, 120])
        )
        loaded_at = (
            self.choice(_LOAD_TIMESTAMPS) if self.random() < 0.3 else lagged_load_ts
        )
        return self.with_nulls(row | overrides) | {"loaded_at": loaded_at}

    def claims(self, table: str, count: int) -> list[dict]:
        rows = []
        for _ in range(count):
            ids, day = (
                self.person(),
                self.choice([*map(str, range(count)), *_EDGE_CASE_STRINGS * 5]),
            ), self.day()
            rows += [
                self.claim(table, *ids, day)
                for _ in range(self.choice([1, 1, 1, 2, 3]))
            ]
        redelivered = [
            row | {"loaded_at": self.choice(_LOAD_TIMESTAMPS)}
            for row in self.sample(rows, count // 10)
        ]
        duplicate_bills = [
            row | {"clm_id": f"again {i}"}
            for i, row in enumerate(rows[::50] + rows[::100])
        ]
        return self.with_repeats(rows + redelivered) + duplicate_bills

    def span(self) -> dict[str, Any]:
        start = self.day() - timedelta(self.choice([0, 0, 900]))
        start = self.choice([start, start.replace(day=1)])
        end = start + timedelta(self.choice([-1, 0, 13, 14, 15, 30, 200, 700, 2000]))
        row = {
            "desynpuf_id": self.person(),
            "plan_id": self.randrange(8),
            "start_date": start,
            "end_date": end,
        }
        return self.with_nulls(row)

    def line(self, table: str, columns: list[str]) -> str:
        row = self.claim(table, self.person(), str(self.randrange(100)), self.day())
        fields = [
            "" if row.get(column) is None else str(row[column]) for column in columns
        ]
        fields = [
            self.choice(["{}"] * 30 + [" {} ", '"{}"', ' "{}" ']).format(field)
            for field in fields
        ]
        if self.random() < 0.4:
            fields[self.randrange(len(fields))] = self.choice(_EDGE_CASE_CSV_FIELDS)
        line = ",".join(fields)
        return self.choice(
            [line] * 25 + ["", " ", f"{line},", f'{line},"open', ",".join(columns)]
        )

    def file(self, table: str, name: str, num_rows: int) -> list[dict]:
        columns = FILE_SCHEMAS[table].names
        if table != "prescription_drug_events":
            columns = self.sample(
                [*columns, "remarks", self.choice(columns)], len(columns) + 1
            )
        header = ",".join(
            self.choice([column, column.upper(), f' "{column}"']) for column in columns
        )
        lines = [
            header,
            *self.with_repeats([self.line(table, columns) for _ in range(num_rows)]),
        ]
        return [
            {"file_path": f"{table}/{name}", "line_no": i, "line_text": text}
            for i, text in enumerate(lines, 1)
        ]

    def landed_lines(self) -> list[dict]:
        row_counts = {
            "first.csv": 60,
            "second a+b=100%.csv": 30,
            "_third é.csv": 30,
            "header_only.csv": 0,
        }
        lines = [
            line
            for table in FILE_SCHEMAS
            for spec in row_counts.items()
            for line in self.file(table, *spec)
        ]
        lines += [
            line
            for table in FILE_SCHEMAS
            for line in self.file(table, "no_header.csv", 5)[1:]
        ]
        lines += [
            line | {"file_path": "elsewhere/stray.csv"}
            for line in self.file(INPATIENT.table, "stray.csv", 5)
        ]
        return self.sample(lines, len(lines))

    def code_lists(self) -> list[dict]:
        categories = {
            "planned": ["surgery"],
            "condition": [*CONDITION_COLUMNS, "CHF"],
            "risk": [*"ABCDEFGHé", "absent"],
        }
        entries = [
            {
                "list_kind": kind,
                "category": category,
                "code_type": code_type,
                "code": self.choice(_CODES),
            }
            for kind in categories
            for category in categories[kind]
            for code_type in ("dx", "dx", "proc")
        ]
        return self.with_repeats(entries)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    plans = [
        ("North", "01"),
        ("North", "01"),
        ("north", "01"),
        ("a/b = é", "02"),
        ("", "1"),
        (None, "02"),
        ("S", None),
    ]
    outranked_by = {
        "A": "B",
        "B": "C",
        "C": "D",
        "D": None,
        "E": "absent",
        "F": "G",
        "G": "F",
        "H": "H",
        "é": "C",
    }
    spans = generator.with_repeats([generator.span() for _ in range(400)])
    return {
        **generator.summaries(),
        **{feed.table: generator.claims(feed.table, 900) for feed in FEEDS},
        "landed_lines": generator.landed_lines(),
        "plan_enrollment": [
            span | {"enrollment_id": enrollment_id}
            for enrollment_id, span in enumerate(spans)
        ],
        "health_plans": [
            {
                "plan_id": plan_id,
                "plan_name": generator.choice(["Gold ", None]),
                "tenant": tenant,
                "state_cd": state,
            }
            for plan_id, (tenant, state) in enumerate(plans)
        ],
        "code_lists": generator.code_lists(),
        "risk_categories": [
            {
                "category": category,
                "weight": Decimal(generator.randint(-100, 3000)) / 1000,
                "outranked_by": parent,
            }
            for category, parent in outranked_by.items()
        ],
    }
