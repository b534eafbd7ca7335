"""Test the date and CSV parsing functions against expected values built in plain Python."""

from datetime import date

import pytest

from bounceback.functions.bands import age_band
from bounceback.functions.csv_fields import parse_fields, parse_header
from bounceback.functions.dates import age_in_years, ymd_date
from tests.support import make_df, to_sorted_rows


def _parse_date_or_none(ymd):
    try:
        return (
            date(ymd // 10000, ymd // 100 % 100, ymd % 100)
            if len(str(ymd)) == 8
            else None
        )
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ymd_date_parses_only_valid_eight_digit_dates(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    ymd_values = [
        year * 10000 + mmdd
        for year in (999, 1000, 1582, 1900, 2000, 2008, 2009, 9999)
        for mmdd in range(1400)
    ]
    ymd_values += [0, -20080101, 2008022, 99999999, 200801011, 2**31 - 1, -(2**31)]
    parsed_df = make_df(session, "n int", [(ymd,) for ymd in ymd_values]).select(
        "n", ymd_date("n").alias("day")
    )
    expected = {ymd: _parse_date_or_none(ymd) for ymd in ymd_values}
    assert dict(to_sorted_rows(parsed_df)) == expected
    assert parsed_df.where("day IS NOT NULL").count() == sum(
        map(bool, expected.values())
    )


def test_age_increments_on_birthday(spark):
    cases = [
        (date(1944, 2, 29), date(2009, 2, 28), 64, "55-64"),
        (date(1944, 2, 29), date(2009, 3, 1), 65, "65-74"),
        (date(1990, 6, 1), date(2008, 5, 31), 17, "under_18"),
        (date(1990, 6, 1), date(2008, 6, 1), 18, "18-44"),
        (date(1923, 1, 1), date(2008, 1, 1), 85, "85+"),
        (None, date(2008, 1, 1), None, "unknown"),
    ]
    ages_df = make_df(spark, "born date, day date", [case[:2] for case in cases])
    ages_df = ages_df.withColumn("age", age_in_years("born", "day")).withColumn(
        "band", age_band("age")
    )
    assert to_sorted_rows(ages_df) == to_sorted_rows(cases)


def test_parse_fields_splits_trims_and_unquotes_values(spark):
    long_field = 'a, "b" ' * 30_000
    # The lines are synthetic, and some are intentionally malformed.
    expected = {
        "a,,0389": ["a", None, "0389"],
        ",": [None, None],
        ' a , " b " ,"c,d"': ["a", " b ", "c,d"],
        'NULL,null,NA,"NA","", ,Null,NAN': [None] * 6 + ["Null", "NAN"],
        '"say ""hi""",""""': ['say "hi"', '"'],
        "\ta,é\U0001f600": ["\ta", "é\U0001f600"],
        'a,"open': None,
        'a,"open,""': None,
        '1,"{}",2'.format(long_field.replace('"', '""')): ["1", long_field, "2"],
    }
    lines_df = make_df(spark, "line string", [(line,) for line in expected])
    assert (
        dict(to_sorted_rows(lines_df.select("line", parse_fields("line")))) == expected
    )


def test_header_names_are_never_null(spark):
    header_df = make_df(spark, "line string", [(' CLM_ID ,"Segment",NA,',)])
    assert header_df.select(parse_header("line")).first()[0] == [
        "clm_id",
        "segment",
        "na",
        "",
    ]
