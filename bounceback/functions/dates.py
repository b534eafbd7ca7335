"""Date expressions for claims data. All are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, trunc


def ymd_date_sql(column: str) -> str:
    """Return SQL that converts a yyyyMMdd integer to a date, or to null if it isn't a valid eight-digit date.

    Integer arithmetic avoids formatting and parsing a string for every value. ``make_date`` is only evaluated for
    valid dates, so it can't raise in ANSI mode.
    """
    year = f"int({column} div 10000)"
    month = f"int({column} div 100 % 100)"
    day = f"{column} % 100"
    is_malformed = f"{column} < 10000000 OR {column} > 99999999 OR {month} = 0 OR {month} > 12 OR {day} = 0"
    is_valid_day = (
        f"{day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1)))"
    )
    return f"CASE WHEN {is_malformed} THEN NULL WHEN {is_valid_day} THEN make_date({year}, {month}, {day}) END"


def ymd_date(column: str) -> Column:
    """Convert a yyyyMMdd integer column to a date, or null if invalid."""
    return expr(ymd_date_sql(column))


def age_in_years(birth_date_col: str, on: str) -> Column:
    """Compute age in whole years as of the date ``on``. A 29 February birthday counts as 1 March in non-leap years."""
    before_birthday = f"month({on}) * 100 + day({on}) < month({birth_date_col}) * 100 + day({birth_date_col})"
    return expr(f"year({on}) - year({birth_date_col}) - int({before_birthday})")


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, comparable with ``loaded_at``."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")
