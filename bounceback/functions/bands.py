"""Bands used to stratify reported rates."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# Adult reporting bands, mapped to their minimum age.
ADULT_AGE_BANDS = {
    "18-44": 18,
    "45-54": 45,
    "55-64": 55,
    "65-74": 65,
    "75-84": 75,
    "85+": 85,
}


def age_band(age_col: str) -> Column:
    """Bucket an age into its adult band, ``under_18`` for minors, or ``unknown`` for null."""
    adult_cases = " ".join(
        f"WHEN {age_col} >= {min_age} THEN '{band}'"
        for band, min_age in reversed(ADULT_AGE_BANDS.items())
    )
    return expr(
        f"CASE WHEN {age_col} IS NULL THEN 'unknown' {adult_cases} ELSE 'under_18' END"
    )


def burden_band(condition_count_col: str) -> Column:
    """Bucket a chronic condition count into ``0-1``, ``2-3`` or ``4+``, preserving nulls."""
    count = col(condition_count_col)
    return when(count <= 1, "0-1").when(count <= 3, "2-3").when(count >= 4, "4+")
