"""Binary search as a column expression."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when

from bounceback.functions.literals import nested_literal


def count_at_most(
    sorted_array: Column, value: Column, max_length: int = 2**30
) -> Column:
    """Count the elements less than or equal to ``value`` in an ascending array of at most ``max_length`` elements."""
    steps = nested_literal(
        [1 << bit for bit in reversed(range(max_length.bit_length()))], "array<int>"
    )

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)
