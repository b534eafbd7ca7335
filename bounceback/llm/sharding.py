"""Range-partition a table into sorted shards of near-equal byte size using histogram sort (Kale and Krishnan 1993).

Each pass computes exact byte and row counts between probe keys, and the next pass refines the probes wherever a
boundary is still too far from its target. Passes scan only three numbers per row and return one row per probe. The full
rows are shuffled once, after all boundaries are known. No step runs Python on an executor.
"""

from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, struct

from bounceback.functions.literals import nested_literal
from bounceback.functions.search import count_at_most
from bounceback.llm.frames import nest_columns, materialize, unnest_columns
from bounceback.session import shuffle_partitions
from bounceback.sources.scratch import short_lived_scratch

_INT64_MIN = -(2**63)

# Maximum new probes per unresolved boundary in a pass; reduced when the total would exceed the per-pass budget.
_PROBES_PER_BOUNDARY = 32
_PROBES_PER_PASS = 100_000

# Boundaries within a shard only parallelise the sort, so they may be off target by this fraction of a task's bytes.
_TASK_TOLERANCE = 0.25


class _Boundary(NamedTuple):
    """A (key, tie-break) split point with the byte and row counts below it. ``place`` is None at the table's end."""

    place: tuple[int, int] | None
    bytes_below: int
    rows_below: int


def _probe_bin_index(probes: list[tuple[int, int]]) -> Column:
    """Return each row's bin index: the number of sorted probes less than or equal to its (key, tie)."""
    probe_array = nested_literal(
        [{"key": key, "tie": tie} for key, tie in probes],
        "array<struct<key long, tie long>>",
    )
    return count_at_most(probe_array, struct("key", "tie"), len(probes))


def _histogram(
    keys_df: DataFrame, probes: list[tuple[int, int]]
) -> tuple[list[Row], list[_Boundary]]:
    """Return the non-empty bins between the probes and their edges, including both outer edges."""
    min_max_exprs = [
        f"{func}({column}) AS {func}_{column}"
        for column in ("key", "tie")
        for func in ("min", "max")
    ]
    aggregates = map(expr, ["sum(size) AS bytes", "count(*) AS rows", *min_max_exprs])
    bins = sorted(
        keys_df.groupBy(_probe_bin_index(probes).alias("bin"))
        .agg(*aggregates)
        .collect()
    )
    lower_bounds = [(_INT64_MIN, _INT64_MIN), *probes]
    edge_keys = [*(lower_bounds[row.bin] for row in bins), None]
    cumulative_totals = (
        accumulate([row[metric] for row in bins], initial=0)
        for metric in ("bytes", "rows")
    )
    return bins, list(map(_Boundary, edge_keys, *cumulative_totals))


def _inner_probes(bin_stats: Row, count: int) -> set[tuple[int, int]]:
    """Return evenly spaced probes across a bin's key range, or across its tie-break range if it has a single key."""

    def subdivide(low: int, high: int) -> range:
        return range(high, low, -max((high - low) // (count + 1), 1))

    if bin_stats.min_key < bin_stats.max_key:
        return {
            (key, _INT64_MIN) for key in subdivide(bin_stats.min_key, bin_stats.max_key)
        }
    return {
        (bin_stats.min_key, tie)
        for tie in subdivide(bin_stats.min_tie, bin_stats.max_tie)
    }


def _find_splitters(keys_df: DataFrame, tolerances: list[float]) -> list[_Boundary]:
    """Find boundaries for ranges of equal byte size. Each boundary's tolerance is a fraction of one range's bytes."""
    probes: list[tuple[int, int]] = []
    while True:
        bins, edges = _histogram(keys_df, probes)
        if not bins:
            return edges * len(tolerances)
        bytes_per_range = edges[-1].bytes_below / (len(tolerances) + 1)
        splitters, bracket_keys, unresolved = [], set(), Counter()
        for split_number, tolerance in enumerate(tolerances, 1):
            target_bytes = split_number * bytes_per_range
            bin_index = (
                bisect_right(
                    edges, target_bytes, hi=len(bins), key=lambda edge: edge.bytes_below
                )
                - 1
            )
            lower, upper = edges[bin_index : bin_index + 2]
            splitters.append(
                lower
                if target_bytes - lower.bytes_below <= upper.bytes_below - target_bytes
                else upper
            )
            bracket_keys |= {lower.place, upper.place}
            unresolved[bin_index] += (
                abs(splitters[-1].bytes_below - target_bytes)
                > tolerance * bytes_per_range
            )
        probes_per_boundary = min(
            _PROBES_PER_BOUNDARY, ceil(_PROBES_PER_PASS / max(unresolved.total(), 1))
        )
        new_probes = set().union(
            *(
                _inner_probes(bins[bin_index], probes_per_boundary * count)
                for bin_index, count in unresolved.items()
                if count
            )
        )
        if not new_probes:
            return splitters
        probes = sorted(new_probes | bracket_keys - {None})


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    *,
    size: Column,
    key: Column,
    tie_break: Column,
    tolerance: float = 0.002,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (row number in the shard), ordered by integer ``key`` and ``tie_break``.

    Each boundary is within ``tolerance`` times a shard's bytes of its target, or as close as row sizes allow. Rows with
    the same key stay in one shard unless that exceeds the tolerance, in which case they are split by tie-break. Rows
    equal in both stay together and get consecutive slots. Null keys and tie-breaks sort first, and a null size counts
    as 0. With fewer rows than shards, some shards are empty. Existing ``shard`` or ``slot`` columns are replaced.

    Sort parallelism follows the session's shuffle partition count, so a shard does not have to fit in one task.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_columns = {"key": key, "tie": tie_break}
    sort_columns = {
        name: coalesce(column.cast("long"), lit(_INT64_MIN))
        for name, column in sort_columns.items()
    }
    keyed_df = nest_columns(
        rows, size=coalesce(size.cast("long"), lit(0)), **sort_columns
    )
    tasks_per_shard = ceil(shuffle_partitions(rows.sparkSession) / num_shards)
    tolerances = [
        (
            _TASK_TOLERANCE
            if split_number % tasks_per_shard
            else tolerance * tasks_per_shard
        )
        for split_number in range(1, num_shards * tasks_per_shard)
    ]
    with short_lived_scratch():
        splitters = _find_splitters(materialize(keyed_df.drop("row")), tolerances)

    row_offsets = [0, *(edge.rows_below for edge in splitters)]
    slot_offsets = [
        offset - row_offsets[task - task % tasks_per_shard]
        for task, offset in enumerate(row_offsets)
    ]
    row_number = F.row_number().over(Window.partitionBy("task").orderBy("key", "tie"))
    binned_df = keyed_df.withColumn(
        "task", _probe_bin_index([edge.place for edge in splitters if edge.place])
    )
    sharded_df = binned_df.repartitionById(num_shards * tasks_per_shard, "task").select(
        "row",
        floor(col("task") / tasks_per_shard).cast("int").alias("shard"),
        (
            nested_literal(slot_offsets, "array<long>")[col("task")] + row_number - 1
        ).alias("slot"),
    )
    return unnest_columns(sharded_df, "shard", "slot")


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write ``assign_shards`` output to a new folder as Parquet, partitioned by shard with each file sorted by slot."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
