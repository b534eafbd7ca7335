"""Find the raw rows not yet merged into a table, regardless of their load timestamps.

A delivery is one warehouse load, or one file of a plain Parquet table. A ledger records a table's merged deliveries
and is published atomically with their rows, so each is processed exactly once, in any order of arrival.
If a recorded delivery is missing from the source, the source was replaced and the table gets a full refresh.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    struct,
)

from bounceback.functions.literals import literal_table
from bounceback.operators.keyed import semi_join
from bounceback.sources.scratch import stored
from bounceback.sources.warehouse import TableFiles, Warehouse

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = "part int, delivery string, row_count long"

type Changes = Mapping[str, TableFiles]
type Merge = Callable[[Warehouse, DataFrame], Changes]


def get_applied_batches(warehouse: Warehouse, table: str) -> Sequence[str]:
    """Return a description of each batch in a table. Any other write clears the list and invalidates the ledger."""
    return warehouse.files(table).batches if table in warehouse else ()


def _drop_completed_deliveries(
    ledger_df: DataFrame, source_df: DataFrame
) -> list[DataFrame]:
    """Drop fully merged deliveries from both inputs, regardless of how they were partitioned when merged."""
    totals = [
        df.groupBy("delivery").agg(F.sum("row_count")) for df in (ledger_df, source_df)
    ]
    completed_df = totals[0].intersect(totals[1])
    return [
        df.join(completed_df, "delivery", "left_anti").select(*df.columns)
        for df in (ledger_df, source_df)
    ]


class Backlog:
    """Source rows not yet merged into ``table``, tracked by ``delivery`` and an optional partition number, ``part``.

    With ``keep_history``, deliveries removed from the source stay in the table. Such a source can't rebuild the
    table, so anything that would require a full refresh raises an error.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        rows: DataFrame,
        part: Column | int = 0,
        keep_history: bool = False,
    ):
        self._warehouse = warehouse
        self._table = table
        self._ledger = f"ledgers.{table.partition('.')[2]}"
        self._rows = rows.withColumn("part", coalesce(lit(part).cast("int"), lit(0)))
        self.is_new = self._afresh = not (
            get_applied_batches(warehouse, table) and self._ledger in warehouse
        )
        pending_df = self._rows.groupBy("part", "delivery").agg(
            count("*").alias("row_count")
        )
        if not self.is_new:
            pending_df = stored(pending_df)
            ledger_df, source_df = _drop_completed_deliveries(
                warehouse.table(self._ledger), pending_df
            )
            expected_df = (
                semi_join(ledger_df, source_df, ["delivery"])
                if keep_history
                else ledger_df
            )
            self._afresh = not expected_df.subtract(source_df).isEmpty()
            if not self._afresh:
                pending_df = source_df.subtract(ledger_df)
        if self._afresh and table in warehouse:
            if keep_history:
                raise ValueError(
                    f"no ledger tells which of these rows {table} holds; run once on the whole history"
                )
            log.warning(
                "no ledger of %s matches its source, so the table is built anew", table
            )
        row_counts = map_from_entries(collect_list(struct("delivery", "row_count")))
        self._pending = dict(pending_df.groupBy("part").agg(row_counts).collect())

    @property
    def is_open(self) -> bool:
        """Whether the table needs another batch to be in sync with its source."""
        return self._afresh or bool(self._pending)

    @property
    def parts(self) -> list[int]:
        """The partition numbers with pending rows, in ascending order."""
        return sorted(self._pending)

    def take(self, merge: Merge, parts: Sequence[int] | None = None) -> Changes:
        """Merge the pending rows of ``parts`` (default: all) as one batch. Publish the result before the next call."""
        selected = {
            part: self._pending.pop(part)
            for part in self.parts
            if parts is None or part in parts
        }
        batch_filter = lit(False)
        for part, deliveries in selected.items():
            batch_filter |= (col("part") == part) & expr(
                f"delivery IN ({', '.join(map(repr, deliveries))})"
            )
        warehouse = (
            self._warehouse.without(self._table, self._ledger)
            if self._afresh
            else self._warehouse
        )
        self.is_new = self._afresh = False
        changes = merge(
            warehouse, self._rows.where(batch_filter).drop("part", "delivery")
        )

        entries = [
            {"part": part, "delivery": delivery, "row_count": row_count}
            for part, deliveries in selected.items()
            for delivery, row_count in deliveries.items()
        ]
        entry_files = warehouse.write(
            self._ledger, literal_table(warehouse.spark, entries, _LEDGER_SCHEMA)
        )
        batches = [
            *get_applied_batches(warehouse, self._table),
            f"{len(entries)} deliveries in parts {list(selected)}",
        ]
        ledger_files = warehouse.appended(self._ledger, entry_files)
        return {
            **changes,
            self._table: replace(changes[self._table], batches=batches),
            self._ledger: ledger_files,
        }
