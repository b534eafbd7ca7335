"""Shared runtime for streaming jobs: the inbox file source and an exactly-once warehouse sink.

An inbox holds one folder per delivery, ``<inbox>/<delivery>/<raw table>/<files>``. A producer stages the folder
elsewhere and then moves it in, so that its files become visible together.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bounceback.session import shuffle_partitions
from bounceback.sources import filesystem
from bounceback.sources.schemas import TABLE_SCHEMAS, Feed
from bounceback.sources.scratch import short_lived_scratch
from bounceback.sources.warehouse import TableFiles, Warehouse

# Approximate cap on a micro-batch's Parquet input per shuffle partition, so a backlog is processed incrementally.
BATCH_BYTES_PER_PARTITION = 64 << 20

type WriteChanges = Callable[[DataFrame, int], Mapping[str, TableFiles]]


@dataclass(frozen=True)
class FeedColumns:
    """The projection of a claim feed that a stream reads: the named columns plus ``loaded_at``."""

    feed: Feed
    names: Sequence[str]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                TABLE_SCHEMAS[self.feed.table][name]
                for name in (*self.names, "loaded_at")
            ]
        )

    def watch(self, spark: SparkSession, inbox: str) -> DataFrame:
        """Read the feed's Parquet deliveries as a stream with the declared schema."""
        reader = spark.readStream.option(
            "maxBytesPerTrigger", BATCH_BYTES_PER_PARTITION * shuffle_partitions(spark)
        )
        return reader.schema(self.schema).parquet(f"{inbox}/*/{self.feed.table}")


@dataclass(frozen=True)
class StreamJob:
    """A stream and the logic that applies each of its micro-batches to warehouse tables.

    ``write_changes`` receives a batch and its ID. For a streaming aggregation, the batch holds the updated groups.
    The batch ID is committed together with the changes, so a batch that Spark retries after a restart is applied once.
    ``afterwards`` is a post-commit hook and may run more than once per batch.
    """

    name: str
    warehouse: Warehouse
    stream: DataFrame
    write_changes: WriteChanges
    afterwards: Callable[[], None] = lambda: None

    @property
    def last_batch(self) -> int:
        """The ID of the last committed batch, or -1 if there is none."""
        return self.warehouse.note(f"stream/{self.name}", -1)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch unless it has already been committed."""
        with short_lived_scratch():
            if batch_id > self.last_batch:
                self.warehouse.publish(
                    self.write_changes(batch, batch_id),
                    {f"stream/{self.name}": batch_id},
                )
            else:
                # Spark saves a batch's state only if all of its rows are consumed.
                batch.write.format("noop").mode("append").save()
            self.afterwards()

    def ensure_tables(self) -> None:
        """Publish empty output tables if the job has never committed a batch."""
        if self.last_batch < 0:
            self.warehouse.publish(
                self.write_changes(
                    self.warehouse.read(TableFiles(self.stream.schema)), -1
                )
            )
            self.afterwards()

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the stream from its checkpoint in the warehouse, with Spark's ``trigger`` options."""
        spark = self.warehouse.spark
        checkpoint = f"{self.warehouse.root}/checkpoints/{self.name}"
        if self.last_batch >= 0 and not filesystem.exists(spark, checkpoint):
            raise FileNotFoundError(
                f"without {checkpoint}, new deliveries would pass for batches that are done"
            )
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self.apply)
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=checkpoint
        )

    def catch_up(self) -> None:
        """Process all data currently available in the inbox, then stop."""
        self.start(availableNow=True).awaitTermination()
        self.ensure_tables()


def upsert(
    warehouse: Warehouse, table: str, updates: DataFrame, key: Sequence[str]
) -> tuple[TableFiles, DataFrame]:
    """Upsert rows by key and return the resulting table files and the upserted rows as stored.

    The table is clustered by its key on the initial write and whenever its folders are compacted.
    """
    new_files = warehouse.write(
        table, updates, arrange_by=() if table in warehouse else key
    )
    return warehouse.upserted(table, new_files, key, arrange_by=key), warehouse.read(
        new_files
    )


def make_upsert_writer(
    warehouse: Warehouse, table: str, key: Sequence[str]
) -> WriteChanges:
    """Return a ``write_changes`` callback that upserts a streaming aggregation's updated groups into a table."""
    return lambda batch, _: {
        table: warehouse.upserted(table, warehouse.write(table, batch), key)
    }
