"""Registers warehouse tables in the session catalog so that SQL and reporting tools can query them.

Each layer can have a schema. Its name is persisted in ``_schemas/<layer>`` so that later jobs keep the schema up to
date. The schema comment records the owning layer, which prevents other warehouses from claiming it.
"""

import hashlib
import logging
import re
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from bounceback.sources import filesystem

log = logging.getLogger(__name__)

_OWNER_COMMENT_PREFIX = "Published by bounceback from "


class Catalog:
    """Manages the catalog schemas of the warehouse at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._claimed: dict[str, str] = {}
        self._created: set[str] = set()

    def _comment(self, layer: str) -> str:
        return f"{_OWNER_COMMENT_PREFIX}{self.root}/{layer}"

    def _is_free_for(self, layer: str, schema: str) -> bool:
        if not self.spark.catalog.databaseExists(schema):
            return True
        comment = self.spark.catalog.getDatabase(schema).description or ""
        return (
            comment == self._comment(layer)
            if comment.startswith(_OWNER_COMMENT_PREFIX)
            else not self._names_in(schema)
        )

    def _names_in(self, schema: str) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {schema}").collect()
        return [
            f"{schema}.{table.tableName}" for table in tables if not table.isTemporary
        ]

    def _default_schema(self, layer: str) -> str:
        """Return the default name, e.g. ``claims_marts`` for marts in ``/data/claims``, adding a path hash if taken."""
        prefix = re.sub(r"[^0-9a-z]", "_", self.root.rpartition("/")[2].lower())
        if self._is_free_for(layer, f"{prefix}_{layer}"):
            return f"{prefix}_{layer}"
        return f"{prefix}_{hashlib.sha256(self.root.encode()).hexdigest()[:8]}_{layer}"

    def schema_of(self, layer: str) -> str | None:
        """Return the schema assigned to a layer, if any."""
        path = f"{self.root}/_schemas/{layer}"
        return (
            filesystem.exists(self.spark, path)
            and filesystem.read_text(self.spark, path)
            or None
        )

    def claim(self, layer: str, schema: str | None = None) -> str:
        """Assign a layer the given schema, or else its current or default one. Raise if another owner is using it."""
        if schema is None and layer in self._claimed:
            return self._claimed[layer]
        previous_schema = self.schema_of(layer)
        schema = (
            (previous_schema or self._default_schema(layer))
            if schema is None
            else schema.strip()
        )
        if not re.fullmatch(r"\w+", schema, re.ASCII):
            raise ValueError(
                f"the schema name {schema!r} must consist of letters, digits and underscores"
            )
        if not self._is_free_for(layer, schema):
            raise ValueError(
                f"the schema {schema} is in use, and not by {self.root}/{layer}"
            )
        if previous_schema and previous_schema != schema:
            self.release(layer)
        if not self.spark.catalog.databaseExists(schema):
            # Dropping a schema also deletes its directory, so give it a dedicated empty location.
            self.spark.sql(
                f"CREATE SCHEMA {schema} LOCATION {{folder}}",
                folder=f"{self.root}/_schemas/{uuid4().hex}",
            )
            self._created.add(schema)
        self.spark.sql(
            f"COMMENT ON SCHEMA {schema} IS {{comment}}", comment=self._comment(layer)
        )
        if previous_schema != schema:
            filesystem.write_text(self.spark, f"{self.root}/_schemas/{layer}", schema)
            log.info("%s/%s is the schema %s", self.root, layer, schema)
        self._claimed[layer] = schema
        return schema

    def release(self, layer: str) -> None:
        """Unregister a layer's tables and views and release its schema, leaving data files intact.

        The schema is dropped only if this run created it. Otherwise it is left empty and available to claim.
        """
        self._claimed.pop(layer, None)
        schema = self.schema_of(layer)
        if (
            schema
            and self.spark.catalog.databaseExists(schema)
            and self._is_free_for(layer, schema)
        ):
            for name in self._names_in(schema):
                self._drop(name)
            created_by_this_run = schema in self._created
            self.spark.sql(
                f"DROP SCHEMA {schema}"
                if created_by_this_run
                else f"COMMENT ON SCHEMA {schema} IS NULL"
            )
        filesystem.write_text(self.spark, f"{self.root}/_schemas/{layer}", "")

    def _kind(self, name: str) -> str | None:
        return (
            self.spark.catalog.getTable(name).tableType
            if self.spark.catalog.tableExists(name)
            else None
        )

    def _drop(self, name: str) -> None:
        """Drop a view or external table. Skip managed tables: we don't own them, and dropping one deletes its data."""
        if statement := {"VIEW": "DROP VIEW", "EXTERNAL": "DROP TABLE"}.get(
            self._kind(name)
        ):
            self.spark.sql(f"{statement} {name}")

    def set_view(self, name: str, query: str) -> None:
        """Create or replace ``schema.table`` as a permanent view."""
        if self._kind(name) == "EXTERNAL":
            self._drop(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def set_table(self, name: str, location: str, columns: StructType) -> None:
        """Create or update ``schema.table`` as an external table at ``location``."""
        if (
            self._kind(name) == "EXTERNAL"
            and self.spark.table(name).schema.simpleString() == columns.simpleString()
        ):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {{folder}}", folder=location
            )
        else:
            self._drop(name)
            self.spark.catalog.createTable(name, location, "parquet", columns)
