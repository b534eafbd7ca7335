"""Access to the models of a source directory for downstream jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bounceback.models import marts, staging
from bounceback.operators.joins import HotKeys, find_hot_keys
from bounceback.sources.schemas import INPATIENT
from bounceback.sources.scratch import stored
from bounceback.sources.tables import InputTables


class Models:
    """Lazy DataFrames of the five models. A mart is read if the source has published it, and derived otherwise."""

    def __init__(self, spark: SparkSession, source: str):
        self.tables = InputTables(spark, source)

    def mart(self, name: str) -> DataFrame:
        """Read the named mart from the warehouse, or derive it if it has not been published."""
        warehouse = self.tables.warehouse
        if name in warehouse:
            return warehouse.table(name)
        builders = {
            marts.MEMBERS: lambda: marts.latest_members(self.summaries),
            marts.STAYS: lambda: marts.collapse_segments(self.claims),
            marts.READMISSIONS: lambda: marts.link_stays(self.stays),
        }
        return builders[name]()

    @cached_property
    def summaries(self) -> DataFrame:
        """``stg_beneficiaries``: one row per yearly member summary."""
        return staging.stage_summaries(self.tables.summaries())

    @cached_property
    def claims(self) -> DataFrame:
        """``stg_inpatient_claims``: one row per delivery of a hospital claim's segment."""
        return staging.stage_claims(self.tables[INPATIENT.table])

    @cached_property
    def members(self) -> DataFrame:
        """``dim_beneficiary``: one row per member with a summary."""
        return self.mart(marts.MEMBERS)

    @cached_property
    def stays(self) -> DataFrame:
        """``fct_admission``: one row per hospital stay."""
        return self.mart(marts.STAYS)

    def reusable_stays(self, *extra_columns: str) -> DataFrame:
        """Return stay IDs, dates and ``extra_columns``, materialized for reuse unless the mart is already published."""
        stays = self.stays.select(
            *marts.STAY_KEY, "admission_date", "discharge_date", *extra_columns
        )
        return stays if marts.STAYS in self.tables.warehouse else stored(stays)

    @cached_property
    def readmissions(self) -> DataFrame:
        """``fct_readmission_30d``: each stay with the person's next one."""
        return self.mart(marts.READMISSIONS)

    @cached_property
    def hot_people(self) -> HotKeys:
        """Member IDs with enough inpatient claims to require salting in joins on member ID."""
        if marts.STAYS in self.tables.warehouse:
            return find_hot_keys(self.stays, marts.MEMBER_ID)
        return find_hot_keys(self.tables[INPATIENT.table], "desynpuf_id")

    def by_name(self) -> dict[str, DataFrame]:
        """Return all five models, keyed by published name."""
        return {
            "stg_beneficiaries": self.summaries,
            "stg_inpatient_claims": self.claims,
            "dim_beneficiary": self.members,
            "fct_admission": self.stays,
            "fct_readmission_30d": self.readmissions,
        }
