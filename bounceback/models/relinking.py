"""Find the stored stays that a batch of new segments can affect, so that only those are relinked."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead, lit

from bounceback.models.marts import MEMBER_ID, STAY_KEY
from bounceback.operators.joins import broadcast_if_small, join_batch
from bounceback.operators.keyed import union_all
from bounceback.sources.scratch import stored

STAY_DATE_KEY = (MEMBER_ID, "admission_date")
READMISSION_DATE_KEY = (MEMBER_ID, "index_admission_date")


def stays_near(known: DataFrame, parts: DataFrame) -> DataFrame:
    """Return the ``known`` stays needed to link the new partial stays ``parts``; ``relink`` flags any that may change.

    A member's admission date counts as changed if a new partial stay starts on it, or belongs to a stay that did.
    Stays on that date and on the member's previous admission date may get a different next stay. Stays on the next
    admission date are needed only as link targets. Each partial stay therefore selects stays from at most six dates,
    regardless of the length of the member's history.
    """
    changed_keys = parts.select(*STAY_KEY).distinct().withColumn("changed", lit(True))
    known_dates = known.join(
        broadcast_if_small(changed_keys), list(STAY_KEY), "left"
    ).select(*STAY_DATE_KEY, "changed")
    all_dates = union_all(
        [known_dates, parts.selectExpr(*STAY_DATE_KEY, "true AS changed")]
    )
    window = Window.partitionBy(MEMBER_ID).orderBy("admission_date")
    flagged = (
        all_dates.groupBy(*STAY_DATE_KEY)
        .agg(expr("count(changed) > 0 AS changed"))
        .withColumn("relink", col("changed") | lead("changed", 1, False).over(window))
        .withColumn("needed", col("relink") | lag("changed").over(window))
    )
    return join_batch(
        known,
        stored(flagged.where("needed").select(*STAY_DATE_KEY, "relink")),
        STAY_DATE_KEY,
        "inner",
    )
