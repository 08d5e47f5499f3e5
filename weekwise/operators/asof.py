"""As-of join: to each row of one table the newest earlier row of another, within a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attach_latest(left: DataFrame, right: DataFrame, key: str, time: str, tie: str, values: list[str]) -> DataFrame:
    """Add to each row of ``left`` the ``values`` of the ``right`` row with equal ``key`` and the latest ``time`` not after its own.

    Of equal times the highest ``tie`` wins; without such a row the values are NULL. Times must not be NULL; rows with a NULL key match nothing.
    Both tables are merged in order of time and the newest values carried forward. Each key is cut into days, and a day takes over the last
    values of the key's earlier days from a summary with one row a day, so a busy key is spread over many tasks.
    """
    names = left.columns
    own = F.struct(*names)
    kept = left.where(F.col(key).isNotNull()).select(F.col(key).alias("k"), F.col(time).alias("t"), F.lit(None).alias("tie"), own.alias("row"))
    given = right.where(F.col(key).isNotNull()).select(F.col(key).alias("k"), F.col(time).alias("t"), F.col(tie).alias("tie"), F.struct(*values).alias("found"))
    merged = kept.unionByName(given, allowMissingColumns=True).withColumn("day", F.to_date("t"))
    # A row of ``right`` comes before the rows of ``left`` at the same moment.
    forward = Window.partitionBy("k", "day").orderBy("t", F.col("row").isNotNull(), "tie").rowsBetween(Window.unboundedPreceding, 0)
    carried = merged.withColumn("found", F.last("found", ignorenulls=True).over(forward)).where(F.col("row").isNotNull())
    newest = merged.groupBy("k", "day").agg(F.max_by("found", F.when(F.col("found").isNotNull(), F.struct("t", "tie"))).alias("newest"))
    before = Window.partitionBy("k").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = newest.select("k", "day", F.last("newest", ignorenulls=True).over(before).alias("earlier"))
    found = F.coalesce("found", "earlier")
    matched = carried.join(earlier, ["k", "day"]).select("row.*", *[found[v].alias(v) for v in values])
    nulls = [F.lit(None).cast(right.schema[v].dataType).alias(v) for v in values]
    return matched.unionByName(left.where(F.col(key).isNull()).select(*names, *nulls))
