"""As-of join: the last event of an entity at or before each row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import scratch_root


def last_event_before(rows: DataFrame, events: DataFrame) -> DataFrame:
    """`rows` with ``event``, a struct of the columns of the last of `events`; null if there is none.

    Both frames have ``entity``, ``at`` and ``row_no``.  An event at the very time of a
    row counts as before it, and of events at one time the highest ``row_no`` is the last.
    Rows and events without an entity or a time are left out.

    Both are dealt together to parts by ranges of entity and time, so an entity with a
    large share of all rows spans several parts.  Each part looks back by itself; only the
    last event of every entity is carried to the parts after it.
    """
    scratch_root(rows.sparkSession)  # makes sure that checkpoints have a shared folder
    order = ("at", "_kind", "row_no")
    kinds = {"_event": events, "_row": rows}
    both = [df.where("entity is not null and at is not null").select(
        "entity", "at", F.lit(kind).alias("_kind"), "row_no",
        *[F.struct(*df.columns).alias(name) if name == own else F.lit(None).cast(other.schema).alias(name)
          for name, other in kinds.items()]) for kind, (own, df) in enumerate(kinds.items())]
    dealt = (both[0].unionByName(both[1]).repartitionByRange("entity", *order)
             .withColumn("_part", F.spark_partition_id()).checkpoint())
    so_far = Window.partitionBy("_part", "entity").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("entity").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ends = dealt.groupBy("_part", "entity").agg(
        F.max(F.when(F.col("_event").isNotNull(), F.struct(*order, "_event"))).alias("_last"))
    carried = ends.select("_part", "entity", F.last("_last", ignorenulls=True).over(earlier)["_event"].alias("_carried"))
    return (dealt.withColumn("_seen", F.last("_event", ignorenulls=True).over(so_far)).where("_row is not null")
            .join(carried.where("_carried is not null"), ["_part", "entity"], "left")
            .select("_row.*", F.coalesce("_seen", "_carried").alias("event")))
