"""Immediate-predecessor lookup per entity, robust to a hot entity.

For every eligible row, find the row just before it in (entity, order...)
order and return that row's value columns.  A plain
``lag().over(partitionBy(entity))`` would put a hot entity (a third of all
rows, say) into one task.  Instead:

1. range-partition the narrow (entity, order, values) projection on the full
   ordering key, so a hot entity is spread over many partitions as contiguous
   runs, and store it as a table: this fixes each row's partition id (range bounds
   come from sampling, so a recomputation could move them) and cuts lineage;
2. take ``lag`` inside each (partition, entity) run;
3. for the first row of each run, take the last row of the same entity in the
   nearest earlier partition: computed from one edge row per
   (partition, entity), a table bounded by partitions + entities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.lookup import stored_lookup
from tidemark.session import delete_folders, new_run_folder, shuffles_freed


def previous_in_order(spark: SparkSession, df: DataFrame, entity: str, order: list[str],
                      values: list[str], key: str, prefix: str = "_prev_",
                      num_partitions: int | None = None, wanted: Column | None = None) -> DataFrame:
    """Rows of ``df`` (only ``key`` plus ``prefix``+value columns) with the
    values of the immediately preceding row of the same entity.

    ``df`` must already be restricted to eligible rows (non-null entity and
    whatever the caller requires).  The first row of an entity gets nulls.
    ``wanted`` keeps only rows that meet a condition on their own and the
    preceding values.  These should be few: they come as a stored lookup, and the
    table that they were found in is deleted.
    """
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    narrow = df.select(*dict.fromkeys([entity, *order, *values, key]))
    dealt = narrow.repartitionByRange(n, entity, *order).withColumn("_part", F.spark_partition_id())
    path = new_run_folder(spark, "sequence")
    with shuffles_freed(spark):
        dealt.write.option("compression", "zstd").parquet(path)
    ranged = spark.read.schema(dealt.schema).parquet(path)
    run = Window.partitionBy("_part", entity).orderBy(*order)
    within = ranged.select(
        "_part", *dict.fromkeys([entity, key, *order, *values]),
        *[F.lag(v).over(run).alias(prefix + v) for v in values],
        (F.row_number().over(run) == 1).alias("_run_first"),
        F.struct(*[F.col(v) for v in values]).alias("_vals"),
    )
    # Last row of every (partition, entity) run, and the run before it.
    edges = (within.groupBy("_part", entity)
             .agg(F.max_by("_vals", F.struct(*order)).alias("_last")))
    by_entity = Window.partitionBy(entity).orderBy("_part")
    edges = edges.select("_part", entity,
                         F.lag("_last").over(by_entity).alias("_carry"))
    firsts = within.where("_run_first")
    own = list(dict.fromkeys([key, *values]))
    fixed_firsts = (firsts.join(edges, ["_part", entity], "left")
                    .select(*own, *[F.col("_carry")[v].alias(prefix + v) for v in values]))
    rest = within.where(~F.col("_run_first")).select(*own, *[prefix + v for v in values])
    found = rest.unionByName(fixed_firsts)
    previous = [key, *[prefix + v for v in values]]
    if wanted is None:
        return found.select(*previous)
    lookup = stored_lookup(found.where(wanted).select(*previous), "preceding-rows")
    delete_folders(spark, [path])
    return lookup
