"""Cross-row identity checks: key recovery by name and modal keys per name.

Both reduce rows to one small row per name (or per name and key) with
partial aggregation before any shuffle, then join the result back as a stored
lookup, so that the log's rows stay where they are and no task holds all rows
of a frequent name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.lookup import stored_lookup


def first_key_by_name(df: DataFrame, key: str, name: str, order_col: str = "row_no") -> DataFrame:
    """One row per non-null name: the key of its first row (source order)
    among rows with a non-null key."""
    return (df.where(F.col(key).isNotNull() & F.col(name).isNotNull())
            .groupBy(name)
            .agg(F.min_by(key, order_col).alias("_first_key")))


def recover_missing_keys(df: DataFrame, key: str, name: str, out: str,
                         order_col: str = "row_no") -> DataFrame:
    """Add ``out``: ``key`` when present, else the first non-null key seen for
    exactly the same name; null when there is none or the name is null."""
    firsts = stored_lookup(first_key_by_name(df, key, name, order_col), "keys-by-name")
    joined = df.join(firsts, name, "left")
    return (joined.withColumn(out, F.coalesce(F.col(key), F.col("_first_key")))
            .drop("_first_key"))


def modal_keys(df: DataFrame, key: str, name: str, order_col: str = "row_no") -> DataFrame:
    """Per non-null name: the most frequent key (null counts as a value, ties
    go to the key seen first), rows, distinct keys (null as one) and the
    number of rows whose key is null or differs from the modal key."""
    per_key = (df.where(F.col(name).isNotNull())
               .groupBy(name, key)
               .agg(F.count(F.lit(1)).alias("_n"), F.min(order_col).alias("_first")))
    rank = F.struct(F.col("_n"), -F.col("_first"))
    per_name = per_key.groupBy(name).agg(
        F.max_by(F.col(key), rank).alias("modal_id"),
        F.max_by(F.col("_n"), rank).alias("_modal_n"),
        F.max_by(F.col(key).isNull(), rank).alias("_modal_null"),
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_ids"),
    )
    # Rows agreeing with the modal key are exactly the modal group's rows,
    # unless the modal key is null (then every row conflicts).
    agree = F.when(F.col("_modal_null"), F.lit(0)).otherwise(F.col("_modal_n"))
    return per_name.select(
        name, "modal_id", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_ids").cast("bigint").alias("n_ids"),
        (F.col("n_rows") - agree).cast("bigint").alias("n_conflicts"))


def attach_modal_key(df: DataFrame, key: str, name: str, out: str,
                     order_col: str = "row_no") -> DataFrame:
    """Add ``out`` (the name's modal key) and ``out + '_conflict'``: true when
    the name is null, the key is null, or the key differs from the modal key."""
    modal = modal_keys(df, key, name, order_col).select(name, F.col("modal_id").alias(out))
    joined = df.join(stored_lookup(modal, "modal-keys"), name, "left")
    conflict = (F.col(name).isNull() | F.col(key).isNull()
                | F.coalesce(F.col(key) != F.col(out), F.lit(True)))
    return joined.withColumn(out + "_conflict", conflict)
