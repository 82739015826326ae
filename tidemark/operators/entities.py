"""Asset-name resolution against an alias master.

The lookup key is the raw name stripped and upper-cased.  A known alias
resolves to its asset code and display name; anything else keeps its stripped
text (original case) in both, and is "unrecognised".  No fuzzy matching.

The master is a dimension table (one row per alias).  The join is left to
Catalyst: below ``spark.sql.autoBroadcastJoinThreshold`` it becomes a
broadcast hash join, beyond it a shuffled join, and adaptive execution
re-checks the real size at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import strip

MASTER_COLUMNS = ("Alias", "Asset_Code", "Display_Name")


def alias_master(master: DataFrame) -> DataFrame:
    """Master rows keyed for lookup; aliases must be unique."""
    return master.select(
        F.upper(strip(F.col("Alias"))).alias("_alias_key"),
        F.col("Asset_Code").alias("_asset_code"),
        F.col("Display_Name").alias("_display_name"),
    )


def canonicalize(df: DataFrame, col: str, master: DataFrame) -> DataFrame:
    """Add ``<col>_Canonical``, ``<col>_Display`` and ``_<col>_known``."""
    keyed = df.withColumn("_entity_key", F.upper(strip(F.col(col))))
    m = alias_master(master)
    joined = keyed.join(m, keyed["_entity_key"] == m["_alias_key"], "left")
    stripped = strip(F.col(col))
    known = F.col("_alias_key").isNotNull()
    return (joined
            .withColumn(f"{col}_Canonical", F.when(known, F.col("_asset_code")).otherwise(stripped))
            .withColumn(f"{col}_Display", F.when(known, F.col("_display_name")).otherwise(stripped))
            .withColumn(f"_{col}_known", known)
            .drop("_entity_key", "_alias_key", "_asset_code", "_display_name"))


def entity_lookup(names: DataFrame, name_col: str, master: DataFrame) -> DataFrame:
    """Resolve a column of distinct names: raw, Canonical, Display, recognised."""
    out = canonicalize(names, name_col, master)
    return out.select(
        F.col(name_col).alias("raw_name"),
        F.col(f"{name_col}_Canonical").alias("Canonical"),
        F.col(f"{name_col}_Display").alias("Display"),
        F.col(f"_{name_col}_known").alias("recognised"),
        *[c for c in names.columns if c != name_col],
    )
