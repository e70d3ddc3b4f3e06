"""Key relations between tables: references that lead nowhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reference_check(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """One row: ``row_count``, ``null_references``, ``orphans`` and ``missing_keys`` of a child's references.

    The child is reduced to one row per reference before the join, so a reference that many rows share
    isn't shuffled with all of them.
    """
    counted = child.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    known = parent.select(column).distinct().withColumn("known", F.lit(True))
    missing = F.col(column).isNotNull() & F.col("known").isNull()
    total = F.coalesce(F.sum("n"), F.lit(0))
    return counted.join(known, column, "left").agg(
        total.alias("row_count"), F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).alias("null_references"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("orphans"), F.count_if(missing).alias("missing_keys"))
