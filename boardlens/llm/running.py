"""Running totals over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices that each group is cut into; only their sums are ever in one place.
CELLS = 1024


def running_total(rows: DataFrame, groups: list[str], cell: Column, order: list[str], value: str,
                  name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` up to and including each row of its group.

    ``cell`` numbers slices of the order, 0 to ``CELLS - 1``, so that a group
    of any size is spread over that many tasks: slice sums are added up first,
    then each slice is ordered by itself.  ``groups`` must not hold nulls.
    ``rows`` is read twice and should be a stored table.
    """
    rows = rows.withColumn("_cell", cell)
    earlier = Window.partitionBy(*groups).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*groups, "_cell").agg(F.sum(value).alias("_sum"))
              .withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum"))
    inside = (Window.partitionBy(*groups, "_cell").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.join(before, [*groups, "_cell"])
            .withColumn(name, F.col("_before") + F.sum(value).over(inside))
            .drop("_cell", "_before"))
