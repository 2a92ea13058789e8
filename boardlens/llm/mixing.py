"""Mixing sources to target weights by fair queueing.

Every source is a queue of documents in shuffled order, repeated as often as
allowed.  A document's virtual finish time is the number of words its source
has served by then, divided by the source's target.  Taking documents in the
order of finish times until the word budget is used up serves each source in
proportion to its target at every moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardlens.llm.running import CELLS, running_total
from boardlens.llm.tables import WORD, stored


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Targets from one row per source with its ``source_size``.

    Sources take the weights in turn, by code point order with null last, and
    share the sum of all sizes.  No target exceeds ``most`` times its source;
    what is cut off goes to the others by weight.  In the order of size per
    weight, the sources that hit that limit come first, and the first one
    that doesn't sets the share per weight for all after it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_at", "source_no")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1)
    shares = (sizes.withColumn("source_no", F.row_number().over(by_name))
              .withColumn("weight", weight)
              .withColumn("limit_at", most * F.col("source_size") / F.col("weight"))
              .withColumn("all", F.sum("source_size").over(Window.partitionBy()))
              .withColumn("share", (F.col("all") - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
                          / F.sum("weight").over(after))
              .withColumn("level", F.max(F.when(F.col("share") <= F.col("limit_at"), F.col("share")))
                          .over(Window.partitionBy())))
    target = F.least(F.col("level") * F.col("weight"), (most * F.col("source_size")).cast("double"))
    return shares.select("source", "source_no", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, taken``.

    ``size`` counts the text's words (null: 0).  ``taken`` is how many words
    the mix takes from it: 0, or its size up to ``most`` times.  The order
    within a source depends on ``seed``, the document's id and its size only,
    so reruns agree; equal rows are interchangeable.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(docs.select("doc_id", "source", size.alias("size"))
                  .withColumn("turn", F.xxhash64(F.lit(seed), "doc_id", "size")), "mix-sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    queued = stored(rows.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
                    .drop("name"), "mix-queues")
    slice_of_turn = F.shiftright("turn", 54) + CELLS // 2
    served = stored(running_total(queued, ["source_no"], slice_of_turn, ["turn", "doc_id"], "size", "served"),
                    "mix-served")
    last = _last_finish(served, most)
    times = sum(((_finish(F.lit(again)) <= last).cast("long") for again in range(most)), F.lit(0))
    taken = F.when(F.col("size") > 0, F.col("size") * times).otherwise(0)
    return served.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def _finish(again: Column) -> Column:
    return F.try_divide(again * F.col("source_size") + F.col("served"), F.col("target"))


def _last_finish(served: DataFrame, most: int) -> float:
    """Finish time of the last document that fits the budget.

    Every source reaches its target at time 1, where the budget ends but for
    parts of documents; what finishes after time 2 is out of reach.
    """
    turns = (served.where("size > 0").withColumn("again", F.explode(F.array(*map(F.lit, range(most)))))
             .withColumn("finish", _finish(F.col("again"))).where("finish < 2")
             .select("finish", "source_no", "turn", "again", "size"))
    total = running_total(turns, [], F.floor(F.col("finish") * (CELLS // 2)), ["finish", "source_no", "turn", "again"],
                          "size", "total")
    budget = served.agg(F.sum("size")).first()[0] or 0
    return total.where(F.col("total") <= budget).agg(F.max("finish")).first()[0] or 0.0
