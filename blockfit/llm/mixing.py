"""Mix sources to target weights over a word budget.

Each source gets a share of the budget by weight, at most ``repeats`` times its
own size; what it cannot take is shared among the others by weight.  Documents
get hash-random keys and are range-sorted within their source; running totals
of their sizes show where each source's budget ends.  Full passes over a source
repeat all its documents; the last pass stops at the cut.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfit.llm.common import stored
from blockfit.operators.ranking import rank_within, running_total


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``.

    Sources fill up in the order of their room per weight.  One is full when
    the even share of all that is left, among those not yet full, exceeds its
    room; the others divide the rest by weight.
    """
    ranked = rank_within(sizes.withColumn("all", F.lit(0)), "all", [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    rooms = ranked.withColumn("weight", weight).withColumn("room", F.lit(float(repeats)) * F.col("source_size"))
    rooms = stored(rooms.withColumn("per_weight", F.col("room") / F.col("weight")), "mixing")
    total = rooms.agg(F.sum("source_size"), F.sum("weight")).first()
    budget, weights_sum = share * float(total[0] or 0), float(total[1] or 0)
    order = ["per_weight", F.col("rank")]
    before = running_total(rooms, "all", order, "room", "room_before")
    before = running_total(before, "all", order, "weight", "weight_before")
    even = (F.lit(budget) - F.col("room_before")) / (F.lit(weights_sum) - F.col("weight_before"))
    filled = before.withColumn("full", even >= F.col("per_weight"))
    open_ = filled.agg(F.sum(F.when(F.col("full"), F.col("room"))), F.sum(F.when(~F.col("full"), F.col("weight")))).first()
    level = (budget - float(open_[0] or 0)) / float(open_[1]) if open_[1] else 0.0
    return filled.select("source", "source_size",
                         F.when(F.col("full"), F.col("room")).otherwise(F.lit(level) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.0, repeats: int = 3, seed: int = 42) -> DataFrame:
    """One row per row of ``docs``: its id, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken``.

    Sources in the order of their names, null last, carry ``weights`` in turn
    and share ``share`` of all words.  ``copies`` is how often the mix holds the
    whole document, ``taken`` the words this makes.  A document at the cut is
    taken if at least half of it is inside the budget, so a source misses its
    target by at most half a document.  Documents without words are taken as
    often as the source is read in full, and once more before the cut.
    """
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = stored(docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), words.alias("size")), "mixing")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, repeats)
    keyed = sized.withColumn("key", F.xxhash64("id", F.lit(seed)))
    placed = running_total(keyed, "source", ["key", "id", "size"], "size", "before").alias("d")
    t = targets.alias("t")
    mixed = placed.join(t, F.col("d.source").eqNullSafe(F.col("t.source")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - epochs * F.col("source_size")
    last = (F.col("before") + F.col("size") / 2 <= rest) & (rest > 0)
    copies = F.least(F.lit(repeats), epochs + last.cast("long")).cast("long")
    return mixed.select(F.col("id").alias(doc_id), "size", "source_size", "target", copies.alias("copies"),
                        (copies * F.col("size")).alias("taken"))
