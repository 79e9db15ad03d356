"""Mixing of sources to target weights by entropy balancing.

Each document gets the rate at which the mix takes it. Among all rates that give
every source its target number of words, the mix uses those closest to the
documents' prior rates in relative entropy: priors tilted by the exponential of
one multiplier per source, up to the most copies allowed. Newton steps on the
convex dual find the multipliers; each step is one aggregation. Rates are then
rounded to whole copies so that the errors within a source cancel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from piezoflow.llm.places import place, stored
from piezoflow.llm.rules import split_words
from piezoflow.session import materialize

WEIGHTS = (5, 2, 1)  # of the sources in order, repeating
MOST_COPIES = 3
TOLERANCE = 1e-9
MOST_STEPS = 60
UNIT = 1 << 20  # rates are rounded to this fraction of a copy, so that sums are exact


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Words wanted of each source: shares of all words by weight, at most
    ``most`` times the source's own; what that cuts off goes to the others by weight.

    Sources are taken by code point, null last. ``sizes`` has one row per
    document, the windows here run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, weights))[place % len(weights)]
    caps = totals.withColumn("weight", weight.cast("double")).withColumn("cap", (most * F.col("source_size")).cast("double"))
    # Sources that reach their cap come first; the rest share what is left.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    share = F.col("weight") * left / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    capped = caps.withColumn("capped", F.col("cap") <= share)
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight")).otherwise(0.0)).over(everything)
    open_words = (F.sum("source_size").over(everything)
                  - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything))
    return capped.select("source", "source_size", F.when(F.col("capped"), F.col("cap"))
                         .otherwise(open_words * F.col("weight") / open_weight).alias("target"))


def balance(sizes: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``targets`` with each source's multiplier ``tilt``.

    A document's rate is its ``prior`` times e to the power of the tilt, at most
    ``most``. Documents of one source and prior act alike, so the steps read their
    sums only. The tilts known to take too little (``low``) and too much (``high``) enclose
    each source's answer; a step that would leave them halves their distance instead.
    """
    cells = materialize(sizes.groupBy("source", "prior").agg(F.sum("size").cast("double").alias("words")), "mix-cells")
    expected = cells.groupBy("source").agg(F.sum(F.col("words") * F.col("prior")).alias("expected"))
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    state = (targets.alias("t").join(expected.alias("e"), same("t", "e"))
             .select("t.*", F.when((F.col("expected") > 0) & (F.col("target") > 0), F.log(F.col("target") / F.col("expected")))
                     .otherwise(0.0).alias("tilt"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"), F.lit(1.0).alias("error")))
    for _ in range(MOST_STEPS):
        rate = F.col("prior") * F.exp("tilt")
        sums = (state.alias("s").join(cells.alias("c"), same("s", "c"))
                .groupBy("s.source", "source_size", "target", "tilt", "low", "high")
                .agg(F.sum(F.col("words") * F.least(rate, F.lit(float(most)))).alias("got"),
                     F.sum(F.when(rate < most, F.col("words") * rate).otherwise(0.0)).alias("slope")))
        gap = F.col("target") - F.col("got")
        low = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("high"))
        # Where every rate is at its limit the dual is flat: Newton gives no step, and only too large a sum needs one.
        newton = F.col("tilt") + F.when(F.col("slope") > 0, F.greatest(F.lit(-3.0), F.least(F.lit(3.0), gap / F.col("slope")))).when(
            gap < -TOLERANCE * F.col("target"), -3.0).otherwise(0.0)
        tilt = F.when((newton >= F.col("low")) & (newton <= F.col("high")), newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = materialize(sums.withColumns({"low": low, "high": high}).withColumn("next", tilt)
                            .select("source", "source_size", "target", F.col("next").alias("tilt"), "low", "high",
                                    F.abs(F.col("next") - F.col("tilt")).alias("error")), "mix-step")
        if (state.agg(F.max("error")).first()[0] or 0.0) < TOLERANCE:
            break
    return state.drop("error", "low", "high")


def running_total(rows: DataFrame, value: Column, order: list[Column], reverse: bool = False, group: str | None = None) -> DataFrame:
    """Add ``before``, the exact sum of ``value`` over all earlier rows.

    ``rows`` is range-partitioned by ``order`` and carries its partition number as
    ``part``. Each part is summed on its own and starts from the totals of the
    parts before it, so no key's rows meet in one task.
    """
    keys = [group] if group else []
    rows = rows.withColumn("value", value)
    parts = rows.groupBy("part", *keys).agg(F.sum("value").alias("part_total"))
    by_part = Window.partitionBy(*keys).orderBy(F.col("part").desc() if reverse else F.col("part")).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("part").alias("of_part"), *[F.col(k).alias(f"of_{k}") for k in keys],
                          F.coalesce(F.sum("part_total").over(by_part), F.lit(0)).alias("start"))
    inside = Window.partitionBy("part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("part") == F.col("of_part")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"of_{k}"))
    return (rows.withColumn("inside", F.coalesce(F.sum("value").over(inside), F.lit(0))).join(starts, same)
            .withColumn("before", F.col("start") + F.col("inside"))
            .drop("value", "inside", "start", "of_part", *[f"of_{k}" for k in keys]))


def content_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def variety() -> Column:
    """How varied a text's words are, from 1/32 to 1 in steps of 1/32: the logarithm of its
    distinct words by that of all, which hardly depends on length. A text without two words has 1."""
    def of_words(words: Column) -> Column:
        share = F.log(F.size(F.array_distinct(words))) / F.log(F.size(words))
        return F.when(F.size(words) > 1, F.greatest(F.lit(1.0), F.round(share * 32)) / 32).otherwise(1.0)

    # Inside transform the text is split once, however often its words are used.
    return F.transform(F.array(split_words(F.col("text"))), of_words)[0]


def mix_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, prior: Column | None = None) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``prior`` gives
    positive prior rates of few different values (null: 1), else all are 1. Returns ``row`` and ``tie`` (hashes
    of the row's place and content), ``doc_id``, ``size`` in words, ``source_size``,
    ``target``, ``copies`` and ``taken`` words. A null text has size 0; null is a source of its own;
    repeated rows are mixed separately; an empty table gives no rows. The same
    rows always get the same copies.
    """
    prior_rate = F.lit(1.0) if prior is None else F.coalesce(prior.cast("double"), F.lit(1.0))
    docs = stored(docs)
    sized = docs.select(place(docs).alias("row"), "doc_id", "source", prior_rate.alias("prior"),
                        F.coalesce(F.size(split_words(F.col("text"))), F.lit(0)).cast("long").alias("size"),
                        content_hash().alias("tie"))
    # Longest first within a source, so that rounding errors are those of ever shorter texts.
    # Stored before they are ordered, which reads the rows twice.
    sized = materialize(sized.withColumn("longest", -F.col("size")), "mix-texts")
    order = ["source", "longest", "tie", "row"]
    sizes = materialize(sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "mix-sizes")
    tilts = balance(sizes, source_targets(sizes, weights, most), most).withColumnRenamed("source", "of")
    rate = F.round(F.least(F.col("prior") * F.exp("tilt"), F.lit(float(most))) * UNIT).cast("long")
    rated = sizes.join(tilts, F.col("source").eqNullSafe(F.col("of")))
    rated = rated.withColumn("rate", rate).drop("of", "tilt")
    upto = lambda total: F.floor((total + UNIT // 2) / UNIT)
    rounded = running_total(rated, F.col("rate"), [F.col(c) for c in order])
    rounded = materialize(rounded.withColumn("copies", upto(F.col("before") + F.col("rate")) - upto(F.col("before"))).drop("before"), "mix-rounded")

    # The longest texts leave a gap to the target that the shortest can close.
    gaps = rounded.groupBy("source").agg((F.round(F.first("target")) - F.sum(F.col("copies") * F.col("size"))).cast("long").alias("gap"))
    with_gap = rounded.alias("r").join(gaps.alias("g"), F.col("r.source").eqNullSafe(F.col("g.source"))).select("r.*", "gap")
    usable = (F.col("size") > 0) & (F.col("size") <= F.abs("gap")) & F.when(F.col("gap") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
    shortest = [F.col("longest").desc(), F.col("tie").desc(), F.col("row").desc()]
    closing = running_total(with_gap.withColumn("usable", usable), F.when(F.col("usable"), F.col("size")).otherwise(0), shortest,
                            reverse=True, group="source")
    change = F.when(F.col("usable") & (F.col("before") + F.col("size") <= F.abs("gap")), F.signum("gap").cast("long")).otherwise(0)
    return (closing.withColumn("copies", F.col("copies") + change)
            .select("row", "tie", "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, columns unchanged."""
    docs = stored(docs)
    copies = mix_copies(docs).where(F.col("copies") > 0).select("row", "tie", "copies")
    return (docs.select(F.struct("*").alias("doc"), place(docs).alias("row"), content_hash().alias("tie")).join(copies, ["row", "tie"])
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, less of texts that repeat few words."""
    return mix_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), prior=variety()).drop("row", "tie")
