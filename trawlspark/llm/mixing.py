"""Mixing sources to target weights by hash thresholds.

Each document has a fixed place on a line, given by a hash.  A source that must
shrink keeps the documents below a threshold on that line; a source that must
grow repeats all its documents and once more those below the threshold.  A
larger budget always keeps what a smaller one kept.

The threshold comes from histograms, not from sorting: words are summed by
source and hash bucket, the bucket in which the budget runs out is found, and
only that bucket is divided further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawlspark.llm.tables import saved
from trawlspark.operators.dimensions import checked_broadcast

#: Weights given to the sources in the order of their names, over and over.
WEIGHT_CYCLE = (1, 2, 3)
MAX_REPEATS = 3
#: Each histogram divides a bucket into 2^12; after three, a bucket is 2^-36 of a source.
BUCKET_BITS, ROUNDS = 12, 3
PLACE_BITS = BUCKET_BITS * ROUNDS
WORD = r"[^\x20\x09-\x0D]+"


def place(id_col: Column, text: Column) -> Column:
    """A document's fixed place on the line, from its id and text."""
    return F.shiftrightunsigned(F.xxhash64(id_col, F.coalesce(text, F.lit(""))), 64 - PLACE_BITS)


def sized_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """``doc_id, source, size, place`` of every row; the size is the number of words."""
    text = docs[text_col].cast("string")
    return docs.select(
        docs[id_col].alias("doc_id"), docs[source_col].alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        place(docs[id_col], text).alias("place"))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target``: the words each source shall give.

    The targets share the size of all documents by weight.  None is above
    ``max_repeats`` times its source; what such a source can't give is shared
    by the others.  So a target is either that limit or the weight times one
    common level, which is found by running sums over the sources in the order
    in which they reach their limits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    earlier = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") - 1) % len(weights) + 1)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    level = rest / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("rank", F.row_number().over(by_name)).withColumn("weight", weight)
            .withColumn("most", max_repeats * F.col("source_size"))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.coalesce("level", F.lit(0.0)) * F.col("weight"))
                    .alias("target")))


def source_plan(sized: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target, repeats, threshold`` for every source.

    A document is taken ``repeats`` times, and once more if its place is below
    ``threshold``.
    """
    target, size = F.col("target"), F.col("source_size")
    repeats = F.when(size > 0, F.floor(target / size)).otherwise(0)
    plan = saved(source_targets(sized, weights, max_repeats).select(
        "source", "source_size", "target", repeats.alias("repeats"),
        (target - repeats * size).alias("budget"), F.lit(0).cast("long").alias("threshold")))
    upto = Window.partitionBy("plan_source").orderBy("bucket")
    for step in range(1, ROUNDS + 1):
        bounds = plan.select(F.col("source").alias("plan_source"), "budget", "threshold")
        bucket = F.shiftright("place", PLACE_BITS - BUCKET_BITS * step)
        sums = (sized.join(checked_broadcast(bounds), sized.source.eqNullSafe(F.col("plan_source"))
                           & (F.shiftright(bucket, BUCKET_BITS) == F.col("threshold")))
                .groupBy("plan_source", "budget", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
                .withColumn("upto", F.sum("words").over(upto)))
        fits = F.col("upto") <= F.col("budget")
        if step == ROUNDS:  # the last bucket counts as well if that comes nearer to the budget
            fits = F.col("upto") - F.col("words") / 2 <= F.col("budget")
        cut = sums.groupBy("plan_source").agg(
            F.max(F.when(fits, F.col("upto"))).alias("used"),
            F.min(F.when(~fits, F.col("bucket"))).alias("open"), F.max("bucket").alias("last"))
        plan = saved(plan.join(cut, plan.source.eqNullSafe(cut.plan_source), "left").select(
            "source", "source_size", "target", "repeats",
            (F.col("budget") - F.coalesce("used", F.lit(0))).alias("budget"),
            F.coalesce("open", F.col("last") + 1, F.shiftleft("threshold", BUCKET_BITS)).alias("threshold")))
    return plan.drop("budget")


def copies(place_col: Column) -> Column:
    """How often the mix takes a document, beside the columns of its source's plan."""
    return F.col("repeats") + (place_col < F.col("threshold")).cast("long")


def mixed_sizes(docs: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE, max_repeats: int = MAX_REPEATS,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` of every row of ``docs``.

    ``taken`` is the number of words the mix takes from the row, repeats
    counted.  A null text has size 0, and a null source is a source of its
    own, the last.  Rows with the same id and text are taken or left together.
    An empty table gives an empty one; other columns are ignored.
    """
    sized = saved(sized_documents(docs, id_col, text_col, source_col))
    plan = source_plan(sized, weights, max_repeats).withColumnRenamed("source", "plan_source")
    return sized.join(checked_broadcast(plan), sized.source.eqNullSafe(F.col("plan_source"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * copies(F.col("place"))).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE, max_repeats: int = MAX_REPEATS,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as the mix takes them, a repeated document as several rows."""
    sized = saved(sized_documents(docs, id_col, text_col, source_col))
    plan = source_plan(sized, weights, max_repeats).select(
        F.struct("source", "repeats", "threshold").alias("mix_plan"))
    times = F.col("mix_plan.repeats") + (
        place(docs[id_col], docs[text_col].cast("string")) < F.col("mix_plan.threshold")).cast("long")
    taken = docs.join(checked_broadcast(plan), docs[source_col].eqNullSafe(F.col("mix_plan.source")))
    row = F.struct(*(docs[c] for c in docs.columns))
    return taken.select(F.explode(F.array_repeat(row, times.cast("int"))).alias("row")).select("row.*")
