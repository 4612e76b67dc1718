"""Mix sources to target weights along a time-varying curriculum.

Each source has a weight schedule over training time.  Its integral up to a
moment is the number of words the source must have delivered by then, so
inverting it gives every document its training position; sorting by position
gives the training order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightcatalog.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: Change of each weight over training: 0.5 starts at 1.5 times the mean rate
#: and ends at 0.5 times.
SLOPES = (0.5, 0.0, -0.5)
#: Rows per block of the running totals of a source.
BLOCK_ROWS = 2000


def source_targets(
    sizes: DataFrame,
    share: float = 1.5,
    limit: float = 2.0,
    weights: tuple[float, ...] = WEIGHTS,
    slopes: tuple[float, ...] = SLOPES,
) -> DataFrame:
    """Target words per source from a table (source, source_size).

    Sources take the weights in turn, by code point, null last.  They share
    ``share`` times all words by weight; a source stops at ``limit`` times its
    size and the excess goes to the others by weight.  That is the same as one
    level common to all sources: target = min(limit x size, level x weight).
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    table = sizes.withColumn("_turn", turn).withColumns(
        {
            "weight": F.get(F.array(*map(F.lit, weights)), F.col("_turn")),
            "slope": F.get(F.array(*map(F.lit, slopes)), F.col("_turn")),
            "_cap": limit * F.col("source_size"),
        }
    )
    # Sources reach their caps in the order of cap / weight.
    order = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    filled = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(every) - filled) / rest
    fits = F.when(F.col("_level") <= F.col("_cap") / F.col("weight"), F.col("_level"))
    return (
        table.withColumn("_level", level)
        .withColumn("_common", F.max(fits).over(every))
        .withColumn("target", F.coalesce(F.least("_cap", F.col("_common") * F.col("weight")), F.col("_cap")))
        .select("source", "source_size", "weight", "slope", "target")
    )


def position_of(words: Column, target: Column, slope: Column) -> Column:
    """Training time (0 to 1) at which a source has delivered ``words`` words.

    The schedule target x (1 + slope x (1 - 2t)) has the integral
    target x ((1 + slope) t - slope t^2), solved here for t.  A source without
    words has no positions.
    """
    done = F.try_divide(words, target)
    root = F.sqrt(F.greatest((1 + slope) * (1 + slope) - 4 * slope * done, F.lit(0.0)))
    return F.when(slope == 0, done).otherwise((1 + slope - root) / (2 * slope))


def plan_mix(docs: DataFrame, share: float = 1.5, limit: float = 2.0, seed: int = 0) -> DataFrame:
    """What the mix takes of every document, and when.

    Returns doc_id, source, size (words; a null text has none), source_size,
    target, taken and ``copies``, one (taken, position) per time the document
    is used.  Sources are read in a fixed pseudo-random order, again from the
    start when they are used up; the last document read may be taken in part.
    Reruns agree.  Documents that the mix leaves out have taken 0 and no
    copies, as have those without words.  An empty table gives an empty result.
    """
    slim = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("_key", F.xxhash64("doc_id", F.lit(seed)))
    slim = stored(slim, "mix-sizes")
    bits = max(1, math.ceil(math.log2(max(2, slim.count() / BLOCK_ROWS))))
    slim = slim.withColumn("_block", F.shiftrightunsigned("_key", 64 - bits))

    blocks = slim.groupBy("source", "_block").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    targets = source_targets(
        blocks.groupBy("source").agg(F.sum("_words").alias("source_size")), share, limit
    )
    blocks = blocks.alias("b").join(targets.alias("t"), F.expr("b.source <=> t.source")).select(
        F.col("b.source").alias("_source"), F.col("b._block").alias("_of"), "_before", "source_size", "slope", "target"
    )

    running = Window.partitionBy("source", "_block").orderBy("_key", "doc_id", "size")
    running = running.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        slim.withColumn("_within", F.sum("size").over(running) - F.col("size"))
        .join(blocks, F.expr("source <=> _source AND _block = _of"))
        .withColumn("_start", F.col("_before") + F.col("_within"))
    )
    copies = []
    for turn in range(math.ceil(limit)):
        start = F.col("_start") + turn * F.col("source_size")
        taken = F.least(F.greatest(F.round("target").cast("long") - start, F.lit(0)), F.col("size"))
        position = position_of(start, F.col("target"), F.col("slope"))
        copies.append(F.struct(taken.alias("taken"), position.alias("position")))
    used = F.filter(F.array(*copies), lambda c: c["taken"] > 0)
    return placed.withColumn("copies", used).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["taken"]).alias("taken"),
        "copies",
    )


def first_words(text: Column, words: Column) -> Column:
    """``text`` up to the end of its ``words``-th word."""
    lead = F.regexp_extract(text, r"^[\x20\x09-\x0D]*", 0)
    body = F.substr(text, F.length(lead) + 1)
    rest = F.element_at(F.split(body, r"[\x20\x09-\x0D]+", (words + 1).cast("int")), -1)
    cut = F.substr(text, F.lit(1), F.length(text) - F.length(rest))
    return F.rtrim(cut)


def training_order(docs: DataFrame, share: float = 1.5, limit: float = 2.0, seed: int = 0) -> DataFrame:
    """The documents that the mix takes, with the columns of ``docs``, sorted by
    training position across partitions.

    A document used twice appears twice; one taken in part keeps its first
    words.  Documents without words are never taken.  Rows that share a doc_id
    are read as one document.
    """
    plan = plan_mix(docs, share, limit, seed).select(F.col("doc_id").alias("_id"), "size", "copies")
    plan = plan.dropDuplicates(["_id"]).filter(F.size("copies") > 0)
    rows = docs.select(F.struct("*").alias("_doc"))
    used = rows.join(plan, F.col("_doc.doc_id").eqNullSafe(F.col("_id"))).select(
        "_doc", "size", F.explode("copies").alias("_copy")
    )
    text = F.when(F.col("_copy.taken") < F.col("size"), first_words(F.col("_doc.text"), F.col("_copy.taken")))
    return (
        used.repartitionByRange("_copy.position", "_doc.doc_id")
        .sortWithinPartitions("_copy.position", "_doc.doc_id")
        .select(F.col("_doc").withField("text", F.coalesce(text, F.col("_doc.text"))).alias("_doc"))
        .select("_doc.*")
    )
