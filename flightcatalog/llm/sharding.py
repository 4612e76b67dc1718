"""Reproducible shuffle into equal shards by a keyed permutation.

Every document gets a global row number.  A Feistel network over the row
numbers (modular, so that its domain is barely larger than the table) permutes
them; numbers that land outside the table walk on through the permutation until
they are inside.  The permuted number alone gives shard and slot, so the place
of any row can be computed without a shuffle and without looking at other rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightcatalog.llm.tables import with_row_numbers

ROUNDS = 6
#: Fewer than one row number in sqrt(n) lands outside the table per pass.
WALKS = 64


def _quotient(value: Column, by: int) -> Column:
    """Whole-number division; exact below 2^53."""
    return ((value - value % by) / by).cast("long")


def _pass(value: Column, steps: int, rows: int, high: int, low: int, seed: int) -> Column:
    """Run ``steps`` Feistel rounds; stop at the end of a pass that is inside."""

    def step(state: Column, i: Column) -> Column:
        left, right = state["left"], state["right"]
        inside = (i > 0) & (i % ROUNDS == 0) & (left * low + right < rows)
        done = state["done"] | inside
        turn = i % ROUNDS
        new_left = (left + F.pmod(F.xxhash64(right, turn, F.lit(seed)), F.lit(high))) % high
        new_right = (right + F.pmod(F.xxhash64(left, turn, F.lit(seed)), F.lit(low))) % low
        return F.struct(
            F.when(done | (turn % 2 == 1), left).otherwise(new_left).alias("left"),
            F.when(done | (turn % 2 == 0), right).otherwise(new_right).alias("right"),
            done.alias("done"),
        )

    start = F.struct(
        _quotient(value, low).alias("left"),
        (value % low).alias("right"),
        F.lit(False).alias("done"),
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(steps)),
        start,
        lambda s, i: F.when(i == steps, s).otherwise(step(s, i)),
        lambda s: s["left"] * low + s["right"],
    )


def permuted(row: Column, rows: int, seed: int = 0) -> Column:
    """The place of row number ``row`` (0 to ``rows`` - 1) after the shuffle."""
    high = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    low = max(1, -(-rows // high))
    first = _pass(row.cast("long"), ROUNDS, rows, high, low, seed)
    walked = _pass(first, ROUNDS * WALKS, rows, high, low, seed)
    return F.when(first < rows, first).otherwise(walked)


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 0) -> DataFrame:
    """Assign every document to a shard and a slot within it.

    Returns doc_id, size (UTF-8 bytes of the text plus 8; a null text has no
    bytes), text_crc32, row_number, shard and slot.  Shard sizes differ by one
    row at most and slots have no gaps.  Row numbers follow doc_id, then the
    text's checksum and size; rows equal in all three are interchangeable.  An
    empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    slim = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    numbered = with_row_numbers(slim, ["doc_id", "text_crc32", "size"], "row_number")
    rows = numbered.count()
    return (
        numbered.withColumn("_place", permuted(F.col("row_number"), rows, seed))
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", _quotient(F.col("_place"), shards))
        .drop("_place")
    )
