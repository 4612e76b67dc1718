"""Shared table steps: stored intermediate tables and global row numbers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightcatalog.session import checkpoint_root


#: Deletes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor repeats only what follows, and lets
    several later steps read the rows without computing them again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    # No later step reads the shuffle files behind a stored table.
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


#: Where this process wrote the tables that ``stored`` returned.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once nothing will read them again."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def in_parts(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """Batches of at most ``rows`` rows, which bounds what a Python step builds."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def text_parts(batches: Iterator[pd.DataFrame], rows: int = 1000, characters: int = 1 << 22) -> Iterator[pd.DataFrame]:
    """Batches with a ``text`` column in parts of at most ``rows`` rows and about
    ``characters`` characters; a longer text is a part of its own."""
    for batch in in_parts(batches, rows):
        sizes = pd.Series([len(text or "") for text in batch["text"]], batch.index, "int64")
        for _, part in batch.groupby((sizes.cumsum() - sizes) // characters):
            yield part


#: Size of the key filter below; it bounds what is broadcast.
SLOTS = 1 << 20


def by_keys(df: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys`` and rows whose key is not.

    ``keys`` has one column.  Keys are hashed into a fixed number of slots, so
    that rows without a partner (most, while ``keys`` is short) stay out of the
    shuffle of the join that follows.
    """

    def slot(column: str) -> Column:
        return F.coalesce(F.pmod(F.xxhash64(column), F.lit(SLOTS)), F.lit(-1))

    taken = F.broadcast(keys.select(slot(keys.columns[0]).alias("_slot")).distinct())
    here = slot(key) == F.col("_slot")
    return df.join(taken, here, "left_semi"), df.join(taken, here, "left_anti")


def with_row_numbers(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add the 0-based position of each row in the order of ``order``.

    Rows are range-partitioned and sorted, stored, and numbered from the row
    counts of the partitions before theirs, so no task sees all rows.
    """
    local = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(name, F.monotonically_increasing_id())
    )
    rows = stored(local, "row-numbers").withColumn("_part", F.shiftright(name, 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    index = F.col(name).bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(parts, "_part").withColumn(name, F.col("_before") + index).drop("_part", "_before")
