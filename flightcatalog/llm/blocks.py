"""Search a query set against all rows in pairs of bounded blocks."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS = 1024
CORPUS_ROWS = 8192


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)
    )


def search_blocks(
    queries: DataFrame,
    corpus: DataFrame,
    search: Callable,
    schema: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Apply ``search(query_rows, corpus_rows)`` to every pair of blocks.

    Both tables have a column ``id`` by whose hash rows are dealt into blocks
    of a bounded size, so memory per task doesn't depend on the table.
    ``prepare`` turns each row of either table into one row for ``search``; rows
    are counted before it, so that it runs once.
    """
    query_blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    corpus_blocks = max(1, math.ceil(corpus.count() / CORPUS_ROWS))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        )

    left = dealt(prepare(queries), "_query_block", query_blocks, "_block", corpus_blocks)
    right = dealt(prepare(corpus), "_block", corpus_blocks, "_query_block", query_blocks)
    cells = ["_query_block", "_block"]
    return left.groupBy(*cells).cogroup(right.groupBy(*cells)).applyInPandas(search, schema)


def among_highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` highest scores in ascending order; ties go to the smaller index."""
    if k >= len(scores):
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.sort(np.concatenate((above, np.flatnonzero(scores == least)[: k - len(above)])))


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` highest scores, best first; ties go to the smaller index."""
    chosen = among_highest(scores, k)
    return chosen[np.argsort(-scores[chosen], kind="stable")]


def merged(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows (query_id, vec_id, score) per query with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
