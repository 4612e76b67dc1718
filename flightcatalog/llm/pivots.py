"""Approximate nearest vectors with a permutation index.

A vector is represented by its nearest pivots in order.  Each pivot's inverted
file holds the place it has for every vector of a block.  A query reads the
files of its own nearest pivots, which gives the footrule distance to all
vectors of the block; the nearest share of them is ranked by the true measure.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcatalog.llm.blocks import among_highest, highest, merged, search_blocks

#: Vectors sampled as pivots, and how many of them represent a vector.
PIVOTS = 512
NEAREST = 128
#: Share of each block that is ranked by the true measure after the footrule.
RERANKED = 0.15


def _index(pivots: np.ndarray, norm: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds each vector's nearest pivots, nearest first."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["vector"].to_numpy()).astype(float)
                # One more component makes all vectors equally long, so that the
                # largest inner product is also the smallest distance.
                missing = np.sqrt(np.maximum(norm**2 - (vectors**2).sum(1), 0.0))
                missing[batch["is_query"].to_numpy(bool)] = 0.0
                order = np.argsort(-(np.column_stack((vectors, missing)) @ pivots.T), axis=1, kind="stable")
                yield batch.assign(nearest=list(order[:, :NEAREST].astype("int16")))

    return index


def _search(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if queries.empty or rows.empty:
            return empty
        queries, rows = queries.drop_duplicates("id"), rows.drop_duplicates("id").sort_values("id")
        ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(float)
        nearest, orders = np.stack(rows["nearest"].to_numpy()), np.stack(queries["nearest"].to_numpy())
        depth = nearest.shape[1]
        # closeness[p, r]: how early pivot p stands in row r's order; 0 if it doesn't.
        closeness = np.zeros((int(max(nearest.max(), orders.max())) + 1, len(rows)), np.int16)
        places = np.arange(depth, 0, -1, dtype=np.int16)
        np.put_along_axis(closeness.T, nearest.astype(np.int64), places[None, :], 1)
        # The same for a query's own order, written out for every row: numpy is
        # several times faster on two whole arrays than on one and a column.
        own_closeness = np.repeat(places[:, None], len(rows), axis=1)
        candidates = max(20 * k, int(np.ceil(RERANKED * len(rows))))
        found, scored = [], []
        for own, vector, order in zip(queries["id"], queries["vector"], orders, strict=True):
            shared = closeness[order]
            np.minimum(shared, own_closeness, out=shared)
            # The footrule distance is a constant minus twice this sum.
            near = among_highest(shared.sum(0, dtype=np.int16), candidates + 1)
            near = near[ids[near] != own]
            scores = np.einsum("ij,j->i", vectors[near], vector.astype(float))
            best = highest(scores, k)
            found.append(ids[near[best]])
            scored.append(scores[best])
        query_ids = np.repeat(queries["id"].to_numpy(), [len(x) for x in found])
        return pd.DataFrame({"query_id": query_ids, "vec_id": np.concatenate(found), "score": np.concatenate(scored)})

    return search


def nearest_vectors(queries: DataFrame, corpus: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows found per query by largest inner product.

    Both tables hold id (long) and vector (array of numbers, all of one length,
    finite and not zero).  Returns query_id, rank (from 1), vec_id and score,
    the inner product of the original vectors; ties go to the smaller vec_id.
    A row with the query's own id is no candidate.  A repeated id counts once.
    The pivots are a fixed sample of ``PIVOTS`` rows of ``corpus``; every row is
    indexed.  Empty tables give an empty result.
    """
    schema = "query_id long, vec_id long, score double"
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    norm = corpus.select(F.max(F.sqrt(squares)).alias("norm")).first()["norm"]
    if norm is None:
        return merged(queries.sparkSession.createDataFrame([], schema), k)
    sample = corpus.orderBy(F.xxhash64("id"), "id").select("vector").limit(PIVOTS).collect()
    pivots = np.array([r["vector"] for r in sample], float)
    missing = np.sqrt(np.maximum(norm**2 - (pivots**2).sum(1), 0.0))
    index = _index(np.column_stack((pivots, missing)), norm)

    def marked(df: DataFrame, is_query: bool) -> DataFrame:
        # Single-precision components stay so: half the bytes to shuffle.
        kind = "float" if df.schema["vector"].dataType.simpleString() == "array<float>" else "double"
        return df.select("id", F.col("vector").cast(f"array<{kind}>").alias("vector"), F.lit(is_query).alias("is_query"))

    def indexed(df: DataFrame) -> DataFrame:
        kind = df.schema["vector"].dataType.simpleString()
        return df.mapInPandas(index, f"id long, vector {kind}, is_query boolean, nearest array<short>")

    return merged(search_blocks(marked(queries, True), marked(corpus, False), _search(k), schema, indexed), k)
