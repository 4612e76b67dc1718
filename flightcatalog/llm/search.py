"""Exact top-k search by inner product over sparse integer vectors.

Rows are posted by term.  A block of queries goes through its terms one at a
time and adds each term's weighted postings to dense score arrays; the k best of
every block are selected by partition and merged per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from flightcatalog.llm.blocks import highest, merged, search_blocks

#: Queries scored together; their score arrays stay in the processor's cache.
TILE = 64
#: A term is common if at least one row in so many has it; common terms are
#: added so many at a time.
SPREAD = 4
TERMS = 16


def _postings(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(term, row numbers, weights) for every term of the rows."""
    lengths = rows["terms"].map(len).to_numpy()
    if not lengths.sum():
        return
    terms, weights = np.concatenate(rows["terms"].to_numpy()), np.concatenate(rows["weights"].to_numpy())
    order = np.argsort(terms, kind="stable")
    terms, weights, row = terms[order], weights[order], np.repeat(np.arange(len(rows)), lengths)[order]
    starts = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1])))
    for start, end in zip(starts, [*starts[1:], len(terms)], strict=True):
        yield int(terms[start]), row[start:end], weights[start:end]


def _score_type(queries: pd.DataFrame, rows: pd.DataFrame) -> type:
    """The fastest number type that holds every partial sum exactly."""
    total = max((float(np.abs(w.astype(float)).sum()) for w in queries["weights"]), default=0.0)
    largest = max((float(np.abs(w.astype(float)).max()) for w in rows["weights"] if len(w)), default=0.0)
    bound = total * largest
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64


def _search(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        queries = queries.drop_duplicates("id").reset_index(drop=True)
        rows = rows.drop_duplicates("id").sort_values("id").reset_index(drop=True)
        ids, kind = rows["id"].to_numpy(), _score_type(queries, rows)
        postings = {term: (row, weight.astype(kind)) for term, row, weight in _postings(rows)}
        # Terms that many rows have are kept as whole lines of weights.
        common = {term: i for i, term in enumerate(t for t, (row, _) in postings.items() if SPREAD * len(row) >= len(rows))}
        lines = np.zeros((len(common), len(rows)), kind)
        for term, i in common.items():
            lines[i, postings[term][0]] = postings[term][1]
        found = []
        for start in range(0, len(queries), TILE):
            tile = queries.iloc[start : start + TILE]
            scores = np.zeros((len(tile), len(rows)), kind)
            weights = np.zeros((len(tile), len(common)), kind)
            for term, of, weight in _postings(tile):
                if term in common:
                    weights[of, common[term]] = weight
                elif term in postings:
                    row, posted = postings[term]
                    scores[np.ix_(of, row)] += np.multiply.outer(weight.astype(kind), posted)
            for term in range(0, len(common), TERMS):
                scores += weights[:, term : term + TERMS] @ lines[term : term + TERMS]
            for own, line in zip(tile["id"], scores, strict=True):
                best = highest(line, k + 1)  # one more, as the query may be among them
                best = best[ids[best] != own][:k]
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[best], "score": line[best].astype("int64")}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def top_k(queries: DataFrame, corpus: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``corpus`` with the highest inner product per query.

    Both tables hold id (long), terms (array of int) and weights (array of
    long).  Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id.  A row with the query's own id is no candidate.  A repeated
    id counts once.  Rows without terms score 0 everywhere.  Scores are exact
    below 2^63.
    """
    columns = ["id", "terms", "weights"]
    found = search_blocks(
        queries.select(*columns), corpus.select(*columns), _search(k), "query_id long, vec_id long, score long"
    )
    return merged(found, k)
