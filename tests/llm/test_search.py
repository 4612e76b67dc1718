"""Vector search and suffix arrays against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from flightcatalog.llm import blocks, pivots, search
from flightcatalog.llm.suffixes import suffix_array


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=40))
def test_suffix_array_sorts_suffixes(text):
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert suffix_array(np.array(text, np.int64)).tolist() == expected


def test_exact_search_matches_all_scores(spark):
    rng = np.random.default_rng(1)
    dense = rng.integers(-5, 6, (60, 12)) * (rng.random((60, 12)) < 0.3)
    rows = [(i, [int(t) for t in np.flatnonzero(v)], [int(x) for x in v[v != 0]]) for i, v in enumerate(dense)]
    table = spark.createDataFrame(rows, "id long, terms array<int>, weights array<long>")
    found = search.top_k(table.filter("id % 20 = 0"), table, 5).orderBy("query_id", "rank").collect()
    expected = []
    for q in (0, 20, 40):
        scores = dense @ dense[q]
        best = sorted((i for i in range(60) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected += [(q, r + 1, i, int(scores[i])) for r, i in enumerate(best)]
    assert [tuple(r) for r in found] == expected


def test_permutation_index_finds_most_neighbours(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = pivots.nearest_vectors(table.filter("id % 100 = 0"), table, 20).toPandas()
    hits = 0
    for q, own in found.groupby("query_id"):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(own["vec_id"]))
        assert np.allclose(own["score"], scores[own["vec_id"]])
    assert hits / (20 * 30) >= 0.9


def test_candidates_are_the_nearest_by_footrule_distance():
    rng = np.random.default_rng(3)
    orders = np.argsort(rng.random((300, 40)), axis=1)[:, :12].astype("int16")
    vectors = rng.integers(-3, 4, (300, 4)).astype("float32")  # many equal scores
    table = pd.DataFrame({"id": np.arange(300), "vector": list(vectors), "nearest": list(orders)})
    rows = pd.concat([table, table.iloc[:50]]).sample(frac=1, random_state=1)  # repeated ids, in no order
    found = pivots._search(1)(table.iloc[:20], rows)

    places = np.full((300, 40), 12)
    np.put_along_axis(places, orders.astype(int), np.arange(12)[None, :], 1)
    expected = []
    for q in range(20):
        distance = np.abs(places - places[q]).sum(1)
        near = [i for i in np.argsort(distance, kind="stable")[:46] if i != q]  # 0.15 of 300, and the query
        scores = vectors @ vectors[q]
        best = min(near, key=lambda i: (-scores[i], i))
        expected.append((q, best, scores[best]))
    assert list(found.itertuples(index=False, name=None)) == expected


def test_single_precision_vectors_have_the_same_neighbours(spark):
    vectors = np.random.default_rng(4).normal(size=(200, 8)).astype("float32")
    single = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<float>")
    double = single.selectExpr("id", "cast(vector AS array<double>) AS vector")
    one, other = (
        pivots.nearest_vectors(t.filter("id % 20 = 0"), t, 5).orderBy("query_id", "rank").collect() for t in (single, double)
    )
    assert len(one) == 50 and one == other


def test_rows_are_prepared_once_for_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "QUERY_ROWS", 10)
    monkeypatch.setattr(blocks, "CORPUS_ROWS", 30)
    prepared = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            prepared.add(len(batch))
            yield batch

    def search(queries, rows):
        return pd.DataFrame({"pairs": [len(queries) * len(rows)]})

    found = blocks.search_blocks(
        spark.range(40), spark.range(100), search, "pairs long", lambda rows: rows.mapInPandas(count, "id long")
    )
    assert found.agg({"pairs": "sum"}).first()[0] == 40 * 100
    assert prepared.value == 40 + 100


def test_no_vectors(spark):
    table = spark.createDataFrame([], "id long, vector array<double>")
    assert pivots.nearest_vectors(table, table).isEmpty()
