"""Near-duplicate documents by Order MinHash.

A document is the sequence of its five-word shingles, repeated ones told apart
by their occurrence.  A sketch is the few shingles with the smallest hashes, kept
in text order, so documents share a sketch if they share those shingles in the
same order.  Short texts have too few shingles to sample; they also meet by what is
left when shingles are cut off their ends.  Candidates are verified by a banded
alignment of all shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcatalog.llm import hashing
from flightcatalog.llm.alignment import aligned
from flightcatalog.llm.groups import linked_groups
from flightcatalog.llm.tables import by_keys, in_parts, stored

SHINGLE = 5
SIMILARITY = 0.8
#: Sketches per document and shingles per sketch.  At similarity 0.8 a sketch
#: agrees with probability 0.26, so all 40 miss a pair 5 times in a million.
SKETCHES = 40
SAMPLED = 6
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, SKETCHES, dtype=np.uint64)
_ODD = np.uint64(0xD6E8FEB86659FD93)
#: Texts of fewer shingles also get the keys of ``end_cuts``.  Similar ones can
#: differ in four shingles at most, and an edit further inside changes more.
SHORT = 25
#: 64-bit words of the parity sketch.
PARITY = 16


def shingles(text: str | None) -> np.ndarray:
    """Occurrence-labelled hashes of all runs of five words; a shorter text is
    one shingle, a text without words none."""
    words, _ = hashing.words(text)
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = (total + words[i : len(words) - size + 1 + i]) * _ODD
    return hashing.labelled(hashing.mixed(total))


def end_cuts(values: np.ndarray) -> np.ndarray:
    """One hash per way to cut up to a fifth of the shingles off the two ends."""
    size = len(values)
    cuts = [values[start : size - cut + start] for cut in range(size // 5 + 1) for start in range(cut + 1)]
    return hashing.mixed(np.array([(x * hashing.POWERS[: len(x)]).sum() for x in cuts], np.uint64)).view(np.int64)


def sketches(values: np.ndarray) -> np.ndarray:
    """One hash per sketch of a document's shingles."""
    count = min(SAMPLED, len(values))
    found = np.empty((SKETCHES, count), np.uint64)
    step = max(1, (1 << 20) // len(values))
    for start in range(0, SKETCHES, step):
        ranks = (values ^ _SEEDS[start : start + step, None]) * _ODD
        if count < len(values):
            chosen = np.sort(np.argpartition(ranks, count, axis=1)[:, :count], axis=1)
            found[start : start + step] = values[chosen]
        else:
            found[start : start + step] = values
    total = _SEEDS.copy()
    for i in range(count):
        total = (total + found[:, i]) * _ODD
    return hashing.mixed(total).view(np.int64)


def parity(values: np.ndarray) -> np.ndarray:
    """Whether each of 1024 slots holds an odd number of the shingles.

    Two sketches differ in at most as many bits as the documents have shingles
    that only one of them holds.
    """
    slots = np.bincount((hashing.mixed(values) >> np.uint64(54)).astype(np.int64), minlength=64 * PARITY)
    return np.packbits((slots & 1).astype(np.uint8)).view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in in_parts(batches):
        out = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            values = shingles(text)
            if len(values):
                digest = hashlib.blake2b(values.tobytes(), digest_size=16).digest()
                keys = sketches(values)
                if len(values) < SHORT:
                    keys = np.concatenate((keys, end_cuts(values)))
                out.append((doc_id, digest, len(values), keys, parity(values)))
        yield pd.DataFrame(out, columns=["doc_id", "digest", "shingles", "sketches", "parity"])


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last, values = None, None
    for batch in in_parts(batches):
        keep = []
        for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"], strict=True):
            if a != last:
                last, values = a, shingles(text_a)
            other = shingles(text_b)
            both = len(values) + len(other)
            # aligned / (all shingles - aligned) >= SIMILARITY
            least = int(np.ceil(SIMILARITY * both / (1 + SIMILARITY) - 1e-9))
            keep.append(aligned(values, other, least) >= least)
        yield batch.loc[keep, ["a", "b"]]


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of doc_ids with both texts, text_a and text_b.

    Both joins need the texts dealt by doc_id, so they read one exchange.
    """
    needed, _ = by_keys(texts, "doc_id", pairs.select(F.explode(F.array("a", "b"))))
    left = needed.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = needed.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of every document: doc_id and group_id.

    Two documents are near-duplicates if an alignment in text order pairs at
    least 0.8 of their joint shingles; groups are connected through such links
    and named by their smallest doc_id.  Case, punctuation and white space don't
    matter.  A null or empty text, or one without words, is a group of its own.
    Rows without a doc_id have a null group.
    """
    texts = docs.select("doc_id", "text")
    known = stored(
        texts.filter("doc_id IS NOT NULL AND text IS NOT NULL").mapInPandas(
            _sketch, "doc_id long, digest binary, shingles int, sketches array<long>, parity array<long>"
        ),
        "sketches",
    )
    # Equal texts are one node; its smallest doc_id stands for all.
    nodes = known.groupBy("digest").agg(F.min(F.struct("doc_id", "shingles", "sketches", "parity")).alias("node"))
    nodes = stored(nodes.select("digest", "node"), "distinct-texts")
    words = [F.get("node.parity", F.lit(i)).alias(f"p{i}") for i in range(PARITY)]
    details = nodes.select(
        F.col("node.doc_id").alias("id"), F.struct("node.shingles", "node.sketches", *words).alias("details")
    )
    buckets = nodes.select(
        F.explode("node.sketches").alias("bucket"), F.col("node.doc_id").alias("id"), F.col("node.shingles").alias("traits")
    )

    def near(x, y):
        return F.least(x, y) >= SIMILARITY * F.greatest(x, y)

    def closer(x, y, bucket):
        apart = sum((F.bit_count(x[f"p{i}"].bitwiseXOR(y[f"p{i}"])) for i in range(PARITY)), F.lit(0))
        # The shingles that only one document holds, at the least similarity.
        allowed = (1 - SIMILARITY) / (1 + SIMILARITY) * (x["shingles"] + y["shingles"]) + 1e-6
        # A pair that meets in several buckets counts in the smallest, whichever row comes first.
        return (apart <= allowed) & (F.array_min(F.array_intersect(x["sketches"], y["sketches"])) == bucket)

    def verify(pairs: DataFrame) -> DataFrame:
        return with_texts(stored(pairs, "pairs"), texts).mapInPandas(_similar, "a long, b long")

    groups = linked_groups(buckets, near, verify, details, closer)
    node_of = nodes.select("digest", F.col("node.doc_id").alias("id")).join(groups, "id", "left")
    named = known.select("doc_id", "digest").join(
        node_of.select("digest", F.coalesce("group", "id").alias("group_id")), "digest"
    )
    named = named.groupBy("doc_id").agg(F.min("group_id").alias("group_id"))
    return docs.select("doc_id").join(named, "doc_id", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document per group, the one with the smallest doc_id.

    Rows that repeat a doc_id are one document; rows without one all stay.
    """
    kept = near_duplicate_groups(docs).filter("doc_id = group_id").select(F.col("doc_id").alias("_kept")).distinct()
    rows = docs.select(F.struct("*").alias("_doc"))
    unique = rows.join(kept, F.col("_doc.doc_id") == F.col("_kept")).dropDuplicates(["_kept"]).select("_doc.*")
    return unique.unionByName(docs.filter("doc_id IS NULL"))
