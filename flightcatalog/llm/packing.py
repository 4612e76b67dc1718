"""Pack tokenized documents into fixed windows by non-negative least squares.

Whole windows are cut off each document first.  What remains has fewer tokens
than a window, so the remainders are described by a histogram of lengths.  Pairs
and triples of lengths that fill a window exactly are the possible combinations;
non-negative least squares finds how often to use each, the rounded counts are
used, and the remainders left over are laid end to end.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightcatalog.llm.tables import in_parts, stored

WINDOW = 1024
ITERATIONS = 400
#: How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A marker that is one id wherever a text holds it.
MARKERS = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 0
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def _tokenizer(ranks: str):
    import tiktoken

    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=merges, special_tokens=MARKERS)


def tokenize(docs: DataFrame, ranks: str, window: int = WINDOW) -> DataFrame:
    """Token ids of every whole text, closed by id 0.

    Returns doc_id, ids (16-bit little-endian), n, and what numbers the
    remainders without a global sort: ``chunk`` and the row's place among the
    chunk's whole windows (``windows_before``) and among its remainders of the
    same length (``nth``).  ``ranks`` is a vocabulary file of tokens and ranks
    that every executor can open.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(ranks)
        chunk = TaskContext.get().partitionId() << 32
        for batch in in_parts(batches):
            ids = [
                np.array([*tokenizer.encode(text or "", allowed_special="all"), END_OF_DOCUMENT], "<u2")
                for text in batch["text"]
            ]
            out = pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "ids": [x.tobytes() for x in ids]})
            out["n"] = [len(x) for x in ids]
            windows = out["n"] // window
            out["windows_before"] = windows.cumsum() - windows
            out["nth"] = out.groupby(out["n"] % window).cumcount()
            out["chunk"] = chunk
            chunk += 1
            yield out

    schema = "doc_id long, ids binary, n long, windows_before long, nth long, chunk long"
    return docs.select("doc_id", "text").mapInPandas(encode, schema)


@dataclass
class Plan:
    """Where the n-th remainder of each length goes.

    ``slots[length]`` lists (first remainder, first sequence, offset) of runs of
    remainders that each go to the next sequence.  Later ones are laid end to
    end from ``tail_start[length]`` in the sequences from ``tail_sequence`` on.
    """

    slots: dict[int, np.ndarray]
    placed: np.ndarray
    tail_start: np.ndarray
    tail_sequence: int


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Pairs (with a leading 0) and triples of the lengths that fill a window."""
    here = np.zeros(window + 1, bool)
    here[lengths] = True
    first = np.concatenate(([0], lengths))
    a, b = np.meshgrid(first, lengths, indexing="ij")
    c = window - a - b
    good = (a <= b) & (b <= c) & here[np.clip(c, 0, window)]
    return np.column_stack((a[good], b[good], c[good])).astype(np.int64)


def repeat_counts(parts: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that the
    lengths used come closest to the histogram (by multiplicative updates)."""
    goal = histogram.astype(float)
    goal[0] = 0
    weight = (parts > 0).astype(float)
    up = (goal[parts] * weight).sum(1)
    counts = np.full(len(parts), goal.sum() / max(1.0, weight.sum()))
    for _ in range(ITERATIONS):
        used = np.bincount(parts.ravel(), (weight * counts[:, None]).ravel(), minlength=len(goal))
        counts *= up / np.maximum((used[parts] * weight).sum(1), 1e-12)
    return counts


def plan_sequences(histogram: np.ndarray, first_sequence: int, window: int = WINDOW) -> Plan:
    """Plan the remainders of a histogram (how many of each length below the window)."""
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    slots: dict[int, list] = {}
    placed, sequence = np.zeros(window, np.int64), first_sequence
    parts = combinations(np.flatnonzero(left), window)
    wanted = repeat_counts(parts, left) if len(parts) else np.empty(0)
    order = np.argsort(-wanted, kind="stable")
    # The rounded counts first; then whatever combinations the rest still allows.
    for exact in (False, True):
        for i in order:
            own = parts[i][parts[i] > 0]
            lengths, times = np.unique(own, return_counts=True)
            count = int((left[lengths] // times).min())
            if not exact:
                count = min(count, int(wanted[i]))
            if count <= 0:
                continue
            offset = 0
            for length in own[::-1]:
                slots.setdefault(int(length), []).append((placed[length], sequence, offset))
                placed[length] += count
                left[length] -= count
                offset += int(length)
            sequence += count
    tokens = left * np.arange(window)
    runs = {length: np.array(rows, np.int64) for length, rows in slots.items()}
    return Plan(runs, placed, np.cumsum(tokens) - tokens, sequence)


def _pieces(plan: Plan, window: int, n: int, first_window: int, nth: int) -> list[tuple[int, int, int, int]]:
    """(start, length, sequence, offset) of a document of ``n`` tokens."""
    whole, rest = divmod(n, window)
    pieces = [(i * window, window, first_window + i, 0) for i in range(whole)]
    start = whole * window
    if rest and nth < plan.placed[rest]:
        runs = plan.slots[rest]
        first, sequence, offset = runs[np.searchsorted(runs[:, 0], nth, "right") - 1]
        pieces.append((start, rest, int(sequence + nth - first), int(offset)))
    elif rest:
        at, end = int(plan.tail_start[rest] + (nth - plan.placed[rest]) * rest), start + rest
        while start < end:
            length = min(end - start, window - at % window)
            pieces.append((start, length, plan.tail_sequence + at // window, at % window))
            start, at = start + length, at + length
    return pieces


def pack_documents(docs: DataFrame, ranks: str, window: int = WINDOW) -> DataFrame:
    """Pack every document's token ids into sequences of ``window`` tokens.

    Returns one row per piece: doc_id, start, length, ids_crc32 (of the ids as
    32-bit little-endian numbers), doc_tokens, sequence_id, offset and ids
    (32-bit little-endian).  Only the last sequence can be shorter than the
    window.  A null or empty text is the closing id alone; an empty table gives
    an empty result.
    """
    tokens = stored(tokenize(docs, ranks, window), "tokens")
    rest = (F.col("n") % window).cast("int")
    remainders = tokens.groupBy("chunk", rest.alias("rest")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.floor(F.col("n") / window)).alias("windows")
    )
    # Whole windows are numbered under the length 0, which no remainder has.
    sized = remainders.filter("rest > 0").select("chunk", "rest", "rows").unionByName(
        remainders.groupBy("chunk").agg(F.sum("windows").alias("rows")).withColumn("rest", F.lit(0))
    )
    earlier = Window.partitionBy("rest").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        sized.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .groupBy("chunk")
        .agg(F.map_from_entries(F.collect_list(F.struct("rest", "before"))).alias("before"))
    )
    histogram = np.zeros(window, np.int64)
    for row in sized.groupBy("rest").agg(F.sum("rows").alias("rows")).collect():
        histogram[row["rest"]] = row["rows"]
    plan = plan_sequences(histogram, int(histogram[0]), window)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            out = []
            for r in batch.itertuples(index=False):
                ids = np.frombuffer(r.ids, "<u2").astype("<u4")
                for start, length, sequence, offset in _pieces(plan, window, r.n, r.first_window, r.nth):
                    own = ids[start : start + length].tobytes()
                    out.append((r.doc_id, start, length, zlib.crc32(own), r.n, sequence, offset, own))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")])

    numbered = tokens.join(before, "chunk").select(
        "doc_id",
        "ids",
        "n",
        (F.col("windows_before") + F.col("before")[F.lit(0)]).alias("first_window"),
        (F.col("nth") + F.coalesce(F.try_element_at("before", rest), F.lit(0))).alias("nth"),
    )
    return numbered.mapInPandas(place, PIECES)


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that
    TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
