"""Align the tokens of two tokenizers over the same text, and count their partners.

Tokens of one tokenizer are linked to those of the other that share bytes with them.
How many documents hold a linked pair is counted outside memory: blocks of documents
write their pair-document records as sorted, compressed runs, dealt by the first id's
remainder.  A k-way heap merge of the runs adds up each pair.  Runs are in the order
of the first id, so its most frequent partners are known as soon as it has passed, and
the totals then flow back along the same runs to the documents.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcatalog.llm.packing import PATTERN
from flightcatalog.llm.pieces import SPACE
from flightcatalog.llm.tables import stored, text_parts

#: Runs of a block, one for each remainder of the first id.
RADIX = 64
#: Most documents of a block, as a power of two, and most runs merged at once.
BLOCK_BITS = 10
FAN_IN = 64
#: Input partitions (as a power of two) whose runs one task reads.
SPAN_BITS = 4
DOCUMENT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
)
RUN = "radix int, pairs binary, documents binary, places binary, times binary"


def packed(values: np.ndarray) -> bytes:
    """Compressed numbers; sorted ones should come as differences."""
    return zstandard.compress(values.tobytes(), 1)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


class Tokenizers:
    """A byte-level vocabulary (tokens and ranks) and a SentencePiece model, with the
    bytes of each of their tokens."""

    def __init__(self, ranks: str, model: str):
        import sentencepiece
        import tiktoken

        with open(ranks, "rb") as lines:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        with open(model, "rb") as file:
            self.b = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        self.bytes_b = [
            bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(self.b.id_to_piece(list(range(self.b.vocab_size()))))
        ]
        self.sizes_a = np.zeros(max(merges.values()) + 1, np.int64)
        self.sizes_a[list(merges.values())] = [len(token) for token in merges]
        self.sizes_b = np.array([len(token) for token in self.bytes_b])
        # Every id as text with each separator, to write groups without formatting.
        ids = range(max(len(self.sizes_a), len(self.sizes_b)))
        self.words = np.array([f"{i}{mark}" for mark in ",|;" for i in ids], object)
        self.n_ids = len(ids)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids by both, or none if their bytes differ from a space and the text."""
        if not text:
            return None
        spaced = " " + text
        a, b = self.a.encode_ordinary(spaced), self.b.encode(text)
        whole = spaced.encode("utf-8")
        if b"".join(map(self.bytes_b.__getitem__, b)) != whole or self.a.decode_bytes(a) != whole:
            return None
        return np.array(a, np.int64), np.array(b, np.int64)

    def groups(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids between common cuts (tokens up to each)."""
        order = np.empty(len(a) + len(b), np.int64)
        codes_a, codes_b = a.copy(), b.copy()
        codes_a[cuts_a - 1] += self.n_ids
        codes_b[cuts_b - 1] += 2 * self.n_ids
        before_b = np.concatenate(([0], cuts_b[:-1]))
        order[np.arange(len(a)) + np.repeat(before_b, np.diff(cuts_a, prepend=0))] = codes_a
        order[np.arange(len(b)) + np.repeat(cuts_a, np.diff(cuts_b, prepend=0))] = codes_b
        return "".join(self.words[order].tolist())[:-1]


def linked(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index pairs of tokens that share bytes, and whether both end where the shared
    bytes end, from the token sizes of two cuts of the same bytes."""
    ends = np.zeros(int(sizes_a.sum()) + 1, np.uint8)
    ends[np.cumsum(sizes_a)] += 1
    ends[np.cumsum(sizes_b)] += 2
    ends = ends[ends > 0]
    ends_a, ends_b = ends & 1, ends >> 1
    return np.cumsum(ends_a, dtype=np.int64) - ends_a, np.cumsum(ends_b, dtype=np.int64) - ends_b, ends == 3


def _runs(keys: list[np.ndarray]) -> list[dict]:
    """The runs of a block from its links, keyed by radix, pair and document."""
    records, times = np.unique(np.concatenate(keys), return_counts=True)
    if not len(records):
        return []
    runs = []
    radix = records >> (32 + BLOCK_BITS)
    for first, end in zip(*_stretches(radix), strict=True):
        pairs = records[first:end] >> BLOCK_BITS & 0xFFFFFFFF
        starts, ends = _stretches(pairs)
        runs.append({
            "radix": int(radix[first]),
            "pairs": packed(np.diff(pairs[starts], prepend=0).astype(np.uint32)),
            "documents": packed((ends - starts).astype(np.uint16)),
            "places": packed((records[first:end] & (1 << BLOCK_BITS) - 1).astype(np.uint16)),
            "times": packed(times[first:end].astype(np.uint32)),
        })
    return runs


def _stretches(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every stretch of equal values."""
    cuts = np.flatnonzero(np.diff(values)) + 1
    return np.concatenate(([0], cuts)), np.append(cuts, len(values))


def align_documents(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """Blocks of documents with what both tokenizers make of them: ``documents``, and
    ``runs`` of their pair-document records."""

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers = Tokenizers(ranks, model)
        block = TaskContext.get().partitionId() << 32
        for part in text_parts(batches, 1 << BLOCK_BITS):
            documents, keys = [], [np.empty(0, np.int64)]
            ids_of = part["doc_id"].astype(object).where(part["doc_id"].notna(), None)
            for place, (doc_id, text) in enumerate(zip(ids_of, part["text"], strict=True)):
                found = tokenizers.encode(text)
                if found is None:
                    documents.append((doc_id, 0, 0, 0, 0, ""))
                    continue
                a, b = found
                at_a, at_b, common = linked(tokenizers.sizes_a[a], tokenizers.sizes_b[b])
                text_of_groups = tokenizers.groups(a, b, at_a[common] + 1, at_b[common] + 1)
                sha = hashlib.sha256(text_of_groups.encode()).hexdigest()
                documents.append((doc_id, len(a), len(b), int(common.sum()), len(common), sha))
                first = a[at_a]
                pair = (first % RADIX << 32) + (first << 16) + b[at_b]
                keys.append((pair << BLOCK_BITS) + place)
            names = [column.split()[0] for column in DOCUMENT.split(", ")]
            rows = [dict(zip(names, d, strict=True)) for d in documents]
            yield pd.DataFrame({"block": [block], "documents": [rows], "runs": [_runs(keys)]})
            block += 1

    schema = f"block long, documents array<struct<{DOCUMENT.replace(' ', ':').replace(',:', ',')}>>, "
    schema += f"runs array<struct<{RUN.replace(' ', ':').replace(',:', ',')}>>"
    return docs.select("doc_id", "text").mapInPandas(align, schema)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One run of sorted pairs and their counts from several, by a k-way heap merge."""
    streams = ((pairs << 31 | counts).tolist() for pairs, counts in runs)
    entries = np.fromiter(heapq.merge(*streams), np.int64)
    pairs = entries >> 31
    starts, _ = _stretches(pairs)
    return pairs[starts], np.add.reduceat(entries & (1 << 31) - 1, starts)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the runs of one group, ``FAN_IN`` at a time."""
    waiting, radix = [], 0
    for batch in batches:
        for run in batch.itertuples(index=False):
            radix = run.radix
            kind = "<u2" if run.raw else "<i8"
            waiting.append((np.cumsum(unpacked(run.pairs, "<u4"), dtype=np.int64), unpacked(run.documents, kind).astype(np.int64)))
            if len(waiting) == FAN_IN:
                waiting = [merge_runs(waiting)]
    pairs, counts = merge_runs(waiting)
    yield pd.DataFrame({
        "radix": [radix],
        "pairs": [packed(np.diff(pairs, prepend=0).astype(np.uint32))],
        "documents": [packed(counts)],
        "raw": [False],
    })


def _contributions(runs: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
    """What each run adds to the documents of its block: links to a most frequent
    partner, and the counts of all links."""
    total = totals.iloc[0]
    known, counts = np.cumsum(unpacked(total["pairs"], "<u4"), dtype=np.int64), unpacked(total["documents"], "<i8")
    starts, ends = _stretches(known >> 16)
    best = counts == np.repeat(np.maximum.reduceat(counts, starts), ends - starts)
    sums = []
    for run in runs.itertuples(index=False):
        pairs = np.cumsum(unpacked(run.pairs, "<u4"), dtype=np.int64)
        at = np.repeat(np.searchsorted(known, pairs), unpacked(run.documents, "<u2"))
        places, times = unpacked(run.places, "<u2"), unpacked(run.times, "<u4").astype(np.int64)
        own = np.zeros((2, 1 << BLOCK_BITS), np.int64)
        np.add.at(own[0], places, times * best[at])
        np.add.at(own[1], places, times * counts[at])
        sums.append(packed(own))
    return pd.DataFrame({"block": runs["block"], "sums": sums})


def _added(contributions: pd.DataFrame) -> pd.DataFrame:
    total = sum(unpacked(own, "<i8") for own in contributions["sums"]).reshape(2, -1)
    return pd.DataFrame({"block": contributions["block"].iloc[:1], "n_best": [total[0]], "count_sum": [total[1]]})


def link_tokens(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """Align two tokenizers over every whole text and weigh their links.

    ``ranks`` is a byte-level vocabulary file of tokens and ranks, ``model`` a
    SentencePiece model; every executor can open both.  The first encodes a space and
    the text, the second the text.  Returns one row per row of ``docs``: doc_id, n_a
    and n_b (tokens), n_groups (stretches between common token ends), groups_sha256
    (of their ids as text), n_links (pairs of tokens that share bytes), n_best (links
    to the partner that most documents give the first id, ties included) and
    count_sum (over links, the documents that hold the pair).  Null and empty texts,
    and texts that a tokenizer doesn't keep byte for byte, have no tokens: zeros and
    an empty groups_sha256.  Rows that repeat a document count each.  An empty table
    gives an empty result; other columns are not read.
    """
    blocks = stored(align_documents(docs, ranks, model), "token-blocks")
    span = F.shiftright("block", 32 + SPAN_BITS).alias("span")
    runs = blocks.select("block", span, F.inline("runs"))

    def counted(runs: DataFrame, *keys: str) -> DataFrame:
        schema = "radix int, pairs binary, documents binary, raw boolean"
        return runs.groupBy(*keys).applyInPandas(_count, schema)

    # First within spans of input partitions, then over all: a merged run holds a pair once.
    own = counted(runs.select("radix", "span", "pairs", "documents", F.lit(True).alias("raw")), "radix", "span")
    totals = stored(counted(own, "radix"), "pair-counts")
    spans = runs.select("radix", F.col("span").alias("of")).distinct()
    wanted = totals.join(spans, "radix").select(F.col("radix").alias("own"), "of", "pairs", "documents")
    sums = (
        runs.groupBy("radix", "span")
        .cogroup(wanted.groupBy("own", "of"))
        .applyInPandas(_contributions, "block long, sums binary")
        .groupBy("block")
        .applyInPandas(_added, "block long, n_best array<long>, count_sum array<long>")
    )
    none = F.transform("documents", lambda _: F.lit(0).cast("long"))
    rows = blocks.select("block", "documents").join(sums, "block", "left").select(
        F.inline(
            F.transform(
                "documents",
                lambda d, i: d.withField("n_best", F.get(F.coalesce("n_best", none), i)).withField(
                    "count_sum", F.get(F.coalesce("count_sum", none), i)
                ),
            )
        )
    )
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
