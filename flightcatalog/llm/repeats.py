"""Remove passages of bytes that repeat anywhere in the corpus.

A passage counts as repeated if ``LENGTH`` bytes of it also start elsewhere.
Three steps find every such string without comparing all texts at once:

1. Each string of that length belongs to the smallest hashed 16-byte run in it,
   so equal strings share an anchor.  Consecutive strings with one anchor form a
   stretch; anchors that occur once are done, and so are equal stretches.
2. Stretches that share an anchor but differ are cut into cells of 16 strings,
   which all hold one core.  A core that occurs once is done.
3. For the rest, a suffix array over the few bytes around each core, the core
   being a single symbol, shows which strings occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcatalog.llm import hashing
from flightcatalog.llm.suffixes import suffix_array
from flightcatalog.llm.tables import stored

LENGTH = 200
ANCHOR = 16
CELL = 16
CORE = LENGTH - CELL + 1
#: Bytes read at once, and cells sorted by one suffix array.
BLOCK = hashing.BLOCK - LENGTH
SORTED_CELLS = 20_000
STRETCHES = "doc_id long, start long, strings int, anchor_at int, anchor long, hash long"


def _data(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in every run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :])


def stretches(text: str | None) -> Iterator[tuple[np.ndarray, ...]]:
    """start, strings, anchor_at, anchor and hash of the stretches of a text."""
    data = _data(text)
    for base in range(0, max(0, len(data) - LENGTH + 1), BLOCK):
        block = data[base : base + BLOCK + LENGTH - 1]
        total = hashing.prefix_sums(block)
        begin = np.arange(len(block) - ANCHOR + 1)
        runs = hashing.span_hashes(total, begin, begin + ANCHOR)
        low = np.uint64((1 << 18) - 1)  # the position settles ties to the left
        first = _window_minima((runs & ~low) | begin.astype(np.uint64), LENGTH - ANCHOR + 1)
        anchor = (first & low).astype(np.int64)
        start = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        end = np.append(start[1:], len(anchor))
        at = anchor[start]
        whole = hashing.span_hashes(total, start, end + LENGTH - 1)
        whole = hashing.mixed(whole + ((at - start) * BLOCK + end - start).astype(np.uint64))
        yield base + start, end - start, at - start, runs[at].view(np.int64), whole.view(np.int64)


def _find_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["start", "strings", "anchor_at", "anchor", "hash"]
    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch.iloc[first : first + 500]
            found = [(i, s) for i, text in zip(part["doc_id"], part["text"], strict=True) for s in stretches(text)]
            if found:
                out = pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*[s for _, s in found], strict=True)), strict=True)))
                out.insert(0, "doc_id", np.repeat([i for i, _ in found], [len(s[0]) for _, s in found]))
                yield out


def _cut_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cells of stretches: the core's hash and place and the bytes around it."""
    columns = ["core", "doc_id", "at", "before", "after", "open"]
    for batch in batches:
        out = []
        for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["wanted"], strict=True):
            data = _data(text)
            for start, strings, anchor_at, is_open in ((w["start"], w["strings"], w["anchor_at"], w["open"]) for w in wanted):
                piece = data[start : start + strings + LENGTH - 1]
                raw = piece.tobytes()
                # A string that starts d bytes before the anchor is in cell d // CELL.
                cells = np.arange(max(0, anchor_at - strings + 1) // CELL, anchor_at // CELL + 1)
                core = anchor_at - cells * CELL
                hashes = hashing.span_hashes(hashing.prefix_sums(piece), core, core + CORE).view(np.int64)
                for at, value in zip(core.tolist(), hashes.tolist(), strict=True):
                    before, after = raw[max(0, at - CELL + 1) : at], raw[at + CORE : at + LENGTH]
                    out.append((value, doc_id, start + at, before, after, is_open))
        yield pd.DataFrame(out, columns=columns)


def _repeated_strings(cells: pd.DataFrame) -> pd.DataFrame:
    """Spans (doc_id, start, end) of the repeated strings of open cells.

    ``cells`` holds all cells of each of its cores.
    """
    cells = cells[cells.groupby("core")["core"].transform("size") > 1]
    same = cells.groupby(["core", "before", "after"], sort=False)
    copies = same["core"].transform("size").to_numpy() > 1
    distinct = ~cells.duplicated(["core", "before", "after"]).to_numpy()
    # Cores without an open cell, or with one kind of cell, need no sorting.
    unsettled = pd.Series(cells["open"].to_numpy(bool) & ~copies, cells.index).groupby(cells["core"]).transform("any")
    sort = distinct & unsettled.to_numpy()

    # Strings of a cell start 0 to CELL - 1 bytes before the core and take the
    # rest behind it: CELL symbols each, with the core as one.
    first = np.where(copies, np.minimum(cells["before"].str.len(), CELL - 1), -1)
    last = np.where(copies, CELL - 1 - np.minimum(cells["after"].str.len(), CELL - 1), CELL)
    if sort.any():
        chosen = cells[sort]
        symbols = 257 + pd.factorize(chosen["core"])[0]
        parts, valid, owner, lead, at = [], [], [], [], 0
        for row, (before, after, core) in enumerate(zip(chosen["before"], chosen["after"], symbols, strict=True)):
            parts += [np.frombuffer(before, np.uint8) + np.int64(1), [core], np.frombuffer(after, np.uint8) + np.int64(1), [0]]
            leads = np.arange(max(0, CELL - 1 - len(after)), len(before) + 1)
            valid.append(at + len(before) - leads)
            owner.append(np.full(len(leads), row))
            lead.append(leads)
            at += len(before) + len(after) + 2
        text = np.concatenate(parts)
        begins = np.full(len(text), -1)
        begins[np.concatenate(valid)] = np.arange(sum(map(len, valid)))
        order = begins[suffix_array(text)]
        order = order[order >= 0]
        strings = text[np.concatenate(valid)[order][:, None] + np.arange(CELL)]
        equal = (strings[1:] == strings[:-1]).all(1)
        twice = order[np.concatenate((equal, [False])) | np.concatenate(([False], equal))]
        owner, lead = np.concatenate(owner)[twice], np.concatenate(lead)[twice]
        rows = np.flatnonzero(sort)
        np.maximum.at(first, rows[owner], lead)
        np.minimum.at(last, rows[owner], lead)
    # The strings of a cell overlap, so the outermost ones give the span.
    found = (first >= last) & cells["open"].to_numpy(bool)
    at = cells["at"].to_numpy()[found]
    return pd.DataFrame(
        {"doc_id": cells["doc_id"].to_numpy()[found], "start": at - first[found], "end": at - last[found] + LENGTH}
    )


def _sort_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hand on whole cores, as many at a time as one suffix array takes."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= SORTED_CELLS:
            cells = pd.concat(held, ignore_index=True)
            whole = cells["core"] != cells["core"].iloc[-1]
            if whole.any():
                yield _repeated_strings(cells[whole])
            held, size = [cells[~whole]], 0
    if held:
        yield _repeated_strings(pd.concat(held, ignore_index=True))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (doc_id, start, end) of bytes covered by a repeated string.

    Spans of a document may overlap.  Every ``LENGTH``-byte string of a whole
    text that also starts anywhere else counts, in the same document too.
    """
    texts = docs.select("doc_id", "text")
    found = stored(texts.filter("text IS NOT NULL").mapInPandas(_find_stretches, STRETCHES), "stretches")
    anchors = found.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("hash") != F.max("hash")).alias("differs")
    )
    shared = stored(found.join(anchors.filter("n > 1").drop("n"), "anchor"), "shared-stretches")
    distinct = shared.groupBy("anchor", "hash", "differs").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start", "strings", "anchor_at")).alias("one")
    )
    distinct = stored(distinct, "distinct-stretches")
    copied = shared.join(distinct.filter("n > 1").select("anchor", "hash"), ["anchor", "hash"]).select(
        "doc_id", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("end")
    )
    wanted = (
        distinct.filter("differs")
        .groupBy("one.doc_id")
        .agg(F.collect_list(F.struct("one.start", "one.strings", "one.anchor_at", (F.col("n") == 1).alias("open"))).alias("wanted"))
    )
    cells = texts.join(wanted, "doc_id").mapInPandas(
        _cut_cells, "core long, doc_id long, at long, before binary, after binary, open boolean"
    )
    sorted_out = (
        cells.repartition("core").sortWithinPartitions("core").mapInPandas(_sort_cells, "doc_id long, start long, end long")
    )
    return copied.unionByName(sorted_out)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every repeated passage out of every document.

    Returns doc_id, n_bytes, ``spans`` (start and end of the maximal runs of
    removed bytes) and ``kept``, the remaining bytes.  A null text is empty, and
    one shorter than ``LENGTH`` bytes stays whole.  doc_id must be unique; rows
    without one stay whole.
    """
    spans = stored(repeated_spans(docs), "spans")
    spans = spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("found"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["found"], strict=True):
                raw = _data(text).tobytes()
                merged: list[list[int]] = []
                for span in found if found is not None else ():
                    if merged and span["start"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span["end"])
                    else:
                        merged.append([span["start"], span["end"]])
                edges = [0, *(edge for span in merged for edge in span), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((doc_id, len(raw), [{"start": a, "end": b} for a, b in merged], kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "spans", "kept"])

    schema = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInPandas(cut, schema)
