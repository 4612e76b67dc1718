"""Remove lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are compared by their lower-case words.  The join keys of a line are the
smallest hashes of its runs of three words, which unlike lines seldom share.  Distinct
lines also get a sketch of 48 min-hashes, a byte each: two lines agree on a byte as
often as their joint words are common to both.  Candidates must be close by sketch,
then similar by word edits.  Of each connected group of lines one occurrence stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightcatalog.llm import hashing
from flightcatalog.llm.alignment import aligned
from flightcatalog.llm.groups import connected
from flightcatalog.llm.tables import by_keys, discard, in_parts, stored, text_parts

SIMILARITY = 0.8
#: Bits in which sketches of similar lines may differ.  At the least similarity they
#: differ in 64 of 384 on average; unlike lines in about 150.
SKETCH_BITS_APART = 120
#: Sketch bytes that similar lines have in common: 32 of 48 on average at the least
#: similarity; unlike lines have about 7.
LANES_ALIKE = 21
#: The sketch: columns of eight bytes.
SKETCH = tuple(f"sketch{i}" for i in range(6))
#: The join keys: columns of two 32-bit keys.
KEYS = tuple(f"keys{i}" for i in range(6))
LINES = ("doc_id", "line", "hash", *SKETCH, *KEYS)
SCHEMA = ", ".join(f"{c} {'int' if c == 'line' else 'long'}" for c in LINES)
#: Lines of up to so many words have all their runs of two and three words as keys: a
#: changed word may leave no run of three.
SHORT = 7
#: The first bits of the keys deal them to groups of about GROUP_KEYS.
KEY_BITS = 32
GROUP_KEYS = 1 << 22
#: Lines whose keys are sorted together, and lines of a key from which on they are a crowd.
CHUNK = 1 << 16
CROWD = 32
#: Two bits each of 32 sketch bytes go with the keys; so many of the 32 may differ.
TRAIT_LANES = np.linspace(0, 8 * len(SKETCH) - 1, 32).astype(int)
TRAITS_APART = 15
_SEEDS = np.random.default_rng(13).integers(1, 1 << 32, (8 * len(SKETCH), 1), dtype=np.uint32)
_ODD = np.uint32(0x9E3779B1)


def line_sketches(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sketch of every line, one row per column of ``SKETCH``."""
    short = (words >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(_SEEDS), len(starts)), np.uint32)
    step = max(1, (1 << 18) // len(words))
    for i in range(0, len(_SEEDS), step):
        least[i : i + step] = np.minimum.reduceat((short ^ _SEEDS[i : i + step]) * _ODD, starts, axis=1)
    lanes = (least * _ODD >> np.uint32(24)).astype(np.uint8)
    return np.ascontiguousarray(lanes.T).view(np.int64).T


def line_keys(words: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The join keys of every line, one row per column of ``KEYS``."""
    line = np.repeat(np.arange(len(starts)), counts)
    spread = words * hashing.POWERS[1]
    pairs = np.flatnonzero((line[1:] == line[:-1]) & (counts[line[1:]] <= SHORT))
    runs = np.flatnonzero(line[2:] == line[:-2])
    ends, single = starts[counts == 3], starts[counts == 1]
    first = np.concatenate((single, pairs, ends, runs))
    total = np.concatenate(
        (
            words[single],
            spread[pairs] + words[pairs + 1],
            spread[ends] + words[ends + 2],
            (spread[runs] + words[runs + 1]) * hashing.POWERS[1] + words[runs + 2],
        )
    )
    ranked = np.sort(line[first].astype(np.uint64) << np.uint64(40) | hashing.mixed(total) >> np.uint64(24))
    begin = np.searchsorted(ranked, np.arange(len(starts), dtype=np.uint64) << np.uint64(40))
    sizes = np.diff(np.append(begin, len(ranked)))
    # A line with fewer keys repeats its first one.
    place = np.arange(2 * len(KEYS))
    chosen = ranked[begin[:, None] + np.where(place < sizes[:, None], place, 0)] & np.uint64((1 << 40) - 1)
    return np.ascontiguousarray(hashing.mixed(chosen).astype(np.uint32)).view(np.int64).T


def line_hashes(text: str | None) -> tuple[np.ndarray, ...]:
    """Line number, hash and sketch columns of every line that has words."""
    words, line = hashing.words(text)
    if not len(words):
        empty = words.view(np.int64)
        return line, empty, *[empty] * len(SKETCH + KEYS)
    starts = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1])))
    counts = np.diff(np.append(starts, len(words)))
    within = np.arange(len(words)) - np.repeat(starts, counts)
    whole = hashing.mixed(np.add.reduceat(words * hashing.POWERS[within % hashing.BLOCK], starts))
    # Each repeat of a word counts on its own.
    sketches = line_sketches(hashing.labelled(words, line), starts)
    return line[starts], whole.view(np.int64), *sketches, *line_keys(words, starts, counts)


def _hash_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # Many short texts are hashed as one, which takes far fewer steps.
    for part in text_parts(batches, characters=1 << 17):
        texts = part["text"].tolist()
        line, *columns = line_hashes("\n".join(texts))
        begin = np.cumsum([0, *(text.count("\n") + 1 for text in texts[:-1])])
        owner = np.searchsorted(begin, line, side="right") - 1
        ids = part["doc_id"].to_numpy()[owner]
        yield pd.DataFrame(dict(zip(LINES, [ids, line - begin[owner], *columns], strict=True)))


class LineWords:
    """The words of some lines, to test pairs of them."""

    def __init__(self, texts: list[str]) -> None:
        words, line = hashing.words("\n".join(texts))
        self.words = hashing.labelled(words, line) if len(words) else words
        self.sizes = np.bincount(line, minlength=len(texts))
        self.starts = np.cumsum(self.sizes) - self.sizes

    @cached_property
    def parity(self) -> np.ndarray:
        """Whether each of 1024 slots holds an odd number of the line's words."""
        parity, line = np.zeros((len(self.sizes), 16), np.uint64), np.repeat(np.arange(len(self.sizes)), self.sizes)
        slot = self.words >> np.uint64(54)
        np.bitwise_xor.at(parity, (line, (slot >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (slot & np.uint64(63)))
        return parity

    def maybe_similar(self, a: int, b: np.ndarray) -> np.ndarray:
        """False only for lines in ``b`` that are not similar to line ``a``: parities differ in
        at most as many slots as there are words that one line alone has."""
        both = self.sizes[a] + self.sizes[b]
        apart = np.bitwise_count(self.parity[b] ^ self.parity[a]).sum(1, dtype=np.int64)
        return apart <= both - 2 * np.ceil(SIMILARITY * both / 2 - 1e-9)

    def _of(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All words of ``lines`` and the position in ``lines`` that each belongs to."""
        sizes = self.sizes[lines]
        owner = np.repeat(np.arange(len(lines)), sizes)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.words[self.starts[lines][owner] + within], owner

    def similar(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether an alignment pairs enough words of the lines numbered ``a`` and ``b``."""
        (x, of_x), (y, of_y) = self._of(a), self._of(b)
        words, pair = np.concatenate((x, y)), np.concatenate((of_x, of_y))
        least = np.ceil(SIMILARITY * (self.sizes[a] + self.sizes[b]) / 2 - 1e-9)
        # A word that both lines have stands twice in a row, first that of the first line.
        keys = pair.astype(np.uint64) << np.uint64(40) | words >> np.uint64(24)
        order = np.argsort(keys, kind="stable")
        both = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        i, j = np.sort(order[both]), order[both + 1][np.argsort(order[both])]
        common = np.bincount(pair[i], minlength=len(a))
        good = (common >= least) & (least > 0)
        # Common words that come after all before them, or before all after them, keep their
        # order.  Only lines with too few of either need an alignment.
        after = np.bincount(pair[i[j == np.maximum.accumulate(j)]], minlength=len(a))
        before = np.bincount(pair[i[j == np.minimum.accumulate(j[::-1])[::-1]]], minlength=len(a))
        for k in np.flatnonzero(good & (np.maximum(after, before) < least)).tolist():
            first, second = (self.words[self.starts[n] : self.starts[n] + self.sizes[n]] for n in (a[k], b[k]))
            good[k] = aligned(first, second, int(least[k])) >= least[k]
        return good


def similar(first: list[str], second: list[str]) -> np.ndarray:
    """Whether an alignment pairs enough words of each two lines."""
    number = np.arange(len(first))
    return LineWords([*first, *second]).similar(number, number + len(first))


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in in_parts(batches):
        # A line of many pairs is read once.
        lines = pd.concat([part[["a", "text_a"]].set_axis(["id", "text"], axis=1), part[["b", "text_b"]].set_axis(["id", "text"], axis=1)])
        number, _ = pd.factorize(lines["id"])
        words = LineWords(lines["text"][~lines["id"].duplicated()].tolist())
        yield part.loc[words.similar(number[: len(part)], number[len(part) :]), ["a", "b"]]


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers, byte by byte of all: most high bytes are alike."""
    columns = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return zstandard.compress(columns.tobytes(), 1)


def _unpacked(data: pd.Series, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(zstandard.decompress(d), np.uint8).reshape(width, -1).T for d in data]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel()


def _lanes(lines: pd.DataFrame) -> np.ndarray:
    """The sketch bytes of every line."""
    return np.ascontiguousarray(lines[list(SKETCH)].to_numpy(np.int64)).view(np.uint8)


def _traits(lanes: np.ndarray) -> np.ndarray:
    """Some sketch bits of every line in one number."""
    bits = sum((lanes[:, TRAIT_LANES[i::4]] & 3) << np.uint8(2 * i) for i in range(4))
    return np.ascontiguousarray(bits).view("<u8").ravel()


def _key_runs(radix_bits: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A step that deals the join keys of all lines by their first bits: one row of sorted
    keys, ids and some sketch bits for each chunk of lines and ``radix``."""

    def runs(lines: pd.DataFrame) -> pd.DataFrame:
        keys = np.ascontiguousarray(lines[list(KEYS)].to_numpy(np.int64)).view(np.uint32)
        own = np.ones(keys.shape, bool)
        own[:, 1:] = keys[:, 1:] != keys[:, :1]
        owner, keys = np.nonzero(own)[0], keys[own]
        order = np.argsort(keys)
        keys, owner = keys[order], owner[order]
        ids, traits = lines["id"].to_numpy()[owner], _traits(_lanes(lines))[owner]
        radix = (keys >> np.uint32(KEY_BITS - radix_bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(radix, prepend=-1, append=-1))
        return pd.DataFrame(
            [(radix[i], _packed(keys[i:j]), _packed(ids[i:j]), _packed(traits[i:j])) for i, j in zip(cuts[:-1], cuts[1:], strict=True)],
            columns=["radix", "keys", "ids", "traits"],
        )

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += len(batch)
            if held >= CHUNK:
                yield runs(pd.concat(waiting))
                waiting, held = [], 0
        if held:
            yield runs(pd.concat(waiting))

    return step


def _alike(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether lines may be similar by their sketch bits."""
    apart = x ^ y
    apart = (apart | apart >> np.uint64(1)) & np.uint64(0x5555555555555555)
    return np.bitwise_count(apart) <= TRAITS_APART


class Sketches:
    """Sketches of some lines, to find those close to each other: by some of their bits,
    then by all bytes if given."""

    def __init__(self, traits: np.ndarray, lanes: np.ndarray | None = None) -> None:
        self.traits, self.lanes = traits, lanes

    def pairs(self, x: np.ndarray, y: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in ``x`` and ``y`` of close lines, some lines of ``x`` at a time."""
        step = max(1, (1 << 16) // max(1, len(y)))
        for start in range(0, len(x), step):
            i, j = np.nonzero(_alike(self.traits[x[start : start + step], None], self.traits[y]))
            i += start
            if self.lanes is None:
                yield i, j
                continue
            close = [
                np.count_nonzero(self.lanes[x[i[k : k + 4096]]] == self.lanes[y[j[k : k + 4096]]], axis=1) >= LANES_ALIKE
                for k in range(0, len(i), 4096)
            ]
            close = np.concatenate([np.empty(0, bool), *close])
            yield i[close], j[close]

    def groups(self) -> np.ndarray:
        """For every line the number of one line of the group that close lines connect."""
        group = rest = np.arange(len(self.traits))
        group, alone = group.copy(), 0 if len(rest) > 256 else 8
        # Groups that hold much of the crowd are soon met by a first line, and go at once.
        while len(rest) and alone < 8:
            first, front, rest = rest[0], rest[:1], rest[1:]
            alone += 1
            while len(front) and len(rest):
                reached = np.zeros(len(rest), bool)
                for _, j in self.pairs(front, rest):
                    reached[j] = True
                front, rest = rest[reached], rest[~reached]
                group[front] = first
                alone = 0 if len(front) else alone
        # The others are few lines each: all pairs of them are found.
        found = [(rest[i], rest[j]) for i, j in self.pairs(rest, rest)]
        x, y = (np.concatenate([np.empty(0, int), *part]) for part in zip(*found, strict=True)) if found else (rest, rest)
        while (group[x] != group[y]).any():
            np.minimum.at(group, x, group[y])
            group = group[group]
        return group


def _meeting(runs: pd.DataFrame) -> pd.DataFrame:
    """Lines of one ``radix`` that share a key: pairs (a, b) of those close by their bits, or
    (a, bucket) for each line of a key that more than ``CROWD`` lines have.

    Most crowds are unlike lines with a common phrase, so they are first split into the
    groups that their bits connect."""
    keys = _unpacked(runs["keys"], "<u4")
    order = np.argsort(keys, kind="stable")
    keys = keys[order].astype(np.int64) << 24
    ids, traits = _unpacked(runs["ids"], "<i8")[order], _unpacked(runs["traits"], "<u8")[order]
    cuts = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
    for i in np.flatnonzero(np.diff(cuts) > CROWD):
        keys[cuts[i] : cuts[i + 1]] += Sketches(traits[cuts[i] : cuts[i + 1]]).groups()
    order = np.argsort(keys, kind="stable")
    keys, ids, traits = keys[order], ids[order], traits[order]
    cuts = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
    sizes = np.repeat(np.diff(cuts), np.diff(cuts))
    crowd = sizes > CROWD
    found = [pd.DataFrame({"a": ids[crowd], "bucket": keys[crowd]})]
    keep = (sizes > 1) & ~crowd
    keys, ids, traits = keys[keep], ids[keep], traits[keep]
    for step in range(1, CROWD):
        same = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(same):
            break
        same = same[_alike(traits[same], traits[same + step])]
        pair = np.sort(np.column_stack((ids[same], ids[same + step])), 1)
        found.append(pd.DataFrame({"a": pair[:, 0], "b": pair[:, 1]}))
    return pd.concat(found).reindex(columns=["a", "b", "bucket"]).astype("Int64").drop_duplicates()


def _by_bucket(rows: DataFrame, step: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``step`` makes of the rows of each bucket.  One task handles many small buckets
    in a row, without the cost of a group each."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            bucket = batch["bucket"].to_numpy()
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            if held and len(bucket) and held[-1]["bucket"].iloc[-1] != bucket[0]:
                cuts = np.concatenate(([0], cuts))
            found, start = [], 0
            for cut in cuts:
                found.append(step(pd.concat([*held, batch.iloc[start:cut]]) if held else batch.iloc[start:cut]))
                held, start = [], cut
            if start < len(batch):
                held.append(batch.iloc[start:])
            if found:
                yield pd.concat(found)
        if held:
            yield step(pd.concat(held))

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(run, schema)


def _split(crowd: pd.DataFrame) -> pd.DataFrame:
    """A crowd, parted by whole sketches: close pairs (a, b), or (a, bucket) for each line of
    a part that is still a crowd; what does not apply is -1.

    A part's bucket is its smallest id, so that near copies which are a crowd of many
    keys mostly meet in the same bucket."""
    lanes, ids = _lanes(crowd), crowd["a"].to_numpy()
    sketches = Sketches(_traits(lanes), lanes)
    group = sketches.groups()
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
    found = [np.empty((0, 3), np.int64)]
    for k in np.flatnonzero(np.diff(cuts) > 1):
        rows = order[cuts[k] : cuts[k + 1]]
        if len(rows) > CROWD:
            members = ids[rows]
            found.append(np.column_stack((members, np.full_like(members, -1), np.full_like(members, members.min()))))
            continue
        for i, j in sketches.pairs(rows, rows):
            x, y = ids[rows[i]], ids[rows[j]]
            found.append(np.column_stack((x, y, np.full_like(x, -1)))[x < y])
    return pd.DataFrame(np.concatenate(found), columns=["a", "b", "bucket"])


def _close(x: Column, y: Column) -> Column:
    """What every pair of similar lines meets, by sketch."""
    return sum((F.bit_count(x[c].bitwiseXOR(y[c])) for c in SKETCH), F.lit(0)) <= SKETCH_BITS_APART


def _line_texts(ids: DataFrame, distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """The text of each of some distinct lines: id and text, stored."""
    wanted = distinct.join(ids, "id").groupBy("first.doc_id").agg(F.collect_list(F.struct("id", "first.line")).alias("wanted"))
    wanted = stored(wanted, "wanted-lines")
    near_texts, _ = by_keys(texts, "doc_id", wanted.select("doc_id"))
    split = near_texts.join(wanted, "doc_id").select(F.struct(F.split("text", "\n").alias("lines"), "wanted").alias("s"))
    needed = stored(
        split.select(
            F.inline(F.flatten(F.transform(F.array("s"), lambda s: F.transform(
                s["wanted"], lambda w: F.struct(w["id"].alias("id"), F.get(s["lines"], w["line"]).alias("text"))
            ))))
        ),
        "line-texts",
    )
    discard(wanted)
    return needed


def _linked(lines: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that connect all similar lines of a crowd.  A line that is linked needs
    no further test, so near copies of one line take one test each."""
    words, ids = LineWords(lines["text"].tolist()), lines["id"].to_numpy()
    links, rest = [], np.arange(len(ids))
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            row = waiting.pop()
            close = words.maybe_similar(row, rest)
            near = np.flatnonzero(close)
            for start in range(0, len(near), 1000):
                part = rest[near[start : start + 1000]]
                close[near[start : start + 1000]] = words.similar(np.full(len(part), row), part)
            if close.any():
                links.append(pd.DataFrame({"a": ids[row], "b": ids[rest[close]]}))
                waiting.extend(rest[close])
                rest = rest[~close]
    return pd.concat([pd.DataFrame({"a": [], "b": []}, dtype="int64"), *links])


def _links(met: DataFrame, distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar lines among those that met, stored."""
    crowds = met.filter("bucket IS NOT NULL").select("a", "bucket").join(distinct.select(F.col("id").alias("a"), *SKETCH), "a")
    parts = stored(_by_bucket(crowds, _split, "a long, b long, bucket long"), "crowds")
    pairs = met.filter("b IS NOT NULL").select("a", "b").distinct()
    details = distinct.select("id", F.struct(*SKETCH).alias("details"))
    x, y = (details.select(F.col("id").alias(c), F.col("details").alias(f"_{c}")) for c in "ab")
    # Sketches rule out most unlike pairs before any text is read.
    close = pairs.join(x, "a").join(y, "b").filter(_close(F.col("_a"), F.col("_b"))).select("a", "b")
    close = stored(close.union(parts.filter("b >= 0").select("a", "b")).distinct(), "pairs")
    crowds = parts.filter("bucket >= 0").select("bucket", F.col("a").alias("id")).distinct()
    ids = close.select(F.explode(F.array("a", "b")).alias("id")).union(crowds.select("id")).distinct()
    needed = _line_texts(ids, distinct, texts)
    left = needed.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = needed.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    links = close.join(left, "a").join(right, "b").mapInPandas(_similar, "a long, b long")
    members = crowds.join(needed, "id")
    links = stored(links.union(_by_bucket(members, _linked, "a long, b long")), "links")
    discard(parts, close, needed)
    return links


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove: doc_id and ``repeats``, their sorted 0-based numbers, stored.

    The occurrence with the smallest doc_id and line number stays.  Lines
    without words are no repeats.  Rows without a doc_id or text have none.
    """
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    lines = stored(texts.mapInPandas(_hash_lines, SCHEMA), "lines")
    distinct = lines.groupBy("hash").agg(
        F.min(F.struct("doc_id", "line")).alias("first"),
        F.count(F.lit(1)).alias("n"),
        *[F.min(c).alias(c) for c in SKETCH + KEYS],
    )
    distinct = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "distinct-lines")

    # As many groups as keep each at about the same size, whatever the number of lines.
    radix_bits = max(8, (distinct.count() * 2 * len(KEYS) // GROUP_KEYS).bit_length())
    runs = distinct.select("id", *SKETCH, *KEYS).mapInPandas(
        _key_runs(radix_bits), "radix long, keys binary, ids binary, traits binary"
    )
    met = stored(runs.groupBy("radix").applyInPandas(_meeting, "a long, b long, bucket long"), "meeting-lines")
    links = _links(met, distinct, texts)
    groups = connected(links)

    # Most lines stand once and are like no other.
    named = distinct.join(groups, "id", "left").filter("n > 1 OR group IS NOT NULL").withColumn("group", F.coalesce("group", "id"))
    kept = named.groupBy("group").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).filter("n > 1")
    repeated = named.select("hash", "group").join(kept, "group").select("hash", "kept")
    repeats = stored(
        lines.join(repeated, "hash")
        .filter(F.struct("doc_id", "line") != F.col("kept"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("line")).alias("repeats")),
        "repeats",
    )
    discard(lines, distinct, met, links)
    return repeats


def _without(text: Column, repeats: Column) -> Column:
    """``text`` without some of its lines."""

    def rest(s: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(s["lines"]) - 1), s["repeats"])
        return F.array_join(F.transform(kept, lambda i: F.get(s["lines"], i)), "\n")

    # The array binds the split lines once for all of them.
    return F.get(F.transform(F.array(F.struct(F.split(text, "\n").alias("lines"), repeats.alias("repeats"))), rest), F.lit(0))


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, and ``repeats``, the numbers of the lines
    removed (null if none).

    An empty table gives an empty result; a null or empty text stays as it is.
    """
    found = repeated_lines(docs).select(F.col("doc_id").alias("_id"), F.col("repeats").alias("_repeats"))
    changed, same = by_keys(docs.select(F.struct("*").alias("_doc")), "_doc.doc_id", found.select("_id"))
    rows = changed.join(found, F.col("_doc.doc_id") == F.col("_id"), "left").unionByName(same, allowMissingColumns=True)
    text = F.when(F.col("_repeats").isNull(), F.col("_doc.text")).otherwise(_without(F.col("_doc.text"), F.col("_repeats")))
    return rows.select(F.col("_doc").withField("text", text).alias("document"), F.col("_repeats").alias("repeats"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines and without documents left with no words."""
    rows = deduplicate_lines(docs)
    empty = F.col("repeats").isNotNull() & ~F.col("document.text").rlike(r"[A-Za-z0-9\x{80}-\x{10FFFF}]")
    return rows.filter(~empty).select("document.*")
