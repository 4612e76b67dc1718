"""SentencePiece encoding that knows where in the text every piece came from.

The text is normalised here, by the character map compiled into the model: at
every position the longest prefix that the map holds is replaced, and each byte
written remembers the source bytes it stands for.  The model then only cuts the
normalised text into pieces, and the length of each piece leads back through that
record to its place in the source.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from flightcatalog.llm.tables import text_parts

SPACE = "▁"
#: Field numbers of the model file: the normaliser's settings, and within them.
NORMALIZER, CHARACTER_MAP, DUMMY_PREFIX, SINGLE_SPACES = 3, 2, 3, 4
#: Settings appended to a model so that it takes texts as they are (later values win).
AS_IT_IS = bytes([NORMALIZER << 3 | 2, 6, CHARACTER_MAP << 3 | 2, 0, DUMMY_PREFIX << 3, 0, SINGLE_SPACES << 3, 0])


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of every field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(tag & 7) or number()
        yield tag >> 3, message[at : at + size]
        at += size


class CharacterMap:
    """Replacements by longest prefix, from a compiled map: a double-array trie
    over UTF-8 bytes, then the replacements, each closed by a zero byte."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.trie = np.frombuffer(compiled, "<u4", size // 4, 4)
        self.texts = np.frombuffer(compiled, np.uint8, offset=4 + size)
        self.ends = np.flatnonzero(self.texts == 0)

    def _children(self, unit: np.ndarray) -> np.ndarray:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length of the longest prefix known at each start (0: none), and where its
        replacement begins.  All starts walk down the trie together."""
        length, value = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        alive, depth = np.arange(len(starts)), 0
        node = np.full(len(starts), self._children(self.trie[:1])[0], np.uint32)
        while len(alive):
            inside = starts[alive] + depth < len(data)
            alive, node = alive[inside], node[inside]
            byte = data[starts[alive] + depth].astype(np.uint32)
            node = node ^ byte
            unit = self.trie[node]
            known = unit & np.uint32(0x800000FF) == byte
            alive, node, unit = alive[known], node[known], unit[known]
            node, depth = node ^ self._children(unit), depth + 1
            ends = unit >> 8 & 1 == 1
            length[alive[ends]] = depth
            value[alive[ends]] = self.trie[node[ends]] & np.uint32(0x7FFFFFFF)
        return length, value

    def apply(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mapped bytes, and first and end source byte of each."""
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        chars = np.diff(np.append(starts, len(data)))
        length, value = self.longest(data, starts)
        used, covered = np.ones(len(starts), bool), 0
        for i in np.flatnonzero(length > chars):  # prefixes of several characters
            if starts[i] >= covered:
                covered = starts[i] + length[i]
                used[i + 1 : np.searchsorted(starts, covered)] = False
        starts, chars, length, value = starts[used], chars[used], length[used], value[used]
        found = length > 0
        size = np.where(found, self.ends[np.searchsorted(self.ends, value)] - value, chars)
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        place = np.repeat(np.where(found, len(data) + value, starts), size) + within
        # A character left alone maps byte by byte, a replacement to all it replaces.
        found = np.repeat(found, size)
        first = np.repeat(starts, size) + np.where(found, 0, within)
        end = np.where(found, np.repeat(starts + length, size), first + 1)
        return np.concatenate((data, self.texts))[place], first, end


class Normalizer:
    """A model's normalisation, with the source bytes of every byte it writes."""

    def __init__(self, model: bytes):
        # What a model leaves out is on.
        settings: dict = {CHARACTER_MAP: b"", DUMMY_PREFIX: 1, SINGLE_SPACES: 1}
        for number, value in _fields(model):
            if number == NORMALIZER:
                settings |= dict(_fields(value))
        self.map = CharacterMap(settings[CHARACTER_MAP]) if settings[CHARACTER_MAP] else None
        self.prefix, self.single = bool(settings[DUMMY_PREFIX]), bool(settings[SINGLE_SPACES])

    def __call__(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text, and first and end source byte of each of its bytes."""
        data = np.frombuffer(text.encode("utf-8"), np.uint8)
        if self.map:
            data, first, end = self.map.apply(data)
        else:
            first = np.arange(len(data))
            end = first + 1
        if self.single:
            space = data == 32
            keep = ~(space & np.concatenate(([True], space[:-1])))
            if keep.any() and space[last := np.flatnonzero(keep)[-1]]:
                keep[last] = False
            data, first, end = data[keep], first[keep], end[keep]
        if self.prefix and len(data):
            data = np.concatenate(([np.uint8(32)], data))
            first, end = np.concatenate((first[:1], first)), np.concatenate((first[:1], end))
        wide = np.where(data == 32, len(SPACE.encode()), 1)
        return data.tobytes().decode("utf-8").replace(" ", SPACE), np.repeat(first, wide), np.repeat(end, wide)


@dataclass
class Encoded:
    """Ids of a text, and the source bytes from ``starts`` to before ``ends`` that
    each stands for."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Encoder:
    """Encodes and decodes texts with the SentencePiece model in ``path``."""

    def __init__(self, path: str):
        import sentencepiece

        with open(path, "rb") as file:
            model = file.read()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cutter = sentencepiece.SentencePieceProcessor(model_proto=model + AS_IT_IS)
        self.normalize = Normalizer(model)
        ids = range(self.model.vocab_size())
        pieces = self.model.id_to_piece(list(ids))
        self.sizes = np.array([
            0 if self.model.is_control(i) else 1 if self.model.is_byte(i) else len(piece.encode())
            for i, piece in zip(ids, pieces, strict=True)
        ])

    def encode(self, text: str) -> Encoded:
        """Ids between the begin and end ids, as the library gives them."""
        normal, first, end = self.normalize(text)
        ids = np.array(self.cutter.encode(normal, add_bos=True, add_eos=True), np.int64)
        sizes = self.sizes[ids]
        unknown = self.model.unk_id()
        if (ids == unknown).any():  # such a piece is as long as what it stands for
            own = self.cutter.encode(normal, out_type=str)
            sizes[1:-1] = [len(piece.encode()) for piece in own]
        after = np.cumsum(sizes)
        before = after - sizes
        starts = np.append(first, len(text.encode("utf-8")))[before]
        ends = np.where(sizes > 0, np.append(end, 0)[after - 1], starts)
        return Encoded(ids, starts, ends)

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode every whole text and decode it again.

    ``model`` is a SentencePiece model file that every executor can open.  Returns
    one row per row of ``docs``: doc_id, ids (32-bit little-endian, with begin and
    end ids), ``starts`` and ``ends`` (the UTF-8 bytes of the text that each id
    stands for; no bytes for the begin and end ids) and decoded.  A null text is
    read as an empty one, which has the begin and end ids alone.  An empty table
    gives an empty result; other columns are not read.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(model)
        for part in text_parts(batches):
            found = [encoder.encode(text or "") for text in part["text"]]
            yield pd.DataFrame({
                "doc_id": part["doc_id"],
                "ids": [x.ids.astype("<u4").tobytes() for x in found],
                "starts": [x.starts.astype(np.int32) for x in found],
                "ends": [x.ends.astype(np.int32) for x in found],
                "decoded": [encoder.decode(x.ids) for x in found],
            })

    schema = "doc_id long, ids binary, starts array<int>, ends array<int>, decoded string"
    return docs.select("doc_id", "text").mapInPandas(encode, schema)


def piece_model(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
