"""Tokenizer jobs against the tokenizer libraries and plain-Python counts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from flightcatalog.llm import packing, pieces, token_links

#: Made up for the tests: marker strings, odd spaces, characters outside the vocabularies.
ODD = ["<s> a </s> <|endoftext|> <0x41>", "  two  spaces ", "\t\n", "猫\U0001f600�\x00", "ﬁ Ａ ㌀ é ｶﾞ", "b▁c"]


@pytest.fixture(scope="module")
def rows(spark, odd_docs):
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(ODD)] + [(None, "no id"), (10, "again")], "doc_id long, text string")
    return odd_docs.unionByName(more, allowMissingColumns=True)


def test_pieces_match_the_library_and_cover_their_source(rows):
    model = pieces.Encoder(pieces.piece_model()).model
    found = sorted(pieces.encode_pieces(rows, pieces.piece_model()).collect(), key=repr)
    ids = {r["doc_id"]: [] for r in found}
    for r in found:
        ids[r["doc_id"]].append((np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"], r["starts"], r["ends"]))
    for doc_id, text in rows.select("doc_id", "text").collect():
        own = model.encode(text or "", add_bos=True, add_eos=True)
        match = next(x for x in ids[doc_id] if x[0] == own)
        assert match[1] == model.decode(own)
        data = (text or "").encode()
        assert b"".join(data[a:b] for a, b in zip(*match[2:], strict=True)) == data
    assert len(found) == rows.count()


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("single_spaces", [True, False])
def test_character_maps_replace_the_longest_prefix(tmp_path, odd_texts, rule, single_spaces):
    import sentencepiece

    with open(pieces.piece_model(), "rb") as file:
        model = file.read()
    model += sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    model += bytes([pieces.NORMALIZER << 3 | 2, 2, pieces.SINGLE_SPACES << 3, single_spaces])
    path = tmp_path / "mapped.model"
    path.write_bytes(model)
    encoder = pieces.Encoder(str(path))
    for text in [*ODD, *filter(None, odd_texts.values())]:
        assert encoder.encode(text).ids.tolist() == encoder.model.encode(text, add_bos=True, add_eos=True)
    text = "x ﬁ Ａ"
    found = encoder.encode(text)
    spans = [text.encode()[a:b].decode() for a, b in zip(found.starts, found.ends, strict=True)]
    assert spans[-2].strip() == "Ａ" and "ﬁ" in "".join(spans)


def _spelled(tokenizer, ids: list[int]) -> list[bytes]:
    """The bytes of byte-level tokens: printable characters stand for themselves, the
    other byte values for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return [bytes(byte[c] for c in tokenizer.id_to_token(i)) for i in ids]


def test_links_match_a_walk_over_all_tokens(rows):
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(os.path.dirname(packing.vocabulary_file()), "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=pieces.piece_model())
    links, sizes = {}, {}
    texts = [tuple(r) for r in rows.select("doc_id", "text").collect()]
    for key in texts:
        text = key[1]
        if not text or "▁" in text:
            continue
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        spelled = [second.id_to_piece(i).replace("▁", " ") for i in b]
        ends = [np.cumsum([len(x) for x in _spelled(first, a)]).tolist()]
        ends.append(np.cumsum([1 if second.is_byte(i) else len(x.encode()) for i, x in zip(b, spelled, strict=True)]).tolist())
        pairs, x, y = [], 0, 0
        while x < len(a) and y < len(b):
            pairs.append((a[x], b[y]))
            end = min(ends[0][x], ends[1][y])
            x, y = x + (ends[0][x] == end), y + (ends[1][y] == end)
        links[key] = pairs
        sizes[key] = (len(a), len(b), len(set(ends[0]) & set(ends[1])), len(pairs))
    counts = Counter(pair for own in links.values() for pair in set(own))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    expected = []
    for key in texts:
        own = links.get(key, [])
        best = sum(counts[p] == most[p[0]] for p in own)
        expected.append((key[0], *sizes.get(key, (0, 0, 0, 0)), best, sum(counts[p] for p in own)))
    found = token_links.link_tokens(rows, packing.vocabulary_file(), pieces.piece_model()).drop("groups_sha256")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_groups_are_written_as_text():
    tokenizers = token_links.Tokenizers(packing.vocabulary_file(), pieces.piece_model())
    a, b = np.array([5, 6, 7, 8]), np.array([1, 2, 3])
    at_a, at_b, common = token_links.linked(np.array([1, 2, 3, 1]), np.array([3, 1, 3]))
    assert list(zip(at_a, at_b, strict=True)) == [(0, 0), (1, 0), (2, 1), (2, 2), (3, 2)]
    assert tokenizers.groups(a, b, at_a[common] + 1, at_b[common] + 1) == "5,6|1;7,8|2,3"


def test_merged_runs_hold_each_pair_once():
    runs = [(np.array([1, 5, 9]), np.array([2, 1, 1])), (np.array([5, 9]), np.array([4, 1])), (np.array([2]), np.array([7]))]
    pairs, counts = token_links.merge_runs(runs)
    assert pairs.tolist() == [1, 2, 5, 9]
    assert counts.tolist() == [2, 7, 5, 2]


def test_no_documents(no_docs):
    assert pieces.encode_pieces(no_docs, pieces.piece_model()).isEmpty()
    assert token_links.link_tokens(no_docs, packing.vocabulary_file(), pieces.piece_model()).isEmpty()
