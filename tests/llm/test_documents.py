"""Document operators against plain-Python versions on small odd tables."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from flightcatalog.llm import language, licenses, lines, mixing, near_duplicates, packing, repeats, sharding
from tests.llm.conftest import edited, sentence


def test_near_copies_share_a_group(odd_docs):
    group = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(odd_docs).collect()}
    assert {group[i] for i in (100, 101, 102, 103)} == {100}
    assert all(group[i] == i for i in (1, 2, 3, 4, 5, 104, 110, 111, 120, 121))
    kept = near_duplicates.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == odd_docs.count() - 3


@pytest.mark.parametrize("words", [8, 9, 12])
def test_short_texts_that_differ_at_an_end_share_a_group(spark, words):
    rng = random.Random(words)
    texts = {}
    for i in range(0, 100, 2):
        texts[i] = sentence(rng, words)
        texts[i + 1] = texts[i] + " more" if i % 4 else "more " + texts[i]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    group = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert group == {i: i - i % 2 for i in texts}


def test_groups_of_short_texts_match_all_pairs(spark):
    """Many short texts that share passages, against every pair of them."""
    rng = random.Random(21)
    shared = [sentence(rng, 12) for _ in range(6)]
    texts = {}
    for i in range(240):
        start = rng.randint(0, 2)
        texts[i] = " ".join([rng.choice(shared), *sentence(rng, rng.randint(0, 3)).split()][start > 1 :]) or "x"
    runs = {i: Counter(zip(*[t.split()[k:] for k in range(5)])) for i, t in texts.items()}
    group = {i: i for i in texts}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in texts:
        for j in range(i):
            both, either = (runs[i] & runs[j]).total(), (runs[i] | runs[j]).total()
            if texts[i] == texts[j] or (both and both >= 0.8 * either):
                group[max(top(i), top(j))] = min(top(i), top(j))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: top(i) for i in texts}


def test_texts_of_pairs_are_shuffled_once_for_both_sides(spark, tmp_path):
    rows = [(i, f"text {i}") for i in range(50)] + [(7, "another text of 7"), (8, None), (None, "no id")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/texts")
    links = [(1, 2), (1, 3), (7, 8), (9, 99)]
    spark.createDataFrame(links, "a long, b long").write.parquet(f"{tmp_path}/pairs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        found = near_duplicates.with_texts(spark.read.parquet(f"{tmp_path}/pairs"), spark.read.parquet(f"{tmp_path}/texts"))
        held = Counter(map(tuple, found.collect()))
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert held == Counter((a, b, x, y) for a, b in links for i, x in rows if i == a for j, y in rows if j == b)
    assert re.search(r"ReusedExchange \[a#\w+, text_a#", plan)


def test_one_occurrence_of_each_line_stays(odd_docs, odd_texts):
    rows = lines.deduplicate_lines(odd_docs).select("document.doc_id", "document.text").collect()
    left = Counter(x.lower() for r in rows for x in (r["text"] or "").split("\n") if re.search(r"\w", x))
    before = {x.lower() for t in odd_texts.values() for x in (t or "").split("\n") if re.search(r"\w", x)}
    assert max(left.values()) == 1
    # 103 has three words of 100 changed: a near copy of a line that stays.
    assert before - set(left) <= {odd_texts[103].lower()}
    assert len(rows) == len(odd_texts)


@pytest.mark.parametrize("words", [5, 10, 20, 50])
def test_lines_with_a_tenth_or_fifth_of_words_changed_go(spark, words):
    rng = random.Random(words)
    whole = [sentence(rng, words) for _ in range(400)]
    changes = [words // 5 if i % 2 else max(1, words // 10) for i in range(400)]
    near = [edited(rng, line, n) for line, n in zip(whole, changes, strict=True)]
    docs = spark.createDataFrame([(0, "\n".join(whole)), (1, "\n".join(near))], "doc_id long, text string")
    found = {r["doc_id"]: r["repeats"] for r in lines.repeated_lines(docs).collect()}
    assert set(found) == {1}
    assert len(found[1]) >= 0.97 * 400


def test_unlike_lines_with_common_words_do_not_meet():
    rng = random.Random(4)
    common = sentence(rng, 12)
    texts = [f"{sentence(rng, 6)} {common} {sentence(rng, 6)}" for _ in range(3000)]
    table = pd.DataFrame(dict(zip(lines.LINES[1:], lines.line_hashes("\n".join(texts)), strict=True)))
    runs = pd.concat(lines._key_runs(8)(iter([table.rename(columns={"hash": "id"})])))
    met = pd.concat([lines._meeting(group) for _, group in runs.groupby("radix")])
    # A third of all words in common is no reason to compare two lines.
    assert met["b"].count() < 3000


def test_a_crowd_of_near_copies_keeps_one_line(spark):
    rng = random.Random(6)
    line = sentence(rng, 30)
    copies = [edited(rng, line, 4) for _ in range(200)]
    docs = spark.createDataFrame([(i, f"{sentence(rng, 20)}\n{x}") for i, x in enumerate(copies)], "doc_id long, text string")
    found = {r["doc_id"]: r["repeats"] for r in lines.repeated_lines(docs).collect()}
    assert found == {i: [1] for i in range(1, 200)}


def test_unlike_lines_of_a_crowd_are_parted_before_their_texts_are_read():
    rng = random.Random(9)
    phrase, often = sentence(rng, 5), sentence(rng, 30).split(" ")
    line, pair = sentence(rng, 30), sentence(rng, 30)
    texts = [f"{sentence(rng, 25)} {phrase} {' '.join(rng.sample(often, 8))}" for _ in range(1500)]
    texts += [edited(rng, line, 3) for _ in range(100)] + [edited(rng, pair, 3) for _ in range(2)]
    crowd = pd.DataFrame(dict(zip(lines.LINES[1:], lines.line_hashes("\n".join(texts)), strict=True)))
    parts = lines._split(crowd.rename(columns={"line": "a"}).assign(bucket=7))
    assert set(parts["a"][parts["bucket"] >= 0]) == set(range(1500, 1600))
    assert parts[["a", "b"]][parts["b"] >= 0].to_numpy().tolist() == [[1600, 1601]]


def test_lines_of_short_texts_are_hashed_as_in_each_text():
    texts = ["One line\n\nand another", "", "\n", "ÜBER Σ\nΟΔΟΣ", "One line", "x " * 70_000 + "\nlast"]
    table = pd.concat(lines._hash_lines(iter([pd.DataFrame({"doc_id": range(10, 16), "text": texts})])))
    for doc_id, text in zip(range(10, 16), texts, strict=True):
        own = table[table["doc_id"] == doc_id]
        for name, values in zip(lines.LINES[1:], lines.line_hashes(text), strict=True):
            assert own[name].tolist() == values.tolist()


def test_similar_lines_match_the_longest_common_sequence():
    rng = random.Random(8)

    def common(x, y):  # of every two starts of the lines
        best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
        for i, a in enumerate(x):
            for j, b in enumerate(y):
                best[i + 1][j + 1] = best[i][j] + 1 if a == b else max(best[i][j + 1], best[i + 1][j])
        return best[-1][-1]

    first, second = [], []
    for _ in range(600):
        x = [rng.choice("abcdefghijklmnopqrst") for _ in range(rng.randint(1, 14))]
        y = x.copy()
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(y) + 1)
            y[at : at + rng.randint(0, 1)] = [rng.choice("abcdefgh")] * rng.randint(0, 1)
        if rng.random() < 0.3:
            y = y[-2:] + y[:-2]
        first.append(" ".join(x))
        second.append(" ".join(y) or "z")
    found = lines.similar(first, second)
    for x, y, same in zip(first, second, found, strict=True):
        x, y = x.split(), y.split()
        if len(set(x)) == len(x) and len(set(y)) == len(y):
            assert same == (common(x, y) >= 0.8 * (len(x) + len(y)) / 2 - 1e-9)


def test_repeated_bytes_match_a_count_of_all_strings(odd_docs, odd_texts):
    data = {i: (t or "").encode() for i, t in odd_texts.items()}
    count = Counter(b[i : i + 200] for b in data.values() for i in range(len(b) - 199))
    for row in repeats.remove_repeats(odd_docs).collect():
        own = data[row["doc_id"]]
        gone = bytearray(len(own))
        for i in range(len(own) - 199):
            if count[own[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        assert bytes(row["kept"]) == bytes(x for x, g in zip(own, gone, strict=True) if not g)
        assert [(s["start"], s["end"]) for s in row["spans"]] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]


def test_packed_pieces_hold_every_id_once(spark, odd_docs, odd_texts):
    tokenizers = pytest.importorskip("tokenizers")
    file = packing.vocabulary_file()
    reference = tokenizers.Tokenizer.from_file(file.replace(".tiktoken", ".json"))
    pieces = packing.pack_documents(odd_docs, file).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*reference.encode(odd_texts[doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert b"".join(own["ids"]) == ids.tobytes()
        assert own["ids_crc32"].tolist() == [zlib.crc32(x) for x in own["ids"]]
    assert set(pieces["doc_id"]) == set(odd_texts)
    pieces = pieces.sort_values(["sequence_id", "offset"])
    sequences = pieces.groupby("sequence_id")["length"]
    assert (sequences.cumsum() - pieces["length"] == pieces["offset"]).all()
    assert (np.sort(sequences.sum())[1:] == 1024).all()


def test_end_of_text_marker_is_one_id(spark):
    tokenizers = pytest.importorskip("tokenizers")
    file = packing.vocabulary_file()
    reference = tokenizers.Tokenizer.from_file(file.replace(".tiktoken", ".json"))
    # Made up for the test: texts that hold the marker, whole or in part.
    texts = ["end <|endoftext|> start", "<|endoftext|><|endoftext|>", "a  <|endoftext|>  b\n", "<|endoftext| >"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["ids"] for r in packing.tokenize(docs, file).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i], "<u2").tolist() == [*reference.encode(text, add_special_tokens=False).ids, 0]


def test_shards_are_equal_and_reproducible(odd_docs):
    first = sharding.shard_documents(odd_docs, 7).toPandas()
    again = sharding.shard_documents(odd_docs.repartition(5), 7).toPandas()
    columns = ["doc_id", "shard", "slot"]
    assert sorted(map(tuple, first[columns].to_numpy())) == sorted(map(tuple, again[columns].to_numpy()))
    sizes = first.groupby("shard")["slot"].agg(["count", "nunique", "max"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["nunique"] == sizes["count"]).all() and (sizes["max"] + 1 == sizes["count"]).all()


@pytest.mark.parametrize("rows", [1, 2, 3, 10, 97, 1000])
def test_permutation_is_one_to_one(spark, rows):
    from pyspark.sql import functions as F

    places = spark.range(rows).select(sharding.permuted(F.col("id"), rows, 3)).collect()
    assert sorted(r[0] for r in places) == list(range(rows))


def test_mix_meets_its_targets(odd_docs, odd_texts):
    plan = mixing.plan_mix(odd_docs).toPandas().set_index("doc_id")
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in odd_texts.items()}
    assert plan["size"].to_dict() == words
    assert (plan["taken"] <= 2 * plan["size"]).all()
    by_source = plan.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(by_source["taken"] - by_source["target"]) <= 1).all()
    assert (by_source["target"] <= 2 * by_source["source_size"] + 1e-6).all()
    assert abs(by_source["target"].sum() - 1.5 * sum(words.values())) < 1
    taken = Counter()
    for row in mixing.training_order(odd_docs).collect():
        taken[row["doc_id"]] += len(re.findall(r"[^\x20\x09-\x0D]+", row["text"]))
    assert taken == Counter({i: n for i, n in plan["taken"].items() if n})


def test_a_source_without_words_takes_no_part_in_the_mix(spark):
    rows = [(1, "one two three", "a"), (2, None, "b"), (3, " \n", "b"), (4, "", None), (5, "four", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = {r["doc_id"]: r for r in mixing.plan_mix(docs).collect()}
    assert {i: r["size"] for i, r in plan.items()} == {1: 3, 2: 0, 3: 0, 4: 0, 5: 1}
    assert [(plan[i]["taken"], plan[i]["target"], plan[i]["copies"]) for i in (2, 3, 4)] == [(0, 0.0, [])] * 3
    assert plan[1]["taken"] + plan[5]["taken"] == 6
    assert {r["doc_id"] for r in mixing.training_order(docs).collect()} == {1, 5}


def test_only_texts_with_all_posted_words_of_a_notice_are_split(spark):
    texts = ["any copy", "any copy of code", "form", "the code forms", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = docs.filter(licenses.may_hold("text", [{"any": 3, "code": 9}, {"code": 0, "form": 2}]))
    assert {r["doc_id"] for r in held.collect()} == {1, 3}


def test_license_scan_counts_words_between_all_kinds_of_characters(spark):
    kinds = "".join(f"a{chr(i)}" for i in range(1, 0x250)) + "a\u2028b\u3000c\U0001f600d\u212a e"
    notice = "É, LICENSED (under) CC-BY-NC\n4.0!"
    texts = {1: kinds, 2: notice, 3: "", 4: None, 5: "--", 6: notice + kinds}
    docs = spark.createDataFrame([*texts.items(), (2, notice)], "doc_id long, text string")
    found = licenses.scan_licenses(docs).collect()
    words = {i: len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")) for i, t in texts.items()}
    assert sorted((r["doc_id"], r["n_words"]) for r in found) == sorted([*words.items(), (2, words[2])])
    assert {r["doc_id"]: r["labels"] for r in found} == {1: "", 2: "cc-by-nc", 3: "", 4: "", 5: "", 6: "cc-by-nc"}


def test_license_phrases_are_counted_in_place(spark):
    texts = {
        1: "Released under the MIT License. mit-license",
        2: "GNU General Public License, apache  License",
        3: "public license general",
        4: None,
        5: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert [found[1][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")] == [7, 2, 3, 5, "mit"]
    assert [found[2][c] for c in ("n_base", "first_word", "last_word", "labels")] == [2, 1, 4, "apache,gpl"]
    assert [found[3]["n_base"], found[3]["labels"], found[4]["n_words"]] == [0, "", 0]
    assert [found[5]["base_labels"], found[5]["labels"], found[5]["score"]] == ["", "mit", 1.0]


@pytest.mark.parametrize("block", [1, 7, 50])
def test_long_texts_are_counted_in_blocks(monkeypatch, odd_texts, block):
    texts = [t for t in odd_texts.values() if t and len(t) < 2000]
    whole = [language.ngrams(t) for t in texts]
    monkeypatch.setattr(language, "BLOCK", block)
    for text, expected in zip(texts, whole, strict=True):
        assert all((a == b).all() for a, b in zip(language.ngrams(text), expected, strict=True))


def test_languages_are_told_apart(spark):
    # Short made-up texts from common words of two languages.
    english = ["the house and the garden with the old tree", "they said that the weather was nice"]
    german = ["das Haus und der Garten mit dem alten Baum", "sie sagten dass das Wetter schön war"]
    rows = [(i, t, lang) for i, (t, lang) in enumerate([(t, "en") for t in english] + [(t, "de") for t in german])]
    docs = spark.createDataFrame([*rows, (8, "12 34", None), (9, None, None)], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs)
    found = docs.select("doc_id", language.identify_languages(docs["text"], profiles).alias("f")).collect()
    assert {r["doc_id"]: r["f"]["lang_pred"] for r in found} == {0: "en", 1: "en", 2: "de", 3: "de", 8: "und", 9: "und"}
    assert {r["doc_id"] for r in language.in_known_languages(docs).collect()} == {0, 1, 2, 3}


def test_empty_tables_give_empty_results(no_docs):
    for result in (
        near_duplicates.near_duplicate_groups(no_docs),
        lines.deduplicate_lines(no_docs),
        repeats.remove_repeats(no_docs),
        packing.pack_documents(no_docs, packing.vocabulary_file()),
        sharding.shard_documents(no_docs),
        mixing.plan_mix(no_docs),
        licenses.scan_licenses(no_docs),
        language.in_known_languages(no_docs),
    ):
        assert result.isEmpty()
