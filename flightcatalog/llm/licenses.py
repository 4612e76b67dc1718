"""Find licence notices with a positional index of their rarest words.

Every notice posts its rarest words with their positions.  A document looks up
only those words; each hit proposes a start of the notice, and a start that all
posted words agree on is a candidate.  The notice's mandatory key phrase must
then stand in its place.  Rarity is measured over all documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of ASCII letters and digits and of non-ASCII characters.  Written
#: as ranges left out of a class, the same pattern is about nine times slower.
WORD = r"[\p{Alnum}\P{ASCII}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Share of a notice's words that must stand in place.
MATCH = 0.8
POSTED = 3


@dataclass(frozen=True)
class Notice:
    label: str
    text: str
    key: str

    @property
    def words(self) -> list[str]:
        return self.text.split()


#: The phrases that name a licence.
PHRASES = (
    Notice("mit", "mit license", "mit license"),
    Notice("apache", "apache license", "apache license"),
    Notice("gpl", "general public license", "general public license"),
)
#: Openings of common licence notices, each with the phrase it can't lack.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "free of charge"),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses", "in compliance with the license"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu", "free software"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "public domain"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by 4"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
)


def document_frequencies(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Number of documents that hold each word of a fixed vocabulary."""
    words = F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    held = F.array_intersect(words, F.array(*map(F.lit, vocabulary)))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").count()
    return {r["word"]: r["count"] for r in counts.collect()}


def posted_words(notice: Notice, frequency: dict[str, int]) -> dict[str, int]:
    """The rarest words of a notice that occur in it once, with their positions."""
    words = notice.words
    single = [w for w in words if words.count(w) == 1]
    rarest = sorted(single, key=lambda w: (frequency.get(w, 0), w))[:POSTED]
    return {w: words.index(w) for w in rarest}


def may_hold(text: str, posted: list[dict[str, int]]) -> Column:
    """Whether a text in lower case has all posted words of any notice.

    No notice can stand elsewhere.  Most texts lack one of the words, and finding
    plain strings is much cheaper than splitting a text into words.
    """
    return reduce(or_, [reduce(and_, [F.contains(text, F.lit(word)) for word in words]) for words in posted])


def _places(notice: Notice, posted: dict[str, int]) -> Column:
    """Starts (0-based) at which the posted words agree and the key phrase stands."""


    def proposed(word: str, at: int) -> Column:
        own = F.filter("_hits", lambda h: h["word"] == word)
        return F.transform(own, lambda h: h["at"] - at)

    starts = reduce(F.array_intersect, [proposed(word, at) for word, at in posted.items()])
    words, key = notice.words, notice.key.split()
    offset = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
    phrase = F.array(*map(F.lit, key))
    return F.filter(
        starts, lambda s: F.when(s + offset >= 0, F.slice("_words", s + offset + 1, len(key)) == phrase).otherwise(False)
    )


def _in_place(notice: Notice, starts: Column) -> Column:
    """The largest share of the notice's words that stand in place at a start."""
    words = F.array(*map(F.lit, notice.words))
    size = len(notice.words)

    def share(start: Column) -> Column:
        same = F.filter(
            F.sequence(F.lit(0), F.lit(size - 1)),
            lambda i: (start + i >= 0) & F.get("_words", start + i).eqNullSafe(F.get(words, i)),
        )
        return F.size(same) / F.lit(size)

    return F.coalesce(F.array_max(F.transform(starts, share)), F.lit(0.0))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in every whole text.

    Returns doc_id, n_words, n_base (places of a naming phrase), first_word and
    last_word (smallest and largest start of one, else null), base_labels,
    labels (with those of longer notices) and score, the best share of a
    notice's words found in place.  A null or empty text has no words and
    empty labels.  An empty table gives an empty result.
    """
    notices = [*PHRASES, *NOTICES]
    frequency = document_frequencies(docs, sorted({w for n in notices for w in n.words}))
    posted = [posted_words(n, frequency) for n in notices]
    lookup = sorted({w for p in posted for w in p})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"), F.lower("text").alias("_lower"))
    words = F.regexp_extract_all(F.translate("_text", UPPER, LOWER), F.lit(f"({WORD})"), 1)
    table = texts.select(
        "doc_id",
        F.regexp_count("_text", F.lit(WORD)).cast("long").alias("n_words"),
        F.when(may_hold("_lower", posted), words).otherwise(F.array().cast("array<string>")).alias("_words"),
    )
    # Arrays, not strings: each step is computed once per document.
    hits = F.filter(
        F.transform("_words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
        lambda h: h["word"].isin(lookup),
    )
    table = table.withColumn("_hits", hits)
    found = F.array(
        *[
            F.struct(F.lit(n.label).alias("label"), F.lit(i < len(PHRASES)).alias("base"), _places(n, p).alias("places"))
            for i, (n, p) in enumerate(zip(notices, posted, strict=True))
        ]
    )
    table = table.withColumn("_found", F.when(F.size("_hits") > 0, found).otherwise(F.array().cast(_found_type())))
    scores = [
        F.coalesce(_in_place(n, F.get("_found", F.lit(i))["places"]), F.lit(0.0)) for i, n in enumerate(notices)
    ]
    table = table.withColumn("_scores", F.when(F.size("_found") > 0, F.array(*scores)).otherwise(F.array(F.lit(0.0))))

    base = F.flatten(F.transform(F.filter("_found", lambda f: f["base"]), lambda f: f["places"]))
    good = F.filter("_found", lambda f, i: F.get("_scores", i) >= MATCH)

    def joined(found_: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found_, lambda f: f["label"]))), ",")

    return table.withColumn("_base", base).select(
        "doc_id",
        "n_words",
        F.size("_base").cast("long").alias("n_base"),
        F.array_min("_base").cast("long").alias("first_word"),
        F.array_max("_base").cast("long").alias("last_word"),
        joined(F.filter("_found", lambda f: f["base"] & (F.size(f["places"]) > 0))).alias("base_labels"),
        joined(good).alias("labels"),
        F.array_max("_scores").alias("score"),
    )


def _found_type() -> str:
    return "array<struct<label:string,base:boolean,places:array<int>>>"
