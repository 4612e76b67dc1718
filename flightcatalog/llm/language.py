"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams by rank.  A document
belongs to the language in which its own most frequent n-grams are least out of
place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: N-grams per profile, and labelled documents per language they are learned
#: from (about; chosen by a hash of the id).
PROFILE = 300
SAMPLE = 2000
BLOCK = 1 << 20
UNKNOWN = "und"
_LETTERS = None


def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    global _LETTERS
    if _LETTERS is None:
        _LETTERS = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _LETTERS


def _counted(codes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and how often (or with what total count) they occur."""
    if counts is None:
        codes = np.sort(codes)
        starts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
        return codes[starts], np.diff(np.append(starts, len(codes)))
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    starts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    return codes[starts], np.add.reduceat(counts, starts)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Letter n-grams of one to three characters of a whole text, with counts.

    Words are bounded by single blanks.  An n-gram is coded as its code points,
    21 bits each.
    """
    text = text or ""
    grams, counts, words = [np.empty(0, np.int64)], [np.empty(0, np.int64)], False
    last = np.array([32])  # n-grams that began in the block before go on from here
    for start in range(0, len(text), BLOCK):
        points = np.frombuffer(text[start : start + BLOCK].lower().encode("utf-32-le", "surrogatepass"), "<u4")
        letter = _letters()[points]
        words |= letter.any()
        keep = letter | np.concatenate(([not start or last[-1] != 32], letter[:-1]))
        new = np.where(letter, points, 32).astype(np.int64)[keep]
        if start + BLOCK >= len(text):
            new = np.append(new, 32)
        if not len(new):
            continue
        points = np.concatenate((last, new))
        pairs = points[:-1] << 21 | points[1:]
        triples = pairs[:-1] << 21 | points[2:]
        found, number = _counted(np.concatenate((new[new != 32], pairs[len(last) - 1 :], triples)))
        grams.append(found)
        counts.append(number)
        last = points[-2:]
    if not words:
        return grams[0], counts[0]
    return (grams[1], counts[1]) if len(grams) == 2 else _counted(np.concatenate(grams), np.concatenate(counts))


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; ties by code."""
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        keep = counts >= least
        grams, counts = grams[keep], counts[keep]
    return grams[np.argsort(-counts, kind="stable")][:size]


def _count_sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, own in batch.groupby("lang"):
            counted = [ngrams(t) for t in own["text"]]
            grams, counts = _counted(np.concatenate([g for g, _ in counted]), np.concatenate([c for _, c in counted]))
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})


def learn_profiles(labelled: DataFrame, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """The most frequent n-grams of every language in (doc_id, text, lang).

    Reads about ``sample`` documents per language; rows without text or lang
    are left out.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    counts = (
        known.filter(draw < share[F.col("lang")])
        .select("lang", "text")
        .mapInPandas(_count_sample, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= PROFILE)
    rows = top.select("lang", "gram", "rank").toPandas().sort_values(["lang", "rank"])
    return {lang: own["gram"].to_numpy() for lang, own in rows.groupby("lang")}


def _identify(profiles: dict[str, np.ndarray]) -> Callable[[pd.Series], pd.DataFrame]:
    languages = sorted(profiles)
    known = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
    places = np.full((len(languages), len(known) + 1), -1)
    for i, lang in enumerate(languages):
        places[i, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def identify(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            grams = ranked(*ngrams(text), PROFILE)
            if not len(grams) or not languages:
                found.append((UNKNOWN, 0.0))
                continue
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            place = places[:, np.where(known[at] == grams, at, len(known))]
            distance = np.where(place < 0, PROFILE, np.abs(place - np.arange(len(grams)))).sum(1)
            best = int(np.argmin(distance))
            found.append((languages[best], 1.0 - float(distance[best]) / (PROFILE * len(grams))))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return identify


def identify_languages(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """Struct (lang_pred, score) of a text.

    ``score`` is 1 for a text whose n-grams all have the ranks they have in the
    profile and 0 for one that shares none.  A text that is null, empty or
    without letters is ``und`` with score 0, as is every text without profiles.
    Ties go to the first language by name.
    """
    udf = F.pandas_udf(_identify(profiles), "lang_pred string, score double")
    return udf(text)


def in_known_languages(docs: DataFrame, least: float = 0.2) -> DataFrame:
    """``docs`` without texts that are in none of the languages of their labels.

    A text goes if it has no letters, or if its n-grams hardly occur in any
    profile.  Without any labels only texts without letters go.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(F.col("text"), profiles)
    return docs.filter((found["lang_pred"] != UNKNOWN) & (found["score"] >= least))
