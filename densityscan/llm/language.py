"""Language identification with rank-order n-gram profiles.

A language is described by its most frequent letter n-grams in order of
frequency. A document's own ranking is compared with every profile: an n-gram
costs the number of places it is out of place, or the most if the profile
lacks it, and the language with the smallest sum wins (Cavnar and Trenkle,
"N-Gram-Based Text Categorization", 1994).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 300

#: Documents per language that profiles are learned from, on average. The rest of a large corpus adds nothing to the ranks.
TRAINING_DOCS = 2000
UNKNOWN = "und"

_SPACE = np.uint32(32)
_TWO, _THREE, _MORE = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D)


def letters(text: Column) -> Column:
    """Lower-cased letters with one space around every word."""
    return F.concat(
        F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+", " "), F.lit(" ")
    )


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the n-grams of one to three letters; a space stands for a word's edge."""
    c = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    gap = c == _SPACE
    one = c[~gap] * _TWO
    two = (c[:-1] * _THREE + c[1:]) * _TWO + np.uint32(1)
    three = ((c[:-2] * _MORE + c[1:-1]) * _THREE + c[2:]) * _TWO + np.uint32(2)
    grams = np.concatenate([one, two[~(gap[:-1] & gap[1:])], three[~gap[1:-1]]])
    grams.sort()
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, int)
    return grams[first], np.diff(np.append(first, len(grams)))


def ranked(text: str, size: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams of a text, most frequent first; equal counts by hash."""
    grams, counts = ngram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[int]]:
    """The ranked n-grams of every language in ``docs``; rows with a null language are ignored.

    About ``TRAINING_DOCS`` documents of each language are used, picked by the
    hash of their text. Only the number of documents and the profile of each
    language, at most ``PROFILE`` numbers, reach the driver.
    """
    labelled = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()
    if not sizes:
        return {}
    n = F.create_map(*[F.lit(x) for row in sizes for x in row])[F.col("lang")]
    part = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    picked = labelled.where(part * n < TRAINING_DOCS).select("lang", letters(F.col("text")).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                grams, counts = ngram_counts(" ".join(texts))
                yield pd.DataFrame({"lang": name, "gram": grams.astype("int64"), "n": counts})

    counts = picked.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(place)).where(F.col("place") <= PROFILE)
    rows = top.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "gram"))).alias("grams")).collect()
    return {row.lang: [g.gram for g in row.grams] for row in sorted(rows, key=lambda r: r.lang)}


class RankClassifier:
    """Compares a text with all profiles at once."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.names = list(profiles)
        self.grams = np.unique(np.concatenate([np.zeros(0, np.uint32), *(np.array(p, np.uint32) for p in profiles.values())]))
        self.places = np.full((len(self.grams) + 1, len(self.names)), -1)
        for k, profile in enumerate(profiles.values()):
            self.places[np.searchsorted(self.grams, np.array(profile, np.uint32)), k] = np.arange(len(profile))

    def __call__(self, text: str) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 to 1; ties go to the first name."""
        if not self.names or not any(map(str.isalpha, text)):  # marks alone are no letters
            return UNKNOWN, 0.0
        own = ranked(text)
        at = np.searchsorted(self.grams, own)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != own)] = len(self.grams)
        places = self.places[at]
        apart = np.where(places < 0, PROFILE, np.abs(places - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.names[best], 1 - float(apart[best]) / (PROFILE * len(own))


def predict_language(profiles: dict[str, list[int]], text: Column) -> Column:
    """Struct ``(lang, score)`` of the predicted language of a text.

    Null texts and texts without a letter get ``und`` with score 0, and so does
    everything if there are no profiles. Whole texts are read.
    """

    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classify = RankClassifier(profiles)
        for texts in batches:
            yield pd.DataFrame([classify(t) for t in texts], columns=["lang", "score"])

    return F.pandas_udf(of_batches, "lang string, score double")(letters(text))
