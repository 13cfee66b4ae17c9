"""Personal data in texts: fixed patterns, and a character model that finds what they miss.

The patterns for e-mail addresses, IP addresses, payment cards and phone numbers
label a bounded sample of the corpus. A bidirectional LSTM with a conditional
random field learns these spans with their surroundings and adds spans that look
the same but break a pattern's letter. Every span of these kinds holds a digit or
an ``@``, so the model reads the windows around those characters; all other text
can't hold one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from densityscan.llm.tagger import Tagger, char_classes

KINDS = ("email", "ip", "card", "phone")

#: Window length in characters, and the distance between the starts of overlapping windows.
WINDOW, STRIDE = 96, 32
#: Documents that the model is trained on, on average, and training steps.
TRAINING_DOCS = 4000
STEPS = 400
#: The least probability of every tag in a span that the model adds.
SURE = 0.95

_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[int, int, int]  # start, kind, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part and a domain, read outwards from each ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _AT_DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, sorted; a match that fails its check is dropped."""
    if not _TRIGGER.search(text):
        return []
    spans = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def windows_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, classes)`` of the overlapping windows that hold a digit or an ``@``."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    hits = np.flatnonzero(((points >= 48) & (points < 58)) | (points == 64))
    reach = WINDOW // STRIDE
    cells = np.unique((hits // STRIDE)[:, None] - np.arange(reach))
    starts = cells * STRIDE
    spots = starts[:, None] + np.arange(WINDOW)
    inside = (spots >= 0) & (spots < len(points))
    return starts, np.where(inside, char_classes(points[np.clip(spots, 0, max(0, len(points) - 1))]), 0)


def _labelled(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Training windows of a text and the tag of each character: 0, or 1 plus the kind."""
    starts, classes = windows_of(text)
    tags = np.zeros(len(text) + 2 * WINDOW, np.int64)
    for start, kind, end in pattern_spans(text):
        tags[WINDOW + start : WINDOW + end] = kind + 1
    return classes, tags[WINDOW + starts[:, None] + np.arange(WINDOW)]


def train_tagger(docs: DataFrame, text: str = "text") -> Tagger:
    """A tagger for the spans that the patterns find in a sample of ``docs``.

    The sample holds about ``TRAINING_DOCS`` documents picked by the hash of
    their text. A window that holds no span is kept once in four.
    """
    share = TRAINING_DOCS / max(1, docs.count())
    chosen = docs.where(F.pmod(F.xxhash64(text), F.lit(1 << 20)) < F.lit(share * (1 << 20)))

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for body in batch["text"]:
                x, y = _labelled(body)
                keep = y.any(axis=1) | (np.arange(len(y)) % 4 == 0)
                yield pd.DataFrame({"x": [r.astype(np.uint8).tobytes() for r in x[keep]], "y": [r.astype(np.uint8).tobytes() for r in y[keep]]})

    rows = chosen.where(F.col(text).rlike("[0-9@]")).select(F.col(text).alias("text")).mapInPandas(label, "x binary, y binary")
    pairs = sorted((bytes(r.x), bytes(r.y)) for r in rows.distinct().toLocalIterator())
    tagger = Tagger(len(KINDS) + 1)
    if pairs:
        x, y = (np.frombuffer(b"".join(p[k] for p in pairs), np.uint8).reshape(-1, WINDOW).astype(np.int64) for k in (0, 1))
        tagger.fit(x, y, STEPS)
    return tagger


def reconciled(length: int, starts: np.ndarray, tags: np.ndarray, sure: np.ndarray) -> list[Span]:
    """One span list from overlapping windows: each character's tag comes from the window it is most central in."""
    order = np.argsort(np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]), kind="stable")
    best, chance = np.zeros(length + 2 * WINDOW, np.int64), np.zeros(length + 2 * WINDOW)
    for place in order:  # the most central places are written last
        spots = WINDOW + starts + place
        best[spots], chance[spots] = tags[:, place], sure[:, place]
    best, chance = best[WINDOW : WINDOW + length], chance[WINDOW : WINDOW + length]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], best, [0]])))
    return [(int(a), int(best[a]) - 1, int(b)) for a, b in zip(edges[:-1], edges[1:], strict=True) if best[a] and chance[a:b].min() >= SURE]


def _added(text: str, base: list[Span], found: list[Span]) -> list[Span]:
    """Model spans that hold a digit or an ``@`` and touch no pattern span."""
    taken = np.zeros(len(text) + 1, bool)
    for start, _, end in base:
        taken[start : end + 1] = True
    return [s for s in found if s[2] - s[0] >= 6 and not taken[s[0] : s[2]].any() and _TRIGGER.search(text, s[0], s[2])]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(tagger: Tagger, text: Column) -> Column:
    """Struct of ``base`` and ``spans`` of a text, each written ``kind:start:end``, comma-joined.

    ``base`` holds the patterns' spans and ``spans`` those and the model's,
    sorted by start, then kind. Positions are code points, the end exclusive.
    Null and empty texts have no span. Whole texts are read.
    """

    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            base = [pattern_spans(t) for t in texts]
            every = list(base)
            cut = {k: windows_of(t) for k, t in enumerate(texts) if _TRIGGER.search(t)}
            if cut:
                different, back = np.unique(np.concatenate([x for _, x in cut.values()]), axis=0, return_inverse=True)
                parts = [tagger.decode(different[i : i + 2048]) for i in range(0, len(different), 2048)]
                tags, sure = (np.concatenate([p[k] for p in parts])[back.ravel()] for k in (0, 1))
                row = 0
                for k, (starts, _) in cut.items():
                    own = slice(row, row + len(starts))
                    found = reconciled(len(texts.iloc[k]), starts, tags[own], sure[own])
                    every[k] = sorted(base[k] + _added(texts.iloc[k], base[k], found))
                    row += len(starts)
            yield pd.DataFrame({"base": map(_written, base), "spans": map(_written, every)})

    return F.pandas_udf(of_batches, "base string, spans string")(F.coalesce(text, F.lit("")))
