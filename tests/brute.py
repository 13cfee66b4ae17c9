"""Brute-force references in plain Python and NumPy, for comparing with the Spark plans."""

from __future__ import annotations

import math

import numpy as np


def dist(metric: str, a, b) -> float:
    a, b = np.asarray(a, float), np.asarray(b, float)
    d = a - b
    if metric == "euclidean":
        s = 0.0
        for x in d:
            s = s + x * x
        return math.sqrt(s)
    if metric == "manhattan":
        s = 0.0
        for x in d:
            s = s + abs(x)
        return s
    if metric == "chebyshev":
        return float(np.max(np.abs(d)))
    if metric == "canberra":
        s = 0.0
        for x, y in zip(a, b):
            den = abs(x) + abs(y)
            s = s + (0.0 if den == 0 else abs(x - y) / den)
        return s
    raise ValueError(metric)


def neighbours(pts, eps, metric="euclidean"):
    ids = sorted(pts)
    nb = {i: [] for i in ids}
    for x in range(len(ids)):
        for y in range(x + 1, len(ids)):
            i, j = ids[x], ids[y]
            if dist(metric, pts[i], pts[j]) <= eps:
                nb[i].append(j)
                nb[j].append(i)
    return nb


def dbscan(pts: dict, eps: float, min_pts: int, metric="euclidean", border_as_noise=False):
    """Labels by the library's rules: cluster id = 1 + smallest core id, borders take the smallest."""
    nb = neighbours(pts, eps, metric)
    core = {i for i in pts if len(nb[i]) + 1 >= min_pts}
    parent = {i: i for i in core}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in core:
        for j in nb[i]:
            if j in core:
                a, b = find(i), find(j)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    root_min = {}
    for i in core:
        r = find(i)
        root_min[r] = min(root_min.get(r, i), i)
    labels = {}
    for i in pts:
        if i in core:
            labels[i] = root_min[find(i)] + 1
        else:
            cs = [root_min[find(j)] + 1 for j in nb[i] if j in core]
            labels[i] = (0 if border_as_noise else min(cs)) if cs else 0
    return labels


def counts(pts, eps, metric="euclidean"):
    nb = neighbours(pts, eps, metric)
    return {i: len(v) + 1 for i, v in nb.items()}


def kth_distance(pts, k, metric="euclidean"):
    out = {}
    for i in pts:
        ds = sorted(dist(metric, pts[i], pts[j]) for j in pts if j != i)
        if len(ds) >= k:
            out[i] = ds[k - 1]
    return out


def histogram(values, buckets=16):
    lo, hi = min(values), max(values)
    if lo == hi:
        return [(0, lo, hi, len(values))]
    edges = [lo + (i * (hi - lo)) / buckets for i in range(buckets)] + [hi]
    n = [0] * buckets
    for v in values:
        b = max(i for i in range(buckets) if edges[i] <= v)
        n[b] += 1
    return [(i, edges[i], edges[i + 1], n[i]) for i in range(buckets)]


def predict(model_pts, labels, q, eps, min_pts, border_as_noise=False, metric="euclidean"):
    per = {}
    for i, p in model_pts.items():
        if dist(metric, p, q) <= eps:
            per[labels[i]] = per.get(labels[i], 0) + 1
    clusters = sorted(c for c in per if c != 0)
    for c in clusters:
        if per[c] >= min_pts - 1:
            return c
    if not border_as_noise:
        for c in clusters:
            if per[c] >= 1:
                return c
    if per.get(0, 0) >= min_pts - 1:
        return -1
    return 0
