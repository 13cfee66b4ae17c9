"""Clustering settings and their validation."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from densityscan.functions.distance import EUCLIDEAN, Metric, get_metric


@dataclass(frozen=True)
class DbscanSettings:
    """Parameters of density clustering.

    ``eps`` is the neighbourhood radius (inclusive) and ``min_pts`` the number of
    points, the point itself included, that makes a point core. With
    ``border_as_noise`` only core points are clustered. Defaults are a radius of
    1e-4, three points, Euclidean distance, border points joining clusters.
    """

    eps: float = 1e-4
    min_pts: int = 3
    metric: Metric = EUCLIDEAN
    border_as_noise: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "metric", get_metric(self.metric))
        validate(self.eps, self.min_pts)

    def with_eps(self, eps: float) -> DbscanSettings:
        return replace(self, eps=eps)

    def with_min_pts(self, min_pts: int) -> DbscanSettings:
        return replace(self, min_pts=min_pts)

    def with_border_as_noise(self, flag: bool = True) -> DbscanSettings:
        return replace(self, border_as_noise=flag)

    def with_metric(self, metric: str | Metric) -> DbscanSettings:
        return replace(self, metric=get_metric(metric))

    def to_dict(self) -> dict:
        return {
            "eps": self.eps,
            "min_pts": self.min_pts,
            "metric": self.metric.name,
            "border_as_noise": self.border_as_noise,
        }

    @classmethod
    def from_dict(cls, d: dict, metric: Metric | None = None) -> DbscanSettings:
        """Settings from :meth:`to_dict`. A metric that is not built in must be given again."""
        if metric is not None and metric.name != d["metric"]:
            raise ValueError(f"the settings were made with metric {d['metric']!r}, not {metric.name!r}")
        return cls(
            eps=float(d["eps"]),
            min_pts=int(d["min_pts"]),
            metric=get_metric(metric or d["metric"]),
            border_as_noise=bool(d["border_as_noise"]),
        )


def validate_eps(eps: float) -> float:
    if isinstance(eps, bool) or not isinstance(eps, (int, float)):
        raise ValueError(f"eps must be a number, got {eps!r}")
    if not math.isfinite(eps) or eps <= 0:
        raise ValueError(f"eps must be finite and > 0, got {eps!r}")
    return float(eps)


def validate(eps: float, min_pts: int) -> None:
    """Reject a non-finite or non-positive radius and a point threshold below 1."""
    validate_eps(eps)
    if isinstance(min_pts, bool) or not isinstance(min_pts, int) or min_pts < 1:
        raise ValueError(f"min_pts must be an integer >= 1, got {min_pts!r}")
