"""Configuration for name matching."""

from dataclasses import dataclass


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds and weights for the two matching passes.

    Attributes:
        fuzzy_threshold: minimum fuzzy score, out of 100, for a link in the first pass.
        jaccard_threshold: token Jaccard similarity that is sufficient on its own to validate a pair.
        neighbors: number of nearest companies considered in the second pass.
        semantic_weight: weight of the rerank score in the hybrid score.
        fuzzy_weight: weight of the fuzzy score, scaled to [0, 1], in the hybrid score.
        hybrid_threshold: minimum hybrid score for a link in the second pass.
        exact_neighbors: use exact kNN search within each market; disable for markets with millions of accounts.
    """

    fuzzy_threshold: float = 90.0
    jaccard_threshold: float = 0.6
    neighbors: int = 10
    semantic_weight: float = 0.35
    fuzzy_weight: float = 0.65
    hybrid_threshold: float = 0.85
    exact_neighbors: bool = True

    def __post_init__(self) -> None:
        if not 0 < self.fuzzy_threshold <= 100:
            raise ValueError("fuzzy_threshold must be above 0 and at most 100")
        if not 0 < self.jaccard_threshold <= 1:
            raise ValueError("jaccard_threshold must be above 0 and at most 1")
        if self.neighbors < 1:
            raise ValueError("neighbors must be at least 1")
        if min(self.semantic_weight, self.fuzzy_weight) < 0:
            raise ValueError("weights must not be negative")


DEFAULT_SETTINGS = MatchSettings()
