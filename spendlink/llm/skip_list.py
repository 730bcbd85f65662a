"""An indexable skip list (Pugh, 1990) for looking up the start offset of the n-th unit of a text.

The bottom level has one node per unit, and a random subset of each level's nodes is promoted to the level above.
Each node stores its link width: the units, code points and bytes up to the next node on its level. Levels are arrays
in list order, so a node's successor is the next element and searches can be vectorized.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_PROMOTION_PROBABILITY = 1 / 8


class Level(NamedTuple):
    """A level's link widths and each node's index in the level below, if any."""

    units: np.ndarray
    code_points: np.ndarray
    bytes: np.ndarray
    down: np.ndarray | None = None


class TextOffsets(NamedTuple):
    """Code point and byte offsets of positions in a text."""

    code_points: np.ndarray
    bytes: np.ndarray


@dataclass(frozen=True)
class SkipList:
    """Skip list levels, bottom first. The head node is in every level and is the only node in the top one."""

    lanes: list[Level]

    @classmethod
    def of(cls, code_point_counts: np.ndarray, byte_counts: np.ndarray) -> "SkipList":
        """Build a skip list from per-unit code point and byte counts. An empty sentinel node marks the end."""
        widths = (
            np.append(column, 0).astype(np.int32)
            for column in (code_point_counts, byte_counts)
        )
        levels = [Level(np.ones(len(byte_counts) + 1, np.int32), *widths)]
        rng = np.random.default_rng(0)
        while (n_nodes := len(levels[-1].units)) > 1:
            promoted = np.flatnonzero(
                np.append(
                    True, rng.random(n_nodes - 1, np.float32) < _PROMOTION_PROBABILITY
                )
            )
            levels.append(
                Level(
                    *(np.add.reduceat(column, promoted) for column in levels[-1][:3]),
                    promoted,
                )
            )
        return cls(levels)

    def find(self, ranks: np.ndarray) -> TextOffsets:
        """For each rank, return the offsets after that many units. Ranks range from 0 to the unit count, inclusive.

        A search advances along a level while the cumulative width does not exceed its rank, then descends.
        """
        if len(ranks) and not 0 <= ranks.min() <= ranks.max() < len(
            self.lanes[0].units
        ):
            raise IndexError("A rank is outside the list.")
        nodes, unit_offsets, code_point_offsets, byte_offsets = np.zeros(
            (4, len(ranks)), np.int64
        )
        for level in reversed(self.lanes):
            active = np.arange(len(ranks))
            while len(
                active := active[
                    unit_offsets[active] + level.units[nodes[active]] <= ranks[active]
                ]
            ):
                active_nodes = nodes[active]
                unit_offsets[active] += level.units[active_nodes]
                code_point_offsets[active] += level.code_points[active_nodes]
                byte_offsets[active] += level.bytes[active_nodes]
                nodes[active] += 1
            if level.down is not None:
                nodes = level.down[nodes]
        return TextOffsets(code_point_offsets, byte_offsets)
