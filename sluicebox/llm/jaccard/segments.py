"""Pigeonhole partitioning for the set similarity join (Deng, Li, Wen and Feng, 2015).

Two similar sets differ in at most H elements. The universe is hash-partitioned into segments, and each
segment of one set is allocated 0, 1 or 2 *probes*, H + 1 in total. Some segment then has fewer differences
than probes: with one probe its two subsets are equal, and with two they are equal after deleting at most
one element.

Sets are indexed by *band*, a range of sizes that use the same number of segments. A set only searches for
matches no larger than itself, which lie in its own band or the one below.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from sluicebox.functions.arrays import joined_ranges
from sluicebox.functions.hashing import mix_hash64
from sluicebox.llm.jaccard.shingles import ShingleSets

# Extra segments per band beyond what its largest sets need, so that probes can avoid the expensive ones.
_SPARE_SHARE, _SPARE_SEGMENTS = 0.125, 8


class Segments(NamedTuple):
    """Sets partitioned into segments. A *placement* is a (set, band) pair, and a *slot* is one of its segments."""

    # Per placement: set index, band and slot count; whether this is the set's own band; and the maximum
    # Hamming distance to a smaller match (`reach_down`) and to any match (`reach`) in this band.
    sets: np.ndarray
    bands: np.ndarray
    slots: np.ndarray
    indexed: np.ndarray
    reach_down: np.ndarray
    reach: np.ndarray
    # Per slot: an additive hash of the band, the segment and the elements of the subset.
    signatures: np.ndarray
    # Per element of a placement.
    elements: np.ndarray
    element_slots: np.ndarray

    @property
    def slot_placements(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.slots)), self.slots)

    @property
    def deletions(self) -> np.ndarray:
        """The one-deletion neighbourhoods: for each element, its slot's signature with that element removed."""
        return self.signatures[self.element_slots] - self.elements

    def allocate(self, first_costs: np.ndarray, second_costs: np.ndarray) -> np.ndarray:
        """Return the probe count per slot, greedily selecting the cheapest probes for each placement.

        A slot's second probe is only selected after its first.
        """
        sort_keys = np.concatenate(
            [2 * first_costs, 2 * np.maximum(first_costs, second_costs) + 1]
        )
        order = np.lexsort((sort_keys, np.tile(self.slot_placements, 2)))
        selected = order[
            joined_ranges(2 * (np.cumsum(self.slots) - self.slots), self.reach_down + 1)
        ]
        return np.bincount(selected % len(first_costs), minlength=len(first_costs))


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their `words`-word shingles is at least `percent` percent."""

    percent: int = 80
    words: int = 5

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.words > 0):
            raise ValueError(f"{self} needs 1 to 100 percent and at least one word")

    def holds(self, n_common: np.ndarray, n_union: np.ndarray) -> np.ndarray:
        return 100 * n_common >= self.percent * n_union

    def segments(self, sets: ShingleSets) -> Segments:
        upper_bounds = self._band_tops()
        percent = self.percent
        own_bands, min_bands = (
            np.searchsorted(upper_bounds, sizes)
            for sizes in (sets.sizes, -(-sets.sizes * percent // 100))
        )
        set_indices = np.concatenate(
            [np.arange(len(own_bands)), np.flatnonzero(min_bands < own_bands)]
        )
        bands = np.concatenate([own_bands, min_bands[min_bands < own_bands]])
        sizes = sets.sizes[set_indices]
        indexed = np.arange(len(set_indices)) < len(own_bands)
        reach_down = (
            (sizes + np.minimum(sizes, upper_bounds[bands]))
            * (100 - percent)
            // (100 + percent)
        )
        reach = np.where(indexed, sizes * (100 - percent) // percent, reach_down)
        slots = (
            upper_bounds[bands] * (100 - percent) // percent * (1 + _SPARE_SHARE)
        ).astype(np.int64) + _SPARE_SEGMENTS

        elements = sets.elements[joined_ranges(sets.starts[set_indices], sizes)]
        segments = (elements >> 33).view(np.int64) * np.repeat(slots, sizes) >> 31
        element_slots = np.repeat(np.cumsum(slots) - slots, sizes) + segments
        signatures = mix_hash64(joined_ranges(bands << 40, slots), 0)
        np.add.at(signatures, element_slots, elements)
        return Segments(
            set_indices,
            bands,
            slots,
            indexed,
            reach_down,
            reach,
            signatures,
            elements,
            element_slots,
        )

    def _band_tops(self) -> np.ndarray:
        """Return the maximum set size of each band. Bands are wide enough that matches are at most one apart."""
        upper_bounds = [1]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                max(
                    (upper_bounds[-1] + 1) * 3 // 2,
                    (upper_bounds[-1] + 1) * 100 // self.percent,
                )
            )
        return np.array(upper_bounds)
