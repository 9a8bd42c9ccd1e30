"""PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006): similar sets share at least one.

Sets of ``a`` and ``b`` elements with a Jaccard similarity of ``t`` or more differ in at most
``k = (a + b)(1 - t)/(1 + t)`` elements. When the domain is hash-partitioned, all but
``k / (errors + 1)`` partitions hold at most ``errors`` differences. When such a partition is split
into ``cells``, the sets match exactly on all but ``errors`` of them. A signature is a hash of a
set's elements in one such subset of a partition's cells, and all subsets are enumerated.

With surplus partitions, similar sets share several signatures. If they must share ``n``, each set
can drop ``n - 1``, provided that all sets use the same ordering to choose which to drop.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np

from driptide.llm import arrays


class Signatures(NamedTuple):
    """Each signature's set index, value and size band, and how many the set can drop in that band."""

    sets: np.ndarray
    values: np.ndarray
    bands: np.ndarray
    n_spare: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity threshold.

    Increasing ``cells``, ``errors`` or ``surplus`` gives more signatures and fewer candidate pairs.
    """

    threshold: Fraction
    cells: int = 3
    errors: int = 1
    surplus: float = 0.25

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or not 0 <= self.errors < self.cells
            or self.surplus < 0
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 0 <= errors < cells and 0 <= surplus"
            )

    def signatures(self, elements: np.ndarray, offsets: np.ndarray) -> Signatures:
        """Compute signatures for non-empty sets of unsigned 64-bit hashes.

        Set sizes are grouped into bands, and a pair is matched in the band of its larger set. Each
        set gets signatures for its own band, and for the next if that could contain a similar set.
        """
        sizes = np.diff(offsets)
        max_match_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        limits = self._band_limits(int(max_match_sizes.max(initial=1)))
        own_bands, max_bands = (
            limits[np.searchsorted(limits, n)] for n in (sizes, max_match_sizes)
        )
        cross_band_indices = np.flatnonzero(max_bands > own_bands)
        set_indices = np.concatenate([np.arange(len(sizes)), cross_band_indices])
        bands = np.concatenate([own_bands, max_bands[cross_band_indices]])

        n_partitions = np.ceil(
            (self._spoilable(2 * bands) + 1) * (1 + self.surplus)
        ).astype(int)
        max_mismatches = self._spoilable(
            sizes[set_indices] + np.minimum(max_match_sizes[set_indices], bands)
        )
        set_elements = elements[
            arrays.concat_ranges(offsets[set_indices], sizes[set_indices])
        ]
        rows, values = self._sign(set_elements, sizes[set_indices], bands, n_partitions)
        return Signatures(
            set_indices[rows],
            values,
            bands[rows],
            (n_partitions - max_mismatches - 1)[rows],
        )

    def _band_limits(self, max_size: int) -> np.ndarray:
        """Return the maximum set size of each band. Similar sets are at most one band apart."""
        limits = [0]
        while limits[-1] < max_size:
            limits.append(int((limits[-1] + 1) / self.threshold))
        return np.array(limits)

    def _spoilable(self, combined_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of mismatched partitions for similar sets of this total size."""
        max_diff_ratio = (1 - self.threshold) / (1 + self.threshold)
        return (
            combined_sizes
            * max_diff_ratio.numerator
            // max_diff_ratio.denominator
            // (self.errors + 1)
        )

    def _sign(
        self,
        elements: np.ndarray,
        sizes: np.ndarray,
        bands: np.ndarray,
        n_partitions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        partition_offsets = arrays.sizes_to_offsets(n_partitions)
        n_cells = np.repeat(n_partitions * self.cells, sizes).astype(np.uint64)
        first_cells = np.repeat(partition_offsets[:-1] * self.cells, sizes)
        cell_indices = first_cells + (elements % n_cells).astype(np.int64)
        cell_hashes = np.zeros(partition_offsets[-1] * self.cells, np.uint64)
        np.add.at(cell_hashes, cell_indices, arrays.mix64(elements))
        cell_hashes = cell_hashes.reshape(-1, self.cells)

        rows = arrays.owners(partition_offsets)
        salt = arrays.mix64(bands[rows]) + arrays.concat_ranges(0, n_partitions).astype(
            np.uint64
        )
        values = []
        for subset in combinations(range(self.cells), self.cells - self.errors):
            salt = arrays.mix64(salt)
            values.append(salt + cell_hashes[:, subset].sum(axis=1))
        return np.tile(rows, len(values)), np.concatenate(values)
