"""One-permutation MinHash signatures with locality-sensitive hashing (LSH) bands.

One-permutation hashing (Li, Owen and Zhang, NIPS 2012) splits the hash range into bins and keeps
the minimum shingle hash in each. Optimal densification (Shrivastava, ICML 2017) fills each empty
bin from the first non-empty bin in its own random probe sequence. The probability that two
signatures match in a given bin then equals the Jaccard similarity of their sets.
"""

import math
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_128_digest

from tillbook.llm.words import generate_odd_numbers

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, buckets array<long>"


class Banding(NamedTuple):
    """LSH parameters. Two sets collide if all `rows` bins match in at least one of the `bands`."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_bins: int) -> "Banding":
        """Return the most selective banding within `max_bins` reaching `recall` at `similarity`."""
        for rows in range(max_bins, 0, -1):
            for bands in range(1, max_bins // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_bins} bins cannot reach a recall of {recall} at {similarity}"
        )


class MinHasher:
    """Computes MinHash signatures and LSH bucket keys from sorted sets of shingle hashes."""

    def __init__(self, banding: Banding) -> None:
        self._bins = num_bins = math.prod(banding)
        self._bin_starts = np.array(
            [(i << 64) // num_bins - (1 << 63) for i in range(num_bins)], np.int64
        )
        self._band_weights = (
            generate_odd_numbers("band", num_bins).view(np.int64).reshape(banding)
        )

        # Entry [source_bin, bin] is `attempt * num_bins + source_bin`, where `attempt` is the
        # position of `source_bin` in the bin's probe sequence. Every bin probes itself first.
        random_keys = generate_odd_numbers("probe", num_bins * num_bins).reshape(
            num_bins, num_bins
        )
        np.fill_diagonal(random_keys, 0)
        probes = (
            random_keys.argsort(axis=0).argsort(axis=0) * num_bins
            + np.arange(num_bins)[:, None]
        )
        self._probes = probes.astype(np.min_scalar_type(probes.max()))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature, with one shingle hash per bin. `shingles` must not be empty."""
        bin_offsets = shingles.searchsorted(self._bin_starts)
        is_non_empty = bin_offsets < np.concatenate((bin_offsets[1:], [len(shingles)]))
        source_bins = self._probes[is_non_empty].min(axis=0) % self._bins
        return shingles[bin_offsets[source_bins]]

    def sketch(
        self, shingles: np.ndarray
    ) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return a row matching `SKETCH_SCHEMA`. An empty set has no fingerprint or buckets."""
        if not len(shingles):
            return 0, None, None
        bands = self.signature(shingles).reshape(self._band_weights.shape)
        buckets = (bands * self._band_weights).sum(axis=1)
        return len(shingles), xxh3_128_digest(shingles.tobytes()), buckets
