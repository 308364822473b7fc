"""Euclidean p-stable locality-sensitive hashing (LSH) of unit vectors (Datar et al., 2004).

For unit vectors, a cosine similarity of c equals a Euclidean distance of ``sqrt(2 - 2c)``. Gaussian
projections, randomly offset and quantised, therefore tend to collide for similar vectors. Each hash
table buckets the vectors by a few such projections.
"""

import math
from dataclasses import dataclass

import numpy as np

from logflow.llm.arrays import mix64

# Bucket width as a multiple of the search radius (the maximum distance between matching vectors).
_BUCKET_WIDTH_IN_RADII = 4
_MIN_PROJECTIONS = 8
# Lower bound on the assumed non-neighbor distance, in radii. Separating closer vectors takes too many projections.
_MIN_NON_NEIGHBOR_RADII = 3


@dataclass(frozen=True)
class HashTables:
    """A family of quantised random projections. Every task derives the same projections from the seed."""

    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def sized_for(
        cls,
        max_collision_rate: float,
        mean_cosine: float,
        min_cosine: float,
        recall: float,
        seed: int,
    ) -> "HashTables":
        """Size the tables to find a pair at exactly ``min_cosine`` with probability ``recall``.

        Unrelated vectors are assumed to have similarity ``mean_cosine``. ``max_collision_rate`` bounds
        the fraction of them that share a given vector's bucket.
        """
        radius = math.sqrt(2 - 2 * min_cosine)
        width = _BUCKET_WIDTH_IN_RADII * radius
        non_neighbor_distance = math.sqrt(
            max(2 - 2 * mean_cosine, (_MIN_NON_NEIGHBOR_RADII * radius) ** 2)
        )
        required_projections = math.log(
            max_collision_rate, _collision_probability(width / non_neighbor_distance)
        )
        projections = max(_MIN_PROJECTIONS, math.ceil(required_projections))
        tables = math.ceil(
            math.log1p(-recall)
            / math.log1p(-_collision_probability(_BUCKET_WIDTH_IN_RADII) ** projections)
        )
        return cls(tables, projections, width, seed)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys as an array of shape (vectors, tables)."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        shape = (self.tables, self.projections)
        directions = (
            rng.standard_normal((unit_vectors.shape[1], math.prod(shape))) / self.width
        )
        bins = np.floor(
            (unit_vectors @ directions).reshape(len(unit_vectors), *shape)
            + rng.random(shape)
        ).astype(np.int64)
        multipliers = rng.integers(1 << 63, size=shape)
        salts = rng.integers(1 << 63, size=self.tables)
        return mix64(((bins * multipliers).sum(axis=2) + salts).view(np.uint64)).view(
            np.int64
        )


def _collision_probability(width_over_distance: float) -> float:
    """Return the probability that a single projection maps two vectors to the same bin."""
    ratio = width_over_distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )
