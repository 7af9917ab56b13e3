"""Spherical-cap filters from random product codes.

A filter is a direction, and a unit vector passes it if their inner product exceeds a threshold.
As in Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching" (2016), the
directions are the Cartesian product of a few small subcodes. A vector's matching filters can then
be list-decoded from its inner products with the subcodes, without scanning every filter.
"""

import math
from dataclasses import dataclass

import numpy as np

from dockwatch.llm.arrays import sizes_to_offsets, concat_ranges

_DIRECTIONS_PER_VECTOR = 2000
_FILTERS_PER_CODE = 1.0
_MAX_SUBCODE_WORDS = 512
# Lower dimensions are padded, since their subcodes would have too few distinct codewords.
_MIN_DIMENSION = 48
_TRIAL_PAIRS = 4000


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes, each with its own split of the rotated coordinates.

    ``splits`` is indexed by (code, block, coordinate); ``subcodes`` adds a final codeword axis.
    """

    rotation: np.ndarray
    splits: np.ndarray
    subcodes: np.ndarray
    threshold: float

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the filters each unit vector passes, as a flat array and offsets."""
        rotated = self._rotated(unit_vectors.astype(np.float32))
        matches = [
            self._decode(rotated, code_index)
            for code_index in range(len(self.subcodes))
        ]
        vector_indices, filter_ids = map(np.concatenate, zip(*matches))
        offsets = sizes_to_offsets(
            np.bincount(vector_indices, minlength=len(unit_vectors))
        )
        return filter_ids[np.argsort(vector_indices, kind="stable")], offsets

    def _rotated(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate the vectors, or randomly project them if they have too many dimensions.

        Random projection approximately preserves angles.
        """
        input_dim = unit_vectors.shape[1]
        dimension = len(self.rotation)
        if input_dim <= dimension:
            return unit_vectors @ self.rotation[:input_dim]
        projection = np.random.default_rng(input_dim).standard_normal(
            (input_dim, dimension), np.float32
        )
        projected = unit_vectors @ projection
        return projected / np.linalg.norm(projected, axis=1, keepdims=True)

    def _decode(
        self, rotated: np.ndarray, code_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode one code block by block, pruning prefixes that cannot reach the threshold."""
        blocks = zip(self.splits[code_index], self.subcodes[code_index])
        scores = [rotated.take(split, axis=1) @ subcode for split, subcode in blocks]
        max_scores = [block_scores.max(axis=1) for block_scores in scores]
        slack = sum(max_scores) - np.float32(self.threshold)
        candidates = np.flatnonzero(slack >= 0)
        indices = np.arange(len(candidates))
        remaining_slack = slack[candidates]
        filter_ids = np.full(len(candidates), code_index, np.int64)
        for block_scores, block_max in zip(scores, max_scores):
            losses = block_max[candidates, None] - block_scores[candidates]
            rows, codewords = np.nonzero(losses <= slack[candidates, None])
            offsets = np.searchsorted(rows, np.arange(len(candidates) + 1))
            branch_counts = np.diff(offsets)[indices]
            codewords = codewords[concat_ranges(offsets[indices], branch_counts)]
            indices = indices.repeat(branch_counts)
            remaining_slack = (
                remaining_slack.repeat(branch_counts) - losses[indices, codewords]
            )
            filter_ids = (
                filter_ids.repeat(branch_counts) * block_scores.shape[1] + codewords
            )
            indices = indices[remaining_slack >= 0]
            filter_ids = filter_ids[remaining_slack >= 0]
            remaining_slack = remaining_slack[remaining_slack >= 0]
        return candidates[indices], filter_ids


def design_filters(
    dimension: int, vectors: int, min_cosine: float, recall: float, seed: int = 0
) -> CapFilters:
    """Build filters in which a pair at exactly ``min_cosine`` collides with probability ``recall``.

    The number of directions scales with ``vectors``, so unrelated vectors rarely collide. The
    number of codes is calibrated on random pairs; the rotation makes this valid for any data.
    """
    rng = np.random.default_rng(seed)
    num_directions = _DIRECTIONS_PER_VECTOR * max(vectors, 1)
    num_blocks = math.ceil(math.log(num_directions, _MAX_SUBCODE_WORDS))
    num_codewords = math.ceil(num_directions ** (1 / num_blocks))
    padded_dim = num_blocks * math.ceil(max(dimension, _MIN_DIMENSION) / num_blocks)
    rotation = np.linalg.qr(rng.standard_normal((padded_dim, padded_dim)))[0].astype(
        np.float32
    )
    threshold = _cap_threshold(
        padded_dim, _FILTERS_PER_CODE / num_codewords**num_blocks
    )

    def sample_filters(num_codes: int) -> CapFilters:
        splits = np.array(
            [
                rng.permutation(padded_dim).reshape(num_blocks, -1)
                for _ in range(num_codes)
            ]
        )
        subcodes = rng.standard_normal((*splits.shape, num_codewords), np.float32)
        subcodes /= np.linalg.norm(subcodes, axis=2, keepdims=True) * math.sqrt(
            num_blocks
        )
        return CapFilters(rotation, splits, subcodes, threshold)

    collision_probability = _estimate_collision_probability(
        sample_filters(1), min_cosine, rng
    )
    return sample_filters(
        math.ceil(math.log1p(-recall) / math.log1p(-collision_probability))
    )


def _cap_threshold(dimension: int, area_fraction: float) -> float:
    """Return the inner-product threshold whose cap covers ``area_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)
    area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(heights[np.searchsorted(area, area_fraction * area[-1])])


def _estimate_collision_probability(
    filters: CapFilters, cosine: float, rng: np.random.Generator
) -> float:
    planes = np.linalg.qr(
        rng.standard_normal((_TRIAL_PAIRS, len(filters.rotation), 2))
    )[0]
    postings = []
    for angle in (0, math.acos(cosine)):
        filter_ids, offsets = filters.decode(
            planes @ [math.cos(angle), math.sin(angle)]
        )
        postings.append(
            set(zip(np.arange(_TRIAL_PAIRS).repeat(np.diff(offsets)), filter_ids))
        )
    colliding_pairs = {pair for pair, _ in postings[0] & postings[1]}
    if len(colliding_pairs) < 10:
        raise ValueError(
            f"a cosine of {cosine} is too low for a search for near duplicates"
        )
    return len(colliding_pairs) / _TRIAL_PAIRS
