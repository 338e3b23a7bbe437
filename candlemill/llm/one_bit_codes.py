"""Binary vector quantization (one bit per dimension), with distance estimates and error bounds.

See Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound for
Approximate Nearest Neighbor Search" (2024).
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

_QUERY_BITS = 4


class OneBitCodes(NamedTuple):
    """Packed sign bits of centred, rotated vectors, with two correction factors per vector.

    ``radius`` is the vector's distance from the centre, and ``alignment`` is the cosine similarity
    between its direction and its sign vector.
    """

    bits: np.ndarray
    radius: np.ndarray
    alignment: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    """Centres and randomly rotates vectors so their signs are equally informative in any direction."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, seed: int = 0) -> Self:
        """Create a quantizer with the given centre and a uniformly random rotation."""
        gaussian = np.random.default_rng(seed).standard_normal(
            (len(centre), len(centre))
        )
        rotation, upper_triangular = np.linalg.qr(gaussian)
        return cls(centre, rotation * np.sign(np.diag(upper_triangular)))

    def encode(self, vectors: np.ndarray) -> OneBitCodes:
        """Quantize each row of ``vectors`` to one bit per dimension."""
        directions, radius = self._directions(vectors)
        alignment = np.abs(directions).sum(axis=1) / np.sqrt(len(self.centre))
        alignment[radius == 0] = 1
        return OneBitCodes(_pack_bits(directions > 0), radius, alignment.clip(max=1))

    def squared_distances(
        self, codes: OneBitCodes, query: np.ndarray, z_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate each code's squared distance to ``query``, with a lower confidence bound.

        The bound is ``z_score`` standard errors below the estimate. The query is quantized to four
        bits per dimension, so an inner product takes five popcounts.
        """
        (direction,), (radius,) = self._directions(query[None])
        min_value = direction.min()
        step = np.ptp(direction) / (2**_QUERY_BITS - 1)
        levels = np.rint((direction - min_value) / (step or 1)).astype(int)
        bit_planes = _pack_bits((levels >> np.arange(_QUERY_BITS)[:, None]) & 1)
        masked_sum = min_value * np.bitwise_count(codes.bits).sum(axis=1)
        for bit_index, plane in enumerate(bit_planes):
            masked_sum += (
                step * 2**bit_index * np.bitwise_count(codes.bits & plane).sum(axis=1)
            )

        dim = len(query)
        inner_product = (2 * masked_sum - (min_value + step * levels).sum()) / np.sqrt(
            dim
        )
        variance = (1 - codes.alignment**2) / max(dim - 1, 1) + step**2 / 12
        scale = 2 * radius * codes.radius / codes.alignment
        estimate = codes.radius**2 + radius**2 - scale * inner_product
        return estimate, estimate - scale * (z_score * np.sqrt(variance) + 1e-9)

    def _directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rotated = (vectors - self.centre) @ self.rotation
        radius = np.linalg.norm(rotated, axis=1)
        return rotated / np.where(radius > 0, radius, 1)[:, None], radius


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into 64-bit words."""
    return np.packbits(np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)]), axis=1).view(
        np.uint64
    )
