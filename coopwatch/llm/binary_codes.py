"""One-bit vector quantization with error bounds (Gao and Long, "RaBitQ", SIGMOD 2024).

Each vector's residual from a centre is randomly rotated and quantized to its sign bits. The code's inner product
with a query, divided by its inner product with the vector it encodes, is an unbiased estimate of the true inner
product. The divisor also determines the estimate's standard deviation.
"""

from dataclasses import dataclass

import numpy as np

_MIN_BITS = 256
_ROTATION_STEPS = 3


def rotate(vectors: np.ndarray, n_dims: int, seed: int) -> np.ndarray:
    """Pad rows to ``n_dims`` and alternate random sign flips with Hartley transforms, preserving inner products."""
    rotated = np.pad(vectors, ((0, 0), (0, n_dims - vectors.shape[1])))
    for signs in np.random.default_rng([seed, n_dims]).choice(
        [-1.0, 1.0], (_ROTATION_STEPS, n_dims)
    ):
        spectrum = np.fft.fft(rotated * signs, norm="ortho")
        rotated = spectrum.real - spectrum.imag
    return rotated


@dataclass(frozen=True)
class BinaryCodes:
    """Packed sign bits, with a per-vector scale factor, additive correction and error scale for the estimates."""

    bits: np.ndarray
    scale: np.ndarray
    shift: np.ndarray
    spread: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    centre: np.ndarray
    seed: int

    @property
    def n_bits(self) -> int:
        return max(-(-len(self.centre) // 64) * 64, _MIN_BITS)

    def encode(self, vectors: np.ndarray) -> BinaryCodes:
        residuals = vectors - self.centre
        rotated = rotate(residuals, self.n_bits, self.seed)
        squared_norms = np.square(residuals).sum(axis=1)
        scale = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        error_scale = np.sqrt(
            np.maximum(self.n_bits * np.square(scale) - squared_norms, 0)
            / (self.n_bits - 1)
        )
        factors = (
            factor.astype(np.float32)
            for factor in (scale, residuals @ self.centre, error_scale)
        )
        return BinaryCodes(np.packbits(rotated > 0, axis=1), *factors)

    def estimate(
        self, codes: BinaryCodes, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the inner product of each encoded vector with each query, with a bound on its standard deviation."""
        rotated_residuals = rotate(
            queries - self.centre, self.n_bits, self.seed
        ).astype(np.float32)
        signs = np.unpackbits(codes.bits, axis=1) * np.float32(2) - 1
        estimates = (signs * codes.scale[:, None]) @ rotated_residuals.T
        estimates += codes.shift[:, None]
        estimates += (queries @ self.centre).astype(np.float32)
        return estimates, np.outer(
            codes.spread, np.linalg.norm(rotated_residuals, axis=1)
        )
