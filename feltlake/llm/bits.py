"""Bitmasks for Hamming distance search."""

from __future__ import annotations

from itertools import combinations


def generate_flip_masks(n_bits: int, radius: int) -> list[int]:
    """Return all signed 64-bit masks with at most ``radius`` of the lowest ``n_bits`` bits set."""
    bit_values = [-(1 << bit) if bit == 63 else 1 << bit for bit in range(n_bits)]
    return [
        sum(flipped_bits)
        for n_flips in range(radius + 1)
        for flipped_bits in combinations(bit_values, n_flips)
    ]
