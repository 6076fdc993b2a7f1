"""Keyed permutations of any finite range, using a Feistel network with cycle walking.

The construction follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from hashlib import blake2b
from math import isqrt, prod
from typing import TypeVar

ROUNDS = 10

T = TypeVar("T")


@dataclass(frozen=True)
class KeyedPermutation:
    """Shift a value by `step` positions along a key-derived cycle over its entire domain.

    As a result, no value maps to itself, and negating `step` inverts the mapping.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute `range(size)`, independently for each tweak. Supports sizes up to 2**900."""
        derived_key = blake2b(self.key).digest()
        network = _FeistelNetwork(
            blake2b(f"{size}:{tweak}:".encode(), key=derived_key), size
        )
        return network.walk((network.walk(value, 1) + self.step) % size, -1)

    def choices(
        self, values: Sequence[T], domains: Sequence[Sequence[T]], tweak: str
    ) -> list[T]:
        """Permute `values` within the Cartesian product of `domains`."""
        rank = 0
        for value, domain in zip(values, domains, strict=True):
            rank = rank * len(domain) + domain.index(value)
        rank = self.number(rank, prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]


class _FeistelNetwork:
    """A balanced Feistel network over the smallest square domain containing `range(size)`."""

    def __init__(self, keyed_hash: blake2b, size: int) -> None:
        self._keyed_hash = keyed_hash
        self._size = size
        self._side = isqrt(size - 1) + 1

    def walk(self, value: int, direction: int) -> int:
        """Encrypt (1) or decrypt (-1) repeatedly until the result is in range (cycle walking)."""
        while True:
            halves = list(divmod(value, self._side))
            for round_index in range(ROUNDS)[::direction]:
                target = round_index % 2
                mask = self._round_function(round_index, halves[1 - target])
                halves[target] = (halves[target] + direction * mask) % self._side
            value = halves[0] * self._side + halves[1]
            if value < self._size:
                return value

    def _round_function(self, round_index: int, half: int) -> int:
        hasher = self._keyed_hash.copy()
        hasher.update(b"%d:%d" % (round_index, half))
        return int.from_bytes(hasher.digest(), "big")
