"""Keyed permutations of an integer range, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

FEISTEL_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A family of keyed permutations, one per domain name and size. Set ``backward`` to apply the inverses."""

    key: bytes
    backward: bool = False

    def apply(
        self,
        domain: str,
        size: int,
        value: int,
        is_allowed: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute an allowed ``value`` within the integers in ``[0, size)`` that satisfy ``is_allowed``.

        The network defines a key-dependent cyclic order, and each value maps to the next allowed value in it. The
        permutation therefore has no fixed points, provided that at least two values are allowed.
        """
        subkey = hashlib.sha256(self.key).digest() + f"{domain}/{size:x}".encode()
        position = _cycle_walk(subkey, size, value, 1)
        while True:
            position = (position + (-1 if self.backward else 1)) % size
            if is_allowed(candidate := _cycle_walk(subkey, size, position, -1)):
                return candidate


def _cycle_walk(subkey: bytes, size: int, value: int, direction: int) -> int:
    """Apply the network forward (1) or backward (-1) on a square domain until the result is below ``size``."""
    modulus = isqrt(size - 1) + 1
    digest_size = modulus.bit_length() // 8 + 9
    while True:
        halves = list(divmod(value, modulus))
        for round_index in range(FEISTEL_ROUNDS)[::direction]:
            digest = hashlib.shake_256(
                b"%b/%x/%x" % (subkey, round_index, halves[1 - round_index % 2])
            ).digest(digest_size)
            halves[round_index % 2] = (
                halves[round_index % 2] + direction * int.from_bytes(digest)
            ) % modulus
        value = halves[0] * modulus + halves[1]
        if value < size:
            return value
