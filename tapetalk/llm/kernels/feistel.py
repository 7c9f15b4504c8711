"""Keyed permutations of integer ranges (Black and Rogaway, *Ciphers with Arbitrary Finite Domains*, 2002)."""

import hashlib
import math
from collections.abc import Sequence

ROUNDS = 10


class FeistelPermutation:
    """A pseudorandom permutation of ``range(size)``. Each ``key`` and ``tweak`` pair selects an independent one."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self.size = size
        self.side = math.isqrt(size - 1) + 1
        self.round_hash = hashlib.blake2b(
            f"{tweak}:{size}:".encode(), key=hashlib.sha256(key).digest()
        )

    def shift(self, value: int, steps: int) -> int:
        """Shift ``value`` cyclically by ``steps`` in permuted order. One step has no fixed points if ``size > 1``."""
        return self._walk(
            (self._walk(value, forward=True) + steps) % self.size, forward=False
        )

    def _walk(self, value: int, forward: bool) -> int:
        """Cycle-walk: apply the Feistel network over a slightly larger square domain until the result is in range."""
        while True:
            halves = list(divmod(value, self.side))
            for round_idx in range(ROUNDS) if forward else reversed(range(ROUNDS)):
                hasher = self.round_hash.copy()
                hasher.update(f"{round_idx}:{halves[1 - round_idx % 2]}".encode())
                delta = int.from_bytes(hasher.digest())
                halves[round_idx % 2] = (
                    halves[round_idx % 2] + (delta if forward else -delta)
                ) % self.side
            value = halves[0] * self.side + halves[1]
            if value < self.size:
                return value


class FormatPreservingShifter:
    """Shifts a value by ``steps`` in a keyed permutation of all values with the same format."""

    def __init__(self, key: bytes, steps: int):
        self.key, self.steps = key, steps

    def __call__(
        self, tweak: str, symbols: Sequence, alphabets: Sequence[Sequence]
    ) -> list:
        """Return replacement symbols from the same ``alphabets``. Each one depends on all input symbols."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = FeistelPermutation(
            self.key, tweak, math.prod(map(len, alphabets))
        ).shift(value, self.steps)
        shifted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            shifted.append(alphabet[index])
        return shifted[::-1]
