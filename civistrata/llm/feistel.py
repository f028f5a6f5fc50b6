"""A keyed permutation over an arbitrary integer range, used for format-preserving pseudonymisation.

A Feistel network permutes the smallest square domain that covers the range. Out-of-range results are permuted again
until they fall within the range (cycle walking: Black and Rogaway, 2002).
"""

from dataclasses import dataclass, field, replace
from hashlib import blake2b
from math import isqrt

ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """A family of permutations derived from a secret ``key``, one per label and domain size."""

    key: bytes = field(repr=False)
    step: int = 1

    @classmethod
    def from_secret(cls, secret: str | bytes) -> "Permutation":
        """Derive a permutation family from a non-empty secret of any length."""
        if not secret:
            raise ValueError("pseudonyms need a secret")
        return cls(
            blake2b(secret.encode() if isinstance(secret, str) else secret).digest()
        )

    def inverse(self) -> "Permutation":
        """Return the family of inverse permutations."""
        return replace(self, step=-self.step)

    def __call__(self, label: str, number: int, domain_size: int) -> int:
        """Permute ``number`` within ``range(domain_size)``, for domain sizes below 2**768.

        Each number maps to its neighbour in a secret cyclic order, so there are no fixed points unless the size is 1.
        """
        keyed_hasher = blake2b(f"{label}|{domain_size}|".encode(), key=self.key)
        modulus = isqrt(domain_size - 1) + 1

        def compute_round_hash(round_number: int, half: int) -> int:
            hasher = keyed_hasher.copy()
            hasher.update(b"%d|%d" % (round_number, half))
            return int.from_bytes(hasher.digest(), "big")

        def encrypt(value: int) -> int:
            left, right = divmod(value, modulus)
            for round_number in range(ROUNDS):
                left, right = (
                    right,
                    (left + compute_round_hash(round_number, right)) % modulus,
                )
            return left * modulus + right

        def decrypt(value: int) -> int:
            left, right = divmod(value, modulus)
            for round_number in reversed(range(ROUNDS)):
                left, right = (
                    right - compute_round_hash(round_number, left)
                ) % modulus, left
            return left * modulus + right

        position = encrypt(number)
        while position >= domain_size:
            position = encrypt(position)
        permuted = decrypt((position + self.step) % domain_size)
        while permuted >= domain_size:
            permuted = decrypt(permuted)
        return permuted
