"""Keyed, format-preserving permutations of integer ranges and strings."""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

_NUM_ROUNDS = 10
# Lowercase letters of ASCII, Latin-1, Greek and Russian.
_LOWERCASE_ALPHABETS = (
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
_ALPHABETS = (
    string.digits,
    *_LOWERCASE_ALPHABETS,
    *map(str.upper, _LOWERCASE_ALPHABETS),
)
_ALPHABET_BY_CHAR = {char: alphabet for alphabet in _ALPHABETS for char in alphabet}


@dataclass(frozen=True, repr=False)
class FeistelCipher:
    """Keyed permutations. A ``direction`` of 1 encrypts, and -1 decrypts."""

    key: bytes
    direction: int = 1

    def permute(
        self,
        value: int,
        size: int,
        tweak: str,
        is_allowed: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Map an allowed integer below ``size`` to another. Each tweak has its own permutation.

        A Feistel network over a square domain covering the range defines a secret cyclic order,
        and each value maps to the next allowed one in that order. There are therefore no fixed
        points unless only one value is allowed.
        """
        modulus = math.isqrt(size - 1) + 1
        n_bytes = modulus.bit_length() // 8 + 9
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}:{size:x}:".encode()
        )

        def round_function(round_no: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(bytes([round_no]) + half.to_bytes(n_bytes))
            return int.from_bytes(state.digest(n_bytes))

        left, right = divmod(value, modulus)
        for round_no in range(_NUM_ROUNDS):
            left, right = right, (left + round_function(round_no, right)) % modulus
        position = left * modulus + right
        while True:
            position = (position + self.direction) % (modulus * modulus)
            left, right = divmod(position, modulus)
            for round_no in reversed(range(_NUM_ROUNDS)):
                left, right = (right - round_function(round_no, left)) % modulus, left
            value = left * modulus + right
            if value < size and is_allowed(value):
                return value

    def permute_fields(
        self,
        fields: Sequence,
        domains: Sequence[Sequence],
        tweak: str,
        is_allowed: Callable[[list], bool] = lambda _: True,
    ) -> list:
        """Permute fields within their ``domains`` by encoding them as one mixed-radix integer."""
        value, size = 0, 1
        for field, domain in zip(fields, domains):
            value = value * len(domain) + domain.index(field)
            size = size * len(domain)

        def decode(number: int) -> list:
            decoded = []
            for domain in reversed(domains):
                number, digit = divmod(number, len(domain))
                decoded.append(domain[digit])
            return decoded[::-1]

        return decode(
            self.permute(value, size, tweak, lambda number: is_allowed(decode(number)))
        )

    def permute_text(
        self, text: str, tweak: str, is_allowed: Callable[[str], bool] = lambda _: True
    ) -> str:
        """Permute digits and letters, preserving alphabet and case; keep other characters as is."""
        domains = [_ALPHABET_BY_CHAR.get(char, char) for char in text]
        chars = self.permute_fields(
            text, domains, tweak, lambda candidate: is_allowed("".join(candidate))
        )
        return "".join(chars)
