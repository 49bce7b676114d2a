"""Keyed, format-preserving permutations implemented with Spark built-in functions only."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.text import let

_ROUNDS = 10


def permute(digits: Column, radices: Column, key: Column) -> Column:
    """Apply a keyed bijection to an array of mixed-radix digits, each less than its radix.

    Uses a Feistel network whose halves are the odd and even positions. Each round adds to one half
    an offset derived from the SHA-256 of the key and the other half, so every round is invertible.
    """

    def apply_round(state: Column, round_num: Column) -> Column:
        def mix_digest(digest: Column) -> Column:
            def shift_digit(digit: Column, index: Column) -> Column:
                shifted = (
                    digit + F.pmod(F.xxhash64(digest, index), radices[index])
                ) % radices[index]
                return F.when(
                    (index + round_num) % 2 == 0, shifted.cast("int")
                ).otherwise(digit)

            return F.transform(state, shift_digit)

        fixed_half = F.filter(state, lambda _, index: (index + round_num) % 2 == 1)
        message = F.concat_ws(
            "|", key, round_num, F.size(state), fixed_half.cast("array<string>")
        )
        return let(F.sha2(message, 256), mix_digest)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_ROUNDS)), digits.cast("array<int>"), apply_round
    )


def permute_digits(digits: Column, key: Column) -> Column:
    """Map a string of decimal digits to another of the same length."""
    radices = F.array_repeat(F.lit(10), F.length(digits))
    return F.array_join(permute(F.split(digits, ""), radices, key), "")


def permute_characters(text: Column, alphabets: Sequence[str], key: Column) -> Column:
    """Replace each character with one from its alphabet. Characters in no alphabet are unchanged."""
    characters = F.split(text, "")

    def find_alphabet(char: Column) -> Column:
        matches = F.filter(
            F.lit(list(alphabets)), lambda alphabet: alphabet.contains(char)
        )
        return F.coalesce(F.get(matches, 0), char)

    def substitute_characters(char_alphabets: Column) -> Column:
        digits = F.zip_with(
            characters,
            char_alphabets,
            lambda char, alphabet: F.position(char, alphabet) - 1,
        )
        radices = F.transform(char_alphabets, lambda alphabet: F.length(alphabet))
        permuted = let(radices, lambda radices: permute(digits, radices, key))
        new_chars = F.zip_with(
            permuted,
            char_alphabets,
            lambda digit, alphabet: F.substring(alphabet, digit + 1, 1),
        )
        return F.array_join(new_chars, "")

    return let(F.transform(characters, find_alphabet), substitute_characters)
