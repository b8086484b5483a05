"""Keyed, reversible, format-preserving permutations built from native Spark expressions.

The Feistel network follows FFX with character-wise addition (Bellare, Rogaway and Spies, 2010),
using truncated SHA-256 as its round function. It is not a certified FF1 implementation.
"""

import json
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache
from itertools import groupby
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

N_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), body)[0]


def characters(text: Column) -> Column:
    """Split a string into an array of characters."""
    return F.regexp_extract_all(text, F.lit("."), 0)


def interleave(parts: Column, values: Column) -> Column:
    """Join the ``parts`` produced by ``split`` into a string, inserting ``values`` between them."""
    return F.array_join(
        F.zip_with(parts, values, lambda part, val: F.concat_ws("", part, val)), ""
    )


@dataclass(frozen=True)
class Cipher:
    """A Feistel cipher keyed by ``key``. Set ``inverse`` to decrypt."""

    key: Column
    inverse: bool = False

    def tweaked(self, tweak: Column) -> Self:
        """Derive an independent cipher for each value of ``tweak``."""
        return replace(self, key=F.concat_ws("|", self.key, tweak))

    def permute(self, digits: Column, radices: Column) -> Column:
        """Encrypt or decrypt an array of digits, each less than the radix at its position.

        The even and odd positions form the two halves of the Feistel network. Each round adds a
        keyed hash of one half to the other; decryption subtracts it.
        """
        rounds = list(range(N_ROUNDS))[:: -1 if self.inverse else 1]

        def apply_round(state: Column, round_idx: Column) -> Column:
            fixed_half = F.filter(state, lambda _, pos: (pos + round_idx) % 2 == 1)
            context = F.concat_ws(
                "|", self.key, round_idx, fixed_half.cast("string"), F.size(state)
            )

            def shift_digit(seed: Column, digit: Column, pos: Column) -> Column:
                digest = F.sha2(F.concat_ws("|", seed, pos), 256)
                shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
                shifted = F.pmod(
                    digit - shift if self.inverse else digit + shift, radices[pos]
                )
                return F.when((pos + round_idx) % 2 == 0, shifted).otherwise(digit)

            return let(
                context,
                lambda seed: F.transform(state, lambda d, i: shift_digit(seed, d, i)),
            )

        return F.aggregate(F.lit(rounds), digits.cast("array<long>"), apply_round)

    def scramble(self, text: Column, any_script: bool = False) -> Column:
        """Encrypt or decrypt ASCII digits and letters, preserving character class and case.

        Other characters are left unchanged and do not affect the result, so values stay linkable
        across differences in formatting and case. With ``any_script``, each non-ASCII letter is
        also permuted within its Unicode letter range.
        """
        pattern = r"[\p{L}\d]" if any_script else "[A-Za-z0-9]"

        def encode_char(code: Column) -> Column:
            alphabet = _ascii_alphabet(code)
            if any_script:
                alphabet = F.when(code < 128, alphabet).otherwise(
                    _unicode_alphabet(code)
                )
            return let(alphabet, lambda a: a.withField("digit", code - a["first"]))

        def decode_char(symbol: Column, digit: Column) -> Column:
            return F.decode(
                F.unhex(F.lpad(F.hex(symbol["first"] + digit), 8, "0")), "UTF-32"
            )

        def permute_text(symbols: Column) -> Column:
            digits = let(
                symbols["size"], lambda radices: self.permute(symbols["digit"], radices)
            )
            return interleave(
                F.split(text, pattern), F.zip_with(symbols, digits, decode_char)
            )

        code_points = F.transform(
            F.regexp_extract_all(text, F.lit(pattern), 0), F.ascii
        )
        return let(F.transform(code_points, encode_char), permute_text)


def _make_alphabet(first: Column | int, size: int) -> Column:
    return F.struct(F.lit(first).alias("first"), F.lit(size).alias("size"))


def _ascii_alphabet(code: Column) -> Column:
    lowercase, uppercase = (_make_alphabet(ord(first), 26) for first in "aA")
    letters = F.when(code >= ord("a"), lowercase).when(code >= ord("A"), uppercase)
    return letters.otherwise(_make_alphabet(ord("0"), 10))


def _unicode_alphabet(code: Column) -> Column:
    ranges = F.from_json(
        F.lit(_build_letter_ranges_json()), "array<struct<first: int, size: int>>"
    )
    matching_ranges = F.filter(
        ranges, lambda r: (code - r["first"]).between(0, r["size"] - 1)
    )
    return F.coalesce(F.get(matching_ranges, 0), _make_alphabet(code, 1))


@cache
def _build_letter_ranges_json() -> str:
    """Return the contiguous ranges of same-case non-ASCII letters as JSON.

    Alternating uppercase and lowercase letters are merged into one range. Unicode is pinned to
    version 3.2 to keep pseudonyms stable; letters added in later versions are left unchanged.
    """
    ranges, is_mixed = [], False
    by_category = groupby(
        range(128, 0x30000), lambda code: unicodedata.ucd_3_2_0.category(chr(code))
    )
    for codes in (
        list(codes) for category, codes in by_category if category.startswith("L")
    ):
        is_short = len(codes) < 4
        if (
            is_short
            and is_mixed
            and ranges[-1]["first"] + ranges[-1]["size"] == codes[0]
        ):
            ranges[-1]["size"] += len(codes)
        else:
            ranges.append({"first": codes[0], "size": len(codes)})
        is_mixed = is_short
    return json.dumps(ranges, separators=(",", ":"))
