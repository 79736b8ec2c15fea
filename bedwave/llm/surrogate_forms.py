"""Spark SQL expressions that generate keyed, format-preserving surrogates."""

import hmac
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bedwave.llm.entities import GENDERED_ENDING, KEY_PREFIX, NamePools, country_code

# Consonants and vowels used to generate surrogates, by script. They cannot form a gendered suffix,
# so a generated stem is never mistaken for a shorter stem plus a suffix.
_LETTERS = {
    r"\p{IsCyrillic}": ("бгдзклмпрстфхш", "аеиоу"),
    r"\p{IsGreek}": ("βγδζθκλμνπρτφχ", "ει"),
    r"\p{L}": ("bcdfghjklmnprstvwz", "aeiou"),
}

# Lengthen a surrogate by one character per this many collisions, in case its format is exhausted.
_TRIES_PER_LENGTH = 4


def given_name_surrogates(name_pools: NamePools, key: str) -> dict[str, str]:
    """Map each name one-to-one to another in its pool, using a keyed cyclic permutation."""
    all_names = [name for pool in name_pools.values() for name in pool]
    if len(set(all_names)) < len(all_names) or any(
        len(pool) < 2 for pool in name_pools.values()
    ):
        raise ValueError(
            "each pool needs two or more names, and no name may be listed twice"
        )
    surrogates = {}
    for pool in name_pools.values():
        cycle = sorted(
            pool, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        surrogates |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    return surrogates


def _map_characters(
    text: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    return F.array_join(F.transform(characters, replace), "")


def _pick_character(alphabet: Column, seed: Column, pos: Column) -> Column:
    return F.substr(
        alphabet, F.pmod(F.xxhash64(seed, pos), F.length(alphabet)) + 1, F.lit(1)
    )


def _script_alphabet(sample: Column, use_vowels: Column) -> Column:
    """Return the vowels or consonants of the sample's script, or null if it has no letters."""
    return F.coalesce(
        *(
            F.when(
                sample.rlike(script), F.when(use_vowels, vowels).otherwise(consonants)
            )
            for script, (consonants, vowels) in _LETTERS.items()
        )
    )


def _match_case(reference: Column, letter: Column) -> Column:
    return F.when(reference != F.lower(reference), F.upper(letter)).otherwise(letter)


def _randomize_characters(value: Column, seed: Column, is_hex: Column) -> Column:
    """Randomize digits and letters, preserving character class, script, case and separators."""

    def randomize_char(char: Column, pos: Column) -> Column:
        alphabet = (
            F.when(
                char.rlike(r"\d"), F.when(pos == 0, "23456789").otherwise(string.digits)
            )
            .when(is_hex & (char != ":"), "abcdef")
            .otherwise(_script_alphabet(char, char.rlike("(?iu)[aeiouаеиоуαειο]")))
        )
        return F.coalesce(_match_case(char, _pick_character(alphabet, seed, pos)), char)

    return _map_characters(value, randomize_char)


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, pos: Column) -> Column:
        doubled = F.translate(digit, string.digits, "0246813579")
        return F.when(pos % 2 == 1, doubled).otherwise(digit)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term.cast("int"))


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(acc: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (acc * F.when(number > 9, 100).otherwise(10) + number) % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def build_surrogate_steps(key: str, attempt: int) -> list[dict[str, Column]]:
    """Return ordered ``withColumns`` steps deriving ``surrogate`` from ``kind`` and ``value``."""
    kind = F.col("kind")
    value = F.col("value")
    seed = F.col("seed")
    start = F.col("start")
    middle = F.col("middle")
    end = F.col("end")
    prefix = (
        F.when(kind == "key", F.regexp_extract(value, f"^{KEY_PREFIX}", 0))
        .when(kind == "card", F.left(value, F.lit(1)))
        .when(kind == "iban", F.left(value, F.lit(4)))
        .otherwise("")
    )
    suffix = F.when(kind == "email", F.regexp_extract(value, r"\.[^.]+$", 0)).otherwise(
        ""
    )
    body = F.substr(
        value, F.length(start) + 1, F.length(value) - F.length(F.concat(start, end))
    )
    padded_body = F.concat(body, F.lit("0" * (attempt // _TRIES_PER_LENGTH)))

    payload = F.concat(start, F.substr(middle, F.lit(2)))
    check_digit = F.pmod(
        _luhn_sum(value) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
    )
    octets = (
        F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(254 if i else 223)) + 1
        for i in range(4)
    )
    stem = _map_characters(
        F.repeat(F.lit("x"), F.greatest(F.length(value), F.lit(4)) + attempt),
        lambda _, pos: _pick_character(
            _script_alphabet(value, pos % 2 == 1), seed, pos
        ),
    )
    surrogate = (
        F.when(kind == "surname", stem)
        .when(kind == "ipv4", F.concat_ws(".", *octets))
        .when(kind == "card", F.concat(payload, check_digit.cast("string")))
        .when(kind == "iban", _build_iban(F.left(value, F.lit(2)), middle))
        .otherwise(F.concat(start, middle, end))
    )
    inner_hash = F.sha2(F.concat_ws("\n", F.lit(key), F.lit(attempt), kind, value), 256)
    return [
        {
            "seed": F.sha2(F.concat(F.lit(key), inner_hash), 256),
            "start": prefix,
            "end": suffix,
            "hexadecimal": value.rlike(r"^[\p{XDigit}:]+$"),
        },
        {"middle": _randomize_characters(padded_body, seed, F.col("hexadecimal"))},
        {"surrogate": surrogate},
    ]


def format_like_mention(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the mention's separators, case, country code and suffix to a canonical surrogate."""
    phone_prefix = F.when(kind == "phone", country_code(mention)).otherwise("")
    template = F.substr(mention, F.length(phone_prefix) + 1)

    def count_word_chars(text: Column) -> Column:
        return F.regexp_count(text, F.lit(r"\w"))

    def substitute_char(char: Column, pos: Column) -> Column:
        replacement = F.substr(
            surrogate, count_word_chars(F.left(template, pos + 1)), F.lit(1)
        )
        return F.when(char.rlike(r"\w"), replacement).otherwise(char)

    def match_case(char: Column, pos: Column) -> Column:
        return _match_case(F.substr(mention, pos + 1, F.lit(1)), char)

    extra_chars = F.substr(surrogate, count_word_chars(template) + 1)
    formatted = F.concat(
        phone_prefix, _map_characters(template, substitute_char), extra_chars
    )
    surname = F.concat(
        F.initcap(surrogate), F.regexp_extract(mention, GENDERED_ENDING, 0)
    )
    return (
        F.when(kind.isin("phone", "card", "ssn", "iban"), formatted)
        .when(kind.isin("email", "ipv6"), _map_characters(surrogate, match_case))
        .when(kind == "surname", surname)
        .otherwise(surrogate)
    )
