"""Column expressions that generate format-preserving surrogate values from a secret seed."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.llm.entities import SECRET_PREFIX
from earshot.llm.person_names import SCRIPTS, Script

# Each character is replaced using the alphabet of the first matching pattern.
ALPHABETS = {
    r"\p{N}": string.digits,
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρτυφχψω",
    r"\p{Lu}": string.ascii_uppercase,
    r"\p{L}": string.ascii_lowercase,
}
HEX_ALPHABETS = {r"\d": string.digits, "[a-f]": "abcdef", "[A-F]": "ABCDEF"}
# Entity kinds whose mentions may vary in case or in digit group separators, respectively.
CASE_INSENSITIVE_KINDS = ["email", "ipv6_address"]
DIGIT_GROUPED_KINDS = ["bank_account", "card", "national_id", "phone"]
# Widen the format after this many collisions, since its value space may be exhausted.
ATTEMPTS_BEFORE_WIDENING = 2


def keyed_seed(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``message``."""
    key_bytes = key.encode()
    padded_key = (
        hashlib.sha256(key_bytes).digest() if len(key_bytes) > 64 else key_bytes
    ).ljust(64, b"\0")
    inner, outer = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def generate_surrogate(
    kind: Column, entity: Column, gender: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a surrogate from ``seed`` in the same normalised form as ``entity``."""
    widening = F.floor(attempt / ATTEMPTS_BEFORE_WIDENING).cast("int")
    return (
        F.when(kind == "name", _generate_name(entity, gender, seed, widening))
        .when(kind == "email", _generate_email(entity, seed, widening))
        .when(kind == "ip_address", _generate_ipv4(entity, seed, widening))
        .when(kind == "ipv6_address", _generate_ipv6(entity, seed))
        .when(kind == "bank_account", _generate_bank_account(entity, seed))
        .when(kind == "card", _generate_card_number(entity, seed))
        .when(kind == "secret", _generate_secret(entity, seed))
        .otherwise(_randomize_chars(entity, seed))
    )


def match_mention_format(surrogate: Column, mention: Column, kind: Column) -> Column:
    """Format ``surrogate`` to match the case, separators and country code of ``mention``."""

    def match_case(letter: Column, original: Column) -> Column:
        return F.when(original != F.lower(original), F.upper(letter)).otherwise(letter)

    def substitute_char(character: Column, position: Column) -> Column:
        from_end = F.regexp_count(F.substr(mention, position + 1), F.lit(r"[A-Z\d]"))
        should_replace = character.rlike(r"[A-Z\d]") & (from_end <= F.length(surrogate))
        return F.when(
            should_replace, F.substr(surrogate, -from_end, F.lit(1))
        ).otherwise(character)

    characters = F.split(mention, "")
    return (
        F.when(kind == "name", F.initcap(surrogate))
        .when(
            kind.isin(CASE_INSENSITIVE_KINDS),
            _join_chars(F.zip_with(F.split(surrogate, ""), characters, match_case)),
        )
        .when(
            kind.isin(DIGIT_GROUPED_KINDS),
            _join_chars(F.transform(characters, substitute_char)),
        )
        .otherwise(surrogate)
    )


def _join_chars(characters: Column) -> Column:
    return F.array_join(characters, "")


def _seeded_index(seed: Column, salt: Column, count: Column) -> Column:
    return F.pmod(F.xxhash64(seed, salt), count).cast("int")


def _seeded_choice(choices: Sequence[str], seed: Column, salt: Column) -> Column:
    return F.split(F.lit(" ".join(choices)), " ")[
        _seeded_index(seed, salt, F.lit(len(choices)))
    ]


def _randomize_chars(
    value: Column, seed: Column, alphabets: dict[str, str] = ALPHABETS
) -> Column:
    def randomize_char(character: Column, position: Column) -> Column:
        candidates = (
            F.when(character.rlike(pattern), _seeded_choice(alphabet, seed, position))
            for pattern, alphabet in alphabets.items()
        )
        return F.coalesce(*candidates, character)

    return _join_chars(F.transform(F.split(value, ""), randomize_char))


def _generate_email(address: Column, seed: Column, widening: Column) -> Column:
    """Generate an email address, preserving the top-level domain."""
    template = F.concat(
        F.repeat(F.lit("a"), widening), F.regexp_extract(address, r"^(.*\.)", 1)
    )
    return F.concat(
        _randomize_chars(template, seed), F.substring_index(address, ".", -1)
    )


def _generate_ipv4(address: Column, seed: Column, widening: Column) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless the format is widened."""

    def generate_octet(original: Column, position: Column) -> Column:
        preserve_length = widening == 0
        low = F.when(
            preserve_length, F.lit([0, 10, 100])[F.length(original) - 1]
        ).otherwise(0)
        high = F.when(
            preserve_length, F.lit([10, 100, 256])[F.length(original) - 1]
        ).otherwise(256)
        return (low + _seeded_index(seed, position, high - low)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _generate_ipv6(address: Column, seed: Column) -> Column:
    """Generate an IPv6 address, preserving the first digit, which marks it as global."""
    suffix = _randomize_chars(F.substr(address, F.lit(2)), seed, HEX_ALPHABETS)
    return F.concat(F.left(address, F.lit(1)), suffix)


def _generate_bank_account(number: Column, seed: Column) -> Column:
    """Generate an IBAN with the original country code and valid mod-97 check digits."""

    def mod97_step(acc: Column, character: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(character, 36, 10)).cast("int") % 97

    country = F.left(number, F.lit(2))
    account = _randomize_chars(F.substr(number, F.lit(5)), seed)
    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), mod97_step
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, account)


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with the original first (network) digit and a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (2 - position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    middle = _randomize_chars(F.substr(number, F.lit(2), F.length(number) - 2), seed)
    payload = F.concat(F.left(number, F.lit(1)), middle)
    terms = F.transform(F.split(F.reverse(payload), ""), luhn_term)
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _generate_secret(secret: Column, seed: Column) -> Column:
    """Generate a secret, preserving any issuer prefix and hexadecimal format."""
    prefix = F.regexp_extract(secret, f"^({SECRET_PREFIX})", 1)
    suffix = F.substr(secret, F.length(prefix) + 1)
    hex_suffix = F.when(
        suffix.rlike(r"^\p{XDigit}+$"), _randomize_chars(suffix, seed, HEX_ALPHABETS)
    )
    return F.concat(prefix, hex_suffix.otherwise(_randomize_chars(suffix, seed)))


def _generate_name(
    name: Column, gender: Column, seed: Column, widening: Column
) -> Column:
    """Generate a given or family name of the same script and gender, falling back to Latin script."""
    by_script = {
        key: _generate_name_in_script(script, name, gender, seed, widening)
        for key, script in SCRIPTS.items()
    }
    latin, *non_latin = SCRIPTS
    candidates = [
        F.when(name.rlike(rf"^\p{{Is{script_name}}}"), by_script[script_name])
        for script_name in non_latin
    ]
    return F.coalesce(*candidates, by_script[latin])


def _generate_name_in_script(
    script: Script, name: Column, gender: Column, seed: Column, widening: Column
) -> Column:
    """Generate a name in ``script``, using the title-derived ``gender`` for unlisted given names."""
    syllables = [
        consonant + vowel for consonant in script.consonants for vowel in script.vowels
    ]
    female_names = script.female.lower().split()
    male_names = script.male.lower().split()
    resolved_gender = (
        F.when(name.isin(female_names), "female")
        .when(name.isin(male_names), "male")
        .otherwise(gender)
    )
    choice_salt = F.lit(-1)

    def synthesize_name(endings: str) -> Column:
        positions = F.sequence(F.lit(0), widening + 1)
        stem = _join_chars(
            F.transform(
                positions, lambda position: _seeded_choice(syllables, seed, position)
            )
        )
        return F.concat(stem, _seeded_choice(endings.split(), seed, choice_salt))

    def generate_given_name(known_names: Sequence[str], endings: str) -> Column:
        return F.when(
            widening == 0, _seeded_choice(known_names, seed, choice_salt)
        ).otherwise(synthesize_name(endings))

    candidates = [
        F.when(
            resolved_gender == "female",
            generate_given_name(female_names, script.female_endings),
        ),
        F.when(
            resolved_gender == "male",
            generate_given_name(male_names, script.male_endings),
        ),
    ]
    if script.female_family_ending:
        is_female = name.rlike(script.female_family_ending)
        candidates.append(
            F.when(is_female, synthesize_name(script.female_family_endings))
        )
    return F.coalesce(*candidates, synthesize_name(script.family_endings))
