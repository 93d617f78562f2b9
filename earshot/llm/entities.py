"""Regex patterns and column expressions to detect, classify and normalize PII mentions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.llm.person_names import (
    ACADEMIC_TITLES,
    GENDERED_TITLES,
    GIVEN_NAMES,
    TITLES,
)

BEGIN = r"(?<![\p{L}\p{N}])"
END = r"(?![\p{L}\p{N}])"
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
CAPITALISED_WORD = rf"\p{{Lu}}(?:['’]\p{{Lu}})?\p{{Ll}}[\p{{L}}\p{{M}}]*+{END}"

# Context that precedes a secret in code or configuration, and known API key prefixes.
SECRET_CONTEXT = r"""(?i:token|secret|password|passwd|key)["']?[ \t]{0,3}[:=][ \t]{0,3}["']?|Bearer """
SECRET_PREFIX = r"AKIA|gh[opsu]_|sk[-_]|xox[abp]-"
HAS_DIGIT = r"(?=[A-Za-z_+/-]{0,64}+\d)"

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|LU",
    21: "CH",
    22: "DE|GB|IE",
    24: "CZ|ES|RO|SE",
    25: "PT",
    27: "FR|GR|IT",
    28: "HU|PL",
}
IBAN = "|".join(
    rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{size - 4}}}"
    for size, codes in IBAN_COUNTRIES.items()
)
HEXTET = r"(?::\p{XDigit}{1,4})"

# In order of precedence. Card numbers match on format alone, as mistyped ones are still sensitive.
ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ip_address": rf"(?=\d)(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\.\d)",
    "ipv6_address": rf"[23]\p{{XDigit}}{{3}}(?:{HEXTET}{{7}}|{HEXTET}{{1,5}}:{HEXTET}{{1,5}})",
    "bank_account": rf"(?=[A-Z]{{2}}\d)(?:{IBAN})",
    "card": r"\d{16}|\d{4}(?:[ -]\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ ().-]{0,2}\d){7,14}"
    ),
}
SECRET_PATTERN = (
    rf"{HAS_DIGIT}(?:(?:{SECRET_PREFIX})[A-Za-z0-9_-]{{16,}}+"
    rf"|(?<={SECRET_CONTEXT})[A-Za-z0-9_+/=-]{{8,}}+)"
)
PERSON_PATTERN = (
    rf"(?=\p{{Lu}}){BEGIN}(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}+"
    rf"|(?=(?:{'|'.join(GIVEN_NAMES)}){END}))({CAPITALISED_WORD}(?:[ -]{CAPITALISED_WORD})*+)"
)
# Compare phone numbers on their trailing digits so they match with or without a country code.
NATIONAL_DIGITS = 10


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches all PII mentions in ``text``.

    Person names are detected by a title or a known given name. Each part of a detected name is then
    matched separately anywhere in the text, so a later "Smith" is found along with "Anna Smith".
    """
    names = F.array_join(F.regexp_extract_all(text, F.lit(PERSON_PATTERN), 1), " ")
    name_parts = F.array_distinct(F.regexp_extract_all(names, F.lit("[^ -]+"), 0))
    alternatives = F.concat_ws(
        "|", F.lit("|".join([*ENTITY_PATTERNS.values(), SECRET_PATTERN])), name_parts
    )
    return F.concat(F.lit(f"{BEGIN}(?:"), alternatives, F.lit(f"){END}"))


def titled_given_names(text: Column, gender: str) -> Column:
    """Extract distinct given names that appear between a title for ``gender`` and another name."""
    title, degree = (
        rf"(?:{'|'.join(t)})\.? " for t in (GENDERED_TITLES[gender], ACADEMIC_TITLES)
    )
    pattern = rf"(?=\p{{Lu}}){BEGIN}{title}(?:{degree}){{0,2}}+({CAPITALISED_WORD}) {CAPITALISED_WORD}"
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 1))


def classify_mention(mention: Column) -> Column:
    """Return the mention's entity type: a key of ``ENTITY_PATTERNS``, ``secret`` or ``name``."""
    cases = [
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in ENTITY_PATTERNS.items()
    ]
    return F.coalesce(*cases, F.when(mention.rlike(r"\d"), "secret"), F.lit("name"))


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Normalize case and punctuation so that mentions of the same entity compare equal."""
    digits = F.regexp_replace(mention, r"\D", "")
    return (
        F.when(kind.isin("email", "name", "ipv6_address"), F.lower(mention))
        .when(kind == "bank_account", F.replace(mention, F.lit(" ")))
        .when(kind.isin("card", "national_id"), digits)
        .when(kind == "phone", F.right(digits, F.lit(NATIONAL_DIGITS)))
        .otherwise(mention)
    )
