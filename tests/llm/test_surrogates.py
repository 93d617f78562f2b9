"""Tests that surrogates preserve entity type, format and coreference. All PII is synthetic."""

import hmac
import re

import pytest
from pyspark.sql import functions as F

from earshot.llm import queries
from earshot.llm.person_names import SCRIPTS
from earshot.llm.surrogate_values import keyed_seed
from earshot.llm.surrogates import replace_personal_data
from tests.llm.support import (
    LONG_TEXT,
    assert_other_columns_preserved,
    documents,
    make_edge_case_documents_df,
)
from tests.support import rows

# Maps each input text to the regex that its pseudonymized output must match.
SURROGATE_PATTERNS = {
    "Mail Jo.Q7@mail.example.org.": r"Mail [A-Z][a-z]\.[A-Z]\d@[a-z]{4}\.[a-z]{7}\.org\.",
    "почта@пример.рф": r"[а-я]{5}@[а-я]{6}\.рф",
    "+1 (415) 555-0132, or 415.555.0132": r"\+1 \((\d{3})\) (\d{3})-(\d{4}), or \1\.\2\.\3",
    "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}",
    "4000 1234 5678 9010 is 4000123456789010": r"(4\d{3}) (\d{4}) (\d{4}) (\d{4}) is \1\2\3\4",
    "Host 192.0.2.17, id 900-12-3456": r"Host [12]\d\d\.\d\.\d\.\d\d, id \d{3}-\d\d-\d{4}",
    "From 2001:db8::8A2E:7334.": r"From 2\d{3}:[a-f]{2}\d::\d[A-F]\d[A-F]:\d{4}\.",
    "GB00 TEST 1234 5698 7654 32 (GB00TEST12345698765432)": (
        r"(GB\d\d) ([A-Z]{4}) (\d{4}) (\d{4}) (\d{4}) (\d\d) \(\1\2\3\4\5\6\)"
    ),
    'auth_token = "0badc0ffee0ddf00d"': r'auth_token = "[0-9a-f]{17}"',
    "Anna Quorley met Dr. Velm. Quorley and Anna left Velm.": (
        r"([A-Z]\w+) ([A-Z]\w+) met Dr\. ([A-Z]\w+)\. \2 and \1 left \3\."
    ),
    "Иван Зурбаков и Ольга Зурбакова": (
        r"[А-Я][а-яё]+ [А-Я][а-я]+[вн] и [А-Я][а-я]+[ая] [А-Я][а-я]+а"
    ),
}
TEXTS_WITHOUT_PII = [
    "Version 1.2.3.4.5 of 2024-06-30 costs 1,250.00. The key: patience. Annapolis, @home",
    "At 2024:12:30:45 call face::add for part DE12 3456.",
]


def pseudonymize_texts(spark, texts, key="one key"):
    return (
        replace_personal_data(documents(spark, texts), key).orderBy("doc_id").collect()
    )


@pytest.fixture(scope="module")
def results(spark):
    texts = [
        *SURROGATE_PATTERNS,
        *TEXTS_WITHOUT_PII,
        f"{LONG_TEXT} jo.q7@MAIL.example.org",
    ]
    return dict(zip(texts, pseudonymize_texts(spark, texts)))


@pytest.mark.parametrize("text", SURROGATE_PATTERNS)
def test_replaces_values_and_preserves_format_script_and_coreference(results, text):
    result = results[text]
    assert re.fullmatch(SURROGATE_PATTERNS[text], result.text), result.text
    assert result.replacements and not any(
        entry.surrogate in text for entry in result.replacements
    )


def test_text_without_pii_is_unchanged(results):
    assert all(
        (results[text].text, results[text].n_entities) == (text, 0)
        for text in TEXTS_WITHOUT_PII
    )


def test_surrogate_is_consistent_across_documents_case_and_offset(results):
    first, *_, last = results.values()
    assert last.text.startswith(LONG_TEXT)
    assert (
        last.replacements[0].surrogate.lower()
        == first.replacements[0].surrogate.lower()
    )


def test_card_surrogate_passes_luhn_check_and_depends_on_key(spark, results):
    text = next(text for text in SURROGATE_PATTERNS if text.startswith("4000"))
    digits = list(map(int, results[text].text[-16:]))
    assert (
        sum(digits[1::2] + [sum(divmod(2 * digit, 10)) for digit in digits[::2]]) % 10
        == 0
    )
    same_key_text, other_key_text = (
        pseudonymize_texts(spark, [text], key)[0].text for key in ("one key", "another")
    )
    assert results[text].text == same_key_text != other_key_text


def test_iban_surrogate_passes_mod_97_check(results):
    iban = results[
        next(text for text in SURROGATE_PATTERNS if text.startswith("GB"))
    ].text[-23:-1]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_title_determines_gender_of_unlisted_name_across_documents(spark):
    texts = ["Frau Dr. Zelwa Quorley met Mr Orvek Tull.", "Dr. Zelwa Quorley"]
    gendered_words, neutral_words = (
        result.text.split() for result in pseudonymize_texts(spark, texts)
    )
    assert (
        gendered_words[2] in SCRIPTS["Latin"].female.split()
        and gendered_words[2:4] == neutral_words[1:]
    )
    assert gendered_words[6] in SCRIPTS["Latin"].male.split()


def test_replaces_every_part_of_long_name(spark):
    # Synthetic names. The last is long enough to overflow the stack if the regex recurses per part.
    names = [
        "Juan Carlos García López",
        "Anna-Zelwa Tull-Quorley",
        f"Anna{' Tull' * 5000} Orv",
    ]
    for name, result in zip(
        names, pseudonymize_texts(spark, (f"{name} left." for name in names))
    ):
        parts = re.split("[ -]", name)
        assert result.n_entities == len(parts) and result.text.endswith(" left.")
        assert set(parts).isdisjoint(re.split("[ -]", result.text))


def test_avoids_collisions_in_small_value_spaces_and_preserves_gender(spark, any_size):
    latin = SCRIPTS["Latin"]
    ip_addresses = [".".join(f"{number:04}") for number in range(1500)]
    originals = [*latin.female.split(), *latin.male.split()[:10], *ip_addresses]
    surrogates = dict(
        zip(originals, (row.text for row in pseudonymize_texts(spark, originals)))
    )
    assert len(set(surrogates.values())) == len(
        originals
    ) and surrogates.keys().isdisjoint(surrogates.values())
    assert all(surrogates[name].endswith("a") for name in latin.female.split())
    male_suffixes = tuple(f"{latin.male} {latin.male_endings}".split())
    assert all(
        surrogates[name].endswith(male_suffixes) for name in latin.male.split()[:10]
    )


@pytest.mark.parametrize("key", ["short", "long" * 40])
def test_keyed_seed_matches_hmac_sha256(spark, key):
    seed = spark.range(1).select(keyed_seed(key, F.lit("é"))).first()[0]
    assert seed == hmac.digest(key.encode(), "é".encode(), "sha256").hex()


def test_replaces_all_corpus_pii_and_preserves_other_text(spark, snapshot):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+(?:\.\d+){3}|\(\d{3}\) \d+-\d+|\w{40}(?=\")|\d{16}"
    )
    before = dict(
        rows(queries.read_table(spark, snapshot, "documents"), "doc_id", "text")
    )
    after = dict(rows(queries.surrogate_texts(spark, snapshot), "doc_id", "text"))
    assert after != before
    for doc_id, text in before.items():
        assert not any(value in after[doc_id] for value in pii_pattern.findall(text))
        assert pii_pattern.split(after[doc_id]) == pii_pattern.split(text)


def test_edge_case_rows_are_unchanged(spark):
    pseudonymized_df = replace_personal_data(make_edge_case_documents_df(spark), "key")
    assert rows(pseudonymized_df, "doc_id", "text") == rows(
        make_edge_case_documents_df(spark), "doc_id", "text"
    )
    assert_other_columns_preserved(pseudonymized_df)
    assert pseudonymize_texts(spark, []) == []
