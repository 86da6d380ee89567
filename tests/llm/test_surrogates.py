"""Test PII replacement with surrogates. All names, numbers, addresses, keys and secrets here are synthetic."""

import ipaddress
import re

import pyarrow as pa
import pytest
import regex

from lendlake.llm.entities import (
    GIVEN_NAMES,
    find_mentions,
    iban_remainder,
    luhn_checksum,
)
from lendlake.llm.lookalikes import generate_surrogate, format_surrogate
from lendlake.llm.surrogates import pseudonymize
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    collect_records,
)

KEY = b"a key for the tests"
ENTITIES = [
    ("email", "Jo.Doe7@mail.example.com"),
    ("phone", "+1 (202) 555-0142"),
    ("phone", "+44 20 7946 0958"),
    ("phone", "202.555.0142"),
    ("card", "4000 0000 0000 0002"),
    ("card", "٤٠٠٠٠٠٠٠٠٠٠٠٠٠٠٢"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("ssn", "078-05-1120"),
    ("ipv4", "192.0.2.17"),
    ("ipv6", "2001:db8::8a2e:7334"),
]


def extract_mentions(text):
    return [
        (mention.kind, text[mention.start : mention.end])
        for mention in find_mentions(pa.array([text]))[0]
    ]


def extract_surrogates(row):
    return [row["text"][span["start"] : span["end"]] for span in row["spans"]]


def shape(text):
    return regex.sub(
        r"\p{Lu}",
        "A",
        regex.sub(r"\p{Ll}", "a", re.sub("[٠-٩]", "٩", re.sub("[0-9]", "9", text))),
    )


@pytest.mark.parametrize("kind, written", ENTITIES)
def test_surrogate_is_distinct_valid_and_format_preserving(kind, written):
    assert extract_mentions(f"See ({written}), please.") == [(kind, written)]
    ((mention,),) = find_mentions(pa.array([written]))
    surrogate, other_key_surrogate = (
        format_surrogate(kind, generate_surrogate(key, kind, mention.value, 0), written)
        for key in (KEY, b"other")
    )
    assert len({written, surrogate, other_key_surrogate}) == 3 and extract_mentions(
        surrogate
    ) == [(kind, surrogate)]
    assert (
        ipaddress.ip_address(surrogate)
        if kind == "ipv6"
        else shape(surrogate) == shape(written)
    )


def test_check_digits_match_published_examples():
    assert (
        luhn_checksum("79927398713") == 0
        and iban_remainder("GB82WEST12345698765432") == 1
    )


@pytest.mark.parametrize(
    "text",
    [
        "order 4000000000000003",
        "version 1.2.3.4.5 or 999.1.1.1",
        "on 2026-01-15 at 10:20:30",
        "the token = nothing",
        "Anna went",
    ],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert extract_mentions(text) == []


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary Quill met Mr. Ozric Tamm. Later Quill thanked Tamm, and Mary left.",
        "Ms Quill wrote.",
        "Иван Тестов и Ольга Тестова",
        "王先生",
        'API_KEY = "0123456789abcdef" ghp_abcdefghij0123456789',
    ]
    results = collect_by_doc_id(
        pseudonymize(make_documents_df(spark, enumerate(texts)), KEY)
    )
    mary, quill, ozric, tamm, *later_mentions = extract_surrogates(results[0])
    assert later_mentions == [quill, tamm, mary] and extract_surrogates(results[1]) == [
        quill
    ]
    assert (
        mary in GIVEN_NAMES["female"][0]
        and ozric.endswith("o")
        and not {
            mary,
            quill,
            ozric,
            tamm,
        }
        & set(texts[0].split())
    )
    ivan, male_surname, _, olga, female_surname = results[2]["text"].split()
    assert ivan in GIVEN_NAMES["male"][1] and olga in GIVEN_NAMES["female"][1]
    assert (
        regex.fullmatch(r"\p{Cyrillic}{4}ов", male_surname)
        and female_surname == male_surname + "а"
        and male_surname != "Тестов"
    )
    assert regex.fullmatch(r"(?!王)\p{Han}先生", results[3]["text"])
    assert (
        re.fullmatch(
            'API_KEY = "[0-9a-f]{16}" ghp_[a-z]{10}[0-9]{10}', results[4]["text"]
        )
        and "0123456789" not in results[4]["text"]
    )


def test_surrogates_do_not_collide_with_each_other_or_original_values(spark):
    originals = [
        f"{first}.{second}.{third}.1"
        for first in range(1, 10)
        for second in range(1, 10)
        for third in range(1, 5)
    ]
    results = collect_records(
        pseudonymize(make_documents_df(spark, enumerate(originals * 2)), KEY)
    )
    pairs = {
        (originals[row["doc_id"] % len(originals)], row["text"]) for row in results
    }
    assert len(
        {generate_surrogate(KEY, "ipv4", address, 0) for address in originals}
        - set(originals)
    ) < len(originals)
    assert (
        len(pairs)
        == len({surrogate for _, surrogate in pairs} - set(originals))
        == len(originals)
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 700_000)
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(2)),
        (4, f"{long_text} 202-555-0142"),
        *[(None, "😀 +1 (202) 555-0142", None, None)] * 2,
    ]
    results = collect_records(pseudonymize(make_documents_df(spark, rows), KEY))
    texts = {row["doc_id"]: row["text"] for row in results}
    assert len(results) == 6 and [texts[doc_id] for doc_id in (1, 2, 3)] == [
        None,
        "",
        generate_text(2),
    ]
    assert (
        texts[4].startswith(long_text)
        and re.sub(r"\D", "", texts[4])
        == re.sub(r"\D", "", texts[None])[1:]
        != "2025550142"
    )
    assert pseudonymize(make_documents_df(spark, []), KEY).count() == 0
