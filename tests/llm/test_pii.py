"""Tests for replacing PII with surrogates. All names, addresses, numbers and secrets here are synthetic."""

import ipaddress
import re

import pytest
import regex

from panelflow.llm import queries
from panelflow.llm.entities import GIVEN_NAMES, SURNAMES
from panelflow.llm.pii import replace_personal_data
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    uses_python_udf,
    read_input_rows,
    with_conflicting_columns,
)

TEXTS_WITHOUT_PII = [
    *EDGE_CASE_TEXTS,
    "Version 2.0.1 of 2024-01-15 cost 1,299.00; see 1.2.3.4.5 or 999.1.1.1. The token: unknown",
]
TEXTS_WITHOUT_PII += ["std::vector, face::add, 2024:10:30:15, DE12 IS NOT AN ACCOUNT"]
TEXTS = {
    "email": "Jo.Doe7@mail.example.com, jo.doe7@mail.example.com, иван@почта.рф",
    "elsewhere": "write to jo.doe7@mail.example.com.",
    "phone": "+1 (415) 555-0134, 415.555.0134, +49 30 5550 1234",
    "card": "4111 1111 1111 1111, 4111111111111111, 5111111111111112",
    "iban": "DE89 3704 0044 0532 0130 00, DE89370400440532013000, GB82 WEST 1234 5698 7654 32",
    "ipv6": "2001:db8:85a3::8a2e:370:7334, 2001:DB8:85A3::8A2E:370:7334, fe80::1, 2001:db8:0:1:2:3:4:5",
    "other": "10.200.3.44, 078-05-1120",
    "secret": 'TOKEN = "0123456789ABCDEF0123", api_key: aB3dE5gH7jK9',
    "names": "Mary Quill met Mr. Quill and John Vane. Later Vane told MARY.",
    "cyrillic": "Ольга Тестова и Сергей Тестов",
    "long": f"{random_text(1, 100_000)} 10.200.3.44",
}


def shape(text):
    return regex.sub(
        r"\p{Lu}", "A", regex.sub(r"\p{Ll}", "a", re.sub(r"\d", "0", text))
    )


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def redact_texts(spark, texts, key="test key"):
    return [
        row.text
        for row in sorted(replace_personal_data(documents(spark, texts), key).collect())
    ]


@pytest.fixture(scope="module")
def replaced(spark):
    return dict(zip(TEXTS, redact_texts(spark, TEXTS.values()), strict=True))


@pytest.mark.parametrize("name", ["email", "phone", "card", "iban", "other", "secret"])
def test_identifiers_change_but_keep_their_format(replaced, name):
    assert shape(replaced[name]) == shape(TEXTS[name])
    assert not any(mention in replaced[name] for mention in TEXTS[name].split(", "))


def test_surrogates_preserve_entity_type(replaced):
    assert regex.fullmatch(
        r"\p{Cyrillic}+@\p{Cyrillic}+\.рф", replaced["email"].split(", ")[2]
    )
    assert re.fullmatch(r"\+1 \([2-9].*, \+49 .*", replaced["phone"])
    assert [
        (card[0], passes_luhn(card)) for card in replaced["card"].split(", ")[1:]
    ] == [("4", True), ("5", False)]
    assert ipaddress.ip_address(replaced["other"].split(", ")[0])
    assert re.fullmatch(r'TOKEN = "[0-9A-F]{20}", api_key: \w{12}', replaced["secret"])


def test_iban_surrogates_preserve_country_code_and_have_valid_check_digits(replaced):
    ibans = replaced["iban"].replace(" ", "").split(",")
    assert ibans[0] == ibans[1] and [iban[:2] for iban in ibans] == ["DE", "DE", "GB"]
    for iban in ibans:
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )


def test_ipv6_surrogates_preserve_first_group_and_group_widths(replaced):
    before, after = (
        [*map(ipaddress.IPv6Address, texts["ipv6"].split(", "))]
        for texts in (TEXTS, replaced)
    )
    assert after[0] == after[1] and len({*before, *after}) == 6
    assert [address.packed[:2] for address in after] == [
        address.packed[:2] for address in before
    ]
    assert re.sub(r"\w", "0", replaced["ipv6"]) == re.sub(r"\w", "0", TEXTS["ipv6"])


def test_same_entity_maps_to_same_surrogate(replaced):
    capitalised, lower, _ = replaced["email"].split(", ")
    assert (
        capitalised.lower() == lower and replaced["elsewhere"] == f"write to {lower}."
    )
    phones, cards = (
        [re.sub(r"\D", "", part) for part in replaced[name].split(", ")]
        for name in ("phone", "card")
    )
    assert phones[0] == f"1{phones[1]}" and cards[0] == cards[1]
    assert replaced["long"] == TEXTS["long"].replace(
        "10.200.3.44", replaced["other"].split(", ")[0]
    )


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    pattern = r"(\w+) (\w+) met Mr\. \2 and (\w+) (\w+)\. Later \4 told (\w+)\."
    female_name, first_surname, male_name, second_surname, uppercase_name = (
        re.fullmatch(pattern, replaced["names"]).groups()
    )
    assert (
        female_name in GIVEN_NAMES["Latin", "female"].split()
        and male_name in GIVEN_NAMES["Latin", "male"].split()
    )
    assert (
        uppercase_name == female_name.upper()
        and len(
            {
                female_name,
                first_surname,
                male_name,
                second_surname,
                "Mary",
                "John",
                "Quill",
                "Vane",
            }
        )
        == 8
    )
    words = replaced["cyrillic"].split()
    for (given_name, surname), gender in ((words[:2], "female"), (words[3:], "male")):
        assert (
            given_name in GIVEN_NAMES["Cyrillic", gender].split()
            and surname in SURNAMES["Cyrillic", gender].split()
        )


def test_surrogates_are_deterministic_per_key(spark, replaced):
    assert redact_texts(spark, [TEXTS["email"]]) == [replaced["email"]]
    assert redact_texts(spark, [TEXTS["email"]], "another key") != [replaced["email"]]


def test_surrogates_do_not_collide_in_small_value_spaces(spark):
    addresses = [
        ".".join(str(number)) for number in range(1111, 2000) if "0" not in str(number)
    ]
    names = GIVEN_NAMES["Greek", "male"].split()
    *surrogate_ips, surrogate_names = redact_texts(
        spark, [*addresses, ", ".join(names)]
    )
    assert len({*surrogate_ips, *addresses}) == 2 * len(addresses) and all(
        map(ipaddress.ip_address, surrogate_ips)
    )
    assert len({*surrogate_names.split(", "), *names}) == 2 * len(names)


def test_preserves_clean_texts_null_id_rows_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*TEXTS_WITHOUT_PII, TEXTS["other"]]),
        "digest",
        "count",
        "texts",
        "N_Replaced",
    )
    result_df = replace_personal_data(
        docs_df.union(docs_df.withColumn("doc_id", docs_df.doc_id + None)), "test key"
    )
    rows = result_df.collect()
    assert result_df.columns == [
        name.lower() for name in docs_df.columns
    ] and not uses_python_udf(result_df)
    assert sorted(str(row.text) for row in rows if not row.n_replaced) == sorted(
        map(str, TEXTS_WITHOUT_PII * 2)
    )
    assert (
        len({(row.text, row.n_replaced, row.digest) for row in rows if row.n_replaced})
        == 1
    )
    assert replace_personal_data(docs_df.limit(0), "test key").collect() == []


def test_query_replaces_all_identifiers(spark, data_dir):
    identifier_pattern = re.compile(
        r"\S+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d{16}|(?:\d+\.){3}\d+|[0-9a-fA-F]{40}"
    )
    input_texts = {
        doc["doc_id"]: doc["text"] for doc in read_input_rows(data_dir, "documents")
    }
    rows = queries.personal_data_surrogates(spark, data_dir).collect()
    assert len(rows) == len(input_texts) and any(row.n_replaced for row in rows)
    for row in rows:
        originals = identifier_pattern.findall(input_texts[row.doc_id])
        assert row.n_replaced == len(originals) and not any(
            original in row.text for original in originals
        )
        assert identifier_pattern.split(row.text) == identifier_pattern.split(
            input_texts[row.doc_id]
        )
