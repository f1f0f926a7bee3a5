"""Surrogates for people, keys and addresses. All names, numbers and keys are made up for these tests."""

from __future__ import annotations

import re

import pytest

from matchlens.llm import surrogates


@pytest.fixture(scope="module")
def replaced(spark):
    def run(*texts, key="key"):
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        return [r["text"] for r in sorted(surrogates.replace(df, key).collect(), key=lambda r: r["doc_id"])]

    return run


def test_whole_names_go_and_titles_stay(replaced):
    texts = {
        "Mr. McDonald left.": r"Mr\. \w+ left\.",
        "Mr. O'Brien left.": r"Mr\. \w+ left\.",
        "Dr. Karen Miller left.": r"Dr\. \w+a \w+ left\.",
        "Mrs. Anna Maria Lopez left.": r"Mrs\. \w+a \w+a \w+ left\.",
        "Frau Dr. Weber ging.": r"Frau Dr\. \w+ ging\.",
        "Mr. J. van der Berg-Smith left.": r"Mr\. J\. van der \w+-\w+ left\.",
        "Господин Иванов ушёл.": r"Господин [а-яА-Я]+ ушёл\.",
    }
    got = replaced(*texts)
    for (old, pattern), new in zip(texts.items(), got):
        assert re.fullmatch(pattern, new), new
        assert not set(re.findall(r"\w{4,}", old)) & set(re.findall(r"\w{4,}", new)) - {"left", "ging", "Frau", "Господин", "ушёл"}


def test_a_name_is_followed_through_the_text(replaced):
    (text, other) = replaced("Mr. John Smith came. John Smith sat, SMITH spoke, Mr. Smith left the smithy.", "Mrs. Smith stayed; Smithers too.")
    john, smith = re.match(r"Mr\. (\w+) (\w+) came", text).groups()
    assert text == f"Mr. {john} {smith} came. {john} {smith} sat, {smith.upper()} spoke, Mr. {smith} left the smithy."
    assert other == f"Mrs. {smith} stayed; Smithers too." and john.endswith("o")


def test_formats_of_one_number_agree(replaced):
    got = replaced("+12125550100", "+1 212 555 0100", "(212) 555-0100", "+49 30 1234567", "+49301234567")
    digits = [re.sub(r"\D", "", t) for t in got]
    assert digits[0] == digits[1] == "1" + digits[2] != "12125550100" and digits[3] == digits[4] and digits[3].startswith("49")
    assert re.fullmatch(r"\+1 \d{3} \d{3} \d{4}", got[1])


def test_account_numbers_keep_valid_check_digits(replaced):
    old = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "DE89370400440532013000"]
    got = replaced(*old)
    for a, b in zip(old, got):
        moved = b.replace(" ", "")[4:] + b[:4]
        assert a != b and a[:2] == b[:2] and re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b)
        assert int("".join(str(int(c, 36)) for c in moved)) % 97 == 1
    assert got[0].replace(" ", "") == got[2]


def test_long_network_addresses_and_access_keys(replaced):
    old = ["fe80::1ff:fe23:4567:890a", "FE80:0:0:0:1FF:FE23:4567:890A", "sk-" + "a1B2" * 8, "ghp_" + "Zz09" * 9, "AKIA" + "Q7" * 8, "tokenAbc123" * 3]
    got = replaced(*(f"use {t}." for t in old))
    assert got[0].lower() == got[1].lower() and re.fullmatch(r"use 2001:db8:(?:[0-9a-f]{4}:){5}[0-9a-f]{4}\.", got[0])
    for a, b in zip(old[2:], got[2:]):
        b = b[4:-1]
        assert a != b and [(c.isdigit(), c.isupper()) for c in a] == [(c.isdigit(), c.isupper()) for c in b]
    assert got[2].startswith("use sk-") and got[3].startswith("use ghp_") and got[4].startswith("use AKIA")
    others = ["std::vector a::b 12:30:45 1:", "a-long-hyphenated-word-without-digits", "SHOUTING_CONSTANT_NAME_2", "AB12 is a code"]
    assert replaced(*others) == others


def test_surrogates_stay_when_documents_join(replaced):
    texts = ["Mr. Smith, ann@site.test", "Ms. Jones, bob@site.test"]
    more = [f"Mr. Name{c} and {c}@site.test" for c in map(chr, range(97, 120))]
    assert replaced(*texts, *more)[:2] == replaced(*texts)
    assert replaced(*texts, key="other") != replaced(*texts)


def test_names_that_clash_get_longer(replaced, monkeypatch):
    spoken = surrogates._spoken
    monkeypatch.setattr(surrogates, "_spoken", lambda seed, n: spoken(seed, n) if n == 6 else surrogates.F.lit("same"))
    got = replaced(*(f"Mr. Name{chr(97 + i)}" for i in range(26)))
    assert len(set(got)) == 26
