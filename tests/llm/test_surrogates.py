"""Tests that PII surrogates preserve entity type, format and referential consistency.

All people and numbers in this module are synthetic test data.
"""

import hashlib
import hmac
import ipaddress
import itertools
import re
import string

import pytest
from pyspark.sql.functions import collect_list, lit, spark_partition_id

from marketlens.llm import plans, surrogates
from marketlens.llm.personal_data import GIVEN_NAMES, TITLES
from marketlens.llm.surrogates import replace_personal_data
from marketlens.llm.tables import read_documents
from marketlens.sources.folders import checkpoint_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    make_documents_df,
    table,
    add_conflicting_columns,
)

TEXTS = {
    "people": "Anna Weber met Dr. John McAllister. Ms Weber, says Anna, likes Weberei.",
    "again": "Frau Weber",
    "russian": "Ольга Смирнова",
    "greek": "Νικόλαος Παπαδόπουλος",
    "phones": "+1 (202) 555-0143 | 202-555-0143 | +12025550143 | +49 30 5550143",
    "cards": "4111 1111 1111 1111 | 4111111111111111",
    "others": "Jo.Doe7@mail.example.org | JO.DOE7@MAIL.EXAMPLE.ORG | 203.0.113.9 | 078-05-1120",
    "harmless": "Version 1.2.3.4.5 of 2024-01-31, pi 3.141592653589793, Apache License, Anna.",
}


def apply_surrogates(spark, texts, key="first key") -> list[str]:
    rows_by_id = index_by_key(
        replace_personal_data(make_documents_df(spark, texts), key)
    )
    return [rows_by_id[doc_id].text for doc_id in range(len(texts))]


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def result(spark) -> dict[str, str]:
    return dict(zip(TEXTS, apply_surrogates(spark, list(TEXTS.values()))))


def test_names_preserve_gender_script_and_coreference(result):
    pattern = r"(\w+) (\w+) met Dr. (\w+) (\w+). Ms \2, says \1, likes Weberei."
    given_name, surname, other_given_name, other_surname = re.fullmatch(
        pattern, result["people"]
    ).groups()
    assert (
        given_name in GIVEN_NAMES["Latin", "female"]
        and other_given_name in GIVEN_NAMES["Latin", "male"]
    )
    assert not {given_name, surname, other_given_name, other_surname} & {
        "Anna",
        "Weber",
        "John",
        "McAllister",
    }
    assert (
        shape(other_surname) == shape("McAllister")
        and result["again"] == f"Frau {surname}"
    )
    given_name, surname = result["russian"].split()
    assert given_name in GIVEN_NAMES["Cyrillic", "female"] and re.fullmatch(
        "[А-Я][а-я]{4}ова", surname
    )
    given_name, surname = result["greek"].split()
    assert given_name in GIVEN_NAMES["Greek", "male"] and re.fullmatch(
        "[Α-Ω][α-ω]{9}ος", surname
    )


def test_identifiers_preserve_format_and_map_consistently(result):
    for name in ("phones", "cards", "others"):
        assert not set(result[name].split(" | ")) & set(TEXTS[name].split(" | "))
    phones = result["phones"].split(" | ")
    cards = result["cards"].split(" | ")
    assert shape(result["phones"] + result["cards"]) == shape(
        TEXTS["phones"] + TEXTS["cards"]
    )
    assert (
        extract_digits(phones[0])
        == "1" + extract_digits(phones[1])
        == extract_digits(phones[2])
    )
    assert (
        phones[3].startswith("+49 ")
        and extract_digits(cards[0]) == cards[1]
        and cards[1][0] == "4"
    )
    luhn_terms = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(cards[1]))
    )
    assert sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
    email, uppercase_email, ip_address, ssn = result["others"].split(" | ")
    assert shape(email) == "Aa.Aaa9@aaaa.aaaaaaa.aaa" and email.endswith(".org")
    assert uppercase_email == email.upper() and ipaddress.ip_address(ip_address)
    assert shape(ssn) == "999-99-9999" and result["harmless"] == TEXTS["harmless"]


def test_surrogates_are_deterministic_per_key(spark, result):
    assert apply_surrogates(spark, [TEXTS["others"]]) == [result["others"]]
    assert apply_surrogates(spark, [TEXTS["others"]], "second key") != [
        result["others"]
    ]
    (digest,) = spark.range(1).select(surrogates._hmac_sha256("k", lit("m"))).first()
    assert digest == hmac.digest(hashlib.sha256(b"k").digest(), b"m", "sha256")


def test_surrogates_do_not_collide_in_a_small_value_space(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "_ROUNDS_PER_LENGTH", 2)
    names = [consonant + vowel for consonant in "BCDFGHJKLMNP" for vowel in "aeiou"]
    actual = [
        text[3:]
        for text in apply_surrogates(spark, [f"Mr {name}" for name in names * 2])
    ]
    assert (
        actual[:60] == actual[60:]
        and len(set(actual)) == 60
        and not set(actual) & set(names)
    )
    assert set(map(len, actual)) == {2, 3} and set("".join(actual)) <= set(
        string.ascii_letters
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(8, "a@b.org")] * 2,
        (8, "c@d.org a@b.org"),
        (None, "a@b.org"),
    ]
    rows.append((9, "filler " * 200_000 + "10.0.0.1 " * 3000))
    docs_df = add_conflicting_columns(
        table(spark, rows), "n_replaced names mentions replacements row row_key"
    )
    result_df = replace_personal_data(docs_df, "key")
    actual = sorted(
        result_df.collect(), key=lambda row: (row.n_replaced, row.doc_id or 0)
    )
    assert result_df.columns == docs_df.columns and {row.row_key for row in actual} == {
        "clash"
    }
    assert [row.n_replaced for row in actual] == [0] * len(EDGE_CASE_TEXTS) + [
        1,
        1,
        1,
        2,
        3000,
    ]
    assert [row.text for row in actual[:-5]] == EDGE_CASE_TEXTS
    assert len({row.text.split()[-1] for row in actual[-5:-1]}) == 1
    assert "10.0.0.1" not in actual[-1].text
    assert replace_personal_data(docs_df.limit(0), "key").count() == 0


def test_texts_without_personal_data_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [TEXTS["people"], *[TEXTS["harmless"]] * 200, *EDGE_CASE_TEXTS]
    docs_df = checkpoint_df(make_documents_df(spark, texts))

    def get_clean_ids_by_partition(df) -> set[tuple]:
        partition_ids_df = checkpoint_df(
            df.select("doc_id", spark_partition_id().alias("task"))
        )
        by_partition = partition_ids_df.where("doc_id > 0").groupBy("task")
        return {
            tuple(sorted(ids))
            for _, ids in by_partition.agg(collect_list("doc_id")).collect()
        }

    assert get_clean_ids_by_partition(
        replace_personal_data(docs_df, "key")
    ) == get_clean_ids_by_partition(docs_df)


def test_prefilter_has_no_false_negatives(spark):
    words = [*TITLES, *itertools.chain(*GIVEN_NAMES.values())]
    texts = [f"{word}{sep}Øster" for word in words for sep in (" ", "-", ". ", "\n")]
    identifiers = " | ".join(
        TEXTS[name] for name in ("phones", "cards", "others")
    ).split(" | ")
    mentions = [
        *identifiers,
        "3782 822463 10005",
        "ж@пример.рф",
        "Prof. Dr. Li",
        "Anna McCoy",
    ]
    affixes = ["", " ", "X", "Xy ", "7", "7.", "_", "(", "@", "\n", "🙂"]
    texts += map("".join, itertools.product(affixes, mentions, affixes))
    rows = [
        *enumerate(texts),
        *itertools.product([None, 1, 1], [*EDGE_CASE_TEXTS, "a@b.org"]),
    ]
    docs_df = table(spark, rows)
    assert_rows_equal(
        replace_personal_data(docs_df, "key"),
        surrogates._replace_mentions(docs_df, "key"),
    )


def test_plan_replaces_all_pii_in_sample_data_without_python_udfs(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result_df = plans.personal_data_surrogates(spark, data_dir)
    actual = index_by_key(result_df)
    pii_pattern = re.compile(r"\S+@\S+com|555-\d{4}|\d{16}\b|(?:\d+\.){3}\d+")
    for doc_id, row in index_by_key(read_documents(spark, data_dir)).items():
        mentions = pii_pattern.findall(re.sub(r'"\w{40}"', "", row.text.lower()))
        assert actual[doc_id].n_replaced == len(mentions)
        assert not any(mention in actual[doc_id].text.lower() for mention in mentions)
        assert mentions or actual[doc_id].text == row.text
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
