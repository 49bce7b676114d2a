import random
import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from doorstep.llm import feistel, jobs, pseudonyms
from doorstep.llm.__main__ import COMMANDS
from tests.llm import plain_pseudonyms
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import get_physical_plan

# All values are synthetic or are examples from published standards.
VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "GB82WEST12345698765432": "iban",
    "BE68 5390 0754 7034": "iban",
    "MT84MALT011000012345MTLCAST001S": "iban",
    "123-45-6789": "social_security",
    "192.0.2.45": "ip_address",
    "+1 (212) 555-0147": "phone",
    "212.555.0147": "phone",
    "+1 (017) 555-0147": "phone",
    "+44 20 7946 0958": "phone",
    "020 7946 0958": "phone",
    "Zoë.Doe-42@mail.example.com": "email",
    "Иван@пример.example": "email",
    "mary.o'brien@example.com": "email",
    "2024-02-29": "date",
    "29/02/2024": "date",
    "02/29/2024": "date",
    "29 February 2024": "date",
    "February 29, 2024": "date",
}
NON_PII = [
    "4111111111111112",
    "41111111111111111111111",
    "GB83WEST12345698765432",
    "666-45-6789 and 123-00-6789",
    "256.1.1.1 and 1.2.3.4.5 and version 4.0.",
    "2023-02-29 and 31/31/2020 and 1066-10-14",
    "commit a4111111111111111f, @handle, 1,250,000 and 3.14159265358979",
]


def shape(text):
    return [
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    ]


def digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(text):
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(digits(text)[::-1])
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def rewrite(spark, texts, key="a key made up for the test"):
    df = documents(spark, list(enumerate(texts)))
    return [
        row[0] for row in df.select(pseudonyms.pseudonymise_text("text", key)).collect()
    ]


@pytest.fixture(scope="module")
def new(spark):
    results = rewrite(spark, VALID_PII)
    assert [result.kinds for result in results] == [
        [kind] for kind in VALID_PII.values()
    ]
    return {value: result.text for value, result in zip(VALID_PII, results)}


@pytest.mark.parametrize("radices", [[7], [17, 43], [10, 10, 10], [3, 1, 26, 2, 5]])
def test_feistel_network_is_a_key_dependent_permutation(spark, radices):
    domain = [list(values) for values in product(*map(range, radices))]
    df = spark.createDataFrame([(values,) for values in domain], "digits array<int>")
    permuted = (
        feistel.permute(F.col("digits"), F.lit(radices), F.lit(key)) for key in "ab"
    )
    first, second = map(list, zip(*df.select(*permuted).collect()))
    assert sorted(first) == sorted(second) == domain
    assert domain != first != second


def test_pseudonyms_differ_from_originals_but_preserve_format(new):
    assert all(pseudonym != value for value, pseudonym in new.items())
    assert all(
        shape(new[value]) == shape(value)
        for value in VALID_PII
        if "February" not in value
    )
    assert new["Zoë.Doe-42@mail.example.com"].endswith("@mail.example.com")
    assert new["+44 20 7946 0958"].startswith("+44 2")


def test_pseudonyms_are_valid_values(spark, new):
    assert all(
        passes_luhn(new[value]) for value, kind in VALID_PII.items() if kind == "card"
    )
    iban = new["GB82WEST12345698765432"]
    assert (
        int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97 == 1
    )
    other_key_results = rewrite(spark, [*new.values(), *new], key="another key")
    assert [result.kinds for result in other_key_results] == [
        [kind] for kind in VALID_PII.values()
    ] * 2
    assert not {result.text for result in other_key_results} & set(new.values())


def test_pseudonym_is_consistent_across_formats(new):
    assert digits(new["4111 1111 1111 1111"]) == new["4111111111111111"]
    assert (
        new["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
        == new["GB82WEST12345698765432"]
    )
    assert digits(new["+1 (212) 555-0147"]) == "1" + digits(new["212.555.0147"])
    assert digits(new["+44 20 7946 0958"])[2:] == digits(new["020 7946 0958"])[1:]
    for date_format in ("%d/%m/%Y", "%m/%d/%Y", "%d %B %Y", "%B %d, %Y"):
        pseudonym = new[date(2024, 2, 29).strftime(date_format)]
        assert datetime.strptime(pseudonym, date_format) == datetime.fromisoformat(
            new["2024-02-29"]
        )


def test_only_pii_is_replaced_in_full_texts(spark, new):
    def make_texts(transform):
        values = list(map(transform, VALID_PII))
        return [
            *EDGE_CASE_TEXTS,
            *NON_PII,
            "7" * 50_000 + "@" + "é." * 20_000,
            " ".join(values),
            f"{generate_text(1, 20_000)} ({'), ('.join(values)}).",
            f"{values[0]}!! 4111111111111112 {values[0]}.\n{transform('2024-02-29')}T10:15:00Z",
        ]

    assert [result.text for result in rewrite(spark, make_texts(str))] == make_texts(
        new.get
    )


def test_adjacent_numbers_do_not_prevent_pii_detection(spark, new):
    cases = {
        "paid 2024 {}": "4111 1111 1111 1111",
        "{} 2024": "BE68 5390 0754 7034",
        "31 February 2024 or {}": "29 February 2024",
        "13-13-{}": "2024-02-29",
        "'{}'": "mary.o'brien@example.com",
    }
    results = rewrite(
        spark, [template.format(value) for template, value in cases.items()]
    )
    assert [result.text for result in results] == [
        template.format(new[value]) for template, value in cases.items()
    ]


def test_date_formats_are_preserved(spark):
    patterns = {
        "1/2/{}": r"[1-9]\d?/[1-9]\d?/\d{4}",
        "01.02.{}": r"\d\d\.\d\d\.\d{4}",
        "Jan 5, {}": r"[A-Z][a-z]{2} [1-9]\d?, \d{4}",
        "05-Jan-{}": r"\d\d-[A-Z][a-z]{2}-\d{4}",
        "5th of May {}": r"([23]?1st|2?2nd|2?3rd|1\dth|2?[4-9]th|[23]0th) of [A-Z][a-z]+ \d{4}",
    }
    cases = {
        text.format(year): pattern
        for text, pattern in patterns.items()
        for year in range(1950, 2050)
    }
    for (text, pattern), result in zip(cases.items(), rewrite(spark, cases)):
        assert result.text != text and re.fullmatch(pattern, result.text)


def test_pii_dense_texts_match_brute_force_reference(spark):
    rng = random.Random(6)
    fragments = [
        *VALID_PII,
        *NON_PII,
        "1/2/1990",
        "Sept. 3rd 1990",
        "5th May 1990",
        "4242 " * 9,
        "x",
    ]

    def make_fragment():
        noise = " ".join(str(rng.randrange(10_000)) for _ in range(rng.randint(1, 6)))
        return rng.choice([noise, rng.choice(fragments)]) + rng.choice(
            [*"    -.,\né", ""]
        )

    texts = [
        "".join(make_fragment() for _ in range(size)) for size in [6] * 150 + [500]
    ]
    expected = [plain_pseudonyms.rewrite(text, "made up") for text in texts]
    assert list(map(tuple, rewrite(spark, texts, "made up"))) == expected


def test_handles_long_run_of_overlapping_matches(spark):
    single, repeated = rewrite(spark, ["4242 " * 4, "4242 " * 20_000])
    assert repeated.text == single.text * 5000 != "4242 " * 20_000


def test_cli_rejects_publicly_known_key(spark, sample_dir):
    with pytest.raises(SystemExit, match=jobs.KEY_OPTION):
        COMMANDS["pseudonymised_texts"](spark, sample_dir)


def test_pseudonymise_preserves_rows_and_schema(spark):
    rows = [
        (1, "on 1 May 2001", 13),
        (1, "on 1 May 2001", 13),
        (None, None, None),
        (3, "", 0),
    ]
    docs = documents(spark, rows, "doc_id long, text string, n_chars long")
    result_df = pseudonyms.pseudonymise(docs, "a key made up for the test")
    changed, duplicate, *unchanged = result_df.collect()
    assert result_df.dtypes == docs.dtypes and unchanged == docs.collect()[2:]
    assert changed == duplicate and changed.text != rows[0][1]
    assert changed.n_chars == len(changed.text)


def test_sample_data_is_pseudonymised_in_jvm_without_shuffle(spark, sample_dir):
    result_df = jobs.pseudonymised_texts(spark, sample_dir)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    pii_pattern = (
        r"\S+@\S+\.(?:com|COM)|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|\b[2-9]\d{15}\b"
    )
    for doc in read_table_rows(sample_dir, "documents"):
        values = [
            v
            for v in re.findall(pii_pattern, doc["text"])
            if not v.isdigit() or passes_luhn(v)
        ]
        row = rows_by_id[doc["doc_id"]]
        assert row.n_replaced == len(values) and not any(
            value in row.text for value in values
        )
        assert re.split(pii_pattern, row.text) == re.split(pii_pattern, doc["text"])
    plan = get_physical_plan(result_df)
    assert not re.search("Python|Arrow|Exchange", plan)
