"""Tests for replacing PII with surrogate values. All names, addresses, numbers and keys are synthetic."""

import itertools
import re
import time

import pytest

from tabulith.llm import queries
from tabulith.llm.personal_data import GIVEN_NAMES
from tabulith.llm.surrogates import find_mentions, replace_personal_data
from tabulith.operators import joins
from tests.comparing import assert_rows_equal, records
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    TEXT_SCHEMA,
    random_text,
    with_conflicting_columns,
)

HEX_KEY = "0123456789abcdef" * 2
PRIVATE_KEY_BLOCK = f"-----BEGIN PRIVATE KEY-----\n{'MadeUp00' * 8}\nMadeUp==\n-----END"
SURROGATE_PATTERNS = {
    "jo.doe7@mail.example.com": r"[a-z]{2}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com",
    "JO.DOE7@MAIL.EXAMPLE.COM": r"[A-Z]{2}\.[A-Z]{3}\d@[A-Z]{4}\.[A-Z]{7}\.COM",
    "почта@пример.рф": r"[а-я]{5}@[а-я]{6}\.рф",
    "+1 (212) 555-0100": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "212.555.0100": r"\d{3}\.\d{3}\.\d{4}",
    "+49 30 1234567": r"\+49 \d\d \d{7}",
    "x" * 80 + ".y@" + "a." * 12 + "org": r"(?!x)[a-z]{80}\.[a-z]@([a-z]\.){12}org",
    "020 7946 0958": r"\d{3} \d{4} \d{4}",
    "2001:db8::7": r"\d{4}:[a-f]{2}\d::\d",
    "Card number: 4111111111111112": r"Card number: 4\d{15}",
    PRIVATE_KEY_BLOCK: r"[-A-Z ]+\n(?!MadeUp)\w{64}\n(?!MadeUp)\w{6}==\n-+END",
    "我和王小明先生见面": r"我和(?!王小明)\w{3}先生见面",
    "السيد أحمد منصور": r"السيد (?!أحمد)[ء-ي]{4} (?!منصور)[ء-ي]{5}",
    "203.0.113.45": r"[12]\d\d\.\d\.[12]\d\d\.\d\d",
    "4111111111111111": r"4\d{15}",
    "4111-1111-1111-1111": r"4\d{3}(-\d{4}){3}",
    "GB00 TEST 1234 5600 0000 01": r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d",
    "GB00TEST12345600000001": r"GB\d\d[A-Z]{4}\d{14}",
    "BE00 1234 5678 9012 AND MORE": r"BE\d\d( \d{4}){3} AND MORE",
    "12b Old Example Road": r"\d\d[a-z] (?!Old)[A-Z][a-z]{2} (?!Example)[A-Z][a-z]{6} Road",
    "12b Old Example Rd": r"\d\d[a-z] [A-Z][a-z]{2} [A-Z][a-z]{6} Rd",
    "000-12-3456": r"\d{3}-\d\d-\d{4}",
    HEX_KEY: r"(\d{10}[a-f]{6}){2}",
    "ghp_madeUP0madeUP0madeUP0": r"ghp_([a-z]{4}[A-Z]{2}\d){3}",
    "password=00aa11bb22cc": r"password=(?!00aa11)(\d\d[a-f]{2}){3}",
    '"DB_PASSWORD": "Made-Up7"': r'"DB_PASSWORD": "[A-Z][a-z]{3}-[A-Z][a-z]\d"',
    f'token = "{HEX_KEY}"': r'token = "[\da-f]{32}"',
}
TEXTS_WITHOUT_PII = [
    None,
    "",
    "Version 2.0 of 2021-03-04 costs 1,234.56; see 1.2.3.4.5, 999.1.1.1 and @home.",
    "Anna came. Berg knew the secret: patience.",
    "Flight DE12 3456 took 3 Roadies and 2 Big Streetcars down the road.",
    f"At 1700000000004, ISBN 9780000000002 and order 4111111111111113 went into commit {HEX_KEY}, see add::face.",
]
# Maps each name to the regex its surrogate must match.
NAME_PATTERNS = {
    "Dr. Kevin Smith": r"Dr\. \w+ \w{5}",
    "Mrs. Helen Parker, Parker": r"Mrs\. \w+ (\w{6}), \1",
    "John F. Kennedy": r"\w+ [A-Z]\. \w{7}",
    "Anna Smith Jones": r"\w+ \w{5} \w{5}",
    "Mr. O'Brien, O'Brien": r"Mr\. ([A-Z]'\w{5}), \1",
    "Anna van der Berg": r"\w+ [a-z]{3} [a-z]{3} \w{4}",
    "Prof. Dr. J.R. McAllister-Quist": r"Prof\. Dr\. [A-Z]\.[A-Z]\. [A-Z][a-z][A-Z][a-z]{7}-\w{5}",
    "Mr. K. left": r"Mr\. [A-Z]\. left",
    "Peter St. Clair": r"\w+ \w\w\. \w{5}",
    "Dr.Maria\r\nBerg\u00a0Olsen": r"Dr\.\w+\r\n\w{4}\u00a0\w{5}",
    "Paul Vance Dr. Quist": r"\w+ \w{5} Dr\. \w{5}",
}
TEXTS_WITH_NAMES = [
    "Anna Berg met Peter Berg. Ms. Berg left, and ANNA stayed.",
    "Иван Петров и Мария Петрова",
    "Dr. Anna Berg-Olsen",
    "+1 (212) 555-0100 203.0.113.45 jo.doe7@mail.example.com",
    random_text("long", 40_000) + " 212.555.0100",
]
ROWS = [
    *enumerate(
        [*SURROGATE_PATTERNS, *TEXTS_WITHOUT_PII, *TEXTS_WITH_NAMES, *NAME_PATTERNS]
    )
]
ROWS += [(3, "+1 (212) 555-0100"), (3, "212.555.0100"), (None, "212.555.0100")]


@pytest.fixture(scope="module")
def replaced(table):
    documents = with_conflicting_columns(table(ROWS, TEXT_SCHEMA))
    return replace_personal_data(
        documents.withColumn("original", documents.text), "first key"
    ).collect()


@pytest.fixture(scope="module")
def new(replaced):
    return {row.original: row.text for row in replaced}


def test_preserves_rows_and_columns_and_replaces_identical_texts_consistently(
    replaced, new
):
    assert_rows_equal([(row.doc_id, row.original) for row in replaced], ROWS)
    assert all(
        row.text == new[row.original] and row[name] == "extra"
        for row in replaced
        for name in CONFLICTING_COLUMN_NAMES
    )


@pytest.mark.parametrize("mention", SURROGATE_PATTERNS)
def test_surrogate_changes_value_and_preserves_format(new, mention):
    assert new[mention] != mention and re.fullmatch(
        SURROGATE_PATTERNS[mention], new[mention]
    )


def test_texts_without_pii_are_unchanged(replaced):
    assert all(
        (row.text, row.n_replaced) == (row.original, 0)
        for row in replaced
        if row.original in TEXTS_WITHOUT_PII
    )


def test_entity_maps_to_same_surrogate_across_formats(new):
    assert new["JO.DOE7@MAIL.EXAMPLE.COM"] == new["jo.doe7@mail.example.com"].upper()
    assert re.sub(r"\D", "", new["+1 (212) 555-0100"]) == "1" + new[
        "212.555.0100"
    ].replace(".", "")
    assert new[f'token = "{HEX_KEY}"'] == f'token = "{new[HEX_KEY]}"'
    assert new["4111-1111-1111-1111"].replace("-", "") == new["4111111111111111"]
    assert (
        new["GB00 TEST 1234 5600 0000 01"].replace(" ", "")
        == new["GB00TEST12345600000001"]
    )
    assert new["12b Old Example Road"].removesuffix("Road") == new[
        "12b Old Example Rd"
    ].removesuffix("Rd")
    assert (
        new[TEXTS_WITH_NAMES[3]]
        == f"{new['+1 (212) 555-0100']} {new['203.0.113.45']} {new['jo.doe7@mail.example.com']}"
    )
    assert new[TEXTS_WITH_NAMES[4]] == TEXTS_WITH_NAMES[4].replace(
        "212.555.0100", new["212.555.0100"]
    )


def test_secrets_of_any_length_are_fully_replaced(table):
    # Synthetic test data: none of these is a real token or key.
    jwt = ".".join(
        ["eyJ" + "madeUpHead0" * 3, "eyJ" + "madeUpClaims1" * 9, "madeUpSign2" * 4]
    )[:201]
    secrets = [
        ("token=", jwt),
        ("", HEX_KEY * 8),
        ("secret=", HEX_KEY * 8),
        ("", "1234567890123456" * 16),
        ("api_key=", "madeUpKey7" * 20),
        ("ghp_", "madeUpKey7" * 20),
        ("sk-", "madeupword" * 20 + "7"),
        ("password: ", "madeupword" * 20 + "7"),
        ("", HEX_KEY * 3000),
        ("token=", "made-Up.7" * 10_000),
    ]
    texts = [f"Use {prefix}{value}, please." for prefix, value in secrets]
    rows = (
        replace_personal_data(table(list(enumerate(texts)), TEXT_SCHEMA), "first key")
        .orderBy("doc_id")
        .collect()
    )
    surrogates = [
        re.fullmatch(rf"Use {prefix}(\S+), please\.", row.text)[1]
        for (prefix, _), row in zip(secrets, rows)
    ]
    assert [row.n_replaced for row in rows] == [1] * len(secrets)
    for (_, value), surrogate in zip(secrets, surrogates):
        assert len(surrogate) == len(value)
        assert not any(
            surrogate[i : i + 12] == value[i : i + 12] for i in range(len(value) - 11)
        )
    assert surrogates[1] == surrogates[2] and re.fullmatch(
        r"[\da-f]{256}", surrogates[1]
    )


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def test_card_surrogate_passes_luhn_check(new):
    assert passes_luhn(new["4111111111111111"])


def test_iban_surrogate_has_valid_check_digits(new):
    iban = new["GB00TEST12345600000001"]
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_name_surrogates_preserve_gender_script_and_coreference(new):
    anna, berg, _, peter = new[TEXTS_WITH_NAMES[0]].split()[:4]
    assert (
        new[TEXTS_WITH_NAMES[0]]
        == f"{anna} {berg} met {peter} {berg}. Ms. {berg} left, and {anna.upper()} stayed."
    )
    assert (
        anna in GIVEN_NAMES["Latin", "female"].split()
        and peter in GIVEN_NAMES["Latin", "male"].split()
    )
    assert not {anna, berg, peter} & {"Anna", "Berg", "Peter"}
    assert re.fullmatch(
        rf"Dr\. {anna} {berg}-(?!Olsen)[A-Z][a-z]{{4}}", new[TEXTS_WITH_NAMES[2]]
    )

    ivan, petrov, _, maria, petrova = new[TEXTS_WITH_NAMES[1]].split()
    assert (
        ivan in GIVEN_NAMES["Cyrillic", "male"].split()
        and maria in GIVEN_NAMES["Cyrillic", "female"].split()
    )
    assert re.fullmatch("(?!Петр)[А-Я][а-я]{3}ов", petrov) and petrova == petrov + "а"


@pytest.mark.parametrize("name", NAME_PATTERNS)
def test_every_part_of_a_name_is_replaced(new, name):
    assert re.fullmatch(NAME_PATTERNS[name], new[name])
    unchanged_words = [
        before
        for before, after in zip(
            *[re.findall(r"\w+", text) for text in (name, new[name])]
        )
        if before == after
    ]
    assert set(unchanged_words) <= {"Dr", "Mr", "Mrs", "Prof", "left"}


def test_gender_of_unknown_given_name_is_inferred_from_title_or_suffix(new):
    assert (
        new["Mrs. Helen Parker, Parker"].split()[1]
        in GIVEN_NAMES["Latin", "female"].split()
    )
    assert new["Dr. Kevin Smith"].split()[1] in GIVEN_NAMES["Latin", "male"].split()


def test_unknown_names_are_detected_only_after_a_title(table):
    names = [
        random_text(seed, 2)
        .replace("w", "Q")
        .translate(str.maketrans("0123456789", "aeioulmnrs"))
        for seed in range(200)
    ]
    documents = table(
        [
            (doc_id, f"We met {title}{name}.")
            for name in names
            for doc_id, title in enumerate(["", "Ms "])
        ],
        TEXT_SCHEMA,
    )
    mentions_df = documents.select("doc_id", find_mentions(documents.text))
    assert_rows_equal(
        mentions_df, [(0, [])] * 200 + [(1, [f"Ms {name}"]) for name in names]
    )


def test_generates_synthetic_names_when_all_known_names_occur_in_input(table):
    known_names = GIVEN_NAMES["Cyrillic", "male"].split()
    rows = replace_personal_data(
        table([(1, f"{name} Петров") for name in known_names], TEXT_SCHEMA), "key"
    ).collect()
    generated_names = {row.text.split()[0] for row in rows}
    assert len(generated_names - set(known_names)) == len(known_names) and all(
        re.fullmatch("[А-Я][а-я]*ор", name) for name in generated_names
    )


def test_repeated_partial_matches_do_not_cause_catastrophic_backtracking(table):
    prefixes = ["sk-", "token:", "a.", "a@", "Mr ", "Anna A. ", "1111 ", "ab:"]
    documents = table(
        [
            (doc_id, prefix * (10**6 // len(prefix)))
            for doc_id, prefix in enumerate(prefixes)
        ],
        TEXT_SCHEMA,
    )
    start_time = time.monotonic()
    assert len(
        documents.repartition(8).select(find_mentions(documents.text)).collect()
    ) == len(prefixes)
    assert time.monotonic() - start_time < 120


def test_query_replaces_only_reference_regex_matches_one_to_one(spark, larger_dir):
    patterns = [
        r"[\w.]+@[\w.]+\w",
        r"\d+(?:\.\d+){3}",
        r"\(\d{3}\) \d{3}-\d{4}",
        r"\b\d{16}\b",
        r"\b[\da-f]{40}\b",
    ]
    pii_regex = re.compile(f"({'|'.join(patterns)})", re.IGNORECASE)
    results_by_id, replacements = {
        row.doc_id: row for row in queries.surrogate_texts(spark, larger_dir).collect()
    }, set()
    for row in records(larger_dir, "documents"):
        before, after = pii_regex.split(row["text"]), pii_regex.split(
            results_by_id[row["doc_id"]].text
        )
        pii_indices = [
            i
            for i in range(1, len(before), 2)
            if not before[i].isdigit() or passes_luhn(before[i])
        ]
        assert [
            i
            for i, pair in enumerate(zip(before, after, strict=True))
            if pair[0] != pair[1]
        ] == pii_indices
        assert results_by_id[row["doc_id"]].n_replaced == len(pii_indices)
        replacements |= {(before[i].lower(), after[i].lower()) for i in pii_indices}
    assert (
        len({value for replacement in replacements for value in replacement})
        == 2 * len(replacements)
        > 100
    )


def test_surrogates_avoid_collisions_without_broadcast_joins_and_vary_by_key(
    table, new, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    names = [
        "Mr " + "".join(letters) for letters in itertools.product("BCDFGHJKLM", "aeiou")
    ]
    result_df = replace_personal_data(
        table(list(enumerate([*names, "212.555.0100"])), TEXT_SCHEMA), "second key"
    )
    *surrogates, phone = [row.text for row in result_df.orderBy("doc_id").collect()]
    assert len({*surrogates, *names}) == 2 * len(names)
    assert phone != new["212.555.0100"]


def test_empty_input_returns_no_rows_and_overwrites_existing_count_column(table):
    result_df = replace_personal_data(
        table([], f"{TEXT_SCHEMA}, n_replaced string"), "key"
    )
    assert result_df.dtypes[2:] == [("n_replaced", "int")] and result_df.collect() == []
