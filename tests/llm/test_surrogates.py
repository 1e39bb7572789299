"""All personal data here is made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from cases import documents
from paylake.llm import surrogates

ROWS = [
    (1, "Write to jo.doe@mail.example.com or JO.DOE@mail.example.com, not jo.doe@other.example.org."),
    (2, "Card 4111 1111 1111 1111, again 4111 1111 1111 1111 and 4111111111111111!"),
    (3, "Call +49 (30) 555-0134 or (212) 555-0187; host 10.1.2.3."),
    (4, "Mrs Anna Schmidt met Mr Berg. Г-жа Анна Иванова came with Herr Berg."),
    (5, "Versions 1.2.3 and 2024-01-02, order 12345, 3.14159, @home, a@b, 999.1.1.1 stay."),
    (6, None),
    (6, "Card 4111 1111 1111 1111"),
    (6, "Card 4111 1111 1111 1111"),
    (None, "jo.doe@mail.example.com"),
]


def luhn(number):
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if i % 2 == 0 else d * 2 % 10 + d // 5 for i, d in enumerate(digits)) % 10 == 0


def replaced(spark, rows, key="k"):
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id int, text string"), key).collect()
    return {r.doc_id: (r.text, r.n_replaced) for r in found}, found


def test_values_keep_kind_format_and_identity(spark):
    by_id, rows = replaced(spark, ROWS)
    assert len(rows) == len(ROWS) and by_id[5] == (ROWS[4][1], 0) and (None, 0) in [(r.text, r.n_replaced) for r in rows]
    mails = re.findall(r"[\w.]+@[\w.]+\w", by_id[1][0])
    assert by_id[1][1] == 3 == len({*mails}) and mails[0] == by_id[None][0] and mails[0].endswith(".com") and mails[2].endswith(".org")
    assert mails[0].partition("@")[0] == mails[2].partition("@")[0] and mails[1].partition("@")[0].isupper()
    cards = re.findall(r"4[\d ]{15,18}", by_id[2][0])
    assert cards[0].strip() == cards[1].strip() in by_id[6][0] and all(map(luhn, cards)) and "1111 1111" not in by_id[2][0]
    assert re.fullmatch(r"Call \+49 \(\d\d\) \d{3}-\d{4} or \(\d{3}\) \d{3}-\d{4}; host (\d{1,3}\.){4}", by_id[3][0])
    names = re.fullmatch(r"Mrs (\w+) (\w+) met Mr (\w+)\. Г-жа ([а-яА-Я]+) ([а-яА-Я]+) came with Herr (\w+)\.", by_id[4][0])
    assert names[1] in surrogates._GIVEN["latin", True] and names[4] in surrogates._GIVEN["cyrillic", True]
    assert "555-01" not in by_id[3][0] and "Berg" not in by_id[4][0]


@pytest.mark.parametrize(
    "value",
    ["a@b.org", "1.2.3.4", "GB12 ABCD EFGH IJKL", "4111 1111 1111 1111", "+33 1 23 45 67 89", "+٣٣ ١ ٢٣ ٤٥ ٦٧ ٨٩", "(212) 555-0187", "078-05-1120"],
)
def test_one_value_alone_is_found(spark, value):
    text = F.col("text")
    [found] = spark.createDataFrame([(f"so {value} it is",)], "text string").select(surrogates.find_values(text, surrogates.find_people(text))).first()
    assert found == [value]


def test_mentions_in_other_formats_stay_one_value(spark):
    rows = [
        (1, "Mr John Smith; Mr Smith"), (2, "4111 1111 1111 1111; 4111111111111111; 4111-1111-1111-1111"), (3, "Jo.Doe@Mail.example; jo.doe@mail.example"),
        (4, "+33 1 23 45 67 89; +33123456789; +33 (0)1 23 45 67 89"), (5, "+1 (212) 555-0187; 212-555-0187"), (6, "GB12 ABCD EFGH IJKL; GB12ABCDEFGHIJKL"),
    ]
    new = {i: text.split("; ") for i, (text, _) in replaced(spark, rows)[0].items()}
    assert new[1][0].split()[2] == new[1][1].split()[1] != "Smith"
    for i in (2, 3, 4, 6):
        assert len({re.sub(r"\(0\)|[ -]", "", v).lower() for v in new[i]}) == 1 and new[i][0] not in rows[i - 1][1]
    assert new[4][2].startswith("+33 (0)") and re.sub(r"\D", "", new[5][0]) == "1" + re.sub(r"\D", "", new[5][1])


def test_only_numbers_with_a_checksum_are_cards(spark):
    cards = ["2221 0000 0000 0009", "3782 822463 10005", "378282246310005", "3056 930902 5904", "4000000000000000006"]
    others = ["4111 1111 1111 1112", "5123456789012345", "3782 822463 10006"]
    by_id, _ = replaced(spark, [*enumerate(cards + others), (99, f"{others[0]} {cards[0]} a@b.org")])
    for i, card in enumerate(cards):
        new, n = by_id[i]
        assert n == 1 and new != card and luhn(new) and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", card)
    assert [by_id[i + len(cards)] for i in range(len(others))] == [(v, 0) for v in others]
    assert by_id[99][0].startswith(others[0] + " 2") and by_id[99][1] == 2


@pytest.mark.parametrize(
    "text, hidden, n",
    [
        ("We met Anna Schmidt. Later Schmidt left, and Anna's bag stayed.", "Anna Schmidt", 3),
        ("Prof. Dr. Anna Schmidt spoke", "Anna Schmidt", 1),
        ("Frau Schmidt kam. Dann ging Schmidt.", "Schmidt", 2),
        ("hello, my name is Zadie Okonkwo and", "Zadie Okonkwo", 1),
        ("See you soon.\nKind regards,\nZadie Okonkwo", "Zadie Okonkwo", 1),
        ("Herr von Berg und Ms O'Brien-Jones", "Berg O'Brien-Jones", 2),
    ],
)
def test_names_are_found_by_several_signs(spark, text, hidden, n):
    new, count = replaced(spark, [(1, text)])[0][1]
    assert count == n and not any(word in new for word in hidden.split())
    assert len(new.split()) == len(text.split()) and new.split()[0] == text.split()[0]


def test_common_words_are_no_names(spark):
    text = "Mr A. came. A man said so.\nThanks,\nThe whole team\nThe end, with best regards\nThe"
    assert replaced(spark, [(1, text)])[0][1] == (text, 0)


def test_formats_with_few_values_do_not_run_out(spark):
    values = [f"+1 {i}" for i in range(200, 900)] + [f"{a}@{b}.com" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqr"] + ["日@本.jp"]
    found = surrogates.assign_surrogates(spark.createDataFrame([(v,) for v in values], "value string"), "k").collect()
    new = {r.surrogate for r in found}
    assert len(found) == len(new) == len(values) and new.isdisjoint(values)


def test_key_decides(spark):
    assert replaced(spark, ROWS[:3], "a")[0] == replaced(spark, ROWS[:3], "a")[0] != replaced(spark, ROWS[:3], "b")[0]


def test_distinct_values_get_distinct_surrogates(spark, monkeypatch):
    """Most first proposals collide when only few characters can change."""
    values = [f"{a}{b}@{c}.com" for a in "abcdef" for b in "ghijkl" for c in "mnop"]
    found = surrogates.assign_surrogates(spark.createDataFrame([(v,) for v in values * 2], "value string"), "k").collect()
    new = [r.surrogate for r in found]
    assert sorted(r.value for r in found) == sorted(values) and len({*new}) == len(values) and {*new}.isdisjoint(values)


def test_odd_rows(spark):
    docs = documents(spark)
    found = surrogates.replace_personal_data(docs, "k").collect()
    assert sorted(repr((r.doc_id, r.text)) for r in found) == sorted(repr((r.doc_id, r.text)) for r in docs.collect())
    assert surrogates.replace_personal_data(documents(spark, []), "k").count() == 0


@pytest.mark.parametrize(
    "text",
    [
        "The Christian Democratic Union met. The European Union replied.",
        "We flew to Charlotte North Carolina. The North is cold.",
        "The Martin Company and the Paul Foundation agreed.",
    ],
)
def test_ordinary_capitalised_words_stay(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    assert surrogates.replace_personal_data(docs, "key").first().text == text


MEGABYTE = 1_000_000
REPEATS = ["a.", "a-", "x@", "1.", "1 ", "12-", "GB12 ", "1234 ", "+1 ", "(1) ", "Mr ", "Dr. ", "Aa-", "Ann'Ann", "Anna ", "von ", "A. ", "\n", " ", "Name: ", "Best\n"]


def test_very_long_runs_of_anything(spark):
    """Made-up texts that repeat what the patterns repeat, after what begins each of them."""
    starts = ["mail x@", "+1 ", "GB12 ", "Mr ", "Anna ", "my name is ", "Regards,\n"]
    texts = [start + part * (MEGABYTE // len(part)) + end for part in REPEATS for start, end in zip(starts, ("com", "1", "1", "Ann", " von Ann", "Ann", "Ann"))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(32)
    found = docs.select(F.size(surrogates.find_people(F.col("text"))).alias("people"), F.size(F.regexp_extract_all("text", F.lit(surrogates._ANY), F.lit(0))).alias("values"))
    assert found.agg(F.count("people"), F.sum("values") > 0).first() == (len(texts), True)
