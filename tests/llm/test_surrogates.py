"""Surrogates keep format, stay distinct and refer to the same entity; other text is untouched."""

from __future__ import annotations

import re

from shopflow.llm import surrogates
from shopflow.llm.surrogates import without_personal_data

SCHEMA = "doc_id long, text string, kind string, known int"

# All personal data and credentials below are made up for the test.
TEXT = ('Mr. John Smith wrote to ann.lee7@mail.example.com from 10.20.30.200; Frau Müller, MR. SMITH and '
        'ANN.LEE7@MAIL.EXAMPLE.COM called +1 (017) 555-7713. Card 4539 1488 0343 6467, token = "0f3ab2c4d5e6", 2.0. in 2024')


def rewritten(spark, rows, key=b"secret"):
    return without_personal_data(spark.createDataFrame(rows, SCHEMA), key).collect()


def test_format_type_and_coreference(spark):
    rows = [(1, TEXT, "a", 1), (2, "write ann.lee7@mail.example.com", "b", 2), (2, "or 10.20.30.200", None, None)]
    one, two, three = (r.text for r in sorted(rewritten(spark, rows), key=lambda r: (r.doc_id, r.kind or "c")))
    pattern = (r'Mr\. ([A-Z][a-z]+) ([A-Z][a-z]+) wrote to ([a-z]{3}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com) from (\d\d\.\d\d\.\d\d\.\d{3}); '
               r'Frau ([A-Z][a-z]+), MR\. ([A-Z]+) and ([A-Z.\d@]+) called (\+\d \(\d{3}\) \d{3}-\d{4})\. '
               r'Card (\d{4} \d{4} \d{4} \d{4}), token = "([0-9a-f]{12})", 2\.0\. in 2024')
    given, surname, mail, address, other, again, mail_again, _, card, _ = re.fullmatch(pattern, one).groups()
    assert given in surrogates.NAMES["latin", "m"] and again == surname.upper() and other != surname
    assert mail_again == mail.upper() and two == f"write {mail}" and three == f"or {address}"
    assert surrogates._luhn(card.replace(" ", "")) == 0
    for real in ("Smith", "ann.lee7", "10.20.30.200", "4539", "555-7713", "0f3ab2c4d5e6"):
        assert real not in one


def test_many_names_stay_distinct(spark):
    names = [f"{a}{b}{c}on" for a in "BCDFG" for b in "aeiou" for c in "lmnrst"]
    got = rewritten(spark, [(i, f"Herr {name} spricht", "", 0) for i, name in enumerate(names)])
    new = {r.text.split()[1] for r in got}
    assert len(new) == len(names) and not new & set(names)


def test_odd_rows_stay(spark):
    clean = "Nothing personal, 3.5 or 12 of them. Drone\x1c| ### Mister"
    rows = [(1, None, None, None), (2, "", "x", 1), (3, clean, "y", 2), (3, clean, "y", 2), (None, "a@b.org", "z", 3)]
    got = sorted(map(tuple, rewritten(spark, rows)), key=str)
    assert [r for r in got if r[0]] == sorted(rows[:-1], key=str)
    assert re.fullmatch(r"[a-z]@[a-z]\.org", next(r[1] for r in got if r[0] is None))
    assert rewritten(spark, []) == []


def test_prefixed_names_and_short_groups():
    # Made-up secrets and phone numbers.
    for text, kind, value in [
        ("client_secret=abcd1234efgh", "secret", "abcd1234efgh"),
        ('"access_token": "zyxw9876vuts"', "secret", "zyxw9876vuts"),
        ("export DB_PASSWORD=hunter2hunter2", "secret", "hunter2hunter2"),
        ("my-app.client-secret: qwer5678tyui", "secret", "qwer5678tyui"),
        ("call +33 1 23 45 67 89 now", "number", "33123456789"),
        ("call 1-800-555-0199.", "number", "18005550199"),
    ]:
        assert [m[2:] for m in surrogates.mentions(text)] == [(kind, value)], text
    assert not list(surrogates.mentions("broken_tokens: many, 1 2 3 4 5 6 7 8 9 10, 3.5 and 2.0"))


def test_letters_that_grow_and_names_of_other_scripts(spark):
    # Made-up people and secrets.
    text = "İletisim@firma.com password=İstanbul34x Herr Šimunek, Mr. Łukasz, Mr Παπαδόπουλος. Later Šimunek and ŁUKASZ left, Simunek stayed."
    (row,) = rewritten(spark, [(1, text, "", 0)])
    mail, secret, rest = row.text.split(" ", 2)
    assert re.fullmatch(r"\w{8}@[a-z]{5}\.com", mail) and mail[0].isupper() and re.fullmatch(r"password=\w{11}", secret) and "stanbul" not in secret
    first, second, third, *again = re.fullmatch(
        r"Herr (\w+), Mr\. (\w+), Mr (\w+)\. Later (\w+) and (\w+) left, Simunek stayed\.", rest).groups()
    assert again == [first, second.upper()] and "Ͱ" <= third[0] <= "Ͽ"
    assert not {"Šimunek", "Łukasz", "Παπαδόπουλος"} & {first, second, third}


def test_formats_without_enough_surrogates(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    mails = [f"{a}@{b}.org" for a in letters for b in letters]  # all there are of this form
    got = rewritten(spark, [(i, f"{mail} and 1.2.3.{i % 250}", "", 0) for i, mail in enumerate(mails)])
    new = {r.text.split()[0] for r in got}
    assert len(new) == len(mails) and not new & set(mails)
