"""Personal data search against plain regular expressions. All persons and numbers are made up."""

import re
import time

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None,
    "",
    "write to a.b+c@mail.example.com_x@y.example.org, or é@x.example.net.",
    "a@b, @c.d, a@b.c.d-e@f.g @ @@ a@@b.c",
    "net 10.0.0.1.2.3.4 and 010.0.0.255, not 256.1.1.1 nor 1.2.3; 1.1.1.1 2.2.2.2",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 5500005555555559",
    "call +1 (555) 010-9999 or +49.30.1234567. not +12 or ++1 555 0100 999-",
    "+4111111111111111 is both, 😀 shifts 10.1.1.1",
    "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0 1 2 3 4",
]


def plain_spans(text: str) -> str:
    digits = lambda x: [int(c) for c in x if c in "0123456789"]
    luhn = lambda d: sum(sum(divmod(c * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    valid = {
        "email": lambda m: True,
        "ip": lambda m: all(int(part) <= 255 for part in m.split(".")),
        "card": lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m)),
        "phone": lambda m: 10 <= len(digits(m)) <= 15,
    }
    found = [(m.start(), k, kind, m.end()) for k, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, text) if valid[kind](m.group())]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "id long, text string, code string, personal_data int")


def test_forms_equal_plain_search(docs):
    found = personal_data.find(docs.unionAll(docs))
    assert found.columns == ["id", "text", "code", "personal_data"]
    rows = found.select("id", personal_data.listed(F.col("personal_data")).alias("spans")).collect()
    assert sorted(map(tuple, rows)) == sorted(2 * [(i, plain_spans(t or "")) for i, t in enumerate(TEXTS)])
    assert personal_data.find(docs.limit(0)).count() == 0


def test_words_that_stand_for_a_person_are_found(spark):
    phone = "+1 555 010 9999"
    beside = [f"{word} Quillfeather {phone} {word}" for word in ("call", "ask", "ring", "phone")]
    others = [f"call or ask or ring or phone number {i}" for i in range(60)] + ["Quillings were seen"] * 9
    rows = [*enumerate([*beside, *others, "quillfeather was here"])]
    found = personal_data.find(spark.createDataFrame(rows, "id long, text string"))
    clean = found.select("id", personal_data.sanitise(F.col("text"), F.col("personal_data")).alias("clean"))
    clean = {r.id: r.clean for r in clean.collect()}
    assert clean[0] == "call qui... [phone] call" and clean[len(rows) - 1] == "qui... was here"
    assert all(clean[i] == text for i, text in rows[4:-1])


def test_copies_prove_nothing(spark):
    rows = [(i, "call Quillfeather +1 555 010 9999") for i in range(20)] + [(i, f"other {i}") for i in range(20, 90)]
    found = personal_data.find(spark.createDataFrame(rows, "id long, text string"))
    assert {r.n for r in found.select(F.size("personal_data").alias("n")).where("id < 20").collect()} == {1}


def test_overlapping_spans_leave_nothing_behind(spark):
    rows = [(1, "+4111 1111 1111 1111 22 end"), (2, None)]
    docs = spark.createDataFrame(rows, "id long, text string")
    spans = "array(named_struct('start', 0L, 'kind_no', 3, 'end', 15L, 'general', NULL), named_struct('start', 1L, 'kind_no', 2, 'end', 20L, 'general', NULL))"
    clean = docs.select("id", personal_data.sanitise(F.col("text"), F.expr(spans)).alias("clean")).collect()
    assert {r.id: r.clean for r in clean} == {1: "[phone] 22 end", 2: None}


def test_very_long_texts(spark):
    texts = ["a" * 1_000_000, "1" * 1_000_000, "1.1.1.1 " * 20_000, "a@b" + ".c" * 200_000, "+" * 500_000]
    found = personal_data.find(spark.createDataFrame(list(enumerate(texts)), "id long, text string"))
    begin = time.time()
    assert {r.id: r.n for r in found.select("id", F.size("personal_data").alias("n")).collect()} == {0: 0, 1: 0, 2: 20_000, 3: 1, 4: 0}
    assert time.time() - begin < 60
