"""Personal data against plain regular expressions; all names and numbers are made up for the test."""

import random
import re

from cropsentinel.llm.personal_data import KINDS, find_personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
        "card": 14 <= len(digits) <= 19 and luhn(digits),
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def by_form(text):
    return sorted(
        (m.start(), i, m.end()) for i, kind in enumerate(KINDS) for m in re.finditer(FORMS[kind], text or "") if passes(kind, m[0])
    )


def card(draw, length=16):
    body = [draw.randrange(10) for _ in range(length - 1)]
    return next("".join(map(str, body)) + str(d) for d in range(10) if luhn("".join(map(str, body)) + str(d)))


def test_forms_equal_plain_expressions(spark):
    draw = random.Random(6)
    parts = ["a.b@c.de", "x@y", "@", "_%", ".", "-", " ", "1.2.3.4", "300.1.1.1", "0001.2.3.255", "12", "+1 (202) 555-0147", "+", "(",
             "é𝔸", "+49 30 1234567", "\n", "x@y.z-", "4", " - "]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 15))) for _ in range(1500)]
    texts += [card(draw, n)[:4] + draw.choice(" -") + card(draw, n)[4:] for n in range(13, 21)]
    texts += [f"{draw.choice(['', '5', '5 ', 'x'])}{card(draw, n)}{draw.choice(['', ' 1', '-', '  2'])}" for n in range(13, 21) for _ in range(9)]
    texts += [None, "", "a" * 3000, "7" * 3000, "a@b" + ".c" * 3000, "1.2.3.4 x@y.zz " * 900, "+1" + "(" * 3000]
    runs = ["a" * 300_000, "7" * 300_000, "+1" + "(" * 300_000]  # plain expressions would take hours
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts + runs)], "doc_id bigint, text string, _row int")
    got = {r.doc_id: [tuple(s) for s in r.form] for r in find_personal_data(docs.repartition(4)).collect()}
    for i, text in enumerate(texts):
        assert got[i] == by_form(text), repr(text)[:200]
    assert not any(got[i] for i in range(len(texts), len(got)))


def test_contexts_of_known_entities_reveal_others(spark):
    draw = random.Random(9)
    phone = lambda: f"({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
    words = lambda: " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(8))
    rows = [f"{words()} call mobile: +1 {phone()} {words()}" for _ in range(30)]
    rows += [f"{words()} the order 55{draw.randrange(10**6, 10**7)} {words()}" for _ in range(30)]  # not personal
    rows += [f"{words()} order +1 {phone()}" for _ in range(5)]
    hidden = phone()
    rows += [f"{words()} reach mobile: {hidden} {words()}", f"fax {hidden}"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    got = {r.doc_id: [rows[r.doc_id][s.start:s.end] for s in r.context] for r in find_personal_data(docs).collect()}
    assert {i: spans for i, spans in got.items() if spans} == {65: [hidden], 66: [hidden]}


def test_repeated_null_and_missing_rows(spark):
    schema = "doc_id bigint, text string"
    rows = [(1, "a@b.cc"), (1, "a@b.cc"), (None, "a@b.cc"), (None, None)]
    got = find_personal_data(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, len(r.form)) for r in got) == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert find_personal_data(spark.createDataFrame([], schema)).count() == 0
