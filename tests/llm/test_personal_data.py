"""Personal data in texts that are made up for these tests, against plain backtracking expressions."""

import hashlib
import re

import pytest

from lobbylens.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind, found):
    digits = [int(x) for x in found if x.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * x, 10)) if k % 2 else x for k, x in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def kinds(text):
    return [(kind, text[a:b]) for kind, a, b, _ in personal_data.spans(text)]


def test_exact_kinds_match_plain_expressions():
    import random

    draw = random.Random(4)
    pieces = ["a", "b.c", "@", "@x", ".", "..", "-", " ", "+", "+4", "(0)", "12", "255", "256", "4111 1111-1111 1111", "1.2.3.4", "é", "😀", "\n", "%"]
    for _ in range(4000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randrange(30)))
        want = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if confirmed(k, m[0])]
        assert [x[:3] for x in personal_data.spans(text) if x[0] in PLAIN] == want, text


@pytest.mark.parametrize("text,found", [
    ("Konto DE89 3704 0044 0532 0130 00 BITTE", [("iban", "DE89 3704 0044 0532 0130 00")]),
    ("Konto DE88 3704 0044 0532 0130 00", []),
    ("her SSN is 078-05-1120.", [("social_security", "078-05-1120")]),
    ("part 078-05-1120", []),
    ("call (030) 1234567 now", [("local_phone", "(030) 1234567")]),
    ("in 2019 4500000 people", []),
    ("mail bob@example.com", [("email", "bob@example.com")]),
])
def test_context_and_check_sums_decide(text, found):
    assert kinds(text) == found


def test_context_moves_the_score():
    scores = [personal_data.spans(f"{word} 4111111111111111")[0][3] for word in ("order", "the", "card")]
    assert scores == sorted(scores) and len(set(scores)) == 3


def test_long_runs_take_linear_time():
    text = "1" * 300_000 + " " + "a" * 300_000 + "@ " + "300." * 100_000 + "+1" + "(" * 300_000
    assert personal_data.spans(text) == []


def test_table_with_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (2, "write to é.bob@example.com!", None), (None, "+1 (279) 555-0216", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    out = personal_data.find_personal_data(docs, mask=True)
    assert out.columns == ["doc_id", "text", "spans"]
    found = {(r.doc_id, r.text, tuple(x[:3] for x in r.spans)) for r in out.collect()}
    assert found == {
        (1, None, ()), (2, "", ()), (2, "write to é<email>!", (("email", 10, 26),)), (None, "<phone>", (("phone", 0, 17),)),
    }
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_job_counts_exact_kinds_and_digests_them(spark, odd):
    texts = dict(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect())
    total = 0
    for row in personal_data.personal_data_job(spark, odd).collect():
        found = [x[:3] for x in personal_data.spans(texts[row.doc_id])]
        exact = [x for x in found if x[0] in PLAIN]
        total += len(exact)
        assert [row[f"n_{kind}"] for kind in PLAIN] == [sum(x[0] == kind for x in exact) for kind in PLAIN]
        assert row.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % x for x in exact).encode()).hexdigest()
        assert row.spans == ",".join("%s:%d:%d" % x for x in found)
    assert total
