"""Identifiers against plain regular expressions, and found ones in made-up sentences."""

from __future__ import annotations

import random
import re

from renewal_health.llm.personal_data import KINDS, find_personal_data, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _holds(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "phone":
        return 8 <= len(digits) <= 15
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits[::-1])]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return True


def plain_spans(text: str | None) -> list[tuple]:
    return [(i, m.start(), m.end()) for i, kind in enumerate(KINDS)
            for m in re.finditer(PLAIN[kind], text or "") if _holds(kind, m.group())]


def test_usual_forms_as_plain_expressions_find_them(spark):
    draw = random.Random(4)
    pieces = ["a", "B_", "@", ".", "-", "+", " ", "(", ")", "%", "é", "中", "😀", "\n", "1.2.3.4", "256",
              "0001", "a@b.com", "4111 1111 1111 1111", "4111111111111112", "+1 (234) 555-0100",
              *"0123456789"]
    texts = [None, "", "a@b.c@d.e_f@g.h", "1.2.3.4.5.6.7.8", "1 2 " * 9_000, "x" * 50_000 + "@y.z",
             "+" + "1 (" * 20_000, "1." * 9_000]
    texts += ["".join(draw.choices(pieces, k=draw.randint(1, 40))) for _ in range(2_000)]
    rows = [(i or None, t, "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, row string").repartition(4)
    got = {r["doc_id"]: r["spans"] for r in find_personal_data(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        seeds = sorted(tuple(s[:3]) for s in got[i or None] if not s["found"])
        assert seeds == plain_spans(text), text


def test_words_around_seeds_find_unusual_forms(spark):
    """All names and numbers are made up for the test."""
    rows = [(i, f"Please dial +1 (234) 555-{i:04d} today") for i in range(60)]
    rows += [(100, "so dial 555 123 4567 now"), (101, "written as 555 123 4567 elsewhere"),
             (102, "part 777 123 4567 fits"), (103, "mail me: user{}@host"), (104, "dial 12")]
    rows += [(200 + i, f"reach me: user{i}@mail.example.com") for i in range(60)]
    rows += [(300, "reach me: someone (at) example.com"), (300, "reach me: someone (at) example.com")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["doc_id"], *s[:3]) for r in find_personal_data(docs).collect()
                   for s in r["spans"] if s["found"])
    phone, email = KINDS.index("phone"), KINDS.index("email")
    # The number in 101 is known from 100; nothing around the one in 102 says what it is.
    assert found == [(100, phone, 8, 20), (101, phone, 11, 23),
                     (300, email, 10, 34), (300, email, 10, 34)]


def test_counts_of_each_kind(spark, scratch):
    """All addresses and numbers are made up for the test."""
    card, phone = "4111 1111 1111 1111", "+1 (234) 555-0100"
    texts = [card, f"{phone}; {phone}", f"a@b.com, c@d.org, 1.2.3.4, {card}, {phone}", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        f"{scratch}/documents.parquet")
    got = {r["doc_id"]: tuple(r[f"n_{k}"] for k in KINDS)
           for r in personal_data(spark, scratch).collect()}
    assert got == {0: (0, 0, 1, 0), 1: (0, 0, 0, 2), 2: (2, 1, 1, 1), 3: (0, 0, 0, 0)}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs).count() == 0
