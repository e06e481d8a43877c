"""Personal data against plain regular expressions. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

from tripmart.llm.personal import find_personal_data, known_forms, luhn, other_identifiers

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def expected(text: str) -> list[tuple]:
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if holds(k, m[0])]


def test_known_forms_equal_the_patterns():
    rng = random.Random(4)
    parts = ["a", "b@", "@", "c.d", ".", "-", "_", "1", "255.", "0007.", "256", "+", "+1 (555) 010-0000", " ", "\n", "é",
             "4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "x@y.z", "(", ")", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert known_forms(text) == expected(text), repr(text)
    for text in ("a" * 200_000 + "@", "1" * 200_000, "@" * 200_000, "1." * 100_000, "+" * 200_000):
        known_forms(text)


def test_long_identifiers_are_found_whole():
    for identifier in ("QX-" + "12345678" * 20, "x" * 100 + "-1234", "1234-" + "x" * 100):
        assert list(other_identifiers(f"contact: {identifier}, thanks", [])) == [(9, 9 + len(identifier))]
    assert len(list(other_identifiers("a1234 " * 100_000 + "1" * 200_000, []))) == 100_001


def test_contexts_of_known_forms_reveal_other_identifiers(spark):
    rng = random.Random(5)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rows = [(i, f"words here. member contact: user{i}@example.com thanks", "x") for i in range(60)]
    rows += [(i, f"more words. member contact: QX-{number(8)} thanks", "x") for i in range(100, 103)]
    rows += [(i, f"the year was {number(4)} or so", "x") for i in range(200, 260)]
    rows += [(None, None, "x"), (None, "", "x"), (300, "member contact: QX-12345678", "x"), (300, "x", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known string").repartition(3)
    got = find_personal_data(docs).collect()
    assert len(got) == len(rows)
    assert sorted(r["doc_id"] for r in got if r["found"]) == [100, 101, 102, 300]
    assert {tuple(r["found"][0]) for r in got if r["doc_id"] == 100} == {("identifier", 28, 39)}
    assert sum(len(r["known"]) for r in got) == 60
    assert find_personal_data(docs.limit(0)).collect() == []
