"""Secret scans against Python's regular expressions. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

from tripmart.llm import jobs, secrets

PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def expected(text: str | None) -> list[tuple]:
    out = []
    for order, (name, (pattern, group, least)) in enumerate(PATTERNS.items()):
        out += [(m.start(), order, name, m.end()) for m in re.finditer(pattern, text or "", re.ASCII)
                if len(m[group]) >= least]
    return [(name, a, b) for a, _, name, b in sorted(out)]


def texts() -> list[str | None]:
    rng = random.Random(8)
    parts = ["token", "Secret", "API_KEY", "apikey", " = ", ":", '"', "'", "é", "\n", " ", "abc", "AKIA", "Q7" * 9,
             "0a1b2c3d" * 3, "deadbeef", "=", "_.-", "PASSWORD", "😀", "AKIAAKIA", "xyz123"]
    out = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(600)]
    return [None, "", "token: token: abcdefgh", "token=abcdef", "a" * 50_000, "token = '0123456789' " * 500, *out, *out[:9]]


def test_findings_equal_those_of_python(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string").repartition(3)
    got = {r[0]: [tuple(f) for f in r[2] if f[0] in PATTERNS] for r in secrets.find_secrets(docs).collect()}
    assert got == {i: expected(t) for i, t, _ in rows}


def test_ledger_scans_only_new_contents_and_rule_versions(spark, tmp_path, monkeypatch):
    scans = []
    scan = secrets.scan_contents

    def watched(unseen, rules):
        scans.append(sorted((r["text"], len(r["versions"])) for r in unseen.collect()))
        return scan(unseen, rules)

    monkeypatch.setattr(secrets, "scan_contents", watched)
    ledger = f"{tmp_path}/ledger"
    rules = secrets.RULES[:2]

    def run(rows, rules):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return sorted((r[0], [f[0] for f in r[2]]) for r in secrets.find_secrets(docs, rules=rules, ledger=ledger).collect())

    old = [(1, "token=abcdef"), (2, "token=abcdef"), (3, "plain")]
    assert run(old, rules) == [(1, ["assign"]), (2, ["assign"]), (3, [])]
    new = [*old, (4, "AKIA" + "Z" * 16)]
    assert run(new, rules) == [(1, ["assign"]), (2, ["assign"]), (3, []), (4, ["access"])]
    longer = (secrets.Rule("assign", rules[0].pattern, 2, 7), rules[1])
    assert run(new, longer) == [(1, []), (2, []), (3, []), (4, ["access"])]
    assert scans == [[("plain", 2), ("token=abcdef", 2)], [("AKIA" + "Z" * 16, 2)],
                     [("AKIA" + "Z" * 16, 1), ("plain", 1), ("token=abcdef", 1)]]


def test_redaction_and_odd_rows(spark):
    rows = [(None, 'é token = "0123456789abcdef01234567" end', 1), (None, None, 2), (3, "", 3), (3, "token=abcdef", 4),
            (3, "token=abcdef", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, findings int")
    clean = secrets.redact(docs, secrets.find_secrets(docs))
    assert clean.columns == docs.columns
    assert sorted(((r[2], r[1]) for r in clean.collect())) == [
        (1, 'é [SECRET]" end'), (2, None), (3, ""), (4, "[SECRET]"), (4, "[SECRET]")]
    assert secrets.find_secrets(docs.limit(0)).collect() == []


def test_a_second_run_of_the_job_scans_nothing(spark, tmp_path, monkeypatch):
    scans = []
    scan = secrets.scan_contents

    def watched(unseen, rules):
        scans.append(unseen.count())
        return scan(unseen, rules)

    monkeypatch.setattr(secrets, "scan_contents", watched)
    # made-up credentials
    texts = [f"{tmp_path} token=abcdef", f"{tmp_path} token=abcdef", f"{tmp_path} nothing", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first = sorted(jobs.document_secrets(spark, str(tmp_path)).collect())
    assert sorted(jobs.document_secrets(spark, str(tmp_path)).collect()) == first
    assert [r.n_assign for r in first] == [1, 1, 0, 0]
    assert scans[0] >= 2
    assert scans[1] == 0
