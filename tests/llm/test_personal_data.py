"""Checked kinds against plain patterns, selection by the trees, and redaction.  All personal data is made up."""

import random
import re

from pyspark.sql import functions as F

from postpulse.llm import personal_data as pii
from tests.llm.rows import collected, documents

RNG = random.Random(8)


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15))
    return sorted((m.start(), kind, m.end()) for kind, (p, ok) in enumerate(checks) for m in re.finditer(p, text) if ok(m))


def card():
    body = "".join(RNG.choices("0123456789", k=15))
    return next(body + d for d in "0123456789" if luhn(body + d))


def test_checked_kinds_match_plain_patterns(spark):
    pieces = ["a.b@mail.example.com", "@", "x@y", ".z_w@e.f", "1.2.3.4", "256.1.1.1", ".5", "010.0.255.9", card(), card(), "4000 ", "-", " ",
              "+1 (555) 010-2030", "+49", "123456789012", "é", "日本", "\n", "%", "0", "(", "+"]
    texts = ["".join(RNG.choices(pieces, k=10)) for _ in range(300)] + ["", "9" * 30_000, "a." * 20_000]
    found = pii.candidates(documents(spark, list(enumerate(texts)) + [(-1, None)]), "text")
    for r in collected(found.select("text", "checked")):
        assert [(s["start"], s["kind"], s["end"]) for s in r["checked"]] == plain_spans(r["text"] or "")


def test_trees_add_lookalikes_and_leave_other_numbers(spark):
    rows = []
    for k in range(300):
        n = "".join(RNG.choices("0123456789", k=10))
        rows += [(3 * k, f"phone +1 ({n[:3]}) {n[3:6]}-{n[6:]} now"), (3 * k + 1, f"version {n[:4]}{n} of it"),
                 (3 * k + 2, f"mail u{n}@mail.example.com please")]
    rows += [(9001, "mail someone(at)mail.example.com please"), (9002, "nothing"), (9003, None)]
    got = {r.doc_id: r for r in pii.personal_spans(documents(spark, rows), "text").collect()}
    assert all(len(got[3 * k].spans) == 1 == len(got[3 * k + 2].spans) for k in range(300))
    assert sum(bool(got[3 * k + 1].spans) for k in range(300)) <= 40  # a tenth pass the card check by chance
    assert not got[9002].spans and not got[9003].spans
    assert [s.kind for s in got[9001].spans] == [pii.ADDRESS]


def test_redaction_replaces_merged_spans(spark):
    text = "é mail a@b.example, ip 1.2.3.4 and +1 (555) 010-2030."
    docs = pii.candidates(documents(spark, [(1, text), (2, "clean"), (3, None)]), "text")
    got = {r.doc_id: r.t for r in docs.select("doc_id", pii.redacted(F.col("text"), F.col("checked")).alias("t")).collect()}
    assert got == {1: "é mail [EMAIL], ip [IP] and [PHONE].", 2: "clean", 3: None}


def test_empty_table_and_clashing_columns(spark):
    docs = documents(spark, [(1, "a@b.example")]).withColumn("spans", F.lit(1))
    assert [len(r.spans) for r in pii.personal_spans(docs, "text").collect()] == [1]
    assert pii.personal_spans(docs.limit(0), "text").count() == 0


def test_copies_do_not_shift_the_selection(spark):
    """Thousands of copies of a few texts leave the proposals of the others as they are."""
    rng = random.Random(3)
    rows = []
    for k in range(150):
        n = "".join(rng.choices("0123456789", k=10))
        rows += [f"phone +1 ({n[:3]}) {n[3:6]}-{n[6:]} now", f"version {n[:4]}{n} of it", f"mail u{n}@mail.example.com please"]
    rows += ["mail someone(at)mail.example.com please"]
    copies = [f"version {10 ** 10 + 7 * k} of it" for k in range(20)] * 200
    spans = lambda texts: {r.text: r.spans for r in pii.personal_spans(
        documents(spark, list(enumerate(texts))), "text", sample=400).collect()}
    alone, among = spans(rows + copies[:20]), spans(rows + copies)
    assert alone == among and [s.kind for s in among[rows[-1]]] == [pii.ADDRESS]


def test_threshold_is_calibrated_on_all_proposals_not_fitted(spark, monkeypatch):
    held_out = []
    threshold = pii.calibrated_threshold
    monkeypatch.setattr(pii, "calibrated_threshold", lambda scored, p: held_out.append(scored.count()) or threshold(scored, p))
    rows = [(k, f"mail u{k}@mail.example.com or version {10 ** 10 + 7 * k} of it") for k in range(300)]
    pii.personal_spans(documents(spark, rows), "text", sample=100).count()
    assert held_out == [500]


def test_a_text_of_twenty_thousand_matches(spark):
    # Made-up addresses of the kind that logs are full of.
    text = " ".join(f"from 10.{k % 250}.{k % 99}.1" for k in range(20_000))
    docs = documents(spark, [(1, text)]).select("doc_id", "text")
    found = pii.candidates(docs, "text").select(F.size("checked").alias("n"), F.get("checked", F.lit(19_999)).alias("last"))
    row = collected(found)[0]
    assert (row["n"], row["last"]["end"]) == (20_000, len(text))
