"""Personal data against plain regular expressions, and what the trees add. All names and numbers are made up here."""

import random
import re

from tierflow.llm import personal_data
from tierflow.llm.personal_data import base_spans

PIECES = ["a.b@c.de", "x@y", "@", "a@b.c.d.", "+1 (555) 010-2000", "+", "+12", "1.2.3.4", "999.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112",
          "12345678901234567890", "0", " ", "-", ".", "é", "word", "00.1.02.255", "+44 20.7946 0958 x", "é@ü.de", "5500000000000004", "(", ")", "٣"]


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        if 14 <= len(digits) <= 19 and luhn % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.findall("[0-9]", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_patterns_equal_plain_expressions():
    rnd = random.Random(2)
    for _ in range(20_000):
        text = "".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 12)))
        assert base_spans(text) == plain_spans(text), text


def test_long_runs_take_no_longer_than_their_length():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 150_000, "1 " * 150_000 + "x", "+1" + "(" * 300_000):
        personal_data.candidates(text, base_spans(text))


def test_trees_find_phone_numbers_written_otherwise(spark):
    rnd = random.Random(4)
    digits = lambda n: "".join(rnd.choice("0123456789") for _ in range(n))
    rows, unusual = [(0, None), (1, ""), (2, "nothing here"), (3, "version 2.0.12.1.7")], {}
    for i in range(4, 4_000):
        kind = rnd.random()
        if kind < 0.5:
            text = f"please call +1 ({digits(3)}) 555-{digits(4)} today"
        elif kind < 0.995:
            text = f"part no {digits(3)}-{digits(2)}-{digits(rnd.randint(3, 9))} in stock"
        else:
            text = f"please call  1 ({digits(3)}) 555-{digits(4)} today"
            unusual[i] = text
        rows.append((i, text))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, base string, start int").repartition(4)
    found = {r["doc_id"]: r for r in personal_data.personal_data(docs).collect()}
    assert len(found) == len(rows)
    assert all([(s["start"], personal_data.KINDS.index(s["kind"]), s["end"]) for s in found[i]["base"]] == plain_spans(t or "") for i, t in rows)
    caught = [i for i in unusual if found[i]["added"]]
    assert len(caught) >= 0.9 * len(unusual)
    wrong = [i for i, t in rows if t and t.startswith("part") and found[i]["added"]]
    assert len(wrong) <= 0.02 * len(rows)


def test_trees_and_thresholds_use_every_candidate(spark, monkeypatch):
    seen = {}

    class Trees(personal_data.GBTClassifier):
        def fit(self, rows):
            seen["learnt"] = rows.count()
            return super().fit(rows)

    limits = personal_data._limits

    def counted(tried):
        seen["tried"] = tried.count()
        return limits(tried)

    monkeypatch.setattr(personal_data, "GBTClassifier", Trees)
    monkeypatch.setattr(personal_data, "_limits", counted)
    # Each text has one number that is a phone number and 49 that are not.
    text = "call +1 (555) 010-2000 " + " ".join(f"no 1.0.{k}" for k in range(49))
    docs = spark.range(600).selectExpr("id as doc_id", f"'{text}' as text")
    found = docs.select("doc_id", personal_data.scan(docs.text).alias("f")).selectExpr("sum(size(f.candidates))").first()[0]
    personal_data.personal_data(docs).collect()
    assert found > 25_000 and sum(seen.values()) == found


def test_redaction(spark):
    docs = spark.createDataFrame([(1, "mail é a@b.cd or 1.2.3.4!"), (2, None), (3, "plain")], "doc_id long, text string")
    found = personal_data.personal_data(docs)
    clean = docs.join(found, "doc_id").select("doc_id", personal_data.redact(docs.text, found.base).alias("text"))
    assert {r["doc_id"]: r["text"] for r in clean.collect()} == {1: "mail é [redacted] or [redacted]!", 2: None, 3: "plain"}


def test_no_texts(spark):
    assert personal_data.personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
