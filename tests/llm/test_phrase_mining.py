"""Phrases against a brute-force version, on texts made up here."""

import random
import re
from collections import Counter

import pytest

from tierflow.llm import phrase_mining


def made_up_rows():
    rnd = random.Random(11)
    words = ["the", "The", "new", "york", "city", "of", "naïve", "二十", "a", "b", "x y", "\x00"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! "]
    rows = [(None, "en"), ("", None), (" ", "en"), ("...", "fr"), ("the " * 50, "en"), ("new york city " * 12, None), ("rare words here", "xx")]
    for _ in range(120):
        text = "".join(rnd.choice(words) + rnd.choice(marks) for _ in range(rnd.randint(1, 60)))
        rows.append((text, rnd.choice(["en", "en", "de", None])))
    return rows


def brute_force(rows, least, top):
    n, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(found)
            for size in (1, 2, 3):
                for at in range(len(found) - size + 1):
                    n[lang, tuple(found[at : at + size])] += 1
    good = {key: a for key, a in n.items() if len(key[1]) > 1 and a >= least}
    out = []
    for (lang, phrase), a in good.items():
        if len(phrase) == 2 and any(l == lang and len(p) == 3 and phrase in (p[:2], p[1:]) and 100 * b >= 50 * a for (l, p), b in good.items()):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            l, r = n[lang, phrase[:k]], n[lang, phrase[k:]]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        out.append((lang, -score, -a, " ".join(phrase).encode(), l, r))
    ranked, place = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return ranked


@pytest.mark.parametrize("part_bytes,slots,least,top", [(1 << 20, 1 << 25, 10, 2_000), (40, 1 << 15, 3, 25)])
def test_collocations(spark, monkeypatch, part_bytes, slots, least, top):
    monkeypatch.setattr(phrase_mining, "PART_BYTES", part_bytes)
    monkeypatch.setattr(phrase_mining, "SLOTS", slots)
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, l, 1, "x") for t, l in rows], "text string, lang string, n int, phrase string").repartition(3)
    got = sorted(tuple(r) for r in phrase_mining.collocations(docs, least=least, top=top).collect())
    assert got == sorted(brute_force(rows, least, top))
    assert len(got) > 20


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    big = 4_000_000_007
    counts = spark.createDataFrame([("en", 1, "a", big), ("en", 1, "b", big + 1), ("en", 2, "a b", big - 2)], "lang string, words int, phrase string, n long")
    monkeypatch.setattr(phrase_mining, "phrase_counts", lambda *_: (counts, counts.selectExpr("lang", "9L as total").distinct()))
    row = phrase_mining.collocations(spark.createDataFrame([], "text string, lang string")).first()
    assert row["score"] == 1_000_000 * (big - 2) ** 2 // (big * (big + 1))


def test_no_texts(spark):
    assert phrase_mining.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
