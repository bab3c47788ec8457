"""The ready-made corpus jobs and the pipeline over a folder of small tables made up here, against brute force."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tierflow.llm import decontaminate, exact_dedup, ngram_join, secret_scan, sharding, tokens, toxicity

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru") for b in ("ten", "sal", "vor", "pim", "dé") for c in ("o", "a", "is", "um", "二")]
PASSAGE = "grey owls count seven silver spoons before the long night ends quietly"


def made_up_folder():
    """Texts by id, labels and the ids that a clean corpus keeps."""
    rnd = random.Random(8)
    sentence = lambda: " ".join(rnd.choice(WORDS) for _ in range(8))
    texts, labels = {}, {}
    for i in range(300):
        sentences = [sentence() for _ in range(rnd.randint(8, 14))]
        labels[i] = int(i % 5 == 0)
        if labels[i]:
            # An invented insult stands for a toxic sentence.
            sentences.insert(rnd.randint(0, 7), "you grubblots " + rnd.choice(WORDS))
        texts[i] = ". ".join(sentences)
    kept = {i for i in texts if not labels[i]}
    near = texts[2].split(" ")
    near[30] = "changed"
    texts |= {300: texts[1].replace(" ", "  "), 301: " ".join(near), 302: f"{sentence()} {PASSAGE} {sentence()}", 303: None, 304: "", 305: texts[3]}
    # A made-up key and password.
    texts[306] = f"Token = 'abcDEF123456' {sentence()} AKIA{'Z9' * 8} {'0af1' * 9} secret:short"
    return texts, {i: labels[i] for i in range(200)}, kept | {303, 306}


TEXTS, LABELS, KEPT = made_up_folder()
ITEMS = {"a": PASSAGE, "b": "nothing of this stands in any text at all here, not once", "c": None, "10": "seven silver spoons"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", "made up", len(t or "")) for i, t in TEXTS.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, t) for i, t in LABELS.items()], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def by_doc(rows):
    found = {r["doc_id"]: r for r in rows.collect()}
    assert found.keys() == TEXTS.keys()
    return found


def test_pipeline_drops_what_was_planted_and_nothing_else(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in pieces} == KEPT
    encode = tokens.TextEncoder(tokens.read_vocabulary()).tokenizer.encode
    sizes = {i: len(encode(TEXTS[i] or "", add_special_tokens=False).ids) + 1 for i in KEPT}
    assert {i: sum(r["length"] for r in pieces if r["doc_id"] == i) for i in KEPT} == sizes
    filled = Counter()
    for r in pieces:
        filled[r["sequence_id"]] += r["length"]
    # A sequence as long as a power of two needs no padding; others are padded to 2,048.
    assert sum(2048 - n for n in filled.values() if n & (n - 1)) <= 0.05 * sum(sizes.values())


def test_toxic_documents_outside_the_learnt_ones(spark, folder):
    found = by_doc(toxicity.toxic_documents(spark, folder))
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items())
    assert all(found[i]["predicted"] == int(i % 5 == 0) == int(found[i]["score"] >= 0.5) for i in range(300))


def test_texts_beyond_the_bound_are_not_learnt_from(spark, folder, monkeypatch):
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    monkeypatch.setattr(toxicity, "FIT_BYTES", 40_000)
    learnt = []
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: learnt.extend(texts.to_pylist()))
    toxicity.fit_on(docs, labels)
    assert 30_000 < sum(len(t.encode()) for t in learnt) <= 40_000


def test_linked_documents(spark, folder):
    sets = {}
    for i, t in TEXTS.items():
        words = [w for w in re.split("[\\x20\\x09-\\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    found = by_doc(ngram_join.linked_documents(spark, folder))
    for i, mine in sets.items():
        linked = [j for j, s in sets.items() if mine and s and 100 * len(mine & s) >= 85 * len(mine | s)]
        # No chains were planted, so a class is what its members are linked with.
        assert (found[i]["n_shingles"], found[i]["component_id"]) == (len(mine), min(linked, default=i))


def test_documents_in_benchmark(spark, folder):
    found = by_doc(decontaminate.documents_in_benchmark(spark, folder))
    hit = {i for i, r in found.items() if r["contaminated"]}
    assert hit == {302} and (found[302]["n_hit"], found[302]["n_items"]) == (12, 2)
    assert found[302]["items_sha256"] == hashlib.sha256(b"10,a").hexdigest()
    assert found[303]["n_words"] == 0 and found[303]["items_sha256"] == hashlib.sha256(b"").hexdigest()


def test_exact_duplicates(spark, folder):
    found = by_doc(exact_dedup.exact_duplicates(spark, folder))
    assert {i: r["keep_id"] for i, r in found.items() if not r["kept"]} == {300: 1, 304: 303, 305: 3}


def test_documents_by_curve(spark, folder):
    found = by_doc(sharding.documents_by_curve(spark, folder))
    for i, r in found.items():
        raw = (TEXTS[i] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(raw) + 1, zlib.crc32(raw), "rows", None)
    slots = [sorted(r["slot"] for r in found.values() if r["shard"] == k) for k in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} <= {len(TEXTS) // 8, len(TEXTS) // 8 + 1}


def test_secrets_in_documents(spark, folder):
    assign = re.compile("""(password|passwd|secret|token|api_?key)["']?\\x20*[:=]\\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = by_doc(secret_scan.secrets_in_documents(spark, folder))
    for i, text in TEXTS.items():
        spans = [("assign", *m.span()) for m in assign.finditer(text or "") if len(m[2]) >= 8]
        spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: s[1]))
        assert found[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(found[i]["spans"].split(","))
    assert [found[306][c] for c in ("n_assign", "n_access", "n_hex")] == [1, 1, 1]
