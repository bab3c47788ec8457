"""Aligned tokens against a brute-force version, whole and in ranges, on texts made up here."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tierflow.llm import token_alignment
from tierflow.llm.tokens import read_vocabulary

WORDS = ["the", "Tokenization", "naïve", "二十世紀", "don't", "<|endoftext|>", "x=1;", "😀😀", "  ", "\n\n", "aaaaaaaaaaaaa", "12345678", " ", "é́", "\x00"]


def made_up_texts():
    rnd = random.Random(3)
    texts = [None, "", " ", "  two  ", "a▁b", "▁", "a", "the cat", "the cat", "\ttab\r\n", "ab" * 500, "no spaces,but.commas" * 40]
    texts += [rnd.choice([" ", " ", ""]).join(rnd.choice(WORDS) for _ in range(rnd.randint(1, 300))) for _ in range(40)]
    return dict(enumerate(texts))


def brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    links, rows = {}, {}
    for i, text in texts.items():
        links[i], rows[i] = [], (0, 0, 0, 0, "")
        if not text:
            continue
        want = (" " + text).encode()
        found = first.encode(" " + text, add_special_tokens=False)
        ends_a, at = [], 0
        # The library gives places in characters of the text; decoding the ids so far gives bytes only where characters end.
        value = token_alignment._byte_of_character()
        for i_a in found.ids:
            at += len([value[c] for c in first.id_to_token(i_a)])
            ends_a.append(at)
        b_ids, ends_b, spelt = second.encode(text), [], b""
        for i_b in b_ids:
            piece = second.id_to_piece(i_b)
            spelt += bytes([int(piece[3:5], 16)]) if second.is_byte(i_b) else piece.replace("▁", " ").encode()
            ends_b.append(len(spelt))
        if spelt != want:
            continue
        groups, a_now, b_now = [], [], []
        a_spans = list(zip([0, *ends_a], ends_a, found.ids))
        b_spans = list(zip([0, *ends_b], ends_b, b_ids))
        links[i] = [(a, b) for s, e, a in a_spans for t, f, b in b_spans if s < f and t < e]
        for cut in sorted(set(ends_a) & set(ends_b)):
            a_now = [a for _, e, a in a_spans if e <= cut][sum(len(g[0]) for g in groups) :]
            b_now = [b for _, e, b in b_spans if e <= cut][sum(len(g[1]) for g in groups) :]
            groups.append((a_now, b_now))
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows[i] = (len(found.ids), len(b_ids), len(groups), len(links[i]), hashlib.sha256(written.encode()).hexdigest())
    n = Counter(x for one in links.values() for x in one)
    most = {}
    for (_, b), times in n.items():
        most[b] = max(most.get(b, 0), times)
    return {i: (*rows[i], sum(n[x] == most[x[1]] for x in links[i]), sum(n[x] for x in links[i])) for i in texts}


@pytest.mark.parametrize("range_chars,frequent", [(1 << 20, 1 << 20), (50, 100), (7, 0)])
def test_alignment(spark, monkeypatch, range_chars, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(token_alignment, "FAN", 3)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, part int, links string").repartition(3)
    got = token_alignment.align_tokens(docs, read_vocabulary(), token_alignment.read_pieces(), range_chars=range_chars).collect()
    columns = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")
    found = {r["doc_id"]: tuple(r[c] for c in columns) for r in got}
    want = brute_force(texts)
    assert len(got) == len(texts)
    assert {i: (found[i], want[i]) for i in want if found[i] != want[i]} == {}


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs, read_vocabulary(), token_alignment.read_pieces()).collect() == []


def test_joining_fragments_is_associative():
    pair = token_alignment.token_pair(read_vocabulary(), token_alignment.read_pieces())
    text = "Some naïve Tokenization of 二十世紀 and aaaaaaaaaaaaa, don't <|endoftext|>"
    ids = pair.encode([text])[0]
    size = len(text.encode()) + 1
    parts = [token_alignment.split_range(pair, ids, at, min(at + 3, size))[0] for at in range(0, size, 3)]
    for place, part in enumerate(parts):
        part.place = place

    def flat(fragment, closed):
        return fragment.cut, [x.tolist() for x in (*fragment.head, *fragment.tail)], sorted((p, [x.tolist() for x in ids]) for p, ids in closed)

    join = token_alignment.join_fragments
    for a, b, c in zip(parts, parts[1:], parts[2:]):
        ab, first = join(a, b)
        bc, second = join(b, c)
        left, more = join(ab, c)
        right, others = join(a, bc)
        assert flat(left, first + more) == flat(right, second + others)
