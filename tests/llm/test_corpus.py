"""Every corpus operator against a brute-force version, on rows made up here: copies, near copies, nulls and odd texts."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierflow.llm import decontaminate, exact_dedup, line_dedup, meeting, ngram_join, packing, secret_scan, sharding, suffix_dedup, token_files, tokens, toxicity
from tierflow.session import new_run_dir


def made_up_texts():
    """Invented words; about a third of the texts are copies or near copies."""
    rnd = random.Random(5)
    syllables = ["ka", "lo", "mi", "né", "ru", "st", "ov", "二"]
    word = lambda: "".join(rnd.choice(syllables) for _ in range(rnd.randint(1, 4)))
    passage = " ".join(word() for _ in range(60))
    texts = [None, "", " ", "\n\n", "a", "a b", "A  b", "aaaa" * 200, "x" * 3000, "ab " * 400]
    for _ in range(60):
        words = [word() for _ in range(rnd.randint(1, 220))]
        text = " ".join(w + rnd.choice(["", "", "", ".", ".\n", "\t"]) for w in words)
        texts.append(text)
        kind = rnd.random()
        if kind < 0.15:
            texts.append(text.replace(" ", "  "))
        elif kind < 0.5:
            for _ in range(3):
                edited = text.split(" ")
                edited[rnd.randrange(len(edited))] = word()
                texts.append(" ".join(edited))
        elif kind < 0.7:
            texts.append(" ".join(words[:20]) + " " + passage + " " + " ".join(words[20:40]))
    rnd.shuffle(texts)
    return dict(enumerate(texts))


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    # Columns with the names that operators use inside.
    rows = [(i, t, i % 3, "x", None) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, id int, place string, team string").repartition(5)


def by_id(rows, key="id"):
    return {r[key]: r for r in rows.collect()}


def classes(links, names):
    above = {n: n for n in names}

    def top(n):
        while above[n] != n:
            n = above[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        above[max(a, b)] = min(a, b)
    return {n: top(n) for n in names}


def test_exact_groups(docs):
    found = by_id(exact_dedup.exact_groups(docs, digests=True))
    text = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in TEXTS.items()}
    sizes = Counter(text.values())
    for i, t in text.items():
        keep = min(j for j in text if text[j] == t)
        assert tuple(found[i]) == (i, keep, sizes[t], i == keep, hashlib.sha256(t.encode()).hexdigest())
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(sizes)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates(docs):
    sets = {}
    for i, t in TEXTS.items():
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered(t)) if w]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if i < j and a and 100 * len(a & b) >= 80 * len(a | b) and b]
    expected = classes(links, sets)
    found = by_id(ngram_join.near_duplicates(docs))
    assert {i: (r["n_ngrams"], r["component"]) for i, r in found.items()} == {i: (len(sets[i]), expected[i]) for i in sets}
    assert sum(i != c for i, c in expected.items()) > 20


def test_split_meetings_lose_no_link(docs, monkeypatch):
    whole = by_id(ngram_join.near_duplicates(docs))
    monkeypatch.setattr(ngram_join, "TEAM", 2)
    assert by_id(ngram_join.near_duplicates(docs)) == whole


@pytest.mark.parametrize("team", [None, 2])
def test_repeated_bytes(docs, monkeypatch, team):
    if team:
        monkeypatch.setattr(suffix_dedup, "TEAM", team)
    found = by_id(suffix_dedup.without_repeats(docs))
    seen = set()
    for i in sorted(TEXTS):
        raw = (TEXTS[i] or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(raw[k : k + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = len(re.findall(b"\1+", gone))
        assert tuple(found[i]) == (i, len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_texts_that_repeat_themselves(spark):
    """Long runs of few characters, which would otherwise give a string to sort for every byte."""
    texts = ["x" + " " * 3_000_000, " " * 150 + "y", "=-" * 90_000 + "end", "z" + "=-" * 70, "one two three four five six " * 9_000]
    found = by_id(suffix_dedup.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    # Of each text, what stays is its first window and what no window that stands earlier covers.
    assert [(found[i]["n_removed"], found[i]["n_spans"]) for i in range(5)] == [(2_999_999, 1), (150, 1), (179_998, 1), (140, 1), (28 * 9_000 - 28, 1)]
    data = np.full(4_000_000, 32, np.uint8)
    assert len(suffix_dedup.anchored_runs(data, np.array([0, len(data)]))[0][0]) < 10


def test_an_ngram_in_every_document(spark, monkeypatch):
    """Where all documents share a hash, its place gets a few entries for each block, not one for each document."""
    rows = spark.range(20_000).select("id", F.concat(F.lit("these words stand in all texts "), F.col("id") % 19_990).alias("text")).repartition(8)

    def hashes(block):
        ids = block.column("id").to_numpy()
        return np.tile(ids, 2), np.concatenate([np.full(len(ids), 7 << 32, np.uint64), (ids % 19_990).astype(np.uint64) << np.uint64(33)])

    sizes = lambda owner, value: {"n": np.array([len(owner)]), "hot": np.array([np.count_nonzero(value == 7 << 32)])}
    places = meeting.meet_shared(rows, "text", hashes, sizes, "n long, hot long").collect()
    assert sum(r["hot"] for r in places) == 20_000 and max(r["hot"] for r in places) < 5_000
    assert sum(r["n"] for r in places) == 20_020
    shared = by_id(meeting.count_shared(rows, "text", hashes))
    assert len(shared) == 20_000 and Counter(r["shared"] for r in shared.values()) == {1: 19_980, 2: 20}


def test_blind_trie_sorts_and_measures():
    rnd = random.Random(2)
    strings = ["".join(rnd.choice("ab") for _ in range(12)).encode() for _ in range(300)]
    order, shared = suffix_dedup.blind_trie_order(strings)
    assert [strings[i] for i in order] == sorted(strings)
    for a, b, n in zip(order, order[1:], shared[1:]):
        x, y = strings[a], strings[b]
        assert x[:n] == y[:n] and (n == 12 or x[n] != y[n])


@pytest.mark.parametrize("team,least", [(None, line_dedup.LEAST), (2, line_dedup.LEAST), (None, 0)])
def test_repeated_lines(spark, monkeypatch, team, least):
    if team:
        monkeypatch.setattr(line_dedup, "TEAM", team)
    base = ["the quick brown fox jumps over it", "a line that nobody else has written", "short"]
    close = ["the quick brown fax jumps over it", "The quick brown fox jumps over it!", "the quick fox jumps over it"]
    texts = ["\n".join(base), "\n".join(close), base[0] + "\n\n" + base[0], None, ""]
    texts += ["这一行文字在许多文档里重复出现\nLe cafe est tres chaud ce matin\nпривет, это строка", "这一行新文字在许多文档里又重复出现\nLe café est très chaud ce matin"]
    # A chain of lines two edits apart, each with copies, so that not all of a class are linked.
    texts += ["\n".join(f"a chain of lines {'x' * k}{'y' * (9 - k)} that goes on" for k in range(10) for _ in range(1 + k % 3))]
    texts += ["这一行文字在文档里出现\nLe caféé est trèès chaud ce matin\nпривет это строкa"]
    if not least:
        texts += ["a\nab\n二\nshot\n}", "abcd\nbcd\n二二二\nshorter", "shirt\nabcdef\nacdefg\n{}"]
    lines = [(i, k, line) for i, t in enumerate(texts) for k, line in enumerate((t or "").split("\n")) if line]

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    links = [(a[:2], b[:2]) for a in lines for b in lines if a < b and distance(a[2], b[2]) <= 2]
    expected = classes(links, [x[:2] for x in lines])
    found = by_id(line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), least=least))
    assert {(i, x["line"]): (x["first_id"], x["first_line"]) for i, r in found.items() for x in r["lines"]} == expected
    linked = Counter(i for link in links for i, _ in link)
    assert {i: r["n_links"] for i, r in found.items()} == {i: linked[i] for i in found}
    assert [found[i]["n_repeated"] for i in range(5)] == [0, 2, 2, 0, 0]
    assert [found[i]["n_lines"] for i in range(5)] == [3, 3, 3, 1, 1]


def test_short_lines_repeat_where_they_are_equal(spark):
    texts = ["Share\n}\n \t", "Shore\n \t\nShare", "}\n\n二"]
    found = by_id(line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [[tuple(x) for x in found[i]["lines"]] for i in range(3)] == [[(0, 0, 0), (1, 0, 1)], [(0, 1, 0), (2, 0, 0)], [(0, 0, 1), (2, 2, 2)]]
    assert [found[i]["n_repeated"] for i in range(3)] == [0, 1, 1]


def test_benchmark_matches(spark, docs):
    words = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t)) for i, t in TEXTS.items()}
    long = next(w for w in words.values() if len(w) > 80)
    items = {"7": " ".join(long[10:40]), "8": "ka lo", "9": None, "10": "!", "11": " ".join(long[30:55]).upper()}
    found = by_id(decontaminate.contamination(docs, spark.createDataFrame(list(items.items()), "item_id string, text string")))
    for i, mine in words.items():
        hit, named = set(), set()
        for name, text in items.items():
            item = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
            n = min(10, len(item))
            for k in range(len(item) - n + 1 if n else 0):
                at = [p for p in range(len(mine) - n + 1) if mine[p : p + n] == item[k : k + n]]
                hit |= {q for p in at for q in range(p, p + n)}
                named |= {name} if at else set()
        assert (found[i]["n_words"], found[i]["n_hit"], sorted(found[i]["items"])) == (len(mine), len(hit), sorted(named))
    assert max(m["words"] for r in found.values() for m in r["matches"]) == 30


def test_benchmark_in_parts_finds_the_same(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, t) for i, t in TEXTS.items() if i % 9 == 0], "item_id long, text string")
    pick = lambda rows: {r["id"]: (r["n_words"], r["n_hit"], sorted(r["items"])) for r in rows.collect()}
    whole = pick(decontaminate.contamination(docs, items))
    parts = list(decontaminate.item_parts(items, "item_id", "text", 2000))
    assert len(parts) > 2
    monkeypatch.setattr(decontaminate, "item_parts", lambda *_: iter(parts))
    assert pick(decontaminate.contamination(docs, items)) == whole


def test_toxicity_finds_the_sentences(spark):
    rnd = random.Random(3)
    rows, labels = [], []
    for i in range(500):
        sentences = [" ".join(rnd.choice(["sun", "rain", "wind", "tree", "hill"]) for _ in range(6)) for _ in range(rnd.randint(1, 9))]
        bad = i % 4 == 0
        if bad:
            # An invented insult stands for a toxic sentence.
            sentences.insert(rnd.randint(0, len(sentences)), f"you grubblot{rnd.choice(['s', 'ish', ''])} tree")
        rows.append((i, ". ".join(sentences)))
        labels.append((i, int(bad)))
    rows += [(500, None), (501, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_on(docs, spark.createDataFrame(labels[:300], "doc_id long, toxic int"))
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(model, F.col("text"))).collect()}
    assert all((scores[i] >= 0.5) == bool(bad) for i, bad in labels)
    assert 0 <= scores[500] == scores[501] < 0.5
    found = toxicity.toxic_sentences(model, docs).collect()
    assert len(found) == 125 and all("grubblot" in r["sentence"] for r in found)
    nothing = toxicity.fit_on(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.where(toxicity.toxicity(nothing, F.col("text")) >= 0.5).count() == 0


def test_packing_keeps_every_id(docs):
    vocabulary = tokens.read_vocabulary()
    rows = packing.pack(docs, vocabulary, length=256).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 256
    encode = tokens.TextEncoder(vocabulary).tokenizer.encode
    for i, pieces in rows.groupby("doc_id"):
        ids = np.array([*encode(TEXTS[i] or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        pieces = pieces.sort_values("start")
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() == len(ids)
        for r in pieces.itertuples():
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids)
    assert rows["doc_id"].nunique() == len(TEXTS)


def test_cheapest_cuts():
    rnd = random.Random(4)
    for _ in range(30):
        places = np.unique([0, *np.cumsum([rnd.randint(1, 60) for _ in range(14)])])
        costs = np.array([rnd.choice([0, 8, 64]) for _ in places])
        price = lambda n: 0 if n & (n - 1) == 0 and n >= 64 else 128 - n
        best = [0]
        for j in range(1, len(places)):
            best.append(min(best[i] + price(int(places[j] - places[i])) for i in range(j) if places[j] - places[i] <= 128) + int(costs[j]))
        cuts = packing.best_cuts(places, costs, 128)
        paid = sum(price(int(b - a)) + int(costs[np.searchsorted(places, b)]) for a, b in zip([0, *cuts], cuts))
        assert cuts[-1] == places[-1] and paid == best[-1]


def test_token_files_give_single_documents(spark, docs, monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_BYTES", 500)
    files = token_files.write_token_files(docs, new_run_dir(spark, "test"), tokens.read_vocabulary())
    encode = tokens.TextEncoder(tokens.read_vocabulary()).tokenizer.encode
    start, found = 0, by_id(token_files.read_token_files(files), "doc_id")
    for i in sorted(TEXTS):
        ids = np.array([*encode(TEXTS[i] or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        assert (found[i]["start"], bytes(found[i]["ids"])) == (start, ids.tobytes())
        start += len(ids)
    path = files.orderBy("first_id").first()["path"].removeprefix("file:")
    with open(path, "rb") as source:
        file = token_files.TokenFile(source)
        wanted = file.directory[[1, 3], 0].tolist()
        assert [d for d, _, _ in file.read(wanted)] == wanted
        broken = bytearray(open(path, "rb").read())
    # A flipped bit, to see that damage is noticed.
    broken[20] ^= 1
    import io

    with pytest.raises(Exception):
        list(token_files.TokenFile(io.BytesIO(bytes(broken))).read())


def test_curve_shards(spark, docs):
    cells = spark.range(64).selectExpr("id % 4 a", "id div 4 % 4 b", "id div 16 c")
    path = cells.withColumn("h", sharding.hilbert_index(["a", "b", "c"], 2)).orderBy("h").collect()
    assert [r["h"] for r in path] == list(range(64))
    assert all(sum(abs(x[k] - y[k]) for k in range(3)) == 1 for x, y in zip(path, path[1:]))
    shards = sharding.curve_shards(docs, "doc_id", ["text", "id", "team"], 5).toPandas()
    sizes = shards.groupby("shard")["slot"].agg(["min", "max", "count", "nunique"])
    assert len(shards) == len(TEXTS) and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["count"] - 1).all() and (sizes["nunique"] == sizes["count"]).all()


def test_shards_take_dates_and_times(spark):
    days = spark.range(80).selectExpr("id", "date_add(date'2024-01-01', cast(id as int)) as day", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(cast(id as int)) as at")
    for column in ("day", "at"):
        spans = sharding.curve_shards(days, "id", [column], 4).join(days, "id").groupBy("shard").agg(F.datediff(F.max(column), F.min(column)))
        assert sorted(r[1] for r in spans.collect()) == [19] * 4


def test_special_tokens_in_texts():
    vocabulary = tokens.read_vocabulary()
    for plain in (False, True):
        library = tokens.Tokenizer.from_str(vocabulary)
        library.encode_special_tokens = plain
        encoder = tokens.TextEncoder(vocabulary, plain)
        for text in ("a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y  <|endoftext|>  z\n<|endoftext|>\n w", "a <|endoftext|> <|endoftext|> b"):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_shards_tell_long_texts_apart(spark):
    rows = spark.range(400).selectExpr("id", "concat('https://example.org/', id % 8) as source")
    shards = sharding.curve_shards(rows, "id", ["source"], 4).join(rows, "id")
    assert [r[0] for r in shards.groupBy("shard").agg(F.countDistinct("source").alias("n")).select("n").collect()] == [2] * 4


def test_secrets(spark):
    # All keys and passwords here are made up for the test.
    rnd = random.Random(6)
    key = "".join(rnd.choice("ABCDEFGHabcdefgh0123456789XYZxyz") for _ in range(40))
    texts = {
        0: f"é API_KEY: '{key}' and password=short",
        1: f"AKIA{'Q7' * 8} then {'0a1b' * 9}",
        2: f"a bare one {key[::-1]} here",
        3: "some_ordinary_identifier_number_2 stays",
        4: None,
        5: "",
        6: "no digit zXaHYcGbZdFyeExDfCgBhA there",
        7: "-" * 40 + " " + "7" * 30,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    samples = [("".join(rnd.choice("ABCDEFGHabcdefgh0123456789XYZxyz") for _ in range(30)), True) for _ in range(200)]
    names = ["some", "ordinary", "identifier", "number", "value", "total_count", "user_name_1", "stays", "here", "and"]
    samples += [(rnd.choice(names) + "_" + rnd.choice(names), False) for _ in range(400)] + [(None, True)]
    ratios = secret_scan.train(spark.createDataFrame(samples, "value string, secret boolean"))
    found = {r[0]: [tuple(x) for x in r[1]] for r in docs.select("doc_id", secret_scan.secrets(ratios, F.col("text"))).collect()}
    assert found[0] == [("assign", 2, 2 + len("API_KEY: '") + 40)]
    assert found[1] == [("access", 0, 20), ("hex", 26, 62)]
    assert found[2] == [("random", 11, 51)]
    assert found[6] == [("random", 9, 31)]
    assert found[3] == found[4] == found[5] == found[7] == []


def test_secrets_that_fill_their_texts(spark):
    # All keys here are made up for the test.
    keys = [f"AKIA{i:016d}" if i % 2 else f"{i:032x}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(keys)), "doc_id long, text string").coalesce(1)
    nothing = np.zeros(secret_scan.SYMBOLS**2)
    found = {r[0]: [tuple(x) for x in r[1]] for r in docs.select("doc_id", secret_scan.secrets(nothing, F.col("text"))).collect()}
    assert found == {i: [("access", 0, 20) if i % 2 else ("hex", 0, 32)] for i in range(40)}
    words = docs.select(F.concat(F.lit("word_"), "doc_id").alias("text")).union(docs.select("text")).coalesce(1)
    samples = {tuple(r) for r in secret_scan.labelled_strings(words).collect()}
    assert samples == {(k, True) for k in keys} | {(f"word_{i}", False) for i in range(40)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    vocabulary = tokens.read_vocabulary()
    items = spark.createDataFrame([], "item_id long, text string")
    for rows in (
        exact_dedup.exact_groups(none),
        ngram_join.near_duplicates(none),
        suffix_dedup.without_repeats(none),
        line_dedup.repeated_lines(none),
        decontaminate.contamination(none, items),
        packing.pack(none, vocabulary),
        token_files.read_token_files(token_files.write_token_files(none, new_run_dir(spark, "test"), vocabulary)),
        sharding.curve_shards(none, "doc_id", ["id"], 4),
    ):
        assert rows.count() == 0
    assert decontaminate.drop_contaminated(docs, items).count() == len(TEXTS)
