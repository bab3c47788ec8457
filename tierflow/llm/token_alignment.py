"""How the tokens of two tokenizers correspond: which cover the same bytes, and which pairs do so most often.

Where a token of both ends at the same byte, the text is cut; the tokens
between two cuts are a group. A byte range of a text gives a fragment: an open
head up to its first cut, closed groups, and an open tail after its last cut.
Two neighbouring fragments make one, so a long text is aligned in parts by
many tasks, and a tree of such steps joins them in any grouping.

One tokenizer is byte-level BPE of the ``tokenizers`` library (A), the other
a ``sentencepiece`` model that begins every text with a space (B).
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tierflow.llm.meeting import groups
from tierflow.llm.tables import stored
from tierflow.llm.textbytes import blocks
from tierflow.llm.tokens import read_vocabulary
from tierflow.sources.tables import read_table

#: Longer texts are aligned in byte ranges of about this size.
RANGE_CHARS = 1 << 20
#: Neighbouring fragments that one step joins.
FAN = 16
#: The counts of so many pairs, at most, are sent to every task (16 bytes each); those of rarer ones are joined.
FREQUENT_PAIRS = 1 << 20

#: A space between two words: both tokenizers begin a token there, whatever stands before or after.
_BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")
#: The same for texts cut at every such space.
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Words remembered per worker, about 200 MB; beyond that it starts anew.
REMEMBERED_WORDS = 500_000
#: How far before a range its first token may begin.
_LEAD = 1_000

PART = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
RANGE = "part long, text string, low long, high long"
FRAGMENT = "part long, place long, good boolean, closed boolean, groups binary, cut boolean, head_a binary, head_b binary, tail_a binary, tail_b binary"


def read_pieces(path: str | None = None) -> bytes:
    """A ``sentencepiece`` model, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


#: The ids of a stretch of text in A and in B.
Ids = tuple[np.ndarray, np.ndarray]


@dataclass
class Linked:
    """The alignment of several stretches of text, one after another."""

    links: np.ndarray  # a pair of ids for each two tokens that share bytes, as id A * size of B + id B
    link_first: np.ndarray  # n + 1 positions: the links of stretch i are link_first[i]:link_first[i + 1]
    n_groups: np.ndarray
    groups: list[bytes]  # as in a1,a2|b1;a3|b2,b3


class TokenPair:
    """Both tokenizers, and the bytes that each of their tokens stands for."""

    def __init__(self, vocabulary: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(vocabulary)
        self.a.encode_special_tokens = True  # their names in a text are plain text
        self.b = SentencePieceProcessor(model_proto=pieces)
        value = _byte_of_character()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(value.get(c, 0x3F) for c in name) for name in names]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.size_a, self.size_b = (np.array([len(x) for x in known]) for known in (self.bytes_a, self.bytes_b))
        width = len(str(max(len(self.size_a), len(self.size_b))))
        self.digits = np.array([str(i) for i in range(10**width)], f"S{width}").view(np.uint8).reshape(-1, width)
        self.link_type = "<u4" if len(self.size_a) * len(self.size_b) <= 2**32 else "<u8"

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """The ids of both for each text behind a space; None where either's tokens do not spell it."""
        found_a = self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
        out = []
        for text, a, b in zip(texts, found_a, self.b.encode(texts, num_threads=1)):
            want, a = (" " + text).encode(), a.ids
            good = b"".join(map(self.bytes_a.__getitem__, a)) == want == b"".join(map(self.bytes_b.__getitem__, b))
            out.append((np.array(a, np.int64), np.array(b, np.int64)) if good else None)
        return out

    def link(self, a: np.ndarray, b: np.ndarray, edges: np.ndarray) -> Linked:
        """Align the tokens of stretches of text, which begin and end at these bytes, with tokens of both."""
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        # No token ends inside the bytes that two tokens share, so each end of either closes one link.
        ends = np.union1d(ends_a, ends_b)
        links = a[np.searchsorted(ends_a, ends)] * len(self.size_b) + b[np.searchsorted(ends_b, ends)]
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)

        # Write the groups: all tokens in the order of the result, each with the character that follows it.
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        before_b = np.searchsorted(group_b, np.arange(len(cuts)))
        through_a = np.searchsorted(group_a, np.arange(len(cuts)), "right")
        width = self.digits.shape[1]
        written = np.zeros((len(a) + len(b), width + 1), np.uint8)
        place_a, place_b = np.arange(len(a)) + before_b[group_a], np.arange(len(b)) + through_a[group_b]
        for ids, place, end, closing, mark in ((a, place_a, ends_a, cuts, "|"), (b, place_b, ends_b, cuts, ";")):
            written[place, :width] = self.digits[ids]
            last = closing[np.minimum(np.searchsorted(closing, end), len(closing) - 1)] == end if len(end) else end > 0
            written[place, width] = np.where(last, ord(mark), ord(","))
        there = written != 0
        characters = np.concatenate([[0], np.cumsum(there.sum(axis=1))])
        bounds = characters[np.searchsorted(ends_a, edges, "right") + np.searchsorted(ends_b, edges, "right")].tolist()
        text = written[there].tobytes()
        return Linked(
            links.astype(self.link_type),
            np.searchsorted(ends, edges, "right"),
            np.diff(np.searchsorted(cuts, edges, "right")),
            [text[x : max(x, y - 1)] for x, y in zip(bounds, bounds[1:])],
        )

    def link_each(self, stretches: list[Ids]) -> Linked:
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*stretches) if stretches else ((), ())))
        return self.link(a, b, np.cumsum([0, *(self.size_a[x].sum() for x, _ in stretches)]))


class WordAligner:
    """Aligns whole texts word by word, and remembers what it found for each word.

    Between two words that a single space parts, both tokenizers begin a
    token. So the alignment of a text is that of its words, and only words not
    met before need the tokenizers.
    """

    def __init__(self, pair: TokenPair):
        self.pair = pair
        self.known: dict[str, tuple[bytes, bytes, int] | None] = {}

    def _keep(self, words: list[str], a: np.ndarray, b: np.ndarray, edges: np.ndarray) -> None:
        out = self.pair.link(a, b, edges)
        n_a = np.diff(np.searchsorted(np.cumsum(self.pair.size_a[a]), edges, "right")).tolist()
        raw, bounds = out.links.tobytes(), (out.link_first * out.links.itemsize).tolist()
        self.known.update((w, (text, raw[x:y], n)) for w, text, x, y, n in zip(words, out.groups, bounds, bounds[1:], n_a))

    def _learn(self, words: list[str]) -> None:
        together = self.pair.encode([" ".join(words)])[0]
        if together:
            self._keep(words, *together, np.cumsum([0, *(len(w.encode()) + 1 for w in words)]))
            return
        for word, ids in zip(words, self.pair.encode(words)):
            self.known[word] = None
            if ids:
                self._keep([word], *ids, np.array([0, len(word.encode()) + 1]))

    def align(self, texts: list[str]) -> list[tuple[bytes, bytes, int] | None]:
        """For each text its groups, links and number of A tokens; None where a tokenizer changes it."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        split, new, out = [], set(), []
        for text in texts:
            words = text.split(" ")
            unknown = set(words).difference(self.known)
            if any(not w or w[0].isspace() or w[-1].isspace() for w in unknown):
                words = _SINGLE_SPACE.split(text)
                unknown = set(words).difference(self.known)
            split.append(words)
            new |= unknown
        spaced = [w for w in new if not w or w[0].isspace() or w[-1].isspace()]
        for word in spaced:  # white space at its end would join with the next word's space
            self._learn([word])
        if len(new) > len(spaced):
            self._learn(list(new.difference(spaced)))
        for words in split:
            found = list(map(self.known.__getitem__, words))
            if None in found:
                out.append(None)
            else:
                texts_of, links, n_a = zip(*found)
                out.append((b";".join(texts_of), b"".join(links), sum(n_a)))
        for word in spaced:
            del self.known[word]
        return out


@functools.lru_cache(maxsize=2)
def word_aligner(vocabulary: str, pieces: bytes) -> WordAligner:
    """One per worker process, kept from task to task."""
    return WordAligner(token_pair(vocabulary, pieces))


@functools.lru_cache(maxsize=2)
def token_pair(vocabulary: str, pieces: bytes) -> TokenPair:
    """One pair per worker process, kept from task to task."""
    return TokenPair(vocabulary, pieces)


def ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Byte ranges of a text behind a space, each with enough text around it to find its tokens.

    Gives the text, without the space that both tokenizers put before it, and
    the range in its bytes. A token belongs to the range where it ends.
    """
    starts = [(0, 0)]  # of the range and of its text
    for at in range(size, len(text), size):
        lead = _BETWEEN_WORDS.search(text, max(at - _LEAD, 0), at + 2)
        if lead and lead.end() <= at:  # without one, the range before goes on
            starts.append((at, lead.end()))
    for (at, begin), (end, _) in zip(starts, [*starts[1:], (len(text), 0)]):
        stop = _BETWEEN_WORDS.search(text, end) if end < len(text) else None
        low = len(text[begin:at].encode()) + 1 if at else 0
        yield text[begin : stop.start() if stop else len(text)], low, len(text[begin:end].encode()) + 1


_NONE: Ids = (np.zeros(0, np.int64), np.zeros(0, np.int64))


@dataclass
class Fragment:
    """What is open at both ends of a stretch of text; without a cut, all of it is head."""

    cut: bool
    head: Ids
    tail: Ids = field(default=_NONE)
    place: int = 0  # the part in which the head's cut lies


def join_fragments(left: Fragment, right: Fragment) -> tuple[Fragment, list[tuple[int, Ids]]]:
    """One fragment for two neighbours, and the group that the seam closes, if any, with its place. Associative."""
    both = tuple(np.concatenate(x) for x in zip(left.tail if left.cut else left.head, right.head))
    if not left.cut:
        return Fragment(right.cut, both, right.tail, right.place), []
    if not right.cut:
        return Fragment(True, left.head, both, left.place), []
    return Fragment(True, left.head, right.tail, left.place), [(right.place, both)]


def split_range(pair: TokenPair, ids: Ids, low: int, high: int) -> tuple[Fragment, Ids]:
    """The fragment of a byte range, and the tokens of its closed groups."""
    ends = [np.cumsum(size[x]) for size, x in zip((pair.size_a, pair.size_b), ids)]
    cuts = np.intersect1d(*ends, assume_unique=True)
    cuts = cuts[(cuts > low) & (cuts <= high)]

    def between(x: int, y: int) -> Ids:
        return tuple(i[np.searchsorted(e, x, "right") : np.searchsorted(e, y, "right")] for i, e in zip(ids, ends))

    if not len(cuts):
        return Fragment(False, between(low, high)), _NONE
    return Fragment(True, between(low, cuts[0]), between(cuts[-1], high)), between(cuts[0], cuts[-1])


def _record(schema: str, rows: list[dict]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    names = [c.split() for c in schema.split(", ")]
    return pa.record_batch([pa.array([r.get(n) for r in rows], kinds[k]) for n, k in names], names=[n for n, _ in names])


def _closed(doc_id: int, pair: TokenPair, places: list[int], stretches: list[Ids]) -> list[dict]:
    """Rows for groups that are closed, with their links."""
    out = pair.link_each(stretches)
    return [
        {
            "doc_id": doc_id, "place": place, "closed": True, "good": True, "n_a": len(a), "n_b": len(b), "n_groups": int(n), "groups": text,
            "links": out.links[x:y].tobytes(),
        }
        for place, (a, b), n, text, x, y in zip(places, stretches, out.n_groups, out.groups, out.link_first, out.link_first[1:])
    ]


def _open(doc_id: int, part: int, f: Fragment) -> dict:
    parts = zip(("head_a", "head_b", "tail_a", "tail_b"), (*f.head, *f.tail))
    return {"doc_id": doc_id, "part": part, "place": f.place, "good": True, "closed": False, "cut": f.cut} | {n: x.astype("<u4").tobytes() for n, x in parts}


def _long_texts(first: DataFrame, vocabulary: str, pieces: bytes) -> DataFrame:
    """Align the ranges of long texts apart, join their fragments in a tree, and hash each text's groups in order."""
    schema = f"{PART}, {FRAGMENT}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(vocabulary, pieces)
        for batch in batches:
            for row in batch.to_pylist():
                ids = pair.encode([row["text"]])[0]
                if ids is None:
                    yield _record(schema, [{"doc_id": row["doc_id"], "good": False}])
                    continue
                fragment, inner = split_range(pair, ids, row["low"], row["high"])
                fragment.place = 2 * row["part"]  # seams come before the groups inside a range
                yield _record(schema, [_open(row["doc_id"], row["part"], fragment), *_closed(row["doc_id"], pair, [fragment.place + 1], [inner])])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(vocabulary, pieces)
        for _, rows in groups(batches, "node"):
            whole, seams = None, []
            for r in rows.to_pylist():
                ids = [np.frombuffer(r[n], "<u4").astype(np.int64) for n in ("head_a", "head_b", "tail_a", "tail_b")]
                fragment = Fragment(r["cut"], tuple(ids[:2]), tuple(ids[2:]), r["place"])
                whole, closed = (fragment, []) if whole is None else join_fragments(whole, fragment)
                seams += closed
            doc_id, part = r["doc_id"], r["part"] // FAN
            if r["last"] < FAN:  # nothing is left to join: the text begins and ends with a cut
                seams.append((whole.place, whole.head))
            else:
                yield _record(schema, [_open(doc_id, part, whole)])
            yield _record(schema, _closed(doc_id, pair, *map(list, zip(*seams))) if seams else [])

    columns = [c.split()[0] for c in RANGE.split(", ")]
    tasks = F.expr("xxhash64(doc_id, part)")
    fragments = stored(first.where("part is not null").select("doc_id", *columns).repartition(tasks).mapInArrow(cut, schema), "fragments")
    bad = fragments.where("not good").select("doc_id").distinct()
    good = fragments.join(bad, "doc_id", "left_anti")
    closed, rest = good.where("closed"), good.where("not closed")
    last = rest.groupBy("doc_id").agg(F.max("part").alias("last"))
    while rest.limit(1).count():
        # The name of a node must tell texts and places apart; its rows lie in one task, at most FAN of them.
        node = F.format_string("%d:%d", "doc_id", F.floor(F.col("part") / FAN))
        nodes = rest.join(last, "doc_id").withColumn("node", node)
        step = stored(nodes.repartition("node").sortWithinPartitions("node", "part").mapInArrow(join, schema), "fragments")
        closed, rest = closed.unionByName(step.where("closed").select(closed.columns)), step.where("not closed")
        last = last.select("doc_id", F.floor(F.col("last") / FAN).alias("last"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_id, sha = None, None
        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("groups").to_pylist()):
                if name != doc_id:
                    if sha:
                        yield _record(PART, [{"doc_id": doc_id, "n_a": 0, "n_b": 0, "n_groups": 0, "groups_sha256": sha.hexdigest(), "links": b""}])
                    doc_id, sha = name, hashlib.sha256(text)
                else:
                    sha.update(b";" + text)
        if sha:
            yield _record(PART, [{"doc_id": doc_id, "n_a": 0, "n_b": 0, "n_groups": 0, "groups_sha256": sha.hexdigest(), "links": b""}])

    written = closed.where("n_groups > 0").select("doc_id", "place", "groups")
    digests = written.repartition("doc_id").sortWithinPartitions("doc_id", "place").mapInArrow(digest, PART)
    none = bad.selectExpr("doc_id", "0L as n_a", "0L as n_b", "0L as n_groups", "'' as groups_sha256", "X'' as links")
    return closed.select(digests.columns).unionByName(digests).unionByName(none)


def aligned(docs: DataFrame, vocabulary: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text", range_chars: int = RANGE_CHARS) -> DataFrame:
    """Written rows of each text's links and group counts; a long text has several, which add up."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = word_aligner(vocabulary, pieces)
        width = np.dtype(aligner.pair.link_type).itemsize
        for block in blocks(batches, "text", 2 << 20):
            names, texts = block.column("doc_id").to_pylist(), [t or "" for t in block.column("text").to_pylist()]
            short = [i for i, t in enumerate(texts) if len(t) <= range_chars]
            rows = []
            for i, found in zip(short, aligner.align([texts[i] for i in short])):
                text, links, n_a = found if found and texts[i] else (b"", b"", 0)
                n = text.count(b";") + 1 if text else 0
                digest = hashlib.sha256(text).hexdigest() if text else ""
                # Every end of a token closes a link; those of both, a group too.
                n_b = len(links) // width + n - n_a
                rows.append({"doc_id": names[i], "n_a": n_a, "n_b": n_b, "n_groups": n, "groups_sha256": digest, "links": links})
            yield _record(f"{PART}, {RANGE}", rows)
            for i in set(range(len(texts))) - set(short):
                for part, (text, low, high) in enumerate(ranges(texts[i], range_chars)):
                    yield _record(f"{PART}, {RANGE}", [{"doc_id": names[i], "part": part, "text": text, "low": low, "high": high}])

    rows = docs.selectExpr(f"cast(`{id_col}` as bigint) as doc_id", f"`{text_col}` as text")
    first = stored(rows.mapInArrow(align, f"{PART}, {RANGE}"), "aligned")
    short = first.where("part is null").drop("part", "text", "low", "high")
    return short.unionByName(_long_texts(first, vocabulary, pieces).select(short.columns))


def _portions(batches: Iterator[pa.RecordBatch], max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``max_bytes`` of links each."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("links")).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def align_tokens(docs: DataFrame, vocabulary: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text", range_chars: int = RANGE_CHARS) -> DataFrame:
    """Per text, how both tokenizers' tokens correspond, and how usual its pairs are in all texts.

    Columns: doc_id; n_a and n_b (tokens); n_groups; groups_sha256 (of the
    groups, written as ``a1,a2|b1;a3|b2,b3``); n_links (pairs of tokens that
    share bytes); n_best (links to the A id, or one of those, that the B id is
    linked to most often in all texts); count_sum (over the links, how often
    their ids are linked in all texts). A null or empty text, and one that a
    tokenizer changes, has zeros and ''. Ids must be unique integers; other
    columns are not read.
    """
    pair = token_pair(vocabulary, pieces)
    kind, size_b = pair.link_type, len(pair.size_b)
    parts = aligned(docs, vocabulary, pieces, id_col, text_col, range_chars)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches):
            link, n = np.unique(np.frombuffer(b"".join(portion.column("links").to_pylist()), kind), return_counts=True)
            yield pa.record_batch([link.astype(np.int64), n], names=["link", "n"])

    counts = stored(parts.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")), "pair-counts")
    # One row for each id of the vocabulary, whatever the input.
    best = counts.groupBy((F.col("link") % size_b).alias("b")).agg(F.max("n").alias("most"))
    most = np.zeros(size_b, np.int64)
    for b, n in best.collect():
        most[b] = n
    # The least power of two that leaves no more than FREQUENT_PAIRS pairs above it.
    sizes = dict(counts.groupBy(F.expr("cast(floor(log2(n)) as int)")).count().collect())
    power = max(sizes, default=0) + 1
    while power and sum(n for p, n in sizes.items() if p >= power - 1) <= FREQUENT_PAIRS:
        power -= 1
    frequent = counts.where(F.col("n") >= 2**power).orderBy("link").toArrow()
    sent = docs.sparkSession.sparkContext.broadcast((frequent["link"].to_numpy(), frequent["n"].to_numpy(), most))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times, most = sent.value
        for portion in _portions(batches):
            links = np.frombuffer(b"".join(portion.column("links").to_pylist()), kind).astype(np.int64)
            sizes = pc.binary_length(portion.column("links")).to_numpy(zero_copy_only=False) // np.dtype(kind).itemsize
            first = np.concatenate([[0], np.cumsum(sizes)])
            at = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
            there = known[at] == links if len(known) else np.zeros(len(links), bool)
            n = np.where(there, times[at], 0) if len(known) else np.zeros(len(links), np.int64)

            def per_row(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[first])

            rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_row(~there))]), pa.int32()), pa.array(links[~there]))
            found = [sizes.astype(np.int64), per_row(there & (n == most[links % size_b])), per_row(n), rare]
            yield pa.record_batch([*portion.drop_columns(["links"]).columns, *found], names=[*totals[:5], *totals[5:], "rare"])

    totals = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum"]
    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long, rare array<long>"
    scored = parts.mapInArrow(score, schema)
    rare = parts.mapInArrow(score, schema) if power else scored.limit(0)
    rare = rare.select("doc_id", F.explode("rare").alias("link")).join(counts.where(F.col("n") < 2**power), "link")
    rare = rare.withColumn("b", F.col("link") % size_b).join(F.broadcast(best), "b")
    rare = rare.select("doc_id", F.when(F.col("n") == F.col("most"), 1).otherwise(0).alias("n_best"), F.col("n").alias("count_sum"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return scored.drop("rare").unionByName(rare, allowMissingColumns=True).groupBy("doc_id").agg(*sums, F.max("groups_sha256").alias("groups_sha256"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all ``documents`` in both vocabularies of the folder that TOKENIZER_DIR names."""
    return align_tokens(read_table(spark, folder, "documents"), read_vocabulary(), read_pieces())
