"""Removing byte strings that repeat across a corpus, by sorting the suffixes where they may begin.

Every window of LENGTH bytes has an anchor: of the short strings in it, the one
with the smallest hash. Equal windows have equal anchors at the same place, so
it is enough to sort the suffixes that begin at anchors, about one in forty,
and to sort together only those whose anchors are equal. An anchor that occurs
once in the corpus is in no repeated window and goes no further.

Inside a text that repeats itself at short distance, such as a long run of one
character, nearly every window equals one a period before it. That shows on the
spot, so such windows are reported at once and only the first period is sorted.

Suffixes are put in order by deep-shallow sorting. A multikey quicksort takes
eight bytes at a time as one character and stops at a shallow depth. Groups
that still agree there, which repeated passages always do, go into a blind
trie: it branches only where strings differ, so it finds a string's place with
one comparison however long the common prefix. The text before each anchor is
sorted the same way, backwards. Two windows are equal if what follows and what
precedes their anchors agrees far enough, which the common prefix lengths tell.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.meeting import groups, meet_shared
from tierflow.llm.tables import bit_filter, place, stored, with_likely
from tierflow.llm.textbytes import BYTE_CODES, RADIX, blocks, mix, text_buffer
from tierflow.sources.tables import read_table

#: Bytes of a repeated string.
LENGTH = 100
#: Bytes of an anchor. Shorter ones would coincide by chance, longer ones leave fewer to choose from.
ANCHOR = 24
#: Eight-byte characters that the multikey quicksort looks at.
SHALLOW = 3
#: Suffixes sorted at a time, and of one anchor in one task at most; larger groups are split so that every two still meet.
TOGETHER, TEAM = 60_000, 200_000

#: Runs of windows on their way to be sorted.
RUN_COLUMNS = ["anchor", "id", "at", "lead", "size", "text"]

_PLACE_BITS = np.uint64(22)
_PLACE = np.uint64((1 << 22) - 1)


def periodic_runs(data: np.ndarray, begins: np.ndarray, start: np.ndarray, size: np.ndarray, anchor: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Which runs of windows also stand one period earlier in their row, and the bytes these cover: start, end and an anchor's hash.

    The period is the distance to an equal anchor just before. ``begins`` has the places where rows begin.
    """
    again, spans = np.zeros(len(start), bool), []
    run = np.flatnonzero((key[1:] == key[:-1]) & (anchor[1:] > anchor[:-1])) + 1
    period = anchor[run] - anchor[run - 1]
    inside = start[run] - period >= np.maximum(begins[np.searchsorted(begins, start[run], "right") - 1], 0)
    run, period = run[inside], period[inside]
    if not len(run):
        return again, spans
    cuts = np.flatnonzero((np.diff(run) != 1) | (np.diff(period) != 0)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(run)]):
        some, back = run[a:b], int(period[a])
        first, end = start[some], start[some] + size[some] + LENGTH - 1
        low, high = int(first[0]), int(end[-1])
        differs = np.concatenate([[0], np.cumsum(data[low:high] != data[low - back : high - back])])
        same = differs[end - low] == differs[first - low]
        again[some] = same
        edge = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]])))
        spans += [(int(first[i]), int(end[j - 1]), int(key[some[i]])) for i, j in zip(edge[::2].tolist(), edge[1::2].tolist())]
    return again, spans


def anchored_runs(data: np.ndarray, offs: np.ndarray) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Runs of neighbouring windows with one anchor: first window, number of windows, place and hash of the anchor.

    Windows lie within one row of the buffer; a run may be cut in two anywhere.
    Runs that repeat what stands a period before them are left out; second come
    the spans that they cover: start, end and an anchor's hash.
    """
    parts, spans = [], []
    step = 1 << 21
    for at in range(0, max(len(data) - LENGTH + 1, 0), step):
        part = data[at : at + step + LENGTH - 1]
        code, width = BYTE_CODES[part], 1
        eight = code
        while width < 16:
            code = code[:-width] + code[width:] * np.uint64(pow(int(RADIX), width, 1 << 64))
            width *= 2
            eight = code if width == 8 else eight
        code = mix(code[: len(part) - ANCHOR + 1] + eight[16:][: len(part) - ANCHOR + 1] * np.uint64(pow(int(RADIX), 16, 1 << 64)))
        least = (code & ~_PLACE) | np.arange(len(code), dtype=np.uint64)
        span, width = LENGTH - ANCHOR + 1, 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
        anchor = (least & _PLACE).astype(np.int64)
        # Windows that reach into the next row don't count.
        ends = offs[1:] - at
        bad = np.zeros(len(anchor) + 1, np.int64)
        begin = np.maximum(np.maximum(ends - LENGTH + 1, offs[:-1] - at), 0)
        inside = (begin < len(anchor)) & (ends > begin)
        np.add.at(bad, begin[inside], 1)
        np.add.at(bad, np.minimum(ends[inside], len(anchor)), -1)
        good = np.cumsum(bad[:-1]) == 0
        edge = np.ones(len(anchor), bool)
        edge[1:] = (anchor[1:] != anchor[:-1]) | (good[1:] != good[:-1])
        heads = np.flatnonzero(edge)
        size = np.diff(np.append(heads, len(anchor)))
        heads, size = heads[good[heads]], size[good[heads]]
        again, inner = periodic_runs(part, offs - at, heads, size, anchor[heads], code[anchor[heads]])
        spans += [(a + at, b + at, key) for a, b, key in inner]
        heads, size = heads[~again], size[~again]
        parts.append((heads + at, size, anchor[heads] + at, code[anchor[heads]]))
    kinds = (np.int64, np.int64, np.int64, np.uint64)
    runs = tuple(np.concatenate(x) for x in zip(*parts)) if parts else tuple(np.zeros(0, kind) for kind in kinds)
    return runs, tuple(np.array(x, kind) for x, kind in zip(zip(*spans) if spans else ((), (), ()), kinds[1:]))


def blind_trie_order(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """The order of strings of equal length, and how many bytes each shares with the one before it in that order.

    A node is [depth, branches by byte]; a leaf is the list of equal strings' places.
    """
    length = len(strings[0])
    numbers = [int.from_bytes(s, "big") for s in strings]
    tree: list = [0]
    for i in range(1, len(strings)):
        text = strings[i]
        # Walk down by the branching bytes alone; any leaf below the last fitting branch will do for the comparison.
        node = tree
        while isinstance(node, tuple):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        common = length - ((numbers[node[0]] ^ numbers[i]).bit_length() + 7) // 8
        if common == length:
            node.append(i)
            continue
        other = strings[node[0]]
        above, node = None, tree
        while isinstance(node, tuple) and node[0] < common:
            above, node = node, node[1][text[node[0]]]
        if isinstance(node, tuple) and node[0] == common:
            node[1][text[common]] = [i]
            continue
        branch = (common, {other[common]: node, text[common]: [i]})
        if above is None:
            tree = branch
        else:
            above[1][text[above[0]]] = branch
    order, shared = [], []
    stack = [(tree, 0)]
    while stack:
        node, common = stack.pop()
        if isinstance(node, tuple):
            below = [node[1][byte] for byte in sorted(node[1])]
            stack += [(x, node[0]) for x in below[:0:-1]]
            stack.append((below[0], common))
        else:
            order += node
            shared += [common] + [length] * (len(node) - 1)
    return order, shared


def deep_shallow_order(key: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of bytes by key, then content; also the bytes that each shares with the one before it (-1: another key)."""
    n, length = strings.shape
    words = strings[:, : 8 * SHALLOW].copy().view(">u8").astype(np.uint64)
    order = np.argsort(key)
    tied = np.zeros(n, bool)
    tied[1:] = key[order][1:] == key[order][:-1]
    shared = np.where(tied, 0, -1)
    for depth in range(SHALLOW):
        # Only rows that tie with a neighbour are sorted further, each within its group.
        active = np.flatnonzero(tied | np.append(tied[1:], False))
        group = np.cumsum(~tied)[active]
        word = words[order[active], depth]
        inner = np.lexsort((word, group))
        order[active] = order[active][inner]
        word = words[order[active], depth]
        differs = np.zeros(len(active), bool)
        differs[1:] = word[1:] != word[:-1]
        differs &= tied[active]
        gap = (word[1:] ^ word[:-1])[differs[1:]]
        same = np.zeros(len(gap), np.int64)
        for byte in range(1, 8):
            same += gap >> np.uint64(64 - 8 * byte) == 0
        shared[active[differs]] = 8 * depth + same
        tied[active[differs]] = False
    heads = np.flatnonzero(~tied)
    size = np.diff(np.append(heads, n))
    raw = strings.tobytes()
    for a, m in zip(heads[size > 1].tolist(), size[size > 1].tolist()):
        rows = order[a : a + m]
        inner, common = blind_trie_order([raw[r * length : (r + 1) * length] for r in rows.tolist()])
        order[a : a + m] = rows[inner]
        shared[a + 1 : a + m] = common[1:]
    return order, shared


def repeated_parts(key: np.ndarray, doc: np.ndarray, anchor: np.ndarray, lead: np.ndarray, size: np.ndarray, text: list[bytes]) -> tuple[np.ndarray, ...]:
    """Of each run of windows, the bytes in windows that also begin earlier: document, start and end.

    ``text`` is the run's text, in which the anchor stands after ``lead``
    bytes; ``anchor`` is its place in the document.
    """
    order = np.lexsort((anchor, doc))
    key, doc, anchor, lead, size = (x[order] for x in (key, doc, anchor, lead, size))
    n = len(key)
    after, before = np.zeros((n, LENGTH), np.uint8), np.zeros((n, LENGTH), np.uint8)
    for i, k in enumerate(order.tolist()):
        row, at = np.frombuffer(text[k], np.uint8), int(lead[i])
        tail = row[at : at + LENGTH]
        after[i, : len(tail)] = tail
        before[i, :at] = row[:at][::-1]
    sorted_rows = [deep_shallow_order(key, side) for side in (after, before)]
    low, high = np.full(n, LENGTH), np.full(n, -1)

    def classes(side: int, depth: int) -> np.ndarray:
        rows, shared = sorted_rows[side]
        out = np.empty(n, np.int64)
        out[rows] = np.cumsum(shared < depth)
        return out

    for offset in range(LENGTH - ANCHOR + 1):
        rows = np.flatnonzero((offset <= lead) & (offset > lead - size))
        if not len(rows):
            continue
        kind = classes(0, LENGTH - offset)[rows] * (n + 1) + classes(1, offset)[rows]
        place_in = np.argsort(kind, kind="stable")
        again = np.zeros(len(rows), bool)
        again[place_in[1:]] = kind[place_in][1:] == kind[place_in][:-1]
        low[rows[again]] = np.minimum(low[rows[again]], offset)
        high[rows[again]] = offset
    hit = high >= 0
    return doc[hit], anchor[hit] - high[hit], anchor[hit] - low[hit] + LENGTH


def repeated_spans(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Spans of bytes that also stand earlier: id, start and end; they may touch and overlap.

    ``docs`` has id, text and digest (of the text); ``firsts`` has the ids of
    the documents to look in, the first of each text.
    """

    def anchors(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data, offs = text_buffer(block.column("text"))
        (start, _, _, key), (inner, _, inner_key) = anchored_runs(data, offs)
        # A text that repeats itself at short distance shows the anchor there twice, so that it is looked at again.
        start, key = np.concatenate([start, inner, inner]), np.concatenate([key, inner_key, inner_key])
        owner = block.column("digest").to_numpy(zero_copy_only=False)[np.searchsorted(offs, start, "right") - 1]
        # A text that holds an anchor twice counts as two owners, while copies of a text count as one.
        order = np.lexsort((key, owner))
        owner, key = owner[order], key[order]
        same = np.concatenate([[False], (owner[1:] == owner[:-1]) & (key[1:] == key[:-1])])
        third = np.concatenate([[False], same[1:] & same[:-1]])
        return (owner ^ same)[~third], key[~third]

    def shared(owner: np.ndarray, key: np.ndarray) -> dict[str, np.ndarray]:
        return {"digest": owner & ~np.int64(1), "anchor": key.view(np.int64)}

    found = stored(meet_shared(docs, "text", anchors, shared, "digest long, anchor long").distinct(), "shared-anchors")
    by_text = found.groupBy("digest").agg(F.collect_list("anchor").alias("anchors"))
    likely = with_likely(docs.withColumn("place", place("digest")), bit_filter(found.select(place("digest").alias("place"))))
    with_anchors = likely.where("likely").select("id", "digest", "text").join(firsts, "id", "left_semi").join(by_text, "digest")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", 1 << 20):
            data, offs = text_buffer(block.column("text"))
            (start, size, anchor, key), (inner, inner_end, inner_key) = anchored_runs(data, offs)
            row = np.searchsorted(offs, start, "right") - 1
            lists = block.column("anchors")
            wanted = np.unique(mix(lists.flatten().to_numpy().view(np.uint64)) ^ np.repeat(np.arange(block.num_rows), lists.value_lengths()).astype(np.uint64))
            keep = np.isin(mix(key) ^ row.astype(np.uint64), wanted)
            start, size, anchor, key, row = (x[keep] for x in (start, size, anchor, key, row))
            raw = data.tobytes()
            text = [raw[a : a + n + LENGTH - 1] for a, n in zip(start.tolist(), size.tolist())]
            ids = block.column("id").to_numpy()[row]
            yield pa.record_batch(
                [key.view(np.int64), ids, anchor - offs[row], anchor - start, size, pa.array(text, pa.binary())],
                names=RUN_COLUMNS,
            )
            if len(inner):
                # Settled already: a span's start and length, without text.
                row = np.searchsorted(offs, inner, "right") - 1
                ids, none = block.column("id").to_numpy()[row], np.zeros(len(inner), np.int64)
                yield pa.record_batch([inner_key.view(np.int64), ids, inner - offs[row], none, inner_end - inner, pa.nulls(len(inner), pa.binary())], names=RUN_COLUMNS)

    runs = with_anchors.select("id", "text", "anchors").mapInArrow(cut_out, "anchor long, id long, at long, lead long, size long, text binary")
    hot = found.groupBy("anchor").agg(F.ceil(F.count("*") / TEAM).alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("id"), parts)
    runs = runs.join(hot, "anchor", "left").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    runs = runs.withColumn("team", F.when(F.col("parts").isNull(), F.col("anchor")).otherwise(F.xxhash64("anchor", F.least(part, "other"), F.greatest(part, "other"))))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(waiting: list[pa.Table]) -> pa.RecordBatch:
            rows = pa.concat_tables(waiting)
            numbers = [rows.column(c).to_numpy() for c in ("team", "id", "at", "lead", "size")]
            return pa.record_batch(list(repeated_parts(*numbers, rows.column("text").to_pylist())), names=["id", "start", "end"])

        settled: list[pa.RecordBatch] = []

        def unsettled() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                done = batch.filter(pc.is_null(batch.column("text")))
                if done.num_rows:
                    at, length = done.column("at"), done.column("size")
                    settled.append(pa.record_batch([done.column("id"), at, pc.add(at, length)], names=["id", "start", "end"]))
                    batch = batch.filter(pc.is_valid(batch.column("text")))
                yield batch

        waiting, size = [], 0
        for _, rows in groups(unsettled(), "team"):
            if rows.num_rows > 1:
                waiting.append(rows)
                size += rows.num_rows
            while settled:
                yield settled.pop()
            if size >= TOGETHER:
                yield spans(waiting)
                waiting, size = [], 0
        yield from settled
        if waiting:
            yield spans(waiting)

    sorted_runs = runs.select("team", "id", "at", "lead", "size", "text").repartition("team").sortWithinPartitions("team")
    return sorted_runs.mapInArrow(sort, "id long, start long, end long")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte in a string of LENGTH bytes that also begins earlier: in a smaller id, or before it in the text.

    Per document: id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept_sha256 (of the remaining bytes). Strings are judged on the texts as
    they came and don't cross documents. A null text counts as empty. Ids must
    be unique integers; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The lowest bit of the digest stays free to tell a text from itself.
    docs = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).bitwiseAND(F.lit(-2)).alias("digest"))
    facts = stored(docs.select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256")), "text-facts")
    first = facts.groupBy("sha256").agg(F.min("id").alias("first"))
    spans = stored(repeated_spans(docs, first.select(F.col("first").alias("id"))), "repeated-spans")
    by_doc = spans.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    likely = with_likely(docs.select("id", "text").withColumn("place", place("id")), bit_filter(spans.select(place("id").alias("place"))))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for name, value, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "starts", "ends"))):
                raw = np.frombuffer(value.encode(), np.uint8)
                edge = np.bincount(starts, minlength=len(raw) + 1) - np.bincount(ends, minlength=len(raw) + 1)
                gone = np.cumsum(edge)[:-1] > 0
                n_spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                out.append((name, int(gone.sum()), n_spans, hashlib.sha256(raw[~gone].tobytes()).hexdigest()))
            if out:
                yield pa.record_batch(list(zip(*out)), names=["id", "n_removed", "n_spans", "kept_sha256"])

    cut = likely.where("likely").select("id", "text").join(by_doc, "id").mapInArrow(remove, "id long, n_removed long, n_spans long, kept_sha256 string")
    # A copy of an earlier text is removed whole, unless it is shorter than any repeated string.
    whole = (F.col("id") != F.col("first")) & (F.col("n_bytes") >= LENGTH)
    return facts.join(first, "sha256").join(cut, "id", "left").select(
        "id",
        "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each of ``documents`` without strings of 100 bytes that stand earlier."""
    return without_repeats(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
