"""Packing documents, in their order, into training sequences of a fixed length.

The documents of a range of ids are one long row of tokens. Where to cut it is
found by dynamic programming over the places where a cut does least harm: a
sequence costs the padding it needs and a cut costs more the more it breaks,
nothing between documents, little between sentences, most within one. Among
the starts that a sequence ending at a given place may have, a queue kept in
order of cost holds the best at its head, so the whole takes linear time.

Every range ends with a sequence of its own, so padding does not grow with
the number of documents, only with that of ranges.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tierflow.llm.textbytes import blocks
from tierflow.llm.tokens import encoder, read_vocabulary
from tierflow.sources.tables import read_table

LENGTH = 2_048
END_ID = 1
#: What a cut costs, in tokens of padding.
BETWEEN_SENTENCES, WITHIN_SENTENCE = 8, 64
#: Places to cut a sentence longer than this.
LONG_SENTENCE = 128
#: Tokens that the best cuts are sought for at a time.
STRETCH = 1 << 18

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int = LENGTH) -> list[int]:
    """The ends of the cheapest sequences. ``places`` ascend from 0 by at most ``length``; costs are those of a cut at each.

    A sequence needs no padding if it is full or as long as a power of two.
    """
    n = int(places[-1])
    at = np.full(n + 1, -1, np.int64)
    at[places] = np.arange(len(places))
    exact: dict[int, list[int]] = {}
    for size in (1 << k for k in range(6, length.bit_length()) if 1 << k <= length):
        ends = np.flatnonzero(places >= size)
        starts = at[places[ends] - size]
        for end, start in zip(ends[starts >= 0].tolist(), starts[starts >= 0].tolist()):
            exact.setdefault(end, []).append(start)
    place, cost = places.tolist(), costs.tolist()
    total, came = [0] * len(place), [0] * len(place)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost up to a start plus its place, start), ascending
    for end in range(1, len(place)):
        here = place[end]
        while place[queue[0][1]] < here - length:
            queue.popleft()
        key, start = queue[0]
        least = key + length - here
        for other in exact.get(end, ()):
            if total[other] < least:
                least, start = total[other], other
        total[end], came[end] = least + cost[end], start
        key = total[end] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, end))
    cuts, end = [], len(place) - 1
    while end:
        cuts.append(place[end])
        end = came[end]
    return cuts[::-1]


class _Packer:
    def __init__(self, vocabulary: str, length: int, end_id: int):
        self.encoder = encoder(vocabulary)
        self.closing = self.encoder.sentence_ends()
        self.length, self.end = length, np.array([end_id], "<u4")
        self.sequence = TaskContext.get().partitionId() << 33
        self.docs: list[tuple[int, int, int]] = []  # id, tokens already packed, all tokens
        self.ids: list[np.ndarray] = []
        self.waiting = 0

    def add(self, doc_id: int, text: str) -> None:
        ids = np.concatenate([np.frombuffer(self.encoder.encode(text), "<u4"), self.end])
        self.docs.append((doc_id, 0, len(ids)))
        self.ids.append(ids)
        self.waiting += len(ids)

    def pack(self, last: bool) -> pa.RecordBatch:
        """Pieces of the sequences settled so far; the last one stays open unless nothing follows."""
        ids = np.concatenate(self.ids)
        ends = np.cumsum([len(x) for x in self.ids])
        cost = np.full(len(ids) + 1, WITHIN_SENTENCE, np.int64)
        closing = np.flatnonzero(self.closing[np.minimum(ids, len(self.closing) - 1)]) + 1
        cost[closing], cost[ends] = BETWEEN_SENTENCES, 0
        places = np.unique(np.concatenate([[0], closing, ends]))
        gaps = np.diff(places)
        more = [np.arange(places[i] + LONG_SENTENCE, places[i + 1], LONG_SENTENCE) for i in np.flatnonzero(gaps > LONG_SENTENCE)]
        places = np.unique(np.concatenate([places, *more]))
        cuts = best_cuts(places, cost[places], self.length)
        if not last and len(cuts) > 1:
            cuts.pop()
        done = cuts[-1]
        bounds = np.unique(np.concatenate([[0], cuts, ends[ends < done]])).astype(np.int64)
        begin, size = bounds[:-1], np.diff(bounds)
        doc = np.searchsorted(ends, begin, "right")
        sequence = np.searchsorted(cuts, begin, "right")
        raw = memoryview(ids.tobytes())
        doc_id, packed, tokens = (np.array(x, np.int64) for x in zip(*self.docs))
        doc_begin = ends - np.diff(ends, prepend=0)
        out = pa.record_batch(
            [
                doc_id[doc],
                begin - doc_begin[doc] + packed[doc],
                size,
                np.array([zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(begin.tolist(), size.tolist())], np.int64),
                tokens[doc],
                self.sequence + sequence,
                begin - np.concatenate([[0], cuts])[sequence],
            ],
            names=[x.split()[0] for x in SCHEMA.split(", ")],
        )
        self.sequence += len(cuts)
        rest = int(np.searchsorted(ends, done, "right"))
        self.docs, self.ids = self.docs[rest:], self.ids[rest:]
        if self.docs and done > doc_begin[rest]:
            used = done - int(doc_begin[rest])
            name, before, n = self.docs[0]
            self.docs[0], self.ids[0] = (name, before + used, n), self.ids[0][used:]
        self.waiting = len(ids) - done
        return out


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents, each closed by ``end_id``, and where they lie in the sequences.

    Per piece: doc_id, start (its document's ids before it), length, ids_crc32
    (of its ids as little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id and offset in that sequence. A null text counts as empty and
    has its end id alone. Ids must be unique integers; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(vocabulary, length, end_id)
        for block in blocks(batches, "text"):
            for doc_id, text in zip(block.column("id").to_pylist(), block.column("text").to_pylist()):
                packer.add(doc_id, text or "")
                if packer.waiting >= STRETCH:
                    yield packer.pack(last=False)
        if packer.docs:
            yield packer.pack(last=True)

    rows = docs.selectExpr(f"cast(`{id_col}` as bigint) as id", f"`{text_col}` as text")
    return rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in sequences of 2,048 tokens."""
    return pack(read_table(spark, folder, "documents"), read_vocabulary())
