"""Finding benchmark passages in training documents with suffix arrays.

The words of a block of documents form one shard. Its suffixes, the runs of
words that begin at each place, are sorted, and every suffix of the benchmark
items is looked up in that order by binary search. Neighbouring finds join
into the longest verbatim matches. Suffixes are sorted by a code of six bits
for each of their first ten words, so a shard's order is one sort of integers;
what the search returns is then compared word by word.

Shards need nothing from each other, so documents are never shuffled. The
benchmark is sent to the tasks in parts of bounded size, one pass per part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.tables import stored
from tierflow.llm.textbytes import ALPHANUMERIC, Words, in_blocks, text_buffer, words
from tierflow.sources.tables import read_table

#: Words that must agree; an item of fewer is looked for as a whole.
WINDOW = 10
#: Bits that a word contributes to the sort key of a suffix.
CODE_BITS = 6
#: Text of benchmark items sent to the tasks at a time.
ITEM_BYTES = 32 << 20

_MATCH = "struct<item_id:string,start:bigint,item_start:bigint,words:bigint>"
_RESULT = f"struct<n_words:bigint,n_hit:bigint,items:array<string>,matches:array<{_MATCH}>>"


@dataclass
class Items:
    """Suffixes of benchmark items, as many words of each as a match needs."""

    names: list[str]
    words: Words
    item: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, names: list[str], texts: list[str | None]) -> Items:
        found = words(*text_buffer(pa.array(texts, pa.string())), ALPHANUMERIC)
        n = np.diff(found.first)
        length = np.minimum(n, WINDOW)
        count = np.where(n > 0, n - length + 1, 0)
        item = np.repeat(np.arange(len(n)), count)
        start = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count) + found.first[:-1][item]
        return cls(names, found, item, start, length[item])


def _keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    codes = np.concatenate([hashes >> np.uint64(64 - CODE_BITS), np.zeros(WINDOW, np.uint64)])
    key = np.zeros(len(starts), np.uint64)
    for k in range(WINDOW):
        key = (key << np.uint64(CODE_BITS)) | codes[starts + k]
    return key


def suffix_matches(shard: Words, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """(word of the shard, suffix of the items) wherever the whole suffix occurs within one document."""
    keys = _keys(shard.hashes, np.arange(len(shard.hashes)))
    order = np.argsort(keys)
    keys = keys[order]
    # A suffix of fewer words than the key holds matches a range of keys.
    free = ((WINDOW - items.length) * CODE_BITS).astype(np.uint64)
    low = _keys(items.words.hashes, items.start) >> free << free
    high = low | ((np.uint64(1) << free) - np.uint64(1))
    begin, end = np.searchsorted(keys, low), np.searchsorted(keys, high, "right")
    n = end - begin
    suffix = np.repeat(np.arange(len(n)), n)
    at = order[np.arange(len(suffix)) - np.repeat(np.cumsum(n) - n, n) + begin[suffix]]
    length = items.length[suffix]
    document_end = shard.first[np.searchsorted(shard.first, at, "right")]
    good = at + length <= document_end
    at, suffix, length = at[good], suffix[good], length[good]
    same = np.ones(len(at), bool)
    for k in range(WINDOW):
        inside = k < length
        same[inside] &= shard.hashes[at[inside] + k] == items.words.hashes[items.start[suffix[inside]] + k]
    return at[same], suffix[same]


def _describe(texts: pa.Array, items: Items) -> pa.Array:
    shard = words(*text_buffer(texts), ALPHANUMERIC)
    n = np.diff(shard.first)
    at, suffix = suffix_matches(shard, items)
    length = items.length[suffix]
    edges = np.bincount(at, minlength=len(shard.hashes) + 1) - np.bincount(at + length, minlength=len(shard.hashes) + 1)
    hits = np.concatenate([[0], np.cumsum(np.cumsum(edges)[:-1] > 0)])
    n_hit = hits[shard.first[1:]] - hits[shard.first[:-1]]
    # Finds that follow each other in both the document and the item are one longer match.
    item, in_item = items.item[suffix], items.start[suffix]
    order = np.lexsort((at, at - in_item, item))
    at, item, in_item, length = at[order], item[order], in_item[order], length[order]
    document = np.searchsorted(shard.first, at, "right") - 1
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(in_item) != 1) | (np.diff(item) != 0) | (np.diff(document) != 0)
    heads = np.flatnonzero(new)
    size = np.diff(np.append(heads, len(at))) - 1 + length[heads]
    matches: list[list[dict]] = [[] for _ in range(len(n))]
    for d, i, a, b, k in zip(document[heads].tolist(), item[heads].tolist(), at[heads].tolist(), in_item[heads].tolist(), size.tolist()):
        matches[d].append({"item_id": items.names[i], "start": a - int(shard.first[d]), "item_start": b - int(items.words.first[i]), "words": k})
    found = [sorted({m["item_id"] for m in x}) for x in matches]
    rows = [{"n_words": a, "n_hit": b, "items": c, "matches": d} for a, b, c, d in zip(n.tolist(), n_hit.tolist(), found, matches)]
    match = pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("item_start", pa.int64()), ("words", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("matches", pa.list_(match))])
    return pa.array(rows, kind)


def item_parts(items: DataFrame, id_col: str, text_col: str, max_bytes: int = ITEM_BYTES) -> Iterator[Items]:
    """The items in parts of about ``max_bytes`` of text; at least one part, which may be empty."""
    names, texts, size, parts = [], [], 0, 0
    for name, text in items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col)).toLocalIterator():
        if texts and size + len(text or "") > max_bytes:
            yield Items.of(names, texts)
            names, texts, size, parts = [], [], 0, parts + 1
        names.append(name)
        texts.append(text)
        size += len(text or "")
    if texts or not parts:
        yield Items.of(names, texts)


def benchmark_matches(items: Items, text: Column) -> Column:
    """What of the items occurs in a text: n_words, n_hit (its words inside an occurrence), items and longest matches.

    Words are runs of letters and digits, A-Z as a-z, and any other non-ASCII
    character. A null or empty text has none and matches nothing.
    """

    @F.arrow_udf(_RESULT)
    def describe(texts: pa.Array) -> pa.Array:
        return in_blocks(texts, lambda part: _describe(part, items))

    return describe(text)


def drop_contaminated(docs: DataFrame, items: DataFrame, item_id: str = "item_id", item_text: str = "text", text_col: str = "text") -> DataFrame:
    """The documents in which no window of any item occurs; columns stay as they are."""
    kept = docs
    for k, part in enumerate(item_parts(items, item_id, item_text)):
        kept = (stored(kept, "decontaminated") if k else kept).where(benchmark_matches(part, F.col(text_col))["n_hit"] == 0)
    return kept


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document and part of the benchmark: id, n_words, n_hit, items and matches."""
    parts = [
        docs.select(F.col(id_col).alias("id"), benchmark_matches(part, F.col(text_col)).alias("found")).select("id", "found.*")
        for part in item_parts(items, "item_id", "text")
    ]
    if len(parts) == 1:
        return parts[0]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    # Matches of several parts may overlap, so hit words are counted anew, from the matches alone.
    hit = F.size(F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["words"] - 1)))))
    merged = found.groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        F.flatten(F.collect_list("matches")).alias("matches"),
    )
    return merged.select("id", "n_words", hit.cast("long").alias("n_hit"), "items", "matches")


def documents_in_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of ``documents`` stands in ``benchmark``, and in which items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["words"])), F.lit(0)).alias("longest_match"),
    )
