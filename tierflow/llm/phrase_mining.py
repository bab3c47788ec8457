"""Phrases whose words stand together more often than chance, found by dynamic itemset counting.

The texts are dealt into shards that are scanned in turn, again and again.
Single words are counted from the first shard on. A longer phrase joins in as
soon as both phrases that are one word shorter have reached the least count,
in one shard or by the end of their cycle, and is counted until every shard
has been seen once since. So rare phrases, which are most of them, are never
counted, and long ones do not wait for a pass of their own.

Which phrases have joined in, and when, is kept in a table of fixed size with
one byte for each hash value. Phrases that share a value may be counted
needlessly, but always for one full cycle, so every count returned is exact.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.tables import BITS, bit_filter, stored
from tierflow.llm.textbytes import RADIX, SPACED, blocks, mix, text_buffer, words
from tierflow.session import new_run_dir
from tierflow.sources.tables import read_table

LEAST = 10
LONGEST = 3
SHARDS = 3
#: Hash values that the table of active phrases tells apart, a power of two: 32 MB in each task.
SLOTS = 1 << 25
#: Longer texts are scanned in parts of about this many bytes.
PART_BYTES = 1 << 20
#: A phrase is dropped if a longer one holds it and is at least this share of its count, in percent.
COVERED = 50
#: Phrases of one language are ranked in so many parts first, whose best ones are then ranked together.
RANK_PARTS = 64

SPACE, STOP = 0x20, 0x0A
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[0x41:0x5B] += 0x20
_PLAIN[0x09] = SPACE
_PLAIN[np.frombuffer(b".,;:!?\x0a\x0b\x0c\x0d", np.uint8)] = STOP

#: A name is the language, a line end and the phrase: one text to compare where most of the work is.
COUNTS = "name string, since int, n long"


def _plain(texts: pa.Array) -> list[bytes]:
    """Texts in lower case (A to Z), with one space between words and a line end for whatever ends a piece."""
    data, offs = text_buffer(texts)
    data = _PLAIN[data]
    spare = np.zeros(len(data), bool)
    spare[1:] = (data[1:] == SPACE) & (data[:-1] == SPACE)
    offs = np.concatenate([[0], np.cumsum(~spare)])[offs].tolist()
    raw = data[~spare].tobytes()
    return [raw[a:b] for a, b in zip(offs, offs[1:])]


def _parts(text: bytes, size: int) -> Iterator[tuple[bytes, int]]:
    """Parts of a plain text, each with the words that phrases begun in it may need, and how many bytes are its own."""
    begin = 0
    while begin < len(text):
        cut = re.compile(rb"[ \n]").search(text, begin + size)
        end = cut.start() if cut else len(text)
        more = re.compile(rb"(?:[ \n]+[^ \n]+){0,%d}" % (LONGEST - 1)).match(text, end)
        yield text[begin : more.end()], end - begin
        begin = end


def _gather(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The strings that lie between these bytes."""
    sizes = end - begin
    offs = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offs[-1]) + np.repeat(begin - offs[:-1], sizes)
    return pa.StringArray.from_buffers(len(begin), pa.py_buffer(offs.astype(np.int32).tobytes()), pa.py_buffer(data[at].tobytes()))


def _count(part: pa.RecordBatch, lang: str, active: np.ndarray, step: int) -> Iterator[pa.RecordBatch]:
    """The phrases of one language that are counted in this step."""
    data, offs = text_buffer(part.column("text"))
    found = words(data, offs, SPACED)
    if not len(found.starts):
        return
    row = np.searchsorted(offs, found.starts, "right") - 1
    stops = np.append(np.flatnonzero((data == SPACE) | (data == STOP)), len(data))
    ends = np.minimum(stops[np.searchsorted(stops, found.starts)], offs[row + 1])
    own = found.starts - offs[row] < part.column("own").to_numpy()[row]
    follows = (found.starts[1:] == ends[:-1] + 1) & (data[np.minimum(ends[:-1], len(data) - 1)] == SPACE) & (row[1:] == row[:-1])
    key = mix(found.hashes + np.uint64(xxhash.xxh64_intdigest(lang)))
    slots = np.uint64(len(active))
    single, since = key, np.zeros(len(key), np.int32)
    counted = own & (step < SHARDS)
    for size in range(1, LONGEST + 1):
        at = np.flatnonzero(counted)
        if len(at):
            _, first, n = np.unique(key[at], return_index=True, return_counts=True)
            at = at[first]
            name = pc.binary_join_element_wise(lang, _gather(data, found.starts[at], ends[at + size - 1]), "\n")
            yield pa.record_batch([name, since[at], n], names=["name", "since", "n"])
        if size == LONGEST or len(key) < 2:
            break
        joined = active[(key % slots).astype(np.int64)].astype(np.int32)
        # The next longer phrases begin with a phrase of this size and end with the next one.
        whole = follows[: len(key) - 1] if size == 1 else whole[:-1] & follows[size - 1 :]
        since = np.maximum(joined[:-1], joined[1:])
        counted = own[: len(since)] & whole & (joined[:-1] > 0) & (joined[1:] > 0) & (since <= step) & (step < since + SHARDS)
        key = mix(key[:-1] * RADIX + single[size:])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash values of phrases that a longer one can begin or end with, as ``_count`` makes them."""
    for batch in batches:
        langs, phrases = zip(*(n.rsplit("\n", 1) for n in batch.column("name").to_pylist())) if batch.num_rows else ((), ())
        found = words(*text_buffer(pa.array(phrases, pa.string())), SPACED)
        size = np.diff(found.first)
        lang = np.array([xxhash.xxh64_intdigest(x) for x in langs], np.uint64)
        single = mix(found.hashes + np.repeat(lang, size))
        key = single[found.first[:-1]]
        for more in range(1, LONGEST - 1):
            longer = np.flatnonzero(size > more)
            key[longer] = mix(key[longer] * RADIX + single[found.first[:-1][longer] + more])
        yield pa.record_batch([key[size < LONGEST].view(np.int64)], names=["key"])


def _deal(docs: DataFrame) -> DataFrame:
    """The plain texts, written by shard."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt = 0
        for block in blocks(batches, "text"):
            rows = [(lang, *part) for lang, text in zip(block.column("lang").to_pylist(), _plain(block.column("text"))) for part in _parts(text, PART_BYTES)]
            lang, text, own = zip(*rows) if rows else ((), (), ())
            shard = (np.arange(len(rows)) + dealt) % SHARDS
            dealt += len(rows)
            yield pa.record_batch([pa.array(lang, pa.string()), pa.array(text, pa.binary()).cast(pa.string()), pa.array(own, pa.int64()), shard.astype(np.int32)], names=["lang", "text", "own", "shard"])

    path = new_run_dir(docs.sparkSession, "phrase-shards")
    docs.mapInArrow(deal, "lang string, text string, own long, shard int").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema("lang string, text string, own long, shard int").parquet(path)


def phrase_counts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to LONGEST words with at least ``least`` occurrences, and each language's number of words.

    Counts have the columns lang, words (in the phrase), phrase and n.
    """
    spark = docs.sparkSession
    shards = _deal(docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")))
    active = np.zeros(SLOTS, np.uint8)
    steps: list[DataFrame] = []
    complete: list[DataFrame] = []
    last = SHARDS - 1
    while len(steps) <= last:
        step = len(steps)
        sent = spark.sparkContext.broadcast(zlib.compress(active, 1))

        def count(batches: Iterator[pa.RecordBatch], step: int = step, sent=sent) -> Iterator[pa.RecordBatch]:
            joined = np.frombuffer(zlib.decompress(sent.value), np.uint8)
            for block in blocks(batches, "text"):
                langs = block.column("lang")
                for lang in langs.unique().to_pylist():
                    yield from _count(block.filter(pc.equal(langs, lang)), lang, joined, step)

        rows = shards.where(F.col("shard") == step % SHARDS).mapInArrow(count, COUNTS)
        steps.append(stored(rows.groupBy("name", "since").agg(F.sum("n").alias("n")), "phrase-steps"))
        sent.destroy()
        grown = steps[-1].where(F.col("n") >= least)
        first = step - SHARDS + 1
        if first >= 0:  # what joined in then has now seen every shard
            cycle = steps[first]
            for more in steps[first + 1 :]:
                cycle = cycle.union(more)
            whole = cycle.where(F.col("since") == first).groupBy("name", "since").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            complete.append(stored(whole, "phrases"))
            grown = grown.union(complete[-1])
        # The remainder is that of the unsigned key, as SLOTS is a power of two; places of Spark's bitmaps begin with 1.
        places = grown.select("name").mapInArrow(_places, "key long").select((F.pmod("key", F.lit(SLOTS)) + 1).alias("place"))
        now = np.zeros(SLOTS, bool)
        for bitmap, bits in bit_filter(places).collect():
            now[(bitmap - 1) * BITS : bitmap * BITS] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
        now &= active == 0
        if now.any():
            active = np.where(now, np.uint8(step + 1), active)
            last = step + SHARDS
    counts, total = complete[0], steps[0]
    for more in complete[1:]:
        counts = counts.union(more)
    for more in steps[1:SHARDS]:
        total = total.union(more)
    phrase = F.expr("substring_index(name, '\n', -1)")
    lang = F.expr("left(name, length(name) - length(substring_index(name, '\n', -1)) - 1)")
    total = total.where("since = 0").groupBy(lang.alias("lang")).agg(F.sum("n").alias("total"))
    return counts.select(lang.alias("lang"), F.size(F.split(phrase, " ")).alias("words"), phrase.alias("phrase"), "n"), total


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(19,0)")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST, top: int = 2_000) -> DataFrame:
    """Each language's ``top`` phrases of two or three words, by how much oftener they occur than their parts would suggest.

    Texts are lower-cased (A to Z), cut into pieces at ``. , ; : ! ?`` and
    line ends, and these into words at spaces and tabs. A phrase that occurs
    ``least`` times or more is scored by its weakest cut: with a, l and r the
    counts of the phrase and of its two parts, 1,000,000 * a * a / (l * r),
    rounded down; of equal cuts, the first. Phrases that mostly stand inside a
    longer one are left out. Columns: lang (``und`` for null), rank, phrase,
    a, l, r, n (words of the language), score. Null texts count as empty, and
    a table without words gives no rows. Other columns are not read.
    """
    counts, total = phrase_counts(docs, lang_col, text_col, least)
    found = counts.where("words > 1")
    inner = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))")
    covered = found.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    found = found.join(covered, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {COVERED} * n")

    cuts = found.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    cuts = cuts.join(counts.selectExpr("lang", "phrase as first", "n as l"), ["lang", "first"])
    cuts = cuts.join(counts.selectExpr("lang", "phrase as rest", "n as r"), ["lang", "rest"])
    cuts = cuts.select("lang", "phrase", "a", "k", "l", "r", *[_exact(c).alias(f"exact_{c}") for c in "alr"])
    score = F.expr("(1000000 * exact_a * exact_a) div (exact_l * exact_r)").cast("long")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*best)
    ranked = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def collocations_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
