"""Near-duplicate documents: an exact join on the Jaccard similarity of their word n-grams.

If two sets are similar enough, then under any order of all n-grams the first
few of one include one of the first few of the other. Several unrelated orders
each give such a filter, and a pair must pass all of them before its sets are
compared.

1. The first order is used alone. Each document shows a quarter of its
   n-grams, those that come first. If more of these are found nowhere else
   than a similar document could lack, the document has no partner. Documents
   that pass show the rest. This removes nearly all documents while their
   texts stay where they are.
2. The others meet wherever they share an opening n-gram under that order.
   There the further orders filter the pairs and the sets are compared.
3. Links are joined into classes.

Documents with the same set are compared as one. In a large group of near
copies, a document is compared only with those it isn't yet known to be in one
class with. A group too large for one task is first compared with one of its
members; those similar to it need no comparison with each other. So a group
doesn't cost the square of its size unless its members are alike but not
similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.meeting import components, count_shared, groups
from tierflow.llm.tables import bit_filter, place, stored, with_likely
from tierflow.llm.textbytes import SPACED, blocks, mix, text_buffer, windows, words
from tierflow.sources.tables import read_table

#: Orders of n-grams: by their hash after mixing it with each of these.
ORDERS = tuple(np.uint64(x) for x in (0x51ED270B, 0xA24BAED4, 0x1F83D9AB))
#: Part of the n-grams that a document shows under the first order: those with a hash below this share of all.
SHOWN = np.uint64(2**62)
#: Documents compared in one task at most; larger meetings are split so that every two members still meet.
TEAM = 20_000


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each row, in the first order, and where each row's begin."""
    found = words(*text_buffer(texts), SPACED)
    gram, row = windows(found.hashes, found.first, size)
    gram = mix(gram ^ ORDERS[0])
    order = np.lexsort((gram, row))
    gram, row = gram[order], row[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (row[1:] != row[:-1])
    gram, row = gram[new], row[new]
    return gram, np.searchsorted(row, np.arange(len(texts) + 1))


def _spare(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's n-grams a similar set can lack."""
    return n - -(-n * percent // 100)


def _set_facts(docs: DataFrame, size: int) -> DataFrame:
    """Per document: id, n (size of its set), shown and a digest of the set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            gram, first = ngram_sets(block.column("text"), size)
            total = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(g)]) for g in (gram, mix(gram ^ ORDERS[1]))]
            digests = [(t[first[1:]] - t[first[:-1]]).view(np.int64) for t in total]
            shown = np.concatenate([[0], np.cumsum(gram < SHOWN)])
            yield pa.record_batch(
                [block.column("id"), np.diff(first), shown[first[1:]] - shown[first[:-1]], *digests], names=["id", "n", "shown", "set1", "set2"]
            )

    return docs.mapInArrow(describe, "id long, n long, shown long, set1 long, set2 long")


def similar_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links enough to join every class: pairs of places in ``sets`` (sorted, distinct n-grams) that are similar.

    Two sets stay unlinked only if they are not similar or other links join them.
    """
    n = np.array([len(s) for s in sets])
    gram = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), n)
    opening = (_spare(n, percent) + 1)[owner]

    def index(keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(gram[keep], kind="stable")
        return gram[keep][order], owner[keep][order]

    def owners_of(some: np.ndarray, listed: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        begin, end = np.searchsorted(listed[0], some), np.searchsorted(listed[0], some, "right")
        size = end - begin
        return listed[1][np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begin, size)]

    whole = index(np.ones(len(gram), bool))
    filters = []
    begins = np.cumsum(n) - n
    for seed in ORDERS:
        order = np.lexsort((mix(gram ^ seed), owner))
        keep = np.zeros(len(gram), bool)
        keep[order] = np.arange(len(gram)) - begins[owner] < opening
        filters.append((keep, index(keep)))
    group, links = np.arange(len(sets)), []
    compared = np.zeros(len(sets), bool)
    while True:
        # Once all that is left is in one class, nothing more can be learnt.
        open_groups = np.bincount(group[~compared], minlength=len(sets))
        if np.count_nonzero(open_groups) < 2:
            return links
        i = int(np.flatnonzero(~compared & (group != np.argmax(open_groups)))[0])
        compared[i] = True
        mine = slice(begins[i], begins[i] + n[i])
        passed = ~compared & (group != group[i])
        for keep, listed in filters:
            met = np.zeros(len(sets), bool)
            met[owners_of(gram[mine][keep[mine]], listed)] = True
            passed &= met
        if not passed.any():
            continue
        common = np.bincount(owners_of(gram[mine], whole), minlength=len(sets))
        for j in np.flatnonzero(passed & (100 * common >= percent * (n + n[i] - common))).tolist():
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]


def _similar_to_center(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of meetings of more than TEAM members, those (id, center) whose set is similar to that of the center, which is a member too."""
    large = members.groupBy("center").agg(F.count("*").alias("n")).where(F.col("n") > TEAM).select("center")
    asked = stored(members.join(large, "center").select("id", "center"), "large-meetings")
    needed = with_likely(sets.withColumn("place", place("id")), bit_filter(asked.select(place("id").alias("place")))).where("likely").select("id", "grams")
    centers = needed.select(F.col("id").alias("center"), F.col("grams").alias("others")).join(large, "center", "left_semi")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for mine, others in zip(batch.column("grams").to_pylist(), batch.column("others").to_pylist()):
                a, b = np.frombuffer(mine, np.uint64), np.frombuffer(others, np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["id", "center"]).filter(pa.array(similar, pa.bool_()))

    pairs = asked.join(needed, "id").join(centers, "center").select("id", "center", "grams", "others")
    return stored(pairs.mapInArrow(compare, "id long, center long"), "similar-to-center")


def _teams(members: DataFrame, settled: DataFrame) -> DataFrame:
    """(id, team): any two members of a center are in one team, unless both are ``settled``, that is, known to be in one class.

    Each kind is cut into parts of about TEAM members, and parts are paired.
    """
    marked = members.join(settled.withColumn("settled", F.lit(True)), ["id", "center"], "left").withColumn("settled", F.coalesce("settled", F.lit(False)))
    parts = marked.groupBy("center").agg(
        F.ceil(F.count_if(~F.col("settled")) / TEAM).alias("open_parts"), F.ceil(F.count_if("settled") / TEAM).alias("settled_parts")
    )
    placed = marked.join(parts, "center").withColumn("part", F.pmod(F.xxhash64("id"), F.when(F.col("settled"), F.col("settled_parts")).otherwise(F.col("open_parts"))))
    open_ones = "slice(sequence(0L, open_parts), 1, cast(open_parts as int))"
    settled_ones = "slice(sequence(0L, settled_parts), 1, cast(settled_parts as int))"
    with_open = f"transform({open_ones}, x -> xxhash64(center, 'open', least(part, x), greatest(part, x)))"
    with_settled = f"transform({settled_ones}, x -> xxhash64(center, 'mixed', part, x))"
    of_settled = f"transform({open_ones}, x -> xxhash64(center, 'mixed', x, part))"
    return placed.select("id", F.explode(F.expr(f"if(settled, {of_settled}, concat({with_open}, {with_settled}))")).alias("team"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, n_ngrams (of its set) and component, the smallest id it is linked with, itself included.

    Two documents are linked if ``percent`` of the n-grams that either has are
    in both. N-grams are runs of ``size`` words between white space, A-Z as
    a-z; fewer words are one n-gram, and null or empty texts have none and no
    links. Ids must be unique integers; other columns are not read.
    """
    docs = docs.selectExpr(f"cast(`{id_col}` as bigint) as id", f"`{text_col}` as text")
    facts = stored(_set_facts(docs, size), "ngram-sets")
    same = facts.where("n > 0").groupBy("set1", "set2", "n").agg(F.min("id").alias("first"), F.max("shown").alias("shown"))

    def met(rows: DataFrame, low: int, high: int) -> DataFrame:
        """How many of each document's n-grams with hashes in this range other rows have too."""

        def some(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            gram, first = ngram_sets(block.column("text"), size)
            owner = np.repeat(block.column("id").to_numpy(zero_copy_only=False), np.diff(first))
            inside = (gram >= np.uint64(low)) & (gram <= np.uint64(high))
            return owner[inside], gram[inside]

        return count_shared(rows, "text", some)

    def likely(ids: DataFrame) -> DataFrame:
        # Found in their table by a filter of fixed size, which may let a few others pass.
        return with_likely(docs.withColumn("place", place("id")), bit_filter(ids.select(place("id").alias("place")))).where("likely").select("id", "text")

    spare = F.expr(f"n - (n * {percent} + 99) div 100")
    partners = same.select(F.col("first").alias("id"), "n", "shown").join(met(docs, 0, int(SHOWN) - 1), "id", "left")
    partners = partners.withColumn("missing", F.col("shown") - F.coalesce("shared", F.lit(0))).where(F.col("missing") <= spare)
    partners = stored(partners.drop("shared"), "with-partners")
    # Documents with much repeated text pass the quarter; among the few that did, the rest of their n-grams decides.
    rest = partners.join(met(likely(partners), int(SHOWN), 2**64 - 1), "id", "left")
    partners = rest.where(F.col("missing") + F.col("n") - F.col("shown") - F.coalesce("shared", F.lit(0)) <= spare).select("id")
    partners = stored(partners, "with-partners")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            gram, first = ngram_sets(block.column("text"), size)
            sets = [gram[a:b].tobytes() for a, b in zip(first.tolist(), first[1:].tolist())]
            yield pa.record_batch([block.column("id"), pa.array(sets, pa.binary())], names=["id", "grams"])

    sets = likely(partners).join(partners, "id", "left_semi").mapInArrow(gather, "id long, grams binary")
    sets = stored(sets, "candidate-sets")

    def openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, raw in zip(batch.column("id").to_pylist(), batch.column("grams").to_pylist()):
                gram = np.frombuffer(raw, np.int64)
                # In the first order, as the opening under it decides who meets.
                gram = gram[np.argsort(mix(gram.view(np.uint64) ^ ORDERS[0]))][: int(_spare(np.array(len(gram)), percent)) + 1]
                yield pa.record_batch([np.full(len(gram), name), gram], names=["id", "gram"])

    opening = stored(sets.mapInArrow(openings, "id long, gram long"), "openings")
    centers = opening.groupBy("gram").agg(F.min("id").alias("center"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(opening.join(centers, "gram").select("id", "center").distinct(), "meetings")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in groups(batches, "team"):
            ids = part.column("id").to_numpy()
            links = similar_pairs([np.frombuffer(x, np.uint64) for x in part.column("grams").to_pylist()], percent)
            if links:
                a, b = ids[np.array(links)].T
                yield pa.record_batch([a, b], names=["a", "b"])

    settled = _similar_to_center(members, sets, percent)
    teams = _teams(members, settled).join(sets, "id")
    links = teams.repartition("team").sortWithinPartitions("team").mapInArrow(compare, "a long, b long")
    classes = components(links.union(settled))
    firsts = same.join(classes, F.col("first") == F.col("id"), "left").select("set1", "set2", "n", F.coalesce("component", "first").alias("component"))
    none = facts.where("n = 0").select("id", "n", F.col("id").alias("component"))
    placed = facts.join(firsts, ["set1", "set2", "n"]).select("id", "n", "component")
    return placed.unionByName(none).withColumnRenamed("n", "n_ngrams")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that have a near duplicate of a smaller id in their class; columns stay as they are."""
    copies = near_duplicates(docs, id_col, text_col).where("id <> component").select(F.col("id").alias(id_col))
    return docs.join(copies, id_col, "left_anti").select(docs.columns)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The classes of ``documents`` whose sets of four-word runs are 85% alike."""
    found = near_duplicates(read_table(spark, folder, "documents"), size=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), F.col("n_ngrams").alias("n_shingles"), F.col("component").alias("component_id"))
