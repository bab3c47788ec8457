"""Bringing together documents that have hashes in common, and what becomes of them.

``meet`` sends every hash with its owner to the place where all owners of that
hash meet. Hashes travel in packs, one for each block of rows and destination,
which is several times lighter than a row for each. ``groups`` then walks
through sorted rows one key at a time, and ``components`` joins pairs into
classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.tables import stored
from tierflow.llm.textbytes import blocks, mix

_PACK = "destination int, owners binary, hashes binary"


def _destinations(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions") or 200)


def _pack(to: np.ndarray, owner: np.ndarray, value: np.ndarray) -> dict[str, pa.Array]:
    order = np.argsort(to, kind="stable")
    there, cuts = np.unique(to[order], return_index=True)
    cuts = [*cuts.tolist(), len(to)]
    packs = [[column[order][a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for column in (owner.astype(np.int64), value.astype(np.uint64))]
    return {"destination": pa.array(there, pa.int32()), "owners": pa.array(packs[0], pa.binary()), "hashes": pa.array(packs[1], pa.binary())}


def _arrive(packs: DataFrame, found: Callable[[np.ndarray, np.ndarray], dict], schema: str, shared: bool = False) -> DataFrame:
    """``shared``: packs without owners name hashes known to be shared, and all pairs at destinations below 0 are settled."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for destination, part in groups(batches, "destination"):
            owners, hashes = part.column("owners").to_pylist(), part.column("hashes").to_pylist()
            owner = np.frombuffer(b"".join(owners), np.int64)
            value = np.frombuffer(b"".join(h for o, h in zip(owners, hashes) if o), np.uint64)
            order = np.argsort(value)
            owner, value = owner[order], value[order]
            if shared and destination >= 0:
                known = np.unique(np.frombuffer(b"".join(h for o, h in zip(owners, hashes) if not o), np.uint64))
                keep = _of_several(owner, value) | np.isin(value, known)
                owner, value = owner[keep], value[keep]
            out = found(owner, value)
            yield pa.record_batch(list(out.values()), names=list(out))

    return packs.repartition(_destinations(packs), "destination").sortWithinPartitions("destination").mapInArrow(unpack, schema)


def meet(
    rows: DataFrame,
    text_col: str,
    hashes: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    found: Callable[[np.ndarray, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """``hashes`` gives (owner, hash) of each block of rows; ``found`` gets all of them at one destination, sorted by hash.

    The number of shuffle partitions decides how many hashes meet at a destination.
    """
    destinations = np.uint64(_destinations(rows))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_col):
            owner, value = hashes(block)
            out = _pack((value >> np.uint64(32)) % destinations, owner, value)
            yield pa.record_batch(list(out.values()), names=list(out))

    return _arrive(rows.mapInArrow(send, _PACK), found, schema)


def _of_several(owner: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Of pairs sorted by hash, those whose hash has more than one owner."""
    if not len(value):
        return np.zeros(0, bool)
    new = np.concatenate([[True], value[1:] != value[:-1]])
    heads = np.flatnonzero(new)
    other = np.concatenate([[False], owner[1:] != owner[:-1]]) & ~new
    return np.repeat(np.logical_or.reduceat(other, heads), np.diff(np.append(heads, len(value))))


def meet_shared(
    rows: DataFrame,
    text_col: str,
    hashes: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    found: Callable[[np.ndarray, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """As ``meet``, but ``found`` gets only pairs whose hash has several owners, and those of one hash in any number of parts.

    Where a block already has several owners of a hash, their pairs are settled
    and spread by owner. The block sends the hash alone, once, to where its other
    owners come, so a hash that all documents have costs that place 8 bytes a block.
    """
    destinations = _destinations(rows)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_col):
            owner, value = hashes(block)
            order = np.argsort(value)
            owner, value = owner[order], value[order]
            several = _of_several(owner, value)
            known = np.unique(value[several])
            home = lambda hashed: ((hashed >> np.uint64(32)) % np.uint64(destinations)).astype(np.int64)
            spread = -1 - (mix(owner[several].view(np.uint64)) % np.uint64(destinations)).astype(np.int64)
            to = np.concatenate([home(value[~several]), spread])
            out = _pack(to, np.concatenate([owner[~several], owner[several]]), np.concatenate([value[~several], value[several]]))
            yield pa.record_batch(list(out.values()), names=list(out))
            if len(known):
                out = _pack(home(known), np.zeros(len(known), np.int64), known)
                out["owners"] = pa.array([b""] * len(out["owners"]), pa.binary())
                yield pa.record_batch(list(out.values()), names=list(out))

    return _arrive(rows.mapInArrow(send, _PACK), found, schema, shared=True)


def count_shared(rows: DataFrame, text_col: str, hashes: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """How many of its hashes each owner has in common with others: id and shared, for those that have any.

    An owner must give a hash once. Counts travel back to their owners in packs, too.
    """
    destinations = _destinations(rows)

    def shared(owner: np.ndarray, value: np.ndarray) -> dict[str, pa.Array]:
        ids, n = np.unique(owner, return_counts=True)
        return _pack(ids % destinations, ids, n)

    def add_up(owner: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
        ids, place_in = np.unique(owner, return_inverse=True)
        return {"id": ids, "shared": np.bincount(place_in, n.astype(np.int64), len(ids)).astype(np.int64)}

    return _arrive(meet_shared(rows, text_col, hashes, shared, _PACK), add_up, "id long, shared long")


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, pa.Table]]:
    """The rows of each key in turn, from batches sorted by it."""
    waiting: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(edges, edges[1:]):
            if waiting and keys[a] != current:
                yield current, pa.Table.from_batches(waiting)
                waiting = []
            current = keys[a]
            waiting.append(batch.slice(a, b - a))
    if waiting:
        yield current, pa.Table.from_batches(waiting)


def split_groups(members: DataFrame, limit: int, *more: str) -> DataFrame:
    """Add ``team``: all rows of a ``center``, or, for more than ``limit``, of every two of its parts.

    Whichever two rows of a center one takes, there is a team that holds both.
    ``more`` can name center, part (the row's own) and other (the part it is brought together with) to keep them.
    """
    parts = members.groupBy("center").agg(F.ceil(F.count("*") / limit).alias("parts"))
    placed = members.join(parts, "center").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("parts"), F.lit(1)) - 1))
    return placed.withColumn("other", other).select("id", F.xxhash64("center", F.least("part", "other"), F.greatest("part", "other")).alias("team"), *more)


def components(links: DataFrame) -> DataFrame:
    """The classes that the links (a, b) join: id and component, its smallest id, for every linked id but that one.

    Each round ties every id to the smallest neighbour of its larger and then
    of its smaller neighbours, which ends after about as many rounds as the
    logarithm of the longest chain. Every round starts from written rows.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.union(least).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
