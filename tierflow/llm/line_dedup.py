"""Lines that repeat across documents, exactly or with a few edits.

Two lines at most EDITS edits apart are found by the segments of one of them.
A line is cut into EDITS + 1 segments; an edit touches one segment, so one of
them stands unchanged in the other line, near its old place. Every line gives
its own segments and the substrings that could be a segment of a line as long
or a little shorter. Lines meet where these are equal, and an edit distance
kept to a band of bits around the diagonal decides. Edits change characters,
however many bytes these take.

Two edits turn a very short line into almost any other, so lines of fewer
characters than a given number repeat only where they are equal. Blank lines
give structure to a text and never count as repeats.
"""

from __future__ import annotations

import copy
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.meeting import components, groups, meet, split_groups
from tierflow.llm.tables import bit_filter, place, stored, with_likely
from tierflow.llm.textbytes import BYTE_CODES, RADIX, SPACE_BYTES, blocks, mix, powers, text_buffer
from tierflow.sources.tables import read_table

EDITS = 2
#: Characters from which on lines repeat with edits too: two edits in ten leave four fifths of a line.
LEAST = 10
#: Lines compared in one task at most; larger meetings are split so that every two members still meet.
TEAM = 5_000

_NEWLINE = 0x0A
_SOLID = np.ones(256, bool)
_SOLID[SPACE_BYTES] = False
_BAND = (1 << 64) - 1


@functools.lru_cache(maxsize=1)
def _scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of RADIX and of its inverse."""
    back = np.full(n, np.uint64(pow(int(RADIX), -1, 1 << 64)))
    back[:1] = 1
    return powers(n), np.multiply.accumulate(back)


class SubstringHashes:
    """Hashes of any substrings of a buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        up, self.down = _scales(1 << max(20, len(data).bit_length()))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * up[: len(data)], dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def at(self, places: np.ndarray) -> SubstringHashes:
        """The same hashes for substrings given by numbers of these places."""
        found = copy.copy(self)
        found.sums, found.down = self.sums[places], self.down[places]
        return found


def line_bounds(data: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every line; a row of n newlines has n + 1."""
    breaks = np.flatnonzero(data == _NEWLINE)
    per_row = np.searchsorted(breaks, offs[1:]) - np.searchsorted(breaks, offs[:-1]) + 1
    row = np.repeat(np.arange(len(per_row)), per_row)
    first = np.zeros(len(row), bool)
    first[np.cumsum(per_row) - per_row] = True
    last = np.zeros(len(row), bool)
    last[np.cumsum(per_row) - 1] = True
    start, end = np.empty(len(row), np.int64), np.empty(len(row), np.int64)
    start[first], end[last] = offs[:-1], offs[1:]
    start[~first], end[~last] = breaks + 1, breaks
    return row, start, end


def _hashed_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, SubstringHashes]:
    """Row, start, end and hash of each line that is not blank. Hashes are even."""
    data, offs = text_buffer(texts)
    row, start, end = line_bounds(data, offs)
    solid = np.concatenate([[0], np.cumsum(_SOLID[data])])
    keep = solid[end] > solid[start]
    row, start, end = row[keep], start[keep], end[keep]
    found = SubstringHashes(data)
    name = mix(found.of(start, end) + (end - start).astype(np.uint64)) & ~np.uint64(1)
    return row, start, end, name.view(np.int64), found


def _characters(data: np.ndarray) -> np.ndarray:
    """Where each character begins, and the end."""
    # Bytes 10xxxxxx continue a character.
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


def _different_long_lines(start: np.ndarray, end: np.ndarray, name: np.ndarray, characters: np.ndarray, least: int) -> np.ndarray:
    """One place of each different line that is long enough for edits."""
    once = np.unique(name, return_index=True)[1]
    return once[np.searchsorted(characters, end[once]) - np.searchsorted(characters, start[once]) >= least]


def line_keys(start: np.ndarray, end: np.ndarray, found: SubstringHashes) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(line, key, own) of all segments and of all substrings that could be one of a line of up to EDITS fewer characters."""
    length = end - start
    for fewer in range(EDITS + 1):
        size = length - fewer
        for k in range(EDITS + 1):
            # The last segments take the characters that don't divide evenly.
            short = size // (EDITS + 1)
            longer = size - short * (EDITS + 1)
            begin = k * short + np.maximum(0, k - (EDITS + 1 - longer))
            width = short + (k >= EDITS + 1 - longer)
            # A segment moves by the edits before it, which leaves those after it to make up the rest.
            for move in range(max(-k, fewer - (EDITS - k)), min(k, fewer + (EDITS - k)) + 1):
                at = begin + move
                line = np.flatnonzero((size >= 0) & (at >= 0) & (at + width <= length))
                a = start[line] + at[line]
                key = mix(found.of(a, a + width[line]) + (size[line] * (EDITS + 1) + k).astype(np.uint64))
                yield line, key, fewer == 0 and move == 0


def within_edits(a: str, b: str, limit: int = EDITS) -> bool:
    """Whether two strings are at most ``limit`` edits (below 32) apart."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > limit:
        return False
    # What both begin and end with needs no edits.
    width, code = (1, "ascii") if a.isascii() and b.isascii() else (4, "utf-32-le")
    x, y = a.encode(code, "surrogatepass"), b.encode(code, "surrogatepass")
    gap = int.from_bytes(x[: len(y)], "big") ^ int.from_bytes(y, "big")
    head = (len(y) - (gap.bit_length() + 7) // 8) // width
    a, b, x, y = a[head:], b[head:], x[head * width :], y[head * width :]
    gap = int.from_bytes(x[len(x) - len(y) :], "little") ^ int.from_bytes(y, "little")
    tail = (len(y) - (gap.bit_length() + 7) // 8) // width
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    if len(a) <= limit:
        return True
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    # One word holds the vertical differences of the column's cells near the diagonal and moves down with it.
    up, down, distance = _BAND << (63 - limit) & _BAND, 0, limit
    edge = 1 << 62
    for j, c in enumerate(b):
        shift = j + limit - 63
        match = where.get(c, 0)
        match = (match >> shift if shift >= 0 else match << -shift) & _BAND
        zero = (((match & up) + up) ^ up | match | down) & _BAND
        rise, fall = (down | ~(zero | up)) & _BAND, zero & up
        if j < len(a) - limit:
            distance += not zero >> 63
        else:
            distance += bool(rise & edge) - bool(fall & edge)
            edge >>= 1
        up, down = (fall | ~(zero >> 1 | rise)) & _BAND, zero >> 1 & rise
    return distance <= limit


def _close_lines(team: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lines of a team that have others EDITS edits apart: place, place of one line of its class, and how many copies the others have.

    Two lines can meet in several teams. They are compared in one: at the first
    center they share, and where that is split, in the team of their own parts.
    """
    texts = [line.decode("utf-8", "surrogateescape") for line in team.column("line").to_pylist()]
    centers = [frozenset(c) for c in team.column("centers").to_pylist()]
    here, part, other, copies = (team.column(c).to_numpy() for c in ("center", "part", "other", "copies"))
    group, near_copies = np.arange(len(texts)), np.zeros(len(texts), np.int64)
    # An edit changes how often at most two characters occur, by one each, which rules most pairs out at once.
    codes = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    counts = np.stack([np.bincount(c & 0x3F, minlength=64) for c in codes]).astype(np.int32)
    for i in range(1, len(texts)):
        near = (np.abs(counts[:i] - counts[i]).sum(axis=1) <= 2 * EDITS) & ((part[:i] != part[i]) | (part[i] == other[i]))
        close = [j for j in np.flatnonzero(near).tolist() if min(centers[i] & centers[j], default=None) == here[i] and within_edits(texts[i], texts[j])]
        if close:
            near_copies[i] += copies[close].sum()
            near_copies[close] += copies[i]
            joined = np.unique(group[close])
            group[np.isin(group, joined)] = joined[0]
            group[i] = joined[0]
    linked = np.flatnonzero(near_copies)
    return linked, group[linked], near_copies[linked]


def line_links(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Links (a, b) between hashes of lines that join every class of lines of ``least`` characters or more. ``docs`` has id and text.

    The sum of ``copies`` over the links of ``a`` is the number of lines, copies
    included, that differ from it by EDITS edits at most.
    """

    def keys(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        _, start, end, name, found = _hashed_lines(block.column("text"))
        characters = _characters(text_buffer(block.column("text"))[0])
        once = _different_long_lines(start, end, name, characters, least)
        name = name[once]
        start, end, found = np.searchsorted(characters, start[once]), np.searchsorted(characters, end[once]), found.at(characters)
        parts = [(name[line] | own, key) for line, key, own in line_keys(start, end, found)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def meetings(owner: np.ndarray, key: np.ndarray) -> dict[str, np.ndarray]:
        line, own = owner & ~np.int64(1), owner & 1
        order = np.lexsort((line, key))
        line, own, key = line[order], own[order], key[order]
        heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        size = np.diff(np.append(heads, len(key)))
        first, last = line[heads], line[heads + size - 1] if len(key) else line
        useful = np.repeat((first != last) & (np.add.reduceat(own, heads) > 0 if len(key) else True), size)
        return {"id": line[useful], "center": np.repeat(first, size)[useful]}

    members = stored(meet(docs, "text", keys, meetings, "id long, center long").distinct(), "line-meetings")
    wanted = bit_filter(members.select(place("id").alias("place")))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            _, start, end, name, _ = _hashed_lines(block.column("text"))
            data, _ = text_buffer(block.column("text"))
            raw, once = data.tobytes(), _different_long_lines(start, end, name, _characters(data), least)
            names, copies = np.unique(name, return_counts=True)
            text = [raw[a:b] for a, b in zip(start[once].tolist(), end[once].tolist())]
            yield pa.record_batch([name[once], pa.array(text, pa.binary()), copies[np.searchsorted(names, name[once])]], names=["id", "line", "copies"])

    texts = docs.select("text").mapInArrow(lines, "id long, line binary, copies long").withColumn("place", place("id"))
    texts = with_likely(texts, wanted).where("likely").groupBy("id").agg(F.first("line").alias("line"), F.sum("copies").alias("copies"))
    centers = members.groupBy("id").agg(F.collect_list("center").alias("centers"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in groups(batches, "team"):
            line, one, copies = _close_lines(part)
            if len(line):
                name = part.column("id").to_numpy()
                yield pa.record_batch([name[line], name[one], copies], names=["a", "b", "copies"])

    teams = split_groups(members, TEAM, "center", "part", "other").join(texts.join(centers, "id"), "id")
    return teams.repartition("team").sortWithinPartitions("team").mapInArrow(compare, "a long, b long, copies long")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST) -> DataFrame:
    """Per document: id, n_lines, n_repeated, n_links and lines, where each line's class first stands.

    ``lines`` has an entry for every line that is not blank: its number (from
    0), first_id and first_line. Lines are one class if they are equal or, from
    ``least`` characters on, if a chain of lines that are EDITS edits apart at most
    joins them; all but the first of a class are repeats. With 0, edits count in
    lines of any length, and all the shortest are compared with each other.
    ``n_links`` adds up, over the document's lines, how many other lines of all
    documents each is equal to or EDITS edits apart from, so all documents
    together have every link twice. A null or empty text is one empty line. Ids
    must be unique integers; other columns are not read.
    """
    docs = docs.selectExpr(f"cast(`{id_col}` as bigint) as id", f"coalesce(`{text_col}`, '') as text")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            row, start, _, name, _ = _hashed_lines(block.column("text"))
            all_rows, all_starts, _ = line_bounds(*text_buffer(block.column("text")))
            place_in = np.searchsorted(all_starts, start, "right") - 1
            line = place_in - np.searchsorted(all_rows, row)
            yield pa.record_batch([block.column("id").take(pa.array(row)), line, name], names=["id", "line", "name"])

    found = stored(docs.mapInArrow(number, "id long, line long, name long"), "lines")
    links = stored(line_links(docs, least), "line-links")
    classes = components(links.select("a", "b")).withColumnRenamed("id", "name")
    near = links.groupBy(F.col("a").alias("name")).agg(F.sum("copies").alias("near"))
    firsts = found.groupBy("name").agg(F.min(F.struct("id", "line")).alias("first"), (F.count("*") - 1).alias("equal"))
    firsts = firsts.join(classes, "name", "left").join(near, "name", "left")
    n_links = (F.col("equal") + F.coalesce("near", F.lit(0))).alias("n_links")
    firsts = stored(firsts.select("name", "first", F.coalesce("component", "name").alias("component"), n_links), "line-classes")
    first_of_class = firsts.groupBy("component").agg(F.min("first").alias("first"))
    named = firsts.select("name", "component", "n_links").join(first_of_class, "component").select("name", "first", "n_links")
    by_doc = (
        found.join(named, "name")
        .groupBy("id")
        .agg(
            F.sum("n_links").alias("n_links"),
            F.array_sort(F.collect_list(F.struct("line", F.col("first.id").alias("first_id"), F.col("first.line").alias("first_line")))).alias("lines"),
        )
    )
    n_lines = F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"), F.lit(""))) + 1
    repeats = F.expr("cast(size(filter(lines, x -> x.first_id <> id or x.first_line <> x.line)) as bigint)")
    return (
        docs.select("id", n_lines.cast("long").alias("n_lines"))
        .join(by_doc, "id", "left")
        .select("id", "n_lines", F.coalesce(repeats, F.lit(0)).alias("n_repeated"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("lines", F.expr("array()")).alias("lines"))
    )


def lines_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each line of ``documents`` first stands, with up to two edits."""
    return repeated_lines(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
