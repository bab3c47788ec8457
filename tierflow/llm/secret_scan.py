"""Secrets in texts, by known patterns and by how random a string looks.

Patterns find what is written as a secret: assignments to names such as
``password``, access keys and long hexadecimal strings. For other keys and
tokens two Markov models of characters, one of random strings and one of
ordinary words and identifiers, say how likely each would write a string. A
long string is a secret where the first is clearly likelier (log-likelihood
ratio). Both models are trained from labelled strings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.textbytes import BYTE_CODES, WordRule, blocks, in_blocks, text_buffer, words
from tierflow.sources.tables import read_table

#: Names that secrets are assigned to, then the value; ASCII letters in either case.
ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
NAMES = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_VALUE, LEAST_ACCESS_KEY = 8, 16
KINDS = ("assign", "access", "hex", "random")

#: The models judge runs of these characters, if they are this long and hold a letter (so no rules or rows of digits).
RUN = re.compile(r"[A-Za-z0-9+/_=-]+")
LEAST_RUN = 20
#: A secret is e ** LEAST_RATIO times likelier as a random string, per character.
LEAST_RATIO = 0.5
#: Steps that the frequencies of all secrets' characters count for, beside those seen after a character.
PRIOR = 70

_RUN_BYTES = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", np.uint8)
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[_RUN_BYTES] = np.arange(1, len(_RUN_BYTES) + 1)
SYMBOLS = len(_RUN_BYTES) + 1
_RUNS = WordRule(np.where(_SYMBOL > 0, BYTE_CODES, np.uint64(0)))

Span = tuple[int, int, int]  # start, kind, end


def base_spans(text: str) -> list[Span]:
    """What the patterns find, by start, then kind. Each kind's matches are leftmost and don't overlap."""
    found: list[Span] = []
    small = text.lower()
    if any(name in small for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= LEAST_ACCESS_KEY]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _steps(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of neighbouring symbols of all strings, as numbers, and the string of each. Every string begins after symbol 0."""
    raw = np.frombuffer("".join(strings).encode("ascii", "replace"), np.uint8)
    owner = np.repeat(np.arange(len(strings)), [len(s) for s in strings])
    symbol = _SYMBOL[raw]
    before = np.concatenate([[0], symbol[:-1]])
    before[np.flatnonzero(np.diff(owner, prepend=-1))] = 0
    return before * SYMBOLS + symbol, owner


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratios of all pairs of symbols, from rows of ``value`` (a string) and ``secret`` (boolean).

    All rows are counted, in parts that are added up, so the models grow with
    neither the samples nor their number. Null values are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, SYMBOLS * SYMBOLS), np.int64)
        for batch in batches:
            value, secret = batch.column("value").to_pylist(), np.array(batch.column("secret").to_pylist(), bool)
            step, owner = _steps(value)
            for label in (0, 1):
                total[label] += np.bincount(step[secret[owner] == label] if len(step) else step, minlength=SYMBOLS * SYMBOLS)
        label, step = np.nonzero(total)
        yield pa.record_batch([label, step, total[label, step]], names=["label", "step", "n"])

    rows = samples.where("value is not null and secret is not null").select("value", "secret")
    counts = rows.mapInArrow(count, "label long, step long, n long").groupBy("label", "step").agg(F.sum("n").alias("n")).collect()
    table = np.full((2, SYMBOLS, SYMBOLS), 0.5)
    for label, step, n in counts:
        table[label, step // SYMBOLS, step % SYMBOLS] += n
    # Few secrets are known, so what follows a symbol in them leans on what stands in them at all.
    pool = table[1].sum(axis=0)
    table[1] += PRIOR * pool / pool.sum()
    chance = np.log(table / table.sum(axis=2, keepdims=True))
    return (chance[1] - chance[0]).ravel()


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples to train from: the values that the patterns find are secrets, the other words and identifiers are not."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            data, offs = text_buffer(block.column("text"))
            secrets, row = [], np.zeros(0)
            for text in _suspects(block.column("text"))[1]:
                for start, kind, end in base_spans(text):
                    secrets.append(ASSIGNED.match(text, start)[1] if kind == 0 else text[start:end])
            found = words(data, offs, _RUNS)
            # One of each word: what is common should not drown the rest.
            _, first = np.unique(found.hashes, return_index=True)
            inside = np.concatenate([_RUNS.codes[data] != 0, [False]])
            stops = np.flatnonzero(~inside)
            begin = found.starts[first]
            end = np.minimum(stops[np.searchsorted(stops, begin)], offs[np.searchsorted(offs, begin, "right")])
            raw = data.tobytes()
            known = set(secrets)
            plain = [w for a, b in zip(begin.tolist(), end.tolist()) if b - a >= 6 and (w := raw[a:b].decode()) not in known and not base_spans(w)]
            yield pa.record_batch([secrets + plain, [True] * len(secrets) + [False] * len(plain)], names=["value", "secret"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(label, "value string, secret boolean")


def _suspects(texts: pa.Array) -> tuple[list[int], list[str]]:
    """The rows that can hold a secret: with a name that secrets are assigned to, or a run as long as the shortest key."""
    data, offs = text_buffer(texts)
    inside = np.concatenate([[False], _RUNS.codes[data] != 0, [False]])
    # A text's end also ends a run: the next text's bytes follow with nothing between.
    edge = np.zeros(len(data) + 1, bool)
    edge[offs] = True
    begin = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    end = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    suspect = np.zeros(len(texts), bool)
    suspect[np.searchsorted(offs, begin[end - begin >= LEAST_ACCESS_KEY], "right") - 1] = True
    small = data.tobytes().lower()
    for name in NAMES:
        at = small.find(name.encode())
        while at >= 0:
            suspect[np.searchsorted(offs, at, "right") - 1] = True
            at = small.find(name.encode(), at + 1)
    rows = np.flatnonzero(suspect).tolist()
    return rows, [texts[r].as_py() or "" for r in rows]


def random_spans(ratios: np.ndarray, text: str, known: list[Span]) -> list[Span]:
    """Long strings that look random and that no known span touches."""
    runs = [
        m
        for m in RUN.finditer(text)
        if len(m[0]) >= LEAST_RUN and re.search("[A-Za-z]", m[0]) and not any(a < m.end() and m.start() < b for a, _, b in known)
    ]
    if not runs:
        return []
    step, owner = _steps([m[0] for m in runs])
    score = np.bincount(owner, ratios[step]) / np.bincount(owner)
    return [(m.start(), 3, m.end()) for m, s in zip(runs, score.tolist()) if s >= LEAST_RATIO]


def secrets(ratios: np.ndarray, text: Column) -> Column:
    """Secrets of a text as an array of kind, start and end (in characters, end exclusive), by start, then kind.

    Kinds are assign, access, hex and random. A null or empty text has none.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, value in zip(*_suspects(texts)):
            known = base_spans(value)
            out[row] = [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(known + random_spans(ratios, value, known))]
        return pa.array(out, pa.list_(kind))

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        return in_blocks(texts, find)

    return scan(text)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each of ``documents``, with models trained from the documents' own strings."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secrets(train(labelled_strings(docs)), F.col("text")).alias("found"))

    def written(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(written("filter(found, s -> s.kind <> 'random')"), 256).alias("base_sha256"),
        written("found").alias("spans"),
        F.expr("cast(size(filter(found, s -> s.kind = 'random')) as bigint)").alias("n_random"),
    )
