"""Toxic documents, learnt from labels of whole documents.

A label says that a document is toxic, not where. Each sentence therefore gets
a probability of its own, and a document is toxic unless every one of its
sentences is clean (noisy-or). Training moves the sentences' weights until the
documents' probabilities fit their labels, so the sentences that give offence
come out by themselves.

A sentence is seen as its words and the beginnings of its words, which also
catches inflected and compounded forms. Only beginnings and words that occur
clearly more often in documents of one label are weighed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.textbytes import ALPHANUMERIC, blocks, in_blocks, mix, powers, text_buffer, words
from tierflow.sources.tables import read_table

#: Labelled documents to learn from, at most. Those whose ids have the smallest hashes are taken.
FIT_DOCUMENTS = 8_000
#: Bytes of text to learn from, at most, and of one text; longer ones are scored but not learnt from.
FIT_BYTES, FIT_TEXT_BYTES = 128 << 20, 2 << 20
#: Bytes of a word's beginning; the whole word comes besides.
BEGINNINGS = (4, 5, 6)
#: Weighed are features in at least so many documents, whose counts by label differ with at least this chi-squared value.
LEAST_DOCUMENTS, LEAST_CHI2 = 4, 25.0
#: Bits of a feature's hash that choose its bin when features are first counted.
BIN_BITS = 22
#: How far the rarer label's documents are weighed up: 0 not at all, 1 until both labels weigh the same.
BALANCE = 0.5
STEPS, RATE, SHRINK = 400, 0.1, 1e-4

_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[ord(c) for c in ".!?\n"]] = True


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features, the sentence of each, and the row of each sentence."""
    data, offs = text_buffer(texts)
    found = words(data, offs, ALPHANUMERIC)
    ends = _SENTENCE_END[data]
    # A row's last sentence ends with the row, so every row has one sentence at least.
    ordinal = np.concatenate([[0], np.cumsum(ends)])
    row_of_word = np.repeat(np.arange(len(offs) - 1), np.diff(found.first))
    per_row = ordinal[offs[1:]] - ordinal[offs[:-1]] + 1
    first = np.cumsum(per_row) - per_row
    sentence = first[row_of_word] + ordinal[found.starts] - ordinal[offs[:-1]][row_of_word]
    codes = np.concatenate([ALPHANUMERIC.codes[data], np.zeros(max(BEGINNINGS), np.uint64)])
    weights = powers(max(BEGINNINGS) + 1)
    out, total, open_word = [found.hashes], np.zeros(len(found.starts), np.uint64), np.ones(len(found.starts), bool)
    end_of_row = offs[1:][row_of_word]
    for k in range(max(BEGINNINGS)):
        at = found.starts + k
        open_word &= (codes[at] != 0) & (at < end_of_row)
        total = total + np.where(open_word, codes[at] * weights[k], np.uint64(0))
        if k + 1 in BEGINNINGS:
            out.append(mix(total + weights[k + 1]))
    return np.concatenate(out), np.tile(sentence, len(out)), np.repeat(np.arange(len(per_row)), per_row)


def sentence_counts(texts: pa.Array) -> np.ndarray:
    data, offs = text_buffer(texts)
    ends = np.flatnonzero(_SENTENCE_END[data])
    return np.diff(np.searchsorted(ends, offs)) + 1


@dataclass
class ToxicityModel:
    features: np.ndarray  # ascending
    weights: np.ndarray
    bias: float

    def sentences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of every sentence to be toxic, and its row."""
        feature, sentence, row = _features(texts)
        odds = np.full(len(row), self.bias)
        if len(self.features):
            at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
            known = self.features[at] == feature
            odds += np.bincount(sentence[known], self.weights[at[known]], len(row))
        return odds, row

    def score(self, texts: pa.Array) -> np.ndarray:
        odds, row = self.sentences(texts)
        return -np.expm1(-np.bincount(row, np.logaddexp(0, odds), len(texts)))


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Learn from whole texts and their labels (1: toxic)."""
    toxic = np.asarray(toxic, bool)
    share = min(max(toxic.mean() if len(toxic) else 0.0, 1e-3), 1 - 1e-3)
    same_for_all = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(np.expm1(-np.log1p(-share)))))
    if not len(texts) or toxic.all() or not toxic.any():
        # Nothing to tell apart: every text gets the one label's share.
        return same_for_all

    def unlike(bad: np.ndarray, n: np.ndarray, least: float) -> np.ndarray:
        expected = np.maximum(n * share, 1e-9)
        return (n >= LEAST_DOCUMENTS) & ((bad - expected) ** 2 / (expected * (1 - share)) >= least)

    def parts() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        sentences, rows = 0, 0
        for block in blocks(iter([pa.record_batch([texts], names=["text"])]), "text", 1 << 20):
            feature, sentence, row = _features(block.column("text"))
            yield feature, sentence + sentences, row[sentence] + rows
            sentences, rows = sentences + len(row), rows + block.num_rows

    def once(feature: np.ndarray, row: np.ndarray) -> np.ndarray:
        return np.unique(mix(feature ^ mix(row.astype(np.uint64))), return_index=True)[1]

    # Counts in a fixed number of bins tell which few features are worth counting one by one.
    bins = np.zeros((2, 1 << BIN_BITS), np.int32)
    for feature, _, row in parts():
        some = once(feature, row)
        bin_of = (feature[some] >> np.uint64(64 - BIN_BITS)).astype(np.int64)
        for label in (0, 1):
            seen, n = np.unique(bin_of[toxic[row[some]] == label], return_counts=True)
            bins[label, seen] += n.astype(np.int32)
    promising = unlike(bins[1], bins.sum(axis=0), LEAST_CHI2 / 2)
    kept = []
    for feature, sentence, row in parts():
        some = promising[(feature >> np.uint64(64 - BIN_BITS)).astype(np.int64)]
        kept.append((feature[some], sentence[some], row[some]))
    feature, sentence, row = (np.concatenate(x) for x in zip(*kept))
    some = once(feature, row)
    seen, at = np.unique(feature[some], return_inverse=True)
    known = seen[unlike(np.bincount(at, toxic[row[some]], len(seen)), np.bincount(at, minlength=len(seen)), LEAST_CHI2)]
    if not len(known):
        return same_for_all
    at = np.minimum(np.searchsorted(known, feature), len(known) - 1)
    keep = known[at] == feature
    at, sentence, row = at[keep], sentence[keep], row[keep]
    # Sentences without a known feature all have the same odds, so they are counted, not kept.
    _, first, sentence = np.unique(sentence, return_index=True, return_inverse=True)
    row = row[first]
    plain = sentence_counts(texts) - np.bincount(row, minlength=len(toxic))
    theta = np.zeros(len(known) + 1)
    theta[-1] = np.log(share / max(1.0, (np.bincount(row, minlength=len(toxic)) + plain).mean()))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    balance = np.where(toxic, (0.5 / share) ** BALANCE, (0.5 / (1 - share)) ** BALANCE) / len(toxic)
    for step in range(1, STEPS + 1):
        odds = theta[-1] + np.bincount(sentence, theta[at], len(row))
        doubt = np.bincount(row, np.logaddexp(0, odds), len(toxic)) + plain * np.logaddexp(0, theta[-1])
        # With doubt the sum of -log(clean), the document's probability is 1 - exp(-doubt).
        slope = balance * np.where(toxic, -1 / np.expm1(np.maximum(doubt, 1e-9)), 1.0)
        chance = 0.5 * (1 + np.tanh(0.5 * odds))
        pull = slope[row] * chance
        rest = (slope * plain).sum() * 0.5 * (1 + np.tanh(0.5 * theta[-1]))
        gradient = np.append(np.bincount(at, pull[sentence], len(known)) + SHRINK * theta[:-1], pull.sum() + rest)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        theta -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-10)
    return ToxicityModel(known, theta[:-1], float(theta[-1]))


def fit_on(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text", limit: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Learn from the labelled documents, ``limit`` and FIT_BYTES at most; null labels and unlabelled documents are left out."""
    chosen = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(limit)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= FIT_TEXT_BYTES)
    # One task adds up the sizes of at most ``limit`` texts; the driver takes only those within the bound.
    upto = F.sum(F.octet_length("text")).over(Window.orderBy(F.xxhash64("id"), "id"))
    found = texts.join(F.broadcast(chosen), "id").withColumn("upto", F.coalesce(upto, F.lit(0))).where(F.col("upto") <= FIT_BYTES)
    table = found.select("text", "label").toArrow().combine_chunks()
    if not table.num_rows:
        return fit(pa.array([], pa.string()), np.zeros(0))
    return fit(table.column("text").chunk(0), table.column("label").to_numpy())


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The probability, 0 to 1, that a text is toxic. A null counts as an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return in_blocks(texts, lambda part: pa.array(model.score(part), pa.float64()))

    return score(text)


def toxic_sentences(model: ToxicityModel, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The sentences that are toxic with a probability of 0.5 or more: id, place (from 0), sentence and score."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            odds, row = model.sentences(block.column("text"))
            data, offs = text_buffer(block.column("text"))
            hot = np.flatnonzero(odds >= 0)
            if not len(hot):
                continue
            first = np.searchsorted(row, np.arange(block.num_rows))
            out = []
            for s in hot.tolist():
                r = int(row[s])
                raw = data[offs[r] : offs[r + 1]]
                ends = np.concatenate([[0], np.flatnonzero(_SENTENCE_END[raw]) + 1, [len(raw)]])
                k = s - int(first[r])
                out.append((block.column("id")[r].as_py(), k, raw[ends[k] : ends[k + 1]].tobytes().decode(), 1 / (1 + np.exp(-odds[s]))))
            yield pa.record_batch(list(zip(*out)), names=["id", "place", "sentence", "score"])

    rows = docs.selectExpr(f"cast(`{id_col}` as bigint) as id", f"`{text_col}` as text")
    return rows.mapInArrow(find, "id long, place long, sentence string, score double")


def held_out(id_col: str) -> Column:
    """A fifth of all documents, by their ids, which are kept for testing and never learnt from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each of ``documents`` is toxic, learnt from ``labels`` outside the held-out fifth."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_on(docs, labels.where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
