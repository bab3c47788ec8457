"""Personal data in texts: patterns for what is certain, boosted trees for what only looks alike.

Patterns find e-mail and IP addresses, card numbers and phone numbers in their
exact form. Further generators propose every span that might be one, written
in some other way; these overlap and are mostly wrong. Gradient-boosted trees
judge them by their format and their surroundings. They learn from candidates
that the patterns confirm against those that they do not. Of the unconfirmed
ones, those above a threshold are redacted as well. It is set for each
generator on candidates that the trees have not seen, so that nearly all above
it are confirmed ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.tables import stored
from tierflow.llm.textbytes import in_blocks, text_buffer
from tierflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# No pattern tries a run of characters again from each of its places, so long runs take no more than their length.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Candidates in any form: numbers with blanks, numbers without, dotted numbers, and addresses that may hide their sign.
GENERATORS = {
    "number": re.compile(r"(?<![\w.])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}+"),
    "digits": re.compile(r"(?<![\w.-])[0-9](?:[./-]?[0-9]){5,}+"),
    "dotted": re.compile(r"(?<![\w.])[0-9]++(?:\.[0-9]++){2,}"),
    "address": re.compile(r"(?<!\S)[^\s@]{1,64} ?(?:@|\(at\)|\[at\]) ?[^\s@]{1,255}"),
}
#: Words before a span that tell what it is, as parts of words in several languages.
HINTS = (("tel", "phone", "call", "fax", "mobil", "appel", "llam"), ("mail", "contact", "kontakt", "write"), ("card", "visa", "iban", "account", "konto", "pay"), ("host", "server", "ip"))
_NEAR = 30

#: Thresholds lie on so many steps of the chance, so that the counts they are set by stay few for any number of candidates.
STEPS = 10_000
#: The share of candidates above a threshold that the patterns must confirm, and how many there must be at least.
CONFIRMED, LEAST_ABOVE = 0.98, 20

Span = tuple[int, int, int]  # start, kind, end


def _luhn(digits: str) -> bool:
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            done = domain.end()
            yield begin, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[Span]:
    """What the patterns find, by start, then kind. Each kind's matches are leftmost and don't overlap."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return sorted(found)


def _features(text: str, begin: int, end: int, generator: int) -> list[float]:
    """Format and surroundings of a span; not what the patterns decide by, such as a plus sign or check digits."""
    span = text[begin : min(end, begin + 300)]
    groups = [len(g) for g in re.findall("[0-9]+", span)] or [0]
    before = text[max(0, begin - _NEAR) : begin].lower()
    after = text[end : end + 1]
    return [
        generator, end - begin, sum(groups), len(groups), max(groups), min(groups), groups[0], groups[-1],
        sum(c.isalpha() for c in span), span.count("."), span.count("-"), span.count(" "), span.count("("),
        float(begin > 0 and text[begin - 1].isalnum()), float(after.isalnum()),
        *[float(any(h in before for h in hints)) for hints in HINTS],
    ]


def candidates(text: str, known: list[Span]) -> list[dict]:
    """Spans that the generators propose, and whether a known span touches them."""
    out, starts = [], np.array([a for a, _, _ in known])
    reach = np.maximum.accumulate([b for _, _, b in known]) if known else starts
    for number, (name, pattern) in enumerate(GENERATORS.items()):
        if name == "address" and "@" not in text and "at)" not in text and "at]" not in text:
            continue
        for m in pattern.finditer(text):
            at = int(np.searchsorted(starts, m.end()))
            confirmed = at > 0 and int(reach[at - 1]) > m.start()
            out.append({"generator": number, "start": m.start(), "end": m.end(), "confirmed": confirmed, "features": _features(text, m.start(), m.end(), number)})
    return out


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_CANDIDATES = pa.list_(
    pa.struct([("generator", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("confirmed", pa.bool_()), ("features", pa.list_(pa.float64()))])
)
_FOUND = "struct<base:array<struct<kind:string,start:bigint,end:bigint>>,candidates:array<struct<generator:int,start:bigint,end:bigint,confirmed:boolean,features:array<double>>>>"


def _scan(texts: pa.Array) -> pa.Array:
    data, offs = text_buffer(texts)
    # Without a digit or a sign of an address there is nothing to find.
    signs = np.concatenate([[0], np.cumsum(((data >= 0x30) & (data <= 0x39)) | (data == 0x40) | (data == 0x28) | (data == 0x5B))])[offs]
    base, proposed = [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
    for row in np.flatnonzero(np.diff(signs)).tolist():
        text = texts[row].as_py()
        known = base_spans(text)
        base[row] = [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in known]
        proposed[row] = candidates(text, known)
    return pa.StructArray.from_arrays([pa.array(base, _SPANS), pa.array(proposed, _CANDIDATES)], names=["base", "candidates"])


def scan(text: Column) -> Column:
    """The certain spans of a text as ``base``, and all that might be one as ``candidates``. Null counts as empty."""

    @F.arrow_udf(_FOUND)
    def run(texts: pa.Array) -> pa.Array:
        return in_blocks(texts, _scan)

    return run(text)


def _limits(tried: DataFrame) -> dict[int, int]:
    """For each generator, the lowest step above which nearly all candidates are confirmed, if there is one."""
    counts = tried.groupBy("generator", "step").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("confirmed")).toPandas()
    limits = {}
    for generator, rows in counts.sort_values("step", ascending=False).groupby("generator"):
        above = rows["n"].cumsum()
        good = rows["step"][(rows["confirmed"].cumsum() >= CONFIRMED * above) & (above >= LEAST_ABOVE)]
        if len(good):
            limits[int(generator)] = int(good.iloc[-1])
    return limits


def _judged(proposed: DataFrame) -> DataFrame | None:
    """The unconfirmed candidates that pass the threshold of their generator; None if there is nothing to learn from.

    Two thirds of all candidates are learnt from, the others set the thresholds.
    """
    held_out = F.pmod(F.xxhash64("doc_id", "start", "generator"), F.lit(3)) == 0
    known = proposed.select("generator", array_to_vector("features").alias("features"), F.col("confirmed").cast("double").alias("label"), held_out.alias("held_out"))
    learnt = known.where("not held_out")
    if learnt.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=1).fit(learnt)
    chance = vector_to_array("probability")[1]
    step = F.floor(chance * STEPS).alias("step")
    limits = _limits(model.transform(known.where("held_out")).select("generator", "label", step))
    limit = F.coalesce(*[F.when(F.col("generator") == g, F.lit(x)) for g, x in limits.items()], F.lit(STEPS + 1))
    rest = proposed.where("not confirmed").select("doc_id", "generator", "start", "end", array_to_vector("features").alias("features"))
    return model.transform(rest).where(step >= limit).select("doc_id", "generator", "start", "end", chance.alias("chance"))


_ADDED = "array<struct<kind:string,start:bigint,end:bigint>>"


def _best(spans: pa.Array) -> pa.Array:
    """Of candidates that overlap, the likeliest."""
    names, out = list(GENERATORS), []
    for proposed in spans.to_pylist():
        taken: list[dict] = []
        last = -1
        # Clusters of overlapping spans in turn, so that none is compared with all others.
        cluster: list[dict] = []
        for s in [*sorted(proposed, key=lambda s: (s["start"], s["end"])), None]:
            if cluster and (s is None or s["start"] >= last):
                kept: list[dict] = []
                for c in sorted(cluster, key=lambda c: (-c["chance"], c["start"], -c["end"])):
                    if all(c["end"] <= k["start"] or k["end"] <= c["start"] for k in kept):
                        kept.append(c)
                taken += sorted(kept, key=lambda c: c["start"])
                cluster = []
            if s:
                cluster.append(s)
                last = max(last, s["end"]) if len(cluster) > 1 else s["end"]
        out.append([{"kind": names[s["generator"]], "start": s["start"], "end": s["end"]} for s in taken])
    return pa.array(out, _SPANS)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data of each text: doc_id, base (what the patterns find) and added (what the trees find besides).

    Both are arrays of kind, start and end (in characters, end exclusive), by
    start. Kinds are email, ip, card and phone in ``base`` and the names of
    GENERATORS in ``added``. A null or empty text has none. Where no candidate
    or every one is confirmed, nothing is added. Ids must be unique; other
    columns are not read.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), scan(F.col(text_col)).alias("found")).select("doc_id", "found.*")
    found = stored(found, "pii")
    added = _judged(found.select("doc_id", F.explode("candidates").alias("c")).select("doc_id", "c.*"))
    none = F.array().cast(_ADDED)
    if added is None:
        return found.select("doc_id", "base", none.alias("added"))
    spans = added.groupBy("doc_id").agg(F.collect_list(F.struct("generator", "start", "end", "chance")).alias("spans"))
    spans = spans.select("doc_id", F.arrow_udf(_best, _ADDED)("spans").alias("added"))
    return found.select("doc_id", "base").join(spans, "doc_id", "left").select("doc_id", "base", F.coalesce("added", none).alias("added"))


def redact(text: Column, spans: Column, mark: str = "[redacted]") -> Column:
    """The text with each span replaced; overlapping spans become one. Null stays null."""

    @F.arrow_udf("string")
    def run(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, cuts in zip(texts.to_pylist(), found.to_pylist()):
            if value and cuts:
                parts, at = [], 0
                for s in sorted(cuts, key=lambda s: s["start"]):
                    if s["start"] >= at:
                        parts += [value[at : s["start"]], mark]
                    at = max(at, s["end"])
                value = "".join([*parts, value[at:]])
            out.append(value)
        return pa.array(out, pa.string())

    return run(text, spans)


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each of ``documents``, counted and written as kind:start:end."""
    found = personal_data(read_table(spark, folder, "documents"))
    order = ", ".join(f"'{k}'" for k in (*KINDS, *GENERATORS))

    def written(spans: str) -> Column:
        keyed = f"transform({spans}, s -> struct(s.start as start, array_position(array({order}), s.kind) as place, concat_ws(':', s.kind, s.start, s.end) as name))"
        return F.expr(f"array_join(transform(array_sort({keyed}), s -> s.name), ',')")

    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(written("base"), 256).alias("base_sha256"),
        written("concat(base, added)").alias("spans"),
    )
