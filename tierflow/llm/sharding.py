"""Shards whose rows lie close together in several metadata columns at once.

Each column is cut into equal-sized ranges of its values, which gives every
row a cell of a small grid. Walking the grid's cells along a Hilbert curve
keeps neighbours together, so a shard, a run of the walk, covers a narrow
range of every column, and a reader that filters on any of them can skip most
files by their minimum and maximum.

Ranks are found without sorting the table in one task: cells, whose number is
fixed, are counted and added up, and rows are numbered only within small
pieces of a cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.llm.tables import stored
from tierflow.sources.tables import read_table

#: Ranges per column: 2 ** BITS.
BITS = 4
#: Pieces that each cell's rows are numbered in; a cell may hold most of the table.
PIECES = 1_024


def _with_numbers(rows: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """Id and each column as a number, c0 on, that sorts as its values do; texts by their place among all values. Null sorts first."""
    data = rows.select(F.col(id_col).alias("id"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(columns)])
    for i in range(len(columns)):
        if isinstance(data.schema[f"v{i}"].dataType, T.StringType):
            values = data.where(f"v{i} is not null").select(f"v{i}").distinct().orderBy(f"v{i}")
            # Numbers grow along the sorted values but depend on how these are dealt out, so they are given once.
            values = stored(values.select(f"v{i}", F.monotonically_increasing_id().cast("double").alias(f"c{i}")), "values")
            data = data.join(values, f"v{i}", "left").withColumn(f"c{i}", F.coalesce(f"c{i}", F.lit(-1.0)))
        else:
            value = F.col(f"v{i}")
            if isinstance(data.schema[f"v{i}"].dataType, (T.DateType, T.TimestampNTZType)):
                value = F.timestamp_diff("MICROSECOND", F.expr("timestamp_ntz'1970-01-01 00:00:00'"), value.cast("timestamp_ntz"))
            data = data.withColumn(f"c{i}", F.coalesce(value.cast("double"), F.lit(float("-inf"))))
    return data.select("id", *[f"c{i}" for i in range(len(columns))])


def hilbert_index(cells: Sequence[str], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of the grid cell given by these integer columns, by Skilling's bit transform."""
    n = len(cells)
    x0 = "array(" + ", ".join(f"cast({c} as int)" for c in cells) + ")"

    def put(x: str, *changes: tuple[str, str]) -> str:
        arms = " ".join(f"when k = {k} then {v}" for k, v in changes)
        return f"transform({x}, (v, k) -> case {arms} else v end)"

    # From the highest bit down: where a column has the bit, flip the lower bits of the first, else swap them.
    swap = "((x[0] ^ x[i]) & (q - 1))"
    turn = f"case when (x[i] & q) <> 0 then {put('x', ('0', 'x[0] ^ (q - 1)'))} when i = 0 then x else {put('x', ('0', f'x[0] ^ {swap}'), ('i', f'x[i] ^ {swap}'))} end"
    columns = f"sequence(0, {n - 1})"
    high = f"transform(sequence({bits - 1}, 1, -1), b -> shiftleft(1, b))"
    turned = f"aggregate({high}, {x0}, (y, q) -> aggregate({columns}, y, (x, i) -> {turn}))"
    # Gray code: each column takes on the changes of the one before it.
    gray = f"transform({columns}, i -> aggregate(slice(x, 1, i + 1), 0, (a, v) -> a ^ v))"
    fix = f"aggregate({high}, 0, (t, q) -> case when (g[{n - 1}] & q) <> 0 then t ^ (q - 1) else t end)"
    index = f"aggregate(sequence({bits - 1}, 0, -1), 0L, (h, b) -> aggregate(g, h, (h2, v) -> h2 * 2 + (shiftright(v, b) & 1)))"
    steps = [turned, f"transform(array({gray}), g -> transform(g, v -> v ^ {fix}))[0]", index]
    expr = f"transform(array({steps[0]}), x -> {steps[1]})[0]"
    return F.expr(f"transform(array({expr}), g -> {index})[0]")


def curve_shards(rows: DataFrame, id_col: str, columns: Sequence[str], shards: int) -> DataFrame:
    """One row per input row: id, curve (its cell's place on the curve), shard from 0 and slot, its place in the shard.

    Shards differ by one row at most. Ties within a cell go by a hash of the
    id, then the id. Nulls make a range of their own at the low end. An empty
    table gives no rows. Needs the named columns and a unique id; others may
    have any name.
    """
    data = _with_numbers(rows, id_col, columns)
    cuts = data.agg(*[F.percentile_approx(f"c{i}", [k / 2**BITS for k in range(1, 2**BITS)], 10_000).alias(f"q{i}") for i in range(len(columns))])
    cell = [F.expr(f"coalesce(size(filter(array_distinct(q{i}), q -> q < c{i})), 0)").alias(f"c{i}") for i in range(len(columns))]
    placed = (
        data.join(F.broadcast(cuts))
        .select("id", *cell)
        .select("id", hilbert_index([f"c{i}" for i in range(len(columns))]).alias("curve"), F.pmod(F.xxhash64("id"), F.lit(PIECES)).alias("piece"))
    )
    pieces = placed.groupBy("curve", "piece").agg(F.count("*").alias("n"))
    in_cell = Window.partitionBy("curve").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    # As many rows as the grid has cells, so one task can add them up.
    cells = pieces.groupBy("curve").agg(F.sum("n").alias("n"))
    before = cells.select(
        "curve",
        F.coalesce(F.sum("n").over(Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("cells_before"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    starts = pieces.join(F.broadcast(before), "curve").select(
        "curve", "piece", "total", (F.col("cells_before") + F.coalesce(F.sum("n").over(in_cell), F.lit(0))).alias("start")
    )
    rank = F.row_number().over(Window.partitionBy("curve", "piece").orderBy("id")) - 1
    ranked = placed.withColumn("rank", rank).join(starts, ["curve", "piece"]).withColumn("rank", F.col("rank") + F.col("start"))
    shard = F.expr(f"cast(rank * {shards} div total as int)")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).select("id", "curve", "shard", (F.col("rank") - first).alias("slot"))


def documents_by_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of ``documents``, each narrow in source, language and length, with equal row counts."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return (
        curve_shards(docs, "doc_id", ["source", "lang", "n_chars"], 8)
        .withColumnRenamed("id", "doc_id")
        .join(facts, "doc_id")
        .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
    )
