"""Deal documents out to shards along a Hilbert curve over their metadata.

Source, language, size and id are each cut at quantiles. The cells of that grid are ordered
along a Hilbert curve, which keeps neighbouring cells close in every dimension, and the
curve is cut into runs of equal row counts. A reader that filters on any of the dimensions
can then skip most shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.llm.common import stored

BITS = 3  # per dimension
DIMENSIONS = ["source", "lang", "size", "id_key"]
BUCKETS = 64  # parts of a cell, so that one large cell is ranked by many tasks


def curve_index(axes: str, dimensions: int, bits: int) -> Column:
    """The place on the Hilbert curve of a cell; `axes` is an SQL array of its coordinates.

    Undoes the curve's rotations from the highest bit down, Gray-encodes the axes and
    interleaves their bits.
    """
    turns = ", ".join(
        f"struct({1 << b} AS q, {i} AS i)" for b in range(bits - 1, 0, -1) for i in range(dimensions)
    )
    turned = f"""aggregate(array({turns}), {axes}, (x, s) -> if((x[s.i] & s.q) != 0,
        transform(x, (v, k) -> if(k = 0, v ^ (s.q - 1), v)),
        transform(x, (v, k) -> if(k = 0 OR k = s.i, v ^ ((x[0] ^ x[s.i]) & (s.q - 1)), v))))"""
    summed = f"""transform(array({turned}), x -> transform(x, (v, k) ->
        aggregate(slice(x, 1, k + 1), 0, (a, b) -> a ^ b)))[0]"""
    flips = " ^ ".join(
        f"if((x[{dimensions - 1}] & {1 << b}) != 0, {(1 << b) - 1}, 0)" for b in range(bits - 1, 0, -1)
    ) or "0"
    # Each flip looks at the last axis before any flip has changed its lower bits.
    places = " | ".join(
        f"shiftleft(shiftright(x[{i}] ^ f, {b}) & 1, {b * dimensions + dimensions - 1 - i})"
        for b in range(bits)
        for i in range(dimensions)
    )
    return F.expr(
        f"transform(array({summed}), x -> transform(array({flips}), f -> {places})[0])[0]"
    )


def text_quantiles(rows: DataFrame, name: str, places: list[int]) -> list[str]:
    """The texts at `places` (from 0) of a column in ascending order, every row counted.

    Spark's own percentiles don't take texts. The distinct ones are sorted into ranges, so
    that neither their number nor a frequent one burdens a single task.
    """
    held = rows.groupBy(name).agg(F.count("*").alias("held")).repartitionByRange(name)
    held = stored(held.withColumn("part", F.spark_partition_id()))
    parts = held.groupBy("part").agg(F.sum("held").alias("part_held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("part_held").over(earlier), F.lit(0)).alias("start"))
    upto = F.sum("held").over(Window.partitionBy("part").orderBy(name)) + F.col("start")
    ranked = held.join(F.broadcast(starts), "part").withColumn("upto", upto)
    wanted = F.array(*(F.lit(place).cast("bigint") for place in places))
    found = F.filter(wanted, lambda k: (k < F.col("upto")) & (k >= F.col("upto") - F.col("held")))
    return [r[name] for r in ranked.select(name, F.explode(found).alias("k")).orderBy("k").collect()]


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot, grown_shard and the curve's `cell`.

    Shard sizes differ by one row at most (law "rows"). `slot` numbers a shard's rows from
    0 in curve order. Size is the text's UTF-8 bytes plus 16; a null text has none. Null
    sources, languages and ids sort first. Repeated rows keep separate slots. Adding a
    shard deals all rows anew, so `grown_shard` is null. Other columns are ignored.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = stored(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            (F.octet_length(text) + 16).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.coalesce("source", F.lit("")).alias("source"),
            F.coalesce("lang", F.lit("")).alias("lang"),
            F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("id_key"),
        )
    )
    total = rows.count()
    steps = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    numbers = (F.percentile_approx(c, steps, 1000).alias(c) for c in ("size", "id_key"))
    cuts = rows.agg(*numbers).first().asDict()
    cuts |= {c: text_quantiles(rows, c, [int(total * step) for step in steps]) for c in ("source", "lang")}

    def coordinate(name: str) -> Column:
        """How many of the dimension's cuts lie below the value."""
        return sum(((F.col(name) > F.lit(c)).cast("int") for c in cuts[name] or []), F.lit(0))

    axes = [coordinate(name) for name in DIMENSIONS]
    packed = sum((axis * (1 << BITS * k) for k, axis in enumerate(axes)), F.lit(0))
    placed = rows.withColumn("grid", packed).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).cast("int")
    )
    coordinates = ", ".join(
        f"shiftright(grid, {BITS * k}) & {(1 << BITS) - 1}" for k in range(len(DIMENSIONS))
    )
    # At most 2^(BITS x dimensions) x BUCKETS rows, whatever the number of documents.
    parts = placed.groupBy("grid", "bucket").agg(F.count("*").alias("held"))
    parts = parts.withColumn("cell", curve_index(f"array({coordinates})", len(DIMENSIONS), BITS))
    before = Window.orderBy("cell", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "grid", "bucket", "cell", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("grid", "bucket").orderBy("doc_id", "text_crc32", "size")
    ranked = placed.withColumn("place", F.row_number().over(within) - 1).join(
        F.broadcast(starts), ["grid", "bucket"]
    )
    rank = F.col("first") + F.col("place")
    shard = F.expr(f"(first + place) * {shards} div {total or 1}")
    return ranked.withColumn("shard", shard.cast("int")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        (rank - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")).cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "cell",
    )
