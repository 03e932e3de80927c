"""Interleaves the documents of several sources in proportion to target weights.

Each source's text is cut into blocks of one size.  Block i of n in a cycle is
released at (i - 1) / n of the cycle and due at i / n, and among released blocks
the one due first goes next.  At every point the text taken from a source then
differs from its target by less than one block.

A cycle holds each source's exact share of text, so that it can repeat without
drifting from the weights.  Where a share is no whole number of blocks, the
source gets one block more and all its blocks are a little smaller.  Every
document's place follows from the one cycle that is scheduled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chemsift.llm.texts import read_table

# Most blocks of full size in a cycle.
CYCLE = 1000
BLOCK_CHARS = 100_000
# Parts of a character in which shares are counted, so that rounding does not add up over many cycles.
PARTS = 4096
# Most documents that one window orders.
SLICE_ROWS = 20_000


def even_out(sources: DataFrame, power: float = 0.5) -> DataFrame:
    """(source, weight): weights that grow as a power of a source's characters."""
    return sources.select("source", F.pow(F.col("chars"), F.lit(power)).alias("weight"))


def schedule(weights: DataFrame, block_chars: int = BLOCK_CHARS, cycle: int = CYCLE) -> DataFrame:
    """(source, blocks, share, slots, turns): what each source gets in a cycle, and when.

    ``weights`` has one row for each source, with a positive weight.  A source has
    ``blocks`` blocks of together ``share`` parts of characters; ``slots`` counts
    the turns of all sources.  ``turns`` has an array for each block with the
    block's turns: from which part of the share on, and the slot.  A block has
    several turns if one that is due earlier interrupts it.

    The cycle has the length, up to ``cycle`` blocks, at which the shares are
    nearest to whole blocks.  The table of sources is small beside the documents
    and is scheduled in one row.
    """
    ordered = F.sort_array(F.collect_list(F.struct("weight", "source")), asc=False)
    one = weights.groupBy().agg(ordered.alias("s"), F.sum("weight").alias("total")).where("size(s) > 0")
    blocks = "greatest(1L, ceil(x.weight / total * {n} - 1e-9))"
    spare = f"aggregate(s, 0L, (sum, x) -> sum + {blocks.format(n='n')}) / n"
    one = one.withColumn("n", F.expr(f"array_min(transform(sequence(1, {cycle}), n -> struct({spare} AS spare, n AS n))).n"))
    one = one.withColumn("s", F.expr(f"""
        transform(s, x -> struct(x.source, {blocks.format(n='n')} AS blocks,
                                 greatest(1L, cast(round(x.weight / total * n * {block_chars * PARTS}L) AS long)) AS share))"""))
    one = one.withColumn("length", F.expr("aggregate(s, 0L, (sum, x) -> sum + x.share)"))
    one = one.withColumn("all", F.expr("aggregate(s, 0L, (sum, x) -> sum + x.blocks)"))
    # With whole blocks only, releases and dues are rounded outwards to whole blocks and nothing is interrupted.
    one = one.withColumn("grid", F.expr(f"if(all = n AND length = n * {block_chars * PARTS}L, {block_chars * PARTS}L, 1L)"))
    # The next block of every source: the n-th, from n * share / blocks on.
    waiting = """transform(s, (x, i) -> transform(array(((now.taken[i] + 1) * x.blocks - 1) div x.share), b -> struct(
        b * length div x.blocks div grid * grid AS release,
        ((b + 1) * length - 1) div x.blocks div grid * grid + grid AS due,
        i AS i, b AS block, (b + 1) * x.share div x.blocks - now.taken[i] AS left))[0])"""
    first = "array_min(transform(w, x -> struct(x.release > now.time AS early, x.due, x.i, x.block, x.left)))"
    length = """least(p.left, coalesce(array_min(transform(
        filter(w, x -> x.release > now.time AND x.due < p.due AND NOT p.early), x -> x.release)) - now.time, p.left))"""
    one = one.withColumn("turns", F.expr(f"""
        aggregate(sequence(1L, 2 * all),
                  struct(0L AS time, transform(s, x -> 0L) AS taken,
                         filter(array(struct(0 AS i, 0L AS block, 0L AS start)), x -> false) AS turns),
                  (now, step) -> if(now.time >= length, now,
                      transform(array({waiting}), w -> transform(array({first}), p -> transform(array({length}), n -> struct(
                          now.time + n AS time,
                          transform(now.taken, (t, i) -> if(i = p.i, t + n, t)) AS taken,
                          array_append(now.turns, struct(p.i AS i, p.block AS block, now.taken[p.i] AS start)) AS turns
                      ))[0])[0])[0]),
                  now -> now.turns)"""))
    # The outer form: the plain one adds a filter for empty arrays, which would run the whole schedule many times.
    turns = one.select("s", F.size("turns").cast("long").alias("slots"), F.posexplode_outer("turns").alias("slot", "x"))
    turns = turns.select(F.expr("s[x.i]").alias("s"), "slots", "x.block", F.struct("x.start", "slot").alias("turn"))
    turns = turns.groupBy("s", "slots", "block").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return turns.groupBy("s", "slots").agg(F.sort_array(F.collect_list(F.struct("block", "turns"))).alias("turns")).select(
        "s.source", "s.blocks", "s.share", "slots", "turns.turns")


def mix(docs: DataFrame, weights: DataFrame | None = None, block_chars: int = BLOCK_CHARS, cycle: int = CYCLE,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(doc_id, source, block, slot, place): every document's place in the mix.

    Sorting by slot and place gives the mix.  Each document occurs once; when a
    source runs out the others go on in proportion.  ``weights`` has one row for
    each source (source, weight); without it they are the square root of the
    source's characters.  Sources without a positive weight come last (slot is
    null).  Null sources form one source, null texts are empty, and ties and
    repeated rows keep their rows.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(source), F.lit("")).alias("source"),
                       F.coalesce(F.length(F.col(text)), F.lit(0)).cast("long").alias("chars"),
                       F.xxhash64(F.col(doc_id)).alias("place"))
    sizes = rows.groupBy("source").agg(F.sum("chars").alias("chars"))
    if weights is None:
        weights = even_out(sizes)
    weights = weights.select(F.coalesce("source", F.lit("")).alias("source"), F.col("weight").cast("double"))
    plan = schedule(weights.join(sizes.select("source"), "source", "left_semi").where("weight > 0"),
                    block_chars, cycle)
    # A range of hashes holds about SLICE_ROWS documents, so that no window grows with its source.
    ranges = -(-rows.count() // SLICE_ROWS)
    sliced = rows.withColumn("part", F.floor((F.col("place") / 2.0**64 + 0.5) * ranges))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("source", "part").agg(F.sum("chars").alias("sum")).select(
        "source", "part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "part").orderBy("place", "doc_id", "chars").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = sliced.withColumn("start", F.coalesce(F.sum("chars").over(inside), F.lit(0))).join(offsets, ["source", "part"])
    placed = placed.join(plan, "source", "left").withColumn("start", (F.col("start") + F.col("offset")) * PARTS)
    placed = placed.withColumn("round", F.expr("start div share")).withColumn("start", F.expr("start % share"))
    placed = placed.withColumn("block", F.expr("((start + 1) * blocks - 1) div share"))
    turn = "array_max(filter(element_at(turns, cast(block + 1 AS int)), x -> x.start <= start)).slot"
    return placed.select("doc_id", "source", F.expr("round * blocks + block").alias("block"),
                         F.expr(f"round * slots + {turn}").alias("slot"), "place")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's block, slot and place in the mix."""
    return mix(read_table(spark, tables_dir, "documents"))


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """The documents in the order of the mix, from the first partition to the last."""
    ids = docs.where(F.col("doc_id").isNotNull())
    order = mix(ids).groupBy("doc_id").agg(F.min(F.struct(F.col("slot").isNull(), "slot", "place")).alias("_order"))
    return docs.join(order, "doc_id", "left").orderBy(F.col("_order").asc_nulls_last()).select(docs.columns)


def with_positions(docs: DataFrame) -> DataFrame:
    """The documents in mixed order with a new column ``position``: unique, and ascending in that order.

    Files are not read back in the order of their names, so the order of rows
    alone is lost once they are written to several.  Positions have gaps.
    """
    return in_mixed_order(docs).withColumn("position", F.monotonically_increasing_id())
