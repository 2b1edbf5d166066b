"""Mixing sources to target weights along a time-varying curriculum.

A source's weight changes over training time t in [0, 1] as weight * (1 + tilt * (2t - 1)).
Its integral says which share of the source's words are due by t; inverting it gives every
document the position at which its words are due. Running sums over a source are taken in
two steps, inside hash ranges of a few thousand documents and over those ranges, so that no
task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = "[^\\x20\\x09-\\x0D]+"
RANGE_ROWS = 5000
FILL_ROUNDS = 5
MOST_BROADCAST = 1_000_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float,
                   tilts: Sequence[float] = (0.0,)) -> DataFrame:
    """`sizes` (source, source_size, one row per source) with target and tilt.

    Weights and tilts repeat over the sources in code point order, null last. Targets share
    `share` of all words by weight; none exceeds `most_repeats` times its source, and what is
    cut there goes to the others by weight.
    """
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.col("_k") % len(values) + 1).cast("int"))
    by_fill = Window.orderBy("_fill", "_k")  # one row per source
    ahead = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sizes.withColumn("_k", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
              .withColumn("_w", pick(weights)).withColumn("tilt", pick(tilts))
              .withColumn("_cap", F.col("source_size") * float(most_repeats)).withColumn("_fill", F.col("_cap") / F.col("_w"))
              .withColumn("_total", F.sum("source_size").over(Window.partitionBy()) * float(share)))
    level = ((F.col("_total") - F.coalesce(F.sum("_cap").over(ahead), F.lit(0.0)))
             / F.sum("_w").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
    open_level = F.min_by(F.when(F.col("_fill") > F.col("_level"), F.col("_level")),
                          F.when(F.col("_fill") > F.col("_level"), F.struct("_fill", "_k"))).over(Window.partitionBy())
    return (ranked.withColumn("_level", level).withColumn("_open", open_level)
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_open") * F.col("_w"), "_cap")))
            .select("source", "source_size", "target", "tilt"))


def due(share, tilt):
    """Training time by which `share` of a source's words are due."""
    return 2 * share / (1 - tilt + F.sqrt(F.pow(1 - tilt, 2) + 4 * tilt * share))


def with_words_before(rows: DataFrame, size: str, *order: str) -> DataFrame:
    """`rows` with `before`, the sum of `size` over the rows ahead in the same source, by part and `order`."""
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", "part").agg(F.sum(size).alias("part_size")).select(
        "source", "part", F.coalesce(F.sum("part_size").over(ahead), F.lit(0)).alias("part_before"))
    inside = Window.partitionBy("source", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = rows.withColumn("inner", F.sum(size).over(inside) - F.col(size))
    return inner.alias("a").join(sums.alias("b"), F.expr("a.source <=> b.source and a.part <=> b.part")).select(
        "a.*", (F.col("inner") + F.col("part_before")).alias("before")).drop("inner")


def plan_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_repeats: int = 2,
             tilts: Sequence[float] = (0.5, -0.5, 0.0), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per row of `docs`, in order of first position: its id, place (a hash of id and text),
    size, source_size, target, taken and positions (training times, one per copy taken).

    Documents are taken whole, each at most `most_repeats` times. A source is taken in full as
    often as its target holds it, then in hash order while documents fit, a few times over so that
    a long document does not keep out shorter ones, then the one document closest to what is left. Reruns agree. A null text has no words, a null source is a source.
    """
    rows = (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(id_col, text_col).alias("place"),
                        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
            .withColumn("h", F.xxhash64(F.lit("order"), "place")).checkpoint())
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sources.drop("n"), weights, share, most_repeats, tilts)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(F.lit(1))
    plan = (targets.join(sources.select(F.col("source").alias("_s"), "n"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
            .withColumn("whole", F.least(whole, F.lit(most_repeats)))
            .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))).checkpoint())
    # a source may hold a third of all rows, so its one-row figures go to the rows unless there are too many sources
    small = F.broadcast if plan.count() <= MOST_BROADCAST else lambda figures: figures

    ranged = (rows.join(small(plan.select(F.col("source").alias("_s"), "n")), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
              .withColumn("part", F.floor((F.col("h") / 2.0**64 + 0.5) * F.ceil(F.col("n") / RANGE_ROWS))).drop("n"))
    inside = Window.partitionBy("source", "part").orderBy("h", "id", "size")
    placed = with_words_before(ranged.withColumn("seq", F.row_number().over(inside)), "size", "h", "id", "size")
    placed = placed.alias("a").join(small(plan).alias("b"), F.expr("a.source <=> b.source")).select(
        "a.*", "b.source_size", "b.target", "b.tilt", "b.whole", "b.rest").withColumn(
        "fits", (F.col("rest") > 0) & (F.col("size") > 0) & (F.col("before") + F.col("size") <= F.col("rest"))).checkpoint()

    chosen = placed.groupBy("source").agg(F.first("rest").alias("rest"), F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).alias("fitted")).checkpoint()
    left = placed.where("not fits and rest > 0 and size > 0").select("source", "part", "seq", "h", "size")
    later = []
    for _ in range(FILL_ROUNDS):
        # what is twice the gap or longer can no longer help, not even as the closing document
        near = (left.alias("a").join(small(chosen).alias("b"), F.expr("a.source <=> b.source")).select("a.*", "b.fitted", (F.col("rest") - F.col("fitted")).alias("gap"))
                .where("size < 2 * gap").withColumn("short", F.expr("if(size <= gap, size, 0)")))
        tried = with_words_before(near, "short", "seq").withColumn("taken", F.expr("short > 0 and before + short <= gap")).checkpoint()
        more = tried.where("taken").select("source", "part", "seq", "size", (F.col("fitted") + F.col("before")).alias("at"))
        left = tried.where("not taken").select("source", "part", "seq", "h", "size")
        if more.isEmpty():
            break
        later.append(more)
        added = more.groupBy("source").agg(F.sum("size").alias("added"))
        chosen = chosen.alias("a").join(added.alias("b"), F.expr("a.source <=> b.source"), "left").select(
            "a.source", "a.rest", (F.col("a.fitted") + F.coalesce("b.added", F.lit(0))).alias("fitted")).checkpoint()
    off = F.abs(F.col("rest") - F.col("fitted") - F.col("size"))
    last = (left.alias("a").join(small(chosen).alias("b"), F.expr("a.source <=> b.source")).select("a.*", "b.rest", "b.fitted")
            .groupBy("source").agg(F.min(F.struct(off.alias("off"), "h", "part", "seq", "size")).alias("x"), F.first("rest").alias("rest"),
                                   F.first("fitted").alias("fitted")).where("x.off < rest - fitted"))
    ends = chosen.alias("a").join(last.alias("b"), F.expr("a.source <=> b.source"), "left").select(
        "a.source", "a.fitted", F.col("b.x.part").alias("last_part"), F.col("b.x.seq").alias("last_seq"),
        F.coalesce("b.x.size", F.lit(0)).alias("last_size"))
    full = placed.alias("a").join(small(ends).alias("b"), F.expr("a.source <=> b.source")).select(
        "a.*", "b.last_size", "b.fitted", F.expr("coalesce(part = last_part and seq = last_seq, false)").alias("closes"),
        F.expr("if(fits, before, null)").alias("at"))
    if later:
        more = reduce(DataFrame.unionByName, later)
        full = full.alias("a").join(more.alias("b"), F.expr("a.source <=> b.source and a.part = b.part and a.seq = b.seq"), "left").select(
            *[f"a.{c}" for c in full.columns if c != "at"], F.coalesce("a.at", "b.at").alias("at"))
    total = F.greatest(F.lit(1), F.col("whole") * F.col("source_size") + F.col("fitted") + F.col("last_size"))
    middle = F.col("before") + F.col("size") / 2
    passes = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda k: F.when(k < F.col("whole"), (k * F.col("source_size") + middle) / total))
    extra = F.when(F.col("at").isNotNull(), (F.col("whole") * F.col("source_size") + F.col("at") + F.col("size") / 2) / total).when(F.col("closes"), 1 - F.col("size") / 2 / total)
    shares = F.array_compact(F.concat(passes, F.array(extra)))
    return (full.withColumn("positions", F.transform(shares, lambda s: due(F.least(s, F.lit(1.0)), F.col("tilt"))))
            .select(F.col("id").alias(id_col), "place", "size", "source_size", "target", (F.size("positions") * F.col("size")).alias("taken"), "positions")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "place"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **mix) -> DataFrame:
    """The rows of `docs` that the mix takes, once per copy, range-sorted by training position.

    Rows equal in id and text share their positions. Columns stay as they are.
    """
    plan = plan_mix(docs, id_col=id_col, text_col=text_col, **mix).groupBy(F.col("place").alias("_place")).agg(F.max("positions").alias("_positions"))
    keyed = docs.withColumn("_place", F.xxhash64(id_col, text_col))
    taken = keyed.join(plan, "_place").withColumn("_at", F.explode("_positions"))
    return taken.orderBy("_at", "_place").select(*[F.col(f"`{c}`") for c in docs.columns])
