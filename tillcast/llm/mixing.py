"""Mix sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.store import stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DRAWS = 64
ADDED = ["size", "source_size", "target", "copies"]


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeat: float) -> DataFrame:
    """Share the sum of all source sizes by weight, each target at most ``max_repeat`` sizes.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources take the
    weights in turn, ordered by name with null last. What a full source can't take goes
    to the others by weight: every target is ``min(cap, level * weight)`` for the one
    level at which the targets add up. Sorted by the level at which they fill, the full
    sources come first, so running sums find that level without a loop.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    cap = F.col("source_size") * F.lit(float(max_repeat))
    by_fill = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("cap", cap)
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)["level"])
        .select("source", "source_size", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target"))
    )


def _extra_copy(draw: Column, rate: Column, key: str) -> Column:
    """True with a chance equal to the fraction of ``rate``, the same on every run."""
    unit = F.shiftrightunsigned(F.xxhash64(F.col(key), F.col("size"), draw), 11) / F.lit(float(2**53))
    return unit < rate - F.floor(rate)


def plan_mix(docs: DataFrame, weights: Sequence[float] = (1.0, 2.0, 3.0), max_repeat: float = 3.0, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to every document.

    A source's repetition rate is its target over its size. Each document is taken
    floor(rate) times, plus once more by a draw hashed from its key whose chance is the
    fraction of the rate. Of ``DRAWS`` hash seeds each source uses the one whose total
    lies nearest to its target.

    Null sources form one source. Null and empty texts have size 0. Rows that repeat a
    key and size share one draw. An empty table gives an empty result. Input columns
    named like the added ones are replaced.
    """
    sized = docs.drop(*ADDED).withColumn("size", word_count(F.col(text)))
    totals = sized.groupBy(F.col(source).alias("source")).agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, max_repeat), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    plan = targets.withColumn("_rate", rate).withColumnRenamed("source", "_source")
    drawn = (
        sized.select(F.col(source).alias("_name"), F.col(key).alias("_key"), "size")
        .join(plan, F.col("_name").eqNullSafe(F.col("_source")))
        .groupBy("_source")
        .agg(*[F.sum(F.when(_extra_copy(F.lit(i), F.col("_rate"), "_key"), F.col("size")).otherwise(0)).alias(f"_{i}") for i in range(DRAWS)])
        .withColumnRenamed("_source", "_drawn")
    )
    wanted = F.col("target") - F.floor("_rate") * F.col("source_size")
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{i}") - wanted).alias("off"), F.lit(i).alias("draw")) for i in range(DRAWS)]))["draw"]
    plan = stored(
        plan.join(drawn, F.col("_source").eqNullSafe(F.col("_drawn"))).select("_source", "source_size", "target", "_rate", nearest.alias("_draw")),
        "source-rates",
    )
    copies = F.floor("_rate").cast("int") + _extra_copy(F.col("_draw"), F.col("_rate"), key).cast("int")
    return sized.join(plan, F.col(source).eqNullSafe(F.col("_source"))).withColumn("copies", copies).drop("_source", "_rate", "_draw")


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: every document as often as ``plan_mix`` takes it."""
    return plan_mix(docs, **options).where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)
