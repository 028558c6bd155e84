"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a budget of words.  As many complete passes over the source
as fit into the budget come first; the rest is filled with single documents in
the order of their random keys.  A key is exponentially distributed with the
document's quality as its rate, so better documents tend to come earlier
(Efraimidis-Spirakis sampling).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from keyledger.session import stored


WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BANDS_PER_DOUBLING = 256
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_PASSES) -> DataFrame:
    """Rows (source, source_size, target) from one row (source, source_size) for each source.

    Sources in code point order, null last, take the weights in turn and share
    the size of all; none gets more than ``most`` times its own size, and what
    that leaves over goes to the others by weight.  Filling all sources to a
    common level gives the same: a source is full if its limit lies below the
    level at which the sources that are not full take up the rest.
    """
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(float(most))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("full_at", limit / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(later))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least(limit, F.col("weight") * F.col("level")).alias("target"))
    )


def random_key(id: Column, size: Column, kinds: Column) -> Column:
    """An exponentially distributed key whose rate is the share of distinct words; the same for an id on every run."""
    steps = 1 << 52
    chance = (F.pmod(F.xxhash64(F.lit("mix"), id), F.lit(steps)) + 0.5) / steps
    return -F.log(chance) * F.greatest(size, F.lit(1)) / F.greatest(kinds, F.lit(1))


def band(key: Column) -> Column:
    return F.floor(F.log2(key) * BANDS_PER_DOUBLING)


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_PASSES) -> DataFrame:
    """Rows (id, size, source_size, target, taken) for ``docs`` with ``id``, ``text`` and ``source``.

    ``size`` counts a text's words and ``taken`` the words the mix takes, a
    multiple of ``size``.  The quality of a text is the share of its words that
    are distinct.  A source's last document is taken if that brings the source
    closer to its target.  Ties between keys go to the smaller id.

    Running totals of a large source are not computed in one task: its keys fall
    into bands, whole bands are taken by their totals, and only documents of the
    band in which the budget ends are put in order.  The bands have equal width
    in the key's logarithm.  Quality only shifts that logarithm's distribution,
    so a band holds about a thousandth of a source at most, whatever its texts.
    """
    held = words(F.col("text"))
    measured = docs.select("id", "source", F.size(held).cast("long").alias("size"),
                           F.size(F.array_distinct(held)).alias("kinds"))
    key = random_key(F.col("id"), F.col("size"), F.col("kinds"))
    measured = stored(measured.select("id", "source", "size", key.alias("key")).withColumn("band", band(F.col("key"))), "mix-sizes")

    bands = stored(measured.groupBy("source", "band").agg(F.sum("size").alias("band_size")), "mix-bands")
    targets = source_targets(bands.groupBy("source").agg(F.sum("band_size").alias("source_size")), weights, most)
    in_order = Window.partitionBy("source").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(
        bands.withColumn("before", F.coalesce(F.sum("band_size").over(in_order), F.lit(0)))
        .withColumnRenamed("source", "band_source")
        .join(targets, F.col("band_source").eqNullSafe(F.col("source")))
        .withColumn("passes", passes)
        .withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size") - F.col("before"))
        .select("band_source", F.col("band").alias("own_band"), "band_size", "source_size", "target", "passes", "budget"),
        "mix-plan")
    dealt = measured.join(plan, F.col("source").eqNullSafe(F.col("band_source")) & (F.col("band") == F.col("own_band")))

    split = (F.col("budget") > 0) & (F.col("budget") < F.col("band_size"))
    ahead = Window.partitionBy("source", "band").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    fits = F.coalesce(F.sum("size").over(ahead), F.lit(0)) + F.col("size") / 2 <= F.col("budget")
    chosen = (dealt.where(~split).withColumn("extra", F.col("budget") > 0)
              .union(dealt.where(split).withColumn("extra", fits)))
    taken = (F.col("passes") + F.col("extra").cast("long")) * F.col("size")
    return chosen.select("id", "size", "source_size", "target", taken.alias("taken"))
