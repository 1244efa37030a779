"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate, the number of times the mix should hold it.  Among
all rates that bring each source to its target number of words, entropy
balancing picks those closest to one copy each (in relative entropy).  They
have the form ``exp(tilt * size / mean size)``, held at ``max_copies``, with
one tilt per source.  The tilts solve a convex dual problem; Newton steps find
them, each step one distributed aggregation.

Documents of one source and size are interchangeable, so everything up to the
final choice of documents runs on counts per (source, size).  Rates become
whole copies by largest remainders, and leftover words go to short documents,
so a source misses its target by half of a small document's size at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.llm.storage import durable
from lakecraft.operators.joins import broadcast_if, is_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
TOLERANCE = 1e-7
MAX_STEPS = 200
# Equal documents are told apart in this many hashed groups, so no task ranks all copies of a text.
SALTS = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = MAX_COPIES) -> DataFrame:
    """Targets for a table of ``source`` and ``source_size``.

    Sources take the ``weights`` in turn, by code point with null last, and
    share the total size by weight.  No target exceeds ``max_copies`` times its
    source; what lies above is shared again among the others.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(listed) - 1) % len(weights)
    weighted = sizes.withColumn("part", F.row_number().over(listed)).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    # Sources reach their caps in the order of cap per weight.  A source is capped if an even
    # share of what is left, once all before it are capped, would lift it above its cap.
    cap = F.col("source_size") * max_copies
    order = Window.orderBy(cap / F.col("weight"), "part")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = weighted.withColumn("level", level).withColumn("capped", level * F.col("weight") >= cap)
    shared = F.max(F.when(~F.col("capped"), F.col("level"))).over(whole)
    return levels.select("part", "source", "source_size",
                         F.when(F.col("capped"), cap.cast("double")).otherwise(shared * F.col("weight")).alias("target"))


def _rate(max_copies: int) -> Column:
    return F.least(F.lit(float(max_copies)), F.exp(F.least(F.lit(50.0), F.col("tilt") * F.col("size") / F.col("mean"))))


def solve_tilts(cells: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``part``, ``target``, ``mean`` and ``tilt`` of every source that has words.

    ``cells`` counts documents (``n``) per ``part`` and ``size``.  The words
    taken grow with the tilt, so each evaluation narrows an interval that holds
    the solution; a Newton step that would leave it is replaced by its middle.
    """
    mean = cells.groupBy("part").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
    ratio = F.log(F.col("target") / F.col("source_size"))
    high = F.log(F.lit(float(max_copies))) * F.col("mean") + 1
    state = durable(targets.where("source_size > 0").join(mean, "part").select(
        "part", "target", "mean",
        F.when(F.col("target") >= F.col("source_size") * max_copies, high).otherwise(ratio).alias("tilt"),
        F.least(F.lit(0.0), ratio * F.col("mean")).alias("low"), high.alias("high"), F.lit(False).alias("solved")))
    rate, size = _rate(max_copies), F.col("size")
    for _ in range(MAX_STEPS):
        if state.where(~F.col("solved")).isEmpty():
            return state.select("part", "target", "mean", "tilt")
        words = cells.join(F.broadcast(state), "part").groupBy("part").agg(
            F.sum(F.col("n") * size * rate).alias("words"),
            F.sum(F.when(rate < max_copies, F.col("n") * size * size / F.col("mean") * rate).otherwise(0.0)).alias("slope"))
        miss, tilt = F.col("words") - F.col("target"), F.col("tilt")
        solved = F.abs(miss) <= F.col("target") * TOLERANCE
        low = F.when(miss < 0, tilt).otherwise(F.col("low"))
        high = F.when(miss > 0, tilt).otherwise(F.col("high"))
        newton = tilt - F.try_divide(miss, F.col("slope"))
        step = F.when(newton.between(low, high), newton).otherwise((low + high) / 2)
        state = durable(state.join(words, "part").select(
            "part", "target", "mean", F.when(solved, tilt).otherwise(step).alias("tilt"), low.alias("low"),
            high.alias("high"), solved.alias("solved")))
    raise RuntimeError(f"source tilts did not converge in {MAX_STEPS} steps")


def round_rates(cells: DataFrame, tilts: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Whole ``copies`` for the documents of each (part, size) taken together."""
    expected = F.col("n") * _rate(max_copies)
    whole = cells.join(F.broadcast(tilts), "part").withColumn("copies", F.floor(expected)).withColumn(
        "rest", expected - F.col("copies"))
    source, size = Window.partitionBy("part"), F.col("size")

    free = F.col("target") - F.sum(F.col("copies") * size).over(source)
    spare = F.when(size > 0, F.col("n") * max_copies - F.col("copies")).otherwise(0)

    # One more copy for the cells with the largest rests, as long as their words fit under the target.
    running = source.orderBy(F.col("rest").desc(), size).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    taken = F.sum(F.when(spare > 0, size).otherwise(0)).over(running)
    nearly = whole.withColumn("more", ((spare > 0) & (taken <= free)).cast("int")).withColumn(
        "copies", F.col("copies") + F.col("more"))

    # What is left goes to the shortest documents, each as often as it may be taken.
    before = F.coalesce(F.sum(spare * size).over(source.orderBy(size).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    fits = F.coalesce(F.floor(F.try_divide(free - before, size)), F.lit(0))
    filled = nearly.withColumn("more", F.greatest(F.lit(0), F.least(spare, fits))).withColumn(
        "copies", F.col("copies") + F.col("more"))
    # The smallest document with copies to spare may pass the target where that ends nearer to it.
    over = F.when(spare > 0, size)
    short = filled.withColumn("short", free).withColumn("next", F.min(over).over(source))
    last = F.coalesce((over == F.col("next")) & (F.abs(F.col("next") - F.col("short")) < F.col("short")), F.lit(False))
    return short.withColumn("copies", F.col("copies") + last.cast("int")).select("part", "size", "n", "copies")


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
                weights: tuple[int, ...] = (1, 2, 3), max_copies: int = MAX_COPIES) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``key``, ``size`` (words), ``copies``,
    ``source_size`` and ``target``.  A null source is a source of its own; a
    null or empty text has size 0, adds nothing and keeps one copy.  Rows that
    repeat a key are documents of their own.  Reruns choose the same documents.
    """
    sized = durable(docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
                                F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")))
    targets = durable(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies))
    few = is_small(targets)
    numbered = sized.join(broadcast_if(targets.select("part", F.col("source").alias("of")), few),
                          F.col("source").eqNullSafe(F.col("of"))).select("key", "part", "size")
    salted = numbered.withColumn("draw", F.xxhash64("key", F.lit(5))).withColumn("salt", F.pmod("draw", F.lit(SALTS)))
    groups = salted.groupBy("part", "size", "salt").agg(F.count(F.lit(1)).alias("members"))
    cells = durable(groups.groupBy("part", "size").agg(F.sum("members").alias("n")))
    rounded = round_rates(cells, solve_tilts(cells, targets, max_copies), max_copies)
    rounded = rounded.unionByName(cells.join(targets.where("source_size = 0"), "part").select(
        "part", "size", "n", F.col("n").alias("copies")))

    # A cell's copies are dealt evenly; the documents that get one more are spread over its salts in turn.
    earlier = Window.partitionBy("part", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    quota = groups.withColumn("before", F.coalesce(F.sum("members").over(earlier), F.lit(0))).join(
        rounded, ["part", "size"]).select(
        "part", "size", "salt", F.floor(F.col("copies") / F.col("n")).alias("each"),
        (F.col("copies") % F.col("n") - F.col("before")).alias("extra"))
    rank = F.row_number().over(Window.partitionBy("part", "size", "salt").orderBy("draw", "key"))
    chosen = salted.join(quota, ["part", "size", "salt"]).withColumn(
        "copies", F.col("each") + (rank <= F.col("extra")).cast("long"))
    return chosen.join(broadcast_if(targets, few), "part").select(
        F.col("key").alias(key), "size", "copies", "source_size", "target")
