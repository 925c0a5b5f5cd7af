"""Mix sources to target sizes with hash thresholds instead of sorting.

Every document has a fixed pseudo-random position.  A source takes whole passes over
its documents while its budget allows, and then those documents whose position lies
below a threshold.  The threshold comes from a histogram of words by source and
position: the budget ends in one bucket, and only that bucket is counted anew with
finer positions, until it holds one position.  Sizes are all that is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from promolens.llm.storage import free_name, saved, table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: The mix's words as a share of all words, and the most passes over one source.
SHARE, PASSES = 1.5, 2
#: Bits of the position that one histogram resolves, and how many there are.
STEP, BITS = 12, 60


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def position(doc_id: Column, text: Column) -> Column:
    """A document's fixed pseudo-random position in 60 bits."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - BITS)


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   passes: float = PASSES) -> DataFrame:
    """(source, source_size, target) of each source of ``sizes`` (source, size).

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words by weight.  A target stops at ``passes`` times its
    source's size; what it leaves is shared again among the others by weight.

    With r = room / weight, sources fill up in ascending order of r, so the last level
    at which a source fills follows from running sums over the table of sources.
    """
    everything = Window.partitionBy()
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(turn, F.lit(len(weights))) + 1)
    room = F.col("source_size") * F.lit(float(passes))
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    return (by_source.withColumn("weight", weight).withColumn("fills_at", room / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("left", F.col("total") - F.coalesce(F.sum(room).over(filling), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0)))
            .withColumn("level", F.col("left") / F.col("open"))
            .withColumn("full", F.col("fills_at") <= F.col("level"))
            .withColumn("rest", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("full"), room).otherwise(F.col("weight") * F.col("rest")).alias("target")))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, passes, threshold) of each source: documents are taken ``passes`` times,
    and once more if their position is below ``threshold``."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = saved(targets.select("source", whole.cast("long").alias("passes"),
                                 (F.col("target") - whole * F.col("source_size")).alias("budget"),
                                 F.lit(0).cast("long").alias("threshold")), "budgets")
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    for done in range(0, BITS, STEP):
        # Only the bucket in which the budget ends is counted, by the next bits.
        rest = BITS - done
        inside = (F.shiftright("position", rest) == F.shiftright("threshold", rest)) if done else F.lit(True)
        bucket = F.shiftright("position", rest - STEP)
        # A broadcast of one row per source is only chosen by Spark where it is small.
        counted = (sizes.join(state.select(F.col("source").alias("of"), "threshold"), same("source", "of") & inside)
                   .groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words")))
        order = Window.partitionBy("source").orderBy("bucket")
        counted = counted.withColumn("below", F.sum("words").over(order) - F.col("words"))
        reached = (counted.join(state.select(F.col("source").alias("of"), "budget"), same("source", "of"))
                   .where("below < budget").groupBy("source")
                   .agg(F.max(F.struct("bucket", "below", "words")).alias("at")).withColumnRenamed("source", "of"))
        last = done + STEP == BITS
        # The last position is taken as well when that comes nearer to the budget.
        extra = F.when(F.col("budget") - F.col("at.below") > F.col("at.words") / 2, 1).otherwise(0) if last else F.lit(0)
        state = saved(state.join(reached, same("source", "of"), "left").select(
            "source", "passes", (F.col("budget") - F.coalesce("at.below", F.lit(0))).alias("budget"),
            F.coalesce(F.shiftleft(F.col("at.bucket") + extra, rest - STEP), "threshold").alias("threshold")), "budgets")
    return state.select("source", "passes", "threshold")


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, passes: int = PASSES) -> DataFrame:
    """How often the mix takes each row: (doc_id, position, size, source_size, target, copies, taken).

    ``size`` counts the text's words, ``target`` is the words its source should give,
    ``taken`` is ``copies`` times ``size``.  Sources may miss their target by about half
    a document.  Null and blank texts have no words; a null source is a source of its
    own.  Repeated rows are taken together.  Other columns are ignored.  The choice
    depends on doc_id and text alone, so reruns agree.
    """
    sizes = saved(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                              word_count(F.col("text")).alias("size"),
                              position(F.col("doc_id"), F.col("text")).alias("position")), "sizes")
    targets = saved(source_targets(sizes, weights, share, passes), "targets")
    limits = thresholds(sizes, targets)
    plan = (targets.join(limits.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .drop("of").withColumnRenamed("source", "of"))
    copies = F.col("passes") + (F.col("position") < F.col("threshold")).cast("long")
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies)
            .select("doc_id", "position", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def take_mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, passes: int = PASSES) -> DataFrame:
    """``docs`` as the mix takes them, rows repeated or left out, all columns kept."""
    sizes = saved(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                              word_count(F.col("text")).alias("size"),
                              position(F.col("doc_id"), F.col("text")).alias("position")), "sizes")
    limits = thresholds(sizes, saved(source_targets(sizes, weights, share, passes), "targets"))
    of, times, below = (free_name(docs, n) for n in ("of", "passes", "threshold"))
    copies = F.col(times) + (position(F.col("doc_id"), F.col("text")) < F.col(below)).cast("long")
    taken = docs.join(limits.toDF(of, times, below), F.col("source").cast("string").eqNullSafe(F.col(of)))
    again = free_name(docs, "again")
    return (taken.withColumn(again, F.explode(F.array_repeat(F.lit(True), copies.cast("int"))))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(table(spark, folder, "documents"))
