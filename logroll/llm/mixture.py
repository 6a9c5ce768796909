"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a row of slots of about equally many words.  Slot ``i`` takes the point
``frac(i * golden ratio)``, which falls on one source's stretch of the cumulative target weights, so every part
of the mix holds every source in nearly its share.  The documents of a source stand in
shuffled order and are cut into equal blocks; the source's first slot takes its first block, and so on,
running on into the first document again after the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logroll.session import checkpoint_root
from logroll.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SLOT_WORDS = 64
MOST_SLOTS = 100_000_000
MOST_REPEATS = 3
# Fractional part of the golden ratio times 2^32: the step from one slot's point to the next.
GOLDEN = 2654435769
PART_ROWS = 4_000


def word_count(text: Column) -> Column:
    """Words between spaces, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), most: int = MOST_REPEATS) -> DataFrame:
    """Add the words that the mix should take from each source of ``source, source_size``.

    Sources weigh 1, 2, 3 and again, by code point with null last, and share all words.  No target is above ``most``
    times its source; what is over goes to the others by weight.  So all others get the
    same words for each unit of weight, which is found by going through the sources from the tightest limit.
    The windows run over one row for each source.
    """
    weights = F.array(*map(F.lit, cycle))
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").isNull(), "source")
    tight = everything.orderBy("limit", "source")
    before = tight.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("weight", F.element_at(weights, ((F.row_number().over(by_name) - 1) % len(cycle) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * most)
        .withColumn("limit", F.col("cap") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("rate", F.max(F.when(F.col("limit") * F.col("open") >= F.col("left"), F.col("left") / F.col("open"))).over(everything))
        .select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("rate")).alias("target"))
    )


def _running(rows: DataFrame, group: list[str], part: str, order: list, value: str, into: str) -> DataFrame:
    """Sum of ``value`` over the rows before, in a group that may be large.

    Parts, which follow each other in the order of ``part``, are summed first; only then
    does a window run within each part.
    """
    sums = rows.groupBy(*group, part).agg(F.sum(value).alias("in_part"))
    ahead = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*(F.col(g).alias(f"_{g}") for g in group), F.col(part).alias("_part"), F.coalesce(F.sum("in_part").over(ahead), F.lit(0)).alias("ahead"))
    within = Window.partitionBy(*group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = F.col(part) == F.col("_part")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    placed = rows.withColumn("inside", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return placed.join(sums, same).withColumn(into, F.col("ahead") + F.col("inside")).drop("ahead", "inside", "_part", *(f"_{g}" for g in group))


def schedule(goals: DataFrame, slots: int) -> DataFrame:
    """The slots of the mix: ``slot, source, turn``, where turn counts the source's slots from 0.

    A source whose stretch no point meets gets one turn in a slot that its name chooses.
    """
    spark = goals.sparkSession
    goals = goals.where(F.round("target") >= 1)
    running = Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), "source")
    ends = goals.withColumn("end", F.sum("target").over(running) / F.sum("target").over(Window.partitionBy(F.lit(0))))
    ends = ends.select("source", F.coalesce(F.lag("end").over(running), F.lit(0.0)).alias("start"), F.when(F.lead("end").over(running).isNull(), 1.0).otherwise(F.col("end")).alias("end"))
    # Points are dealt to 256 equal cells, so that a slot looks only at the sources of its cell.
    cells = ends.withColumn("cell", F.explode(F.sequence(F.floor(F.col("start") * 256), F.least(F.floor(F.col("end") * 256), F.lit(255)))))
    points = spark.range(slots).select(F.col("id").alias("slot"), (((F.col("id") % 2**32) * GOLDEN) % 2**32 / 2.0**32).alias("point"))
    met = points.withColumn("cell", F.floor(F.col("point") * 256)).join(cells, "cell").where("point >= start and point < end")
    met = met.select("slot", "source", F.floor(F.col("slot") / PART_ROWS).alias("part"), F.lit(1).alias("one"))
    met = _running(met, ["source"], "part", ["slot"], "one", "turn").select("slot", "source", "turn").checkpoint()
    seen = met.where("turn = 0").select(F.col("source").alias("_source"))
    missed = goals.join(seen, F.col("source").eqNullSafe(F.col("_source")), "left_anti")
    return met.union(missed.select(F.pmod(F.xxhash64("source"), F.lit(max(slots, 1))), "source", F.lit(0).cast("long")))


def mix_sources(docs: DataFrame, slot_words: int = SLOT_WORDS, most_slots: int = MOST_SLOTS) -> tuple[DataFrame, DataFrame]:
    """Schedule documents of ``doc_id, text, source`` into one mix.

    Returns the mix, one row for each stretch of a document in a slot (``slot, doc_id, row_key, first_word, words``), and
    the sizes, one row for each document row (``doc_id, row_key, source, size, source_size, target``).  A null text has no words and
    is never taken.  Rows that repeat each other share their ``row_key``, and ``copies`` counts them.  The order depends on the rows
    alone, so a rerun gives the same mix.

    Slots hold about ``slot_words`` words, or more where the mix would need over ``most_slots`` of them.  Every source gives
    its target to the word, in as many equal blocks as it has slots.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "source", "text").alias("row_key"))
    sized = sized.groupBy("doc_id", "source", "size", "row_key").agg(F.count("*").alias("copies")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"), F.count("*").alias("rows"))
    goals = targets(sources.select("source", "source_size")).checkpoint()
    total = goals.agg(F.sum("target")).first()[0] or 0.0
    slots = schedule(goals, round(total / max(slot_words, total / most_slots)))
    turns = slots.groupBy("source").agg(F.count("*").alias("turns"))

    # Shuffle by hash; the hash also cuts a source into parts of a bounded number of rows.
    same = F.col("source").eqNullSafe(F.col("_source"))
    parts = sources.select(F.col("source").alias("_source"), F.ceil(F.col("rows") / PART_ROWS).alias("parts"))
    rows = sized.where("size > 0").withColumn("words", F.col("size") * F.col("copies"))
    rows = rows.withColumn("draw", F.shiftrightunsigned(F.xxhash64("row_key", F.lit(17)), 11) / 2.0**53)
    rows = rows.join(parts, same).withColumn("part", F.floor(F.col("draw") * F.col("parts"))).drop("_source", "parts")
    rows = _running(rows, ["source"], "part", ["draw", "row_key"], "words", "begin")

    # The first ``longer`` blocks of a source have one word more than the others.  There is a row for each part, so that a large
    # source meets its plan in many tasks.
    wanted = F.round("target").cast("long")
    plan = goals.join(turns.withColumnRenamed("source", "_source"), same).select(
        F.col("source").alias("_source"), "source_size", wanted.alias("wanted"), F.floor(wanted / F.col("turns")).alias("short"), (wanted % F.col("turns")).alias("longer")
    )
    counted = parts.withColumnRenamed("_source", "source")
    plan = plan.join(counted, same).select(*plan.columns, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("_part"))
    begins = lambda block: block * F.col("short") + F.least(block, F.col("longer"))
    in_longer = F.col("longer") * (F.col("short") + 1)
    whole = lambda a, b: F.floor(a / b)
    block_at = lambda word: F.when(word < in_longer, whole(word, F.col("short") + 1)).otherwise(F.col("longer") + whole(word - in_longer, F.greatest("short", F.lit(1))))
    # After its last document a source begins again, in the middle of a block if need be.
    rows = rows.join(plan, same & (F.col("part") == F.col("_part"))).where(F.col("begin") < F.col("wanted"))
    rows = rows.withColumn("round", F.explode(F.sequence(F.lit(0).cast("long"), whole(F.col("wanted") - 1 - F.col("begin"), F.col("source_size")))))
    rows = rows.withColumn("begin", F.col("begin") + F.col("round") * F.col("source_size")).withColumn("end", F.least(F.col("begin") + F.col("words"), "wanted"))
    pieces = rows.withColumn("block", F.explode(F.sequence(block_at(F.col("begin")), block_at(F.col("end") - 1))))
    from_word, to_word = F.greatest("begin", begins(F.col("block"))), F.least("end", begins(F.col("block") + 1))
    pieces = pieces.select(F.col("source").alias("of"), "block", "doc_id", "row_key", (from_word - F.col("begin")).alias("first_word"), (to_word - from_word).alias("words"))
    mixed = slots.join(pieces, F.col("source").eqNullSafe(F.col("of")) & (F.col("turn") == F.col("block")))
    sizes = sized.join(goals.withColumnRenamed("source", "_source"), same).drop("_source")
    return mixed.select("slot", "doc_id", "row_key", "first_word", "words"), sizes


def mixture_report(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes from every document, beside its size and its source's target."""
    mixed, sizes = mix_sources(read_table(spark, base, "documents").select("doc_id", "text", "source"))
    taken = mixed.groupBy("row_key").agg(F.sum("words").alias("taken"))
    rows = sizes.join(taken, "row_key", "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    # Repeated rows share what is taken of them: the first ones are used up first.
    share = F.floor(F.col("taken") / F.col("copies")) + (F.col("copy") <= F.col("taken") % F.col("copies")).cast("long")
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce(share, F.lit(0)).cast("long").alias("taken"), "source")
