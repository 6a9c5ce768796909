"""Group near-duplicate documents by weighted minwise signatures of word shingles.

A document is the multiset of its runs of five words.  Its signature follows the
BagMinHash idea: every shingle owns Poisson processes over its discretised weight
(its count), every point of a process falls on a random signature component, and each
component keeps its earliest point.  Two signatures agree in a component with the
probability of the weighted Jaccard similarity.  Bands of components put like texts into
buckets.  Where a bucket also holds unlike texts, a prefix filter on the rarest shingles finds every
pair that can be similar.  The multiset overlap of the texts confirms each pair.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logroll.llm.components import connected_groups
from logroll.llm.texts import hashed_words, mix, text_udf, word_text
from logroll.session import checkpoint_root
from logroll.sources.tables import read_table

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 24, 6
# Places in the table of shingle frequencies, and texts drawn to fill it.
PLACES, DRAWN = 2**20, 10_000
# Texts that share a shingle meet in blocks of about this many from either side.
BLOCK = 1000


def shingles(texts: list, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word runs and the number of the text that each belongs to.

    A text of fewer words is one run; one without words has none.
    """
    words, counts = hashed_words(texts)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), runs)
    first = np.repeat(np.cumsum(counts) - counts, runs) + np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    last = np.repeat(np.cumsum(counts), runs)
    padded = np.append(words, np.zeros(size, np.uint64))
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        word = np.where(first + k < last, padded[first + k], np.uint64(0))
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + word + np.uint64(k + 1))
    return total, owner


def weighted(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts."""
    if not len(hashes):
        return hashes, owner, np.zeros(0, np.int64)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.flatnonzero(np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))))
    return hashes[new], owner[new], np.diff(np.append(new, len(hashes)))


def signatures(texts: list, width: int = BANDS * ROWS) -> np.ndarray:
    """The earliest point on each component, for all texts at once (infinite without words).

    The weight axis is cut into stretches [0,1), [1,2), [2,4), [4,8) and so on.  A stretch has one
    process, of a rate equal to its length, whose points carry a uniform weight level; only
    points below the shingle's count are its own.  So the work grows with the logarithm of a
    count, and a shingle that occurs more often repeats all points of one that occurs less.
    """
    hashes, owner, counts = weighted(*shingles(texts))
    earliest = np.full(len(texts) * width, np.inf)
    levels = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1
    take = np.repeat(np.arange(len(hashes)), levels)
    level = np.arange(len(take)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 2.0 ** (level - 1))
    length = np.where(level == 0, 1.0, low)
    state = mix(hashes[take] + mix(level.astype(np.uint64) + np.uint64(0xABCDEF)))
    owner, count, time = owner[take], counts[take].astype(float), np.zeros(len(take))
    unit = 1.0 / 2**53
    while len(state):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * unit) / length
        spot = mix(state ^ np.uint64(0x5851F42D4C957F2D))
        own = low + length * ((spot >> np.uint64(32)).astype(float) / 2**32) < count
        at = owner * width + ((spot & np.uint64(0xFFFFFFFF)) % np.uint64(width)).astype(np.int64)
        np.minimum.at(earliest, at[own], time[own])
        latest = earliest.reshape(-1, width).max(axis=1)
        going = time < latest[owner]
        state, owner, count, time, low, length = (x[going] for x in (state, owner, count, time, low, length))
    return earliest.reshape(-1, width)


def band_hashes(texts: list) -> np.ndarray:
    """One hash for each band of signature components."""
    parts = signatures(texts).view(np.uint64).reshape(len(texts), BANDS, ROWS)
    total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(ROWS):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return total.view(np.int64)


def describe(texts: list) -> list[dict]:
    """Checksum of the words (of the text itself if it has no word) and the bands of each text."""
    out = []
    for text, bands in zip(texts, band_hashes(texts), strict=True):
        words = b" ".join(word_text(text).split())
        key = hashlib.blake2b(words or b"\n" + (text or "").encode("utf-8", "replace"), digest_size=16).digest()
        out.append({"key": key, "bands": bands if words else []})
    return out


def overlap(one: str, other: str) -> float:
    """Weighted Jaccard similarity of the shingle multisets of two texts."""
    hashes, owner, counts = weighted(*shingles([one, other]))
    mine, its = owner == 0, owner == 1
    _, i, j = np.intersect1d(hashes[mine], hashes[its], assume_unique=True, return_indices=True)
    shared = np.minimum(counts[mine][i], counts[its][j]).sum()
    return float(shared / max(counts.sum() - shared, 1))


def _tokens(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Hashes in which the first, second and later occurrences of a shingle differ, and the text of each.

    The sets of these hashes overlap as the multisets of shingles do.
    """
    hashes, owner, counts = weighted(*shingles(texts))
    take = np.repeat(np.arange(len(hashes)), counts)
    nth = np.arange(len(take)) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(hashes[take] + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), owner[take]


def _frequencies(texts: DataFrame) -> np.ndarray:
    """How often the tokens of each place occur in the texts.

    They only order the tokens: a rough count costs time, never a pair.
    """

    def places(rows: list) -> list:
        tokens, owner = _tokens(rows)
        return np.split((tokens % np.uint64(PLACES)).astype(np.int32), np.cumsum(np.bincount(owner, minlength=len(rows)))[:-1])

    found = texts.select(F.explode(text_udf("array<int>", lambda: places)(F.col("text"))).alias("place")).groupBy("place").count().where("count > 1").toArrow()
    often = np.zeros(PLACES, np.int32)
    often[found["place"].to_numpy()] = found["count"].to_numpy()
    return often


def prefixes(texts: list, often: np.ndarray, similar: float) -> list[dict]:
    """The number of tokens of each text and its rarest ones, of which any similar text shares at least one."""
    tokens, owner = _tokens(texts)
    tokens = tokens[np.lexsort((tokens, often[tokens % np.uint64(PLACES)], owner))].view(np.int64)
    sizes = np.bincount(owner, minlength=len(texts))
    lengths = np.where(sizes > 0, sizes - np.ceil(similar * sizes - 1e-6).astype(np.int64) + 1, 0)
    return [{"size": n, "tokens": tokens[at : at + k]} for n, at, k in zip(sizes, np.cumsum(sizes) - sizes, np.minimum(lengths, sizes), strict=True)]


def _sharing(texts: DataFrame, often: np.ndarray, similar: float) -> DataFrame:
    """All pairs ``a < b`` of different groups that can be similar, with the groups' roots.

    ``texts`` has the columns ``node, root, text``.  A pair at ``similar`` or more has its first common token, in the
    order of frequency, early in both texts, and earlier still in the shorter one.  Members of the largest group
    under a token meet the other groups only, not each other, and the texts of a frequent token are dealt into blocks.
    """
    both = similar / (1 + similar)
    found = texts.select("node", "root", text_udf("struct<size: int, tokens: array<bigint>>", lambda: lambda rows: prefixes(rows, often, similar))(F.col("text")).alias("p"))
    rows = found.select("node", "root", F.col("p.size").alias("size"), F.posexplode("p.tokens").alias("at", "token"))
    rows = rows.withColumn("early", F.expr(f"size - at >= {2 * both} * size - 1e-6")).checkpoint()
    members = F.bit_xor(F.xxhash64("node")).alias("members"), F.min(F.struct("node", "at")).alias("first")
    groups = rows.groupBy("token", "root").agg(F.count("*").alias("n"), F.count_if("early").alias("early"), *members)
    lists = groups.groupBy("token").agg(
        F.sum("n").alias("n"), F.sum("early").alias("n_early"), F.max(F.struct("n", "root", "early")).alias("main"), F.bit_xor("members").alias("members"), F.min("first").alias("first"))
    # A shared passage gives many tokens with the same texts.  The first of them in the order of frequency finds their pairs.
    alike = lists.where("n > main.n and n_early > 0").groupBy("members", "n", "first.node")
    lists = alike.agg(F.min_by(F.struct("token", "n", "n_early", "main"), "first.at").alias("list")).select("list.*")
    # Side 0: early members of the other groups with all; side 1: early members of the main group with the others.
    blocks = lambda *counts: F.transform(F.array(*map(F.expr, counts)), lambda n: F.ceil(n / BLOCK).cast("int"))
    lists = lists.select("token", F.col("main.root").alias("main"), blocks("n_early - main.early", "main.early").alias("short"), blocks("n", "n - main.n").alias("long"))
    known = rows.join(lists, "token")
    sided = known.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1)))).withColumns({"short": F.expr("short[side]"), "long": F.expr("long[side]")}).where("short > 0")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = lambda name: [F.col(c).alias(f"{name}_{c}") for c in ("node", "root", "size", "at")]
    one = sided.where("early and (root = main) = (side = 1)").select("token", "side", own("short").alias("i"), every("long").alias("j"), *columns("x"))
    other = sided.where("side = 0 or root != main").select("token", "side", every("short").alias("i"), own("long").alias("j"), *columns("y"))
    near = F.expr(f"x_root != y_root and x_size <= y_size and least(x_size - x_at, y_size - y_at) >= {both} * (x_size + y_size) - 1e-6")
    met = one.join(other, ["token", "side", "i", "j"]).where(near)
    ends = F.array_sort(F.array(F.struct(F.col("x_node").alias("node"), F.col("x_root").alias("root")), F.struct(F.col("y_node").alias("node"), F.col("y_root").alias("root"))))
    met = met.select(ends.alias("e")).select(F.expr("e[0].node").alias("a"), F.expr("e[1].node").alias("b"), F.expr("e[0].root").alias("a_root"), F.expr("e[1].root").alias("b_root"))
    return met.distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, similar: float) -> DataFrame:
    """The pairs ``a, b`` with a column that says whether their texts are similar."""
    compare = text_udf("double", lambda: lambda rows: [overlap(r["x"], r["y"]) for r in rows])
    side = lambda name, text: texts.select(F.col("node").alias(name), F.col("text").alias(text))
    return (
        pairs.join(side("a", "x"), "a")
        .join(side("b", "y"), "b")
        .select("a", "b", compare(F.struct("x", "y")).alias("similarity"))
        .groupBy("a", "b")
        .agg((F.max("similarity") >= similar).alias("linked"))
    )


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", similar: float = SIMILAR) -> DataFrame:
    """Group documents whose texts are copies or near copies.

    Returns one row for each distinct non-null ``key``: ``doc_id`` and ``class_id``, the least id of its group.
    Texts with the same words are copies; texts without any word are copies
    if they are equal, null counting as empty.  Other texts are linked at a weighted Jaccard
    similarity of ``similar`` or more, and groups are the connected ones.  Rows that repeat an id count as one
    document, whose versions belong together.  Rows without an id take no part.

    Copies collapse first.  In each bucket of equal bands the members are compared with two leaders,
    so a group of any size costs linear work.  Where the members of a bucket then still belong to different groups,
    every pair of them that can be similar is compared, found by the rarest shingles that it shares.
    """
    checkpoint_root(docs.sparkSession)
    source = docs.select(F.col(key).alias("node"), F.col(text).alias("text")).where("node is not null")
    described = source.select("node", text_udf("struct<key: binary, bands: array<bigint>>", lambda: describe)(F.col("text")).alias("d"))
    described = described.select("node", "d.*").checkpoint()
    first = described.groupBy("key").agg(F.min("node").alias("first"), F.any_value("bands").alias("bands")).checkpoint()
    copies = described.select("node", "key").join(first.select("key", "first"), "key").select("node", "first").distinct()

    members = first.select(F.col("first").alias("node"), F.explode("bands").alias("bucket"))
    leaders = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    led = members.join(leaders, "bucket").checkpoint()
    pairs = led.select("node", F.explode(F.array("low", "high")).alias("other")).where("node != other")
    pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    pairs = _confirmed(pairs, source, similar).checkpoint()
    versions = copies.groupBy("node").agg(F.count("*").alias("n"), F.collect_set("first").alias("firsts")).where("n > 1")
    versions = versions.select(F.col("node").alias("a"), F.explode("firsts").alias("b"))
    roots = connected_groups(pairs.where("linked").select("a", "b").unionByName(versions))

    placed = led.select("node", "bucket").join(roots, "node", "left").select("node", "bucket", F.coalesce("root", "node").alias("root"))
    split = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    unsettled = placed.join(split, "bucket", "left_semi").select("node", "root").distinct().checkpoint()
    drawn = unsettled.sample(min(1.0, DRAWN / max(unsettled.count(), 1)), seed=3)
    often = _frequencies(source.join(drawn, "node"))
    apart = _sharing(source.join(unsettled, "node"), often, similar).join(pairs, ["a", "b"], "left_anti").checkpoint()
    more = _confirmed(apart.select("a", "b"), source, similar).where("linked")
    # Groups that a late link ties together become one.
    joined = connected_groups(apart.join(more, ["a", "b"]).select(F.col("a_root").alias("a"), F.col("b_root").alias("b")))
    return (
        copies.groupBy("node").agg(F.min("first").alias("first"))
        .join(roots.select(F.col("node").alias("first"), "root"), "first", "left")
        .select(F.col("node").alias("doc_id"), F.coalesce("root", "first").alias("group"))
        .join(joined.select(F.col("node").alias("group"), F.col("root").alias("wider")), "group", "left")
        .select("doc_id", F.coalesce("wider", "group").alias("class_id"))
    )


def near_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, base, "documents"))
