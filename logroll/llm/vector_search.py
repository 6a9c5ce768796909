"""Exact inner-product search that reads sorted lists without random access.

Every dimension of a block of vectors is a list of its components, largest magnitude first.  A query reads the lists
page by page, always the page that can change scores most.  What has been read of a vector is its partial score, and the
lengths of the unread rest of both vectors bound what may still come.  The most promising vectors so far set the
bar; reading stops when few others can still reach it, and these get their final scores.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logroll.sources.tables import read_table

BLOCK = 4096
QUERY_BLOCK = 512
PAGE = 128
# Shares of all pages after which a query looks who is left.
CHECKS = (0.375, 0.5, 0.625, 0.75, 0.875, 1.0)
# Reading on costs more than scoring this share of a block.
FEW = 0.125
# The largest sums that doubles hold exactly.
EXACT = 2**53
# More than the rounding errors of bounds, as a share of the product of both lengths.
ROUNDING = 1e-9


def _largest(values: np.ndarray) -> float:
    return float(np.abs(values).max(initial=0))


def _whole(values: np.ndarray) -> np.ndarray:
    return np.vectorize(int, otypes=[object])(values)


class SortedLists:
    """The components of a block of vectors as one sorted list for each dimension, cut into pages."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors, self.largest = ids, vectors, _largest(vectors)
        self.unit = vectors / (self.largest or 1)
        self.squares = (self.unit**2).sum(axis=1)
        n, width = vectors.shape
        order = np.argsort(-np.abs(self.unit), axis=0, kind="stable").T
        values = np.take_along_axis(self.unit.T, order, axis=1)
        self.pages = -(-n // PAGE)
        # The last page of a list is filled up with zeros of a row that does not exist.
        fill = ((0, 0), (0, self.pages * PAGE - n))
        self.rows = np.pad(order, fill, constant_values=n).reshape(width * self.pages, PAGE)
        self.values = np.pad(values, fill).reshape(width * self.pages, PAGE)
        self.heads = np.abs(self.values[:, 0])

    def candidates(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, float]:
        """The rows that may be among the best ``k``, and the share of all pages read to tell."""
        n, others = len(self.ids), self.ids != own_id
        if others.sum() <= k or not len(self.heads):
            return np.flatnonzero(others), 0.0
        query = query / (_largest(query) or 1)
        weights = np.repeat(query, self.pages)
        turns = np.argsort(-self.heads * np.abs(weights), kind="stable")
        slack = ROUNDING * np.sqrt(self.squares.max() * (query @ query))
        partial, seen, asked = np.zeros(n + 1), np.zeros(n + 1), np.zeros(n + 1)
        start = 0
        for share in CHECKS:
            end = math.ceil(len(turns) * share)
            pages, start = turns[start:end], end
            rows, values, weight = self.rows[pages].ravel(), self.values[pages], weights[pages][:, None]
            partial += np.bincount(rows, (values * weight).ravel(), n + 1)
            seen += np.bincount(rows, (values**2).ravel(), n + 1)
            asked += np.bincount(rows, np.broadcast_to(weight**2, values.shape).ravel(), n + 1)
            score = np.where(others, partial[:n], -np.inf)
            first = np.argpartition(-score, k - 1)[:k]
            bar = (self.unit[first] @ query).min() - slack
            rest = np.sqrt(np.maximum(self.squares - seen[:n], 0) * np.maximum(query @ query - asked[:n], 0))
            left = np.flatnonzero(score + rest + slack >= bar)
            if len(left) <= FEW * n:
                break
        return left, share

    def best(self, own_id: int, query: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """The best ``k`` as (query, vector, score), ties to the smaller id."""
        left, _ = self.candidates(own_id, query, k)
        vectors = self.vectors[left]
        if _largest(query) * self.largest * max(len(query), 1) >= EXACT:
            vectors, query = _whole(vectors), _whole(query)
        scores = vectors @ query
        return [(int(own_id), int(self.ids[left[at]]), int(scores[at])) for at in np.lexsort((self.ids[left], -scores))[:k]]


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The best ``k`` of a block for every query, as (query, vector, score), ties to the smaller id."""
    lists = SortedLists(ids, vectors)
    return [match for own_id, query in zip(query_ids, queries, strict=True) for match in lists.best(own_id, query, k)]


def _pack(rows: DataFrame, size: int) -> DataFrame:
    """Pack vectors into blocks of at most ``size``; short vectors are filled up with zeros."""

    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size).to_pydict()
                width = max(map(len, part["vector"]))
                matrix = np.zeros((len(part["id"]), width))
                for i, vector in enumerate(part["vector"]):
                    matrix[i, : len(vector)] = vector
                yield pa.RecordBatch.from_pydict({"ids": [np.array(part["id"], np.int64).tobytes()], "width": pa.array([width], pa.int32()), "vectors": [matrix.tobytes()]})

    # A task that runs again must form the same blocks, since a block's place depends on its ids.
    return rows.sortWithinPartitions("id", "vector").mapInArrow(pack, "ids binary, width int, vectors binary")


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``.

    Components become whole numbers, ``floor(scale * x)``, so that scores are exact and ties real; a tie
    goes to the smaller id.  A row never matches its own id.  Exact repeats of a row count once.  Rows
    with a null id, or whose vector is null or has a null or non-finite component, take no part;
    missing components of a shorter vector count as zero.  Returns ``query_id, rank, vec_id, score``.

    Query blocks meet vector blocks in a join of packed blocks, and each pair returns only its best ``k``.
    """
    whole = lambda df: (
        df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        .where("id is not null and v is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
        .distinct()
        .select("id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    )
    asked = _pack(whole(queries), QUERY_BLOCK).select(F.col("ids").alias("query_ids"), F.col("width").alias("query_width"), F.col("vectors").alias("queries"))
    # Blocks of both sides meet in a square grid of tasks, so each is sent to one row or column of it.
    side = math.ceil(math.sqrt(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    own, every = F.pmod(F.xxhash64("ids"), F.lit(side)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(side - 1)))
    asked = asked.withColumn("row", F.pmod(F.xxhash64("query_ids"), F.lit(side)).cast("int")).withColumn("column", every)
    stored = _pack(whole(vectors), BLOCK).withColumn("column", own).withColumn("row", every)

    def search(batches):
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                width = max(row["query_width"], row["width"])
                matrix = lambda data, own: np.pad(np.frombuffer(data).reshape(-1, own) if own else np.zeros((0, 0)), ((0, 0), (0, width - own)))
                found += best_in_block(
                    np.frombuffer(row["query_ids"], np.int64), matrix(row["queries"], row["query_width"]),
                    np.frombuffer(row["ids"], np.int64), matrix(row["vectors"], row["width"]), k,
                )
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    best = asked.join(stored, ["row", "column"]).drop("row", "column").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding")
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"))
