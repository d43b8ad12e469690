"""Exact top-k search by inner product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tablewise.llm.common import read

_HITS = "query_id bigint, vec_id bigint, score bigint, shard bigint"
_EXACT = 2.0 ** 53  # whole numbers up to here are exact in a double
_LONG = 2 ** 63 - 1


def _products(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows. Doubles hold them exactly while
    they stay below 2^53; beyond that Python integers do, and results outside
    the range of a long are set to its end."""
    top = np.abs(q).max(initial=0) * np.abs(c).max(initial=0) * q.shape[1]
    if top < _EXACT:
        return (q @ c.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(q) @ whole(c).T, -_LONG, _LONG).astype(np.int64)


class _Shard:
    """Candidates of one shard and one vector length, in order of their ids."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("id", kind="stable")
        ids = rows["id"].to_numpy(np.int64)
        self.matrix = np.stack(rows["v"].to_numpy())
        self.first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        self.ids, self.repeats = ids[self.first], len(self.first) < len(ids)

    def best(self, query: int, row: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates other than the query itself."""
        names, own = self.ids, np.searchsorted(self.ids, query)
        if own < len(names) and names[own] == query:
            row, names = np.delete(row, own), np.delete(names, own)
        if len(row) <= k:
            return names, row
        bar = np.partition(row, len(row) - k)[len(row) - k]
        best = np.flatnonzero(row > bar)
        best = np.concatenate([best, np.flatnonzero(row == bar)[:k - len(best)]])
        return names[best], row[best]


def _tiles(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted: the candidates of a shard, then all queries. One shard is
        held at a time, and the queries pass by in blocks."""
        number, waiting, shard = None, [], {}
        for batch in batches:
            for current, rows in batch.groupby("shard", sort=True):
                if current != number:
                    number, waiting, shard = current, [], {}
                waiting.append(rows[~rows["is_query"]])
                queries = rows[rows["is_query"]]
                if queries.empty:
                    continue
                if waiting:
                    held = pd.concat(waiting)
                    shard = {n: _Shard(same) for n, same in held.groupby(held["v"].str.len())} if len(held) else shard
                    waiting = []
                for length, same in queries.groupby(queries["v"].str.len()):
                    for at in range(0, len(same) if length in shard else 0, 256):
                        some, tile = same.iloc[at:at + 256], shard[length]
                        scores = _products(np.stack(some["v"].to_numpy()), tile.matrix)
                        if tile.repeats:
                            scores = np.maximum.reduceat(scores, tile.first, axis=1)
                        found = [tile.best(query, row, k) for query, row in zip(some["id"], scores)]
                        yield pd.DataFrame({"query_id": np.repeat(some["id"].to_numpy(), [len(f[0]) for f in found]),
                                            "vec_id": np.concatenate([f[0] for f in found]),
                                            "score": np.concatenate([f[1] for f in found]), "shard": number})
    return search


def _numbers(n: int) -> Column:
    """One row for each of 0 to n - 1."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def _best(hits: DataFrame, group: list[str], k: int) -> DataFrame:
    """The k best different ids of each group."""
    hits = hits.groupBy(*group, "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k_inner_product(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id",
                        vector_col: str = "vector", tile_rows: int = 32_768,
                        fan_in: int = 64) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where the condition
    ``is_query`` holds, the ``k`` rows of other ids with the largest inner
    product, ties to the smaller id.

    Candidates are dealt into shards of about ``tile_rows`` rows by a hash. A task
    holds one shard and lets all queries pass by in blocks, each a matrix product of
    which ``k`` rows per query are kept. So no candidate is copied, and tasks grow in
    number with the candidates. The lists are then merged ``fan_in`` shards at a
    time, so no merge grows with the number of shards. Ids are whole numbers.

    Vectors hold whole numbers. Rows with a null id, a null vector or a null,
    NaN or infinite component take no part; neither do pairs of different
    length. Repeated rows count once. An id with several different vectors is
    one result, with the best of its scores.
    """
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"),
                           F.col(vector_col).cast("array<double>").alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(~bad).distinct())
    shards = max(1, -(-rows.count() // tile_rows))
    candidates = rows.select("id", "v", F.lit(False).alias("is_query"), F.pmod(F.xxhash64("id", "v"), F.lit(shards)).alias("shard"))
    queries = rows.where("is_query").select("id", "v", "is_query", _numbers(shards).alias("shard"))
    hits = (candidates.unionByName(queries).repartition(shards, "shard").sortWithinPartitions("shard", "is_query")
            .mapInPandas(_tiles(k), _HITS))
    while shards > fan_in:
        shards = -(-shards // fan_in)
        hits = _best(hits.withColumn("shard", F.floor(F.col("shard") / fan_in)), ["query_id", "shard"], k)
    return _best(hits, ["query_id"], k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one, on components scaled
    by 256 and rounded down to whole numbers."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", F.transform(
        "embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double"))
        .otherwise(F.floor(x.cast("double") * 256).cast("double"))).alias("vector"))
    return top_k_inner_product(vectors, F.col("vec_id") % 50 == 0)
