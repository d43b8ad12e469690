"""Compressing vectors to short codes with one small codebook per part."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewise.llm.common import read, stored

_LARGEST = 2 ** 26  # squared distances of up to 256 components this large fit a long


def _nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry nearest to each vector, the first of equally near ones, and its
    squared distance, all in whole numbers."""
    distance = (vectors ** 2).sum(axis=1)[:, None] - 2 * (vectors @ entries.T) + (entries ** 2).sum(axis=1)
    code = distance.argmin(axis=1)
    return code, distance[np.arange(len(code)), code]


def assign(vectors: np.ndarray, books: np.ndarray, code: np.ndarray | None = None, distance: np.ndarray | None = None,
           moved: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part and its squared distance.

    ``vectors`` is (rows, parts, width) and ``books`` (parts, entries, width).
    With the assignment to earlier books, and ``moved`` telling which entries
    changed since, a part whose entry stayed compares only the moved entries
    with the distance it has; only parts whose entry moved look at all entries.
    """
    first = code is None
    if first:
        code, distance = np.zeros((2, *vectors.shape[:2]), np.int64)
    for part, entries in enumerate(books):
        mine, best, far = vectors[:, part], code[:, part], distance[:, part]
        again = np.ones(len(mine), bool) if first else moved[part][best]
        if again.any():
            best[again], far[again] = _nearest(mine[again], entries)
        active = np.zeros(0, np.int64) if first else np.flatnonzero(moved[part])
        if len(active) and not again.all():
            stay = np.flatnonzero(~again)
            new, near = _nearest(mine[stay], entries[active])
            new = active[new]
            closer = (near < far[stay]) | ((near == far[stay]) & (new < best[stay]))
            best[stay[closer]], far[stay[closer]] = new[closer], near[closer]
    return code, distance


def _matrix(column: pd.Series, parts: int) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64).reshape(len(column), parts, -1)


def _assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None = None) -> DataFrame:
    """``rows`` with ``code`` and ``distance`` of every part for these books."""
    parts = len(books)

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                old = [] if moved is None else [_matrix(batch[c], parts)[:, :, 0].copy() for c in ("code", "distance")] + [moved]
                code, distance = assign(_matrix(batch["v"], parts), books, *old)
                yield batch.assign(code=list(code), distance=list(distance))

    kept = rows.drop("code", "distance")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    if moved is None:
        rows = kept
    return rows.mapInPandas(task, f"{schema}, code array<bigint>, distance array<bigint>").select(
        *kept.columns, "code", "distance")


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The books with every used entry replaced by the mean of its parts, rounded
    down. Each batch is summed where it lies; one row per entry is collected."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            slot = (np.stack(batch["code"].to_numpy()) + np.arange(parts) * entries).ravel()
            order = np.argsort(slot, kind="stable")
            used, first, count = np.unique(slot[order], return_index=True, return_counts=True)
            total = np.add.reduceat(_matrix(batch["v"], parts).reshape(-1, width)[order], first)
            yield pd.DataFrame({"slot": used, "count": count, "total": list(total)})

    partial = rows.select("v", "code").mapInPandas(sums, "slot bigint, count bigint, total array<bigint>")
    total = [F.sum(F.col("total")[i].cast("decimal(20,0)")).alias(f"total{i}") for i in range(width)]
    new = books.reshape(-1, width).copy()
    for row in partial.groupBy("slot").agg(F.sum("count").alias("count"), *total).collect():
        new[row["slot"]] = [int(row[f"total{i}"]) // row["count"] for i in range(width)]
    return new.reshape(books.shape)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", parts: int = 16, entries: int = 64,
             rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with the columns ``code`` (an entry's index for each part) and
    ``error`` (squared distance between the vector and its code), and the
    codebooks as an array (part, entry, position).

    Vectors of whole numbers are cut into ``parts`` equal pieces. The first books
    are the pieces of the ``entries`` vectors with the smallest ids. Each round
    assigns every piece to its nearest entry, ties to the lower index, and moves
    each entry to the mean of its pieces, rounded down. From the second round on,
    pieces whose entry stayed are compared with moved entries only.

    The books are the only thing that reaches the driver; their size depends on
    the parameters alone. Every round writes its assignment to shared storage, so
    a lost executor repeats no earlier round.

    Vectors that are null, empty, or hold a null or non-finite component are left
    out, and so are those of another length than the vector of the smallest id.
    Components beyond 2^26 count as 2^26. If ``parts`` does not divide the length,
    zeros fill up the last pieces. Repeated rows each count; an id with several
    vectors gives entries in the order of the vectors. With fewer rows than
    ``entries`` the books are shorter; without rows they are empty. An existing
    column ``code`` or ``error`` is replaced.
    """
    others = [c for c in vectors.columns if c not in ("code", "error")]
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.select(F.struct(*others).alias("row"), F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .where(F.size("v") > 0).where(~bad)
            .withColumn("v", F.transform("v", lambda x: F.greatest(F.least(x, F.lit(float(_LARGEST))), F.lit(-float(_LARGEST))).cast("long"))))
    first = rows.select("id", F.size("v").alias("n"), "v").orderBy("id", "v").limit(1).collect()
    length = first[0]["n"] if first else parts
    width = -(-length // parts)
    rows = rows.where(F.size("v") == length).withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), parts * width - length)))
    start = [r["v"] for r in rows.select("id", "v").orderBy("id", "v").limit(entries).collect()]
    books = np.array(start, np.int64).reshape(len(start), parts, width).transpose(1, 0, 2).copy()
    moved = None
    for _ in range(rounds if start else 0):
        rows = stored(_assigned(rows, books, moved), "codes")
        new = _means(rows, books)
        moved, books = (new != books).any(axis=2), new
    coded = _assigned(rows, books, moved)
    error = F.aggregate("distance", F.lit(0).cast("long"), lambda a, b: a + b)
    return coded.select("row.*", "code", error.alias("error")), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings, on components scaled by 256 and
    rounded down: each row's error, its label's total error, and a hash of the
    codebooks."""
    scaled = F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double"))
                         .otherwise(F.floor(x.cast("double") * 256).cast("double")))
    coded, books = compress(read(spark, data_dir, "embeddings").select("vec_id", "label", scaled.alias("vector")))
    coded = stored(coded.drop("vector"), "codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    digits = F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
