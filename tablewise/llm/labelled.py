"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def bounded_sample(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows at most, chosen by a hash of the id, so that the same
    table always gives the same sample. All rows if there are no more."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) < int((1 << 30) * rows / total))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, rows: int,
                    use: Column) -> DataFrame:
    """Documents where ``use`` holds and ``labels`` has 0 or 1 in ``label_col``,
    ``rows`` at most, with the column ``label``. An id labelled both ways is
    left out. The sampled labels are few enough to broadcast."""
    votes = (labels.where(F.col(label_col).isin(0, 1)).where(use).groupBy(id_col)
             .agg(F.min(label_col).alias("label"), F.max(label_col).alias("_most"))
             .where("label = _most").drop("_most"))
    return docs.join(F.broadcast(bounded_sample(votes, id_col, rows)), id_col)
