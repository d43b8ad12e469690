"""Removal of lines that many documents share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewise.llm.common import read, stored
from tablewise.llm.perfect_hash import PerfectHash, build

_BLANK = b" \t\n\x0b\f\r"
_INDEX = "shard bigint, sizes array<bigint>, bits binary, prints binary, counts binary, keepers binary"


def _key(line: bytes, least: int) -> bytes | None:
    """The line without outer white space and in ASCII lower case, or None if
    it has fewer than ``least`` characters."""
    line = line.strip(_BLANK)
    if len(line) < least or (len(line) < 4 * least and len(line.decode()) < least):
        return None
    return line.lower()


def _hashes(key: bytes) -> tuple[int, int]:
    """A 64-bit hash that places the line, and another that names it."""
    both = xxhash.xxh3_128_intdigest(key)
    return (both >> 64) - 2 ** 63, (both & (2 ** 64 - 1)) - 2 ** 63


def _line_hashes(least: int):
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch["doc"], batch["text"]):
                keys = {k for line in text.encode().split(b"\n") if (k := _key(line, least)) is not None}
                found.extend(map(_hashes, keys))
                ids.extend([doc] * len(keys))
            place, name = np.array(found, np.int64).reshape(-1, 2).T
            yield pd.DataFrame({"place": place, "name": name, "doc": np.array(ids, np.int64)})
    return hashes


def _keys(lines: pd.DataFrame) -> np.ndarray:
    """Both hashes of each line: lines that share one of them stay apart."""
    return lines[["place", "name"]].to_numpy(np.int64).view(np.uint64)


def _index_shard(lines: pd.DataFrame) -> pd.DataFrame:
    """One shard of the index: a perfect hash over its lines, and by its index
    the arrays of names, counts and keepers."""
    keys = _keys(lines)
    sizes, bits = build(keys)
    at = PerfectHash(sizes, bits).index(keys)
    arrays = []
    for values in (lines[c].to_numpy(np.int64) for c in ("name", "docs", "keeper")):
        array = np.empty_like(values)
        array[at] = values
        arrays.append(array.tobytes())
    return pd.DataFrame({"shard": [lines["shard"].iloc[0]], "sizes": [sizes], "bits": [bits],
                         "prints": [arrays[0]], "counts": [arrays[1]], "keepers": [arrays[2]]})


def _probe(least_docs: int):
    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted: the arrays of a shard, then the lines to look up
        there. Only the arrays of one shard are held at a time."""
        shard = None
        for batch in batches:
            asked = batch["bits"].isna().to_numpy()
            starts = np.r_[0, np.flatnonzero(~asked), len(batch)]
            for begin, end in zip(starts[:-1], starts[1:]):
                part = batch.iloc[begin:end]
                if end > begin and not asked[begin]:
                    row, part = part.iloc[0], part.iloc[1:]
                    shard = (row["shard"], PerfectHash(row["sizes"], row["bits"]), np.frombuffer(row["prints"], np.int64),
                             np.frombuffer(row["counts"], np.int64), np.frombuffer(row["keepers"], np.int64))
                if shard is None or part.empty:
                    continue
                part = part[part["shard"] == shard[0]]
                _, table, prints, counts, keepers = shard
                at = table.index(_keys(part))
                name, doc = part["name"].to_numpy(np.int64), part["doc"].to_numpy(np.int64)
                goes = (at >= 0) & (prints[at] == name) & (counts[at] >= least_docs) & (keepers[at] != doc)
                yield pd.DataFrame({"doc": doc[goes], "name": name[goes]})
    return probe


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least_chars: int = 20, least_docs: int = 3, shard_lines: int = 50_000,
                        task_lines: int = 1_000_000) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text_col``, and the columns
    ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without white space at the ends and with A-Z in lower
    case. A line of at least ``least_chars`` characters that at least
    ``least_docs`` documents hold stays only in the largest id that holds it,
    as often as it stands there. A null or empty text is one empty line.

    The repeated lines are indexed in shards of about ``shard_lines``: a minimal
    perfect hash and, by its index, a 64-bit name, a count and the keeper. A shard is
    copied for about every ``task_lines`` lines to look up there, which are dealt to
    the copies by document, so a line that most documents hold burdens no task. No
    line's text is shuffled by its key, and no list of a line's documents is built.

    Ids are whole numbers. Rows with the same id count as one document. Rows
    without an id keep all their lines and don't count.
    """
    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    lines = stored(rows.mapInPandas(_line_hashes(least_chars), "place bigint, name bigint, doc bigint").distinct(), "line-hashes")
    repeated = (lines.groupBy("place", "name")
                .agg(F.count(F.lit(1)).alias("docs"), F.max("doc").alias("keeper"))
                .where(F.col("docs") >= least_docs))
    shards = max(1, -(-repeated.count() // shard_lines))
    repeated = repeated.withColumn("shard", F.pmod(F.shiftright("place", 7), F.lit(shards)))
    copies = repeated.groupBy("shard").agg(F.ceil((F.sum("docs") + lines.count() / shards) / task_lines).alias("copies"))
    index = repeated.groupBy("shard").applyInPandas(_index_shard, _INDEX).join(copies, "shard")
    none = [F.lit(0).cast("long").alias(c) for c in ("place", "name", "doc")]  # null would turn pandas' longs to doubles
    index = index.select("*", *none, F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("part")).drop("copies")
    asked = (lines.withColumn("shard", F.pmod(F.shiftright("place", 7), F.lit(shards))).join(copies, "shard")
             .withColumn("part", F.pmod(F.xxhash64("doc"), F.col("copies"))).drop("copies"))
    dropped = (index.unionByName(asked, allowMissingColumns=True)
               .repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("bits").isNull())
               .mapInPandas(_probe(least_docs), "doc bigint, name bigint")
               .groupBy("doc").agg(F.collect_list("name").alias("_gone")))

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def without(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        out = []
        for text, names in zip(texts, gone):
            if names is None or not len(names):
                out.append((text, text.count("\n") + 1, 0))
                continue
            names, lines = set(names.tolist()), text.encode().split(b"\n")
            kept = [x for x in lines if (k := _key(x, least_chars)) is None or _hashes(k)[1] not in names]
            out.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    joined = docs.join(dropped, docs[id_col].cast("long") == dropped["doc"], "left")
    result = without(F.coalesce(docs[text_col], F.lit("")), F.col("_gone"))
    columns = [docs[c] for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    return (joined.select(*columns, result.alias("_kept"))
            .select(*[c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")],
                    F.col("_kept.text").alias(text_col), "_kept.n_lines", "_kept.n_dropped"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it has and loses, and the hash of the rest."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
