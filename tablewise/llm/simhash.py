"""Near-duplicate documents by 64-bit SimHash fingerprints."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablewise.llm.common import read, stored
from tablewise.operators.graph import connected_components

_UPPER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_SEGMENTS, _WIDTH, _MOST = 8, 8, 2


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text``, repeats included;
    zero without words."""
    words = _WORD.findall((text or "").encode().translate(_UPPER))
    if not words:
        return 0
    digest = xxhash.xxh64_digest
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.frombuffer(b"".join([digest(b" ".join(run), 42) for run in runs]), np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(hashes[:, i], minlength=256) @ _BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def _turned(x: Column, segment: int) -> Column:
    """The ring of segments, read from ``segment`` on."""
    by = segment * _WIDTH
    return x if by == 0 else F.shiftleft(x, by).bitwiseOR(F.shiftrightunsigned(x, 64 - by))


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints in the column ``print`` that
    differ in at most two bits.

    The 64 bits form a ring of eight segments. If two fingerprints differ in
    two bits or fewer, then from some segment on every chain of n segments
    differs in at most n * 2 / 8 bits: chains of up to three segments are equal,
    and chains of four to seven differ in one bit at most. The join key is a
    chain of four segments, 32 bits; one side also tries each single change in
    the fourth segment. Longer chains are checked before all 64 bits are. Every
    fingerprint makes the same number of keys, and none is left out. Spark takes
    the rows that are made here for as few as the fingerprints, so it is told
    to sort and merge them rather than to broadcast them through the driver.
    """
    starts = F.explode(F.array(*[
        F.struct(F.lit(i).alias("start"), _turned(F.col("print"), i).alias("ring")) for i in range(_SEGMENTS)]))
    rings = prints.select("print", starts.alias("_s")).select("print", "_s.*")
    held = rings.select(F.col("print").alias("b"), "start", F.col("ring").alias("b_ring"),
                        F.shiftrightunsigned("ring", 32).alias("chain"))
    change = F.explode(F.array(*[F.lit(x).cast("long") for x in (0, *(1 << i for i in range(_WIDTH)))]))
    asked = (rings.select(F.col("print").alias("a"), "start", F.col("ring").alias("a_ring"), change.alias("_c"))
             .withColumn("chain", F.shiftrightunsigned("a_ring", 32).bitwiseXOR(F.col("_c"))).drop("_c"))
    apart = F.col("a_ring").bitwiseXOR(F.col("b_ring"))
    within = F.col("a") < F.col("b")
    for n in range(5, _SEGMENTS + 1):
        differing = F.bit_count(F.shiftrightunsigned(apart, 64 - n * _WIDTH) if n < _SEGMENTS else apart)
        within = within & (differing <= n * _MOST // _SEGMENTS)
    same = (asked["start"] == held["start"]) & (asked["chain"] == held["chain"])
    return asked.join(held.hint("merge"), same & within).select("a", "b")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """For each row its id, fingerprint, hash of the text, group (``part``) and the
    group's smallest id."""
    udf = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64"), "long")
    prints = stored(docs.select(
        F.col(id_col).alias("doc_id"), udf(F.col(text_col)).alias("print"), F.xxhash64(text_col).alias("body")), "fingerprints")
    unique = stored(prints.groupBy("print").agg(F.min("doc_id").alias("least")), "fingerprint-groups")
    parts = connected_components(near_fingerprints(unique), "a", "b")
    unique = unique.join(parts, unique["print"] == parts["node"], "left").select(
        F.col("print"), "least", F.coalesce("component", "print").alias("part"))
    least = unique.groupBy("part").agg(F.min("least").alias("component_id"))
    groups = stored(unique.select("print", "part").join(least, "part").select("print", "part", "component_id"), "groups")
    return prints.join(groups, "print")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row for each row of ``docs``.

    Documents whose fingerprints differ in at most two bits are linked, and
    ``component_id`` is the smallest id that links lead to, the own one
    included. Copies share one fingerprint and are compared once. Texts that are
    null or without words have the fingerprint zero. Rows without an id are
    linked like others but name no group; a group of such rows has none.
    """
    return _grouped(docs, id_col, text_col, shingle).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group, once. Rows
    that share an id but are in different groups each count for their own. Rows
    without an id stay."""
    stays = (_grouped(docs, id_col, text_col).where("doc_id = component_id").groupBy("part", "doc_id")
             .agg(F.min("body").alias("_body")).select(F.col("doc_id").alias("_stays"), "_body"))
    body = F.xxhash64(text_col)
    known = docs.where(F.col(id_col).isNotNull()).join(stays, (F.col(id_col) == F.col("_stays")) & (body == F.col("_body")), "left_semi")
    once = known.withColumn("_body", body).dropDuplicates([id_col, "_body"]).drop("_body")
    return once.union(docs.where(F.col(id_col).isNull()))
