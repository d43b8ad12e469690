"""Data-quality rules, duplicate detection, identity linking and masking."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.columns import email_syntax_ok
from tablewise.operators.graph import connected_components
from tablewise.session import checkpoint

ADDRESS_PARTS = ["street", "city", "postal_code", "country"]


def normalized_email(c: str = "email") -> Column:
    """Email compared without surrounding white space and case."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+\z", ""))


def address_complete(col: str = "address", blank_ok: bool = True) -> Column:
    """All address parts present (and non-blank unless ``blank_ok``)."""
    a = F.col(col)
    ok = a.isNotNull()
    for p in ADDRESS_PARTS:
        part = a[p]
        ok = ok & part.isNotNull()
        if not blank_ok:
            ok = ok & (F.trim(part) != "")
    return F.coalesce(ok, F.lit(False))


def completeness_rate(df: DataFrame, required: Sequence[str], active: str,
                      target: float = 98.0) -> DataFrame:
    """Percent of active rows with every mandatory field present."""
    rows = df.where(F.col(active))
    complete = address_complete()
    for c in required:
        complete = complete & F.col(c).isNotNull()
    agg = rows.agg(F.count(F.lit(1)).alias("active_rows"),
                   F.count_if(complete).alias("complete_rows"))
    pct = 100.0 * F.try_divide(F.col("complete_rows").cast("double"), F.col("active_rows"))
    return agg.select("active_rows", "complete_rows", pct.alias("completeness_pct"),
                      (pct >= target).alias("meets_target"))


def contact_flags(df: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """bad_email, stale_verification, incomplete_address and valid."""
    cutoff = F.add_months(F.lit(as_of), -months)
    bad = ~F.coalesce(email_syntax_ok("email"), F.lit(False))
    stale = F.col("verified_at").isNull() | (F.col("verified_at") < cutoff)
    incomplete = ~address_complete(blank_ok=False)
    return (df.withColumn("bad_email", bad).withColumn("stale_verification", stale)
              .withColumn("incomplete_address", incomplete)
              .withColumn("valid", ~(F.col("bad_email") | F.col("stale_verification")
                                     | F.col("incomplete_address"))))


def shared_key_flag(df: DataFrame, id_col: str, key: Column, name: str) -> DataFrame:
    """``name`` is true when another ``id_col`` holds the same non-null key.
    Keys are counted with partial aggregation, so a key shared by a large
    share of rows is combined map-side."""
    k = df.select(id_col, key.alias("_k")).where(F.col("_k").isNotNull()).distinct()
    shared = (k.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
               .select("_k"))
    flagged = k.join(shared, "_k", "left_semi").select(id_col).distinct() \
               .withColumn(name, F.lit(True))
    return (df.join(flagged, id_col, "left")
              .withColumn(name, F.coalesce(F.col(name), F.lit(False))))


def identity_edges(df: DataFrame, id_col: str, keys: dict[str, Column]) -> DataFrame:
    """(id, node) pairs linking each account to each non-null identifier."""
    parts = [df.select(id_col, F.concat(F.lit(tag + ":"), expr).alias("node"))
             for tag, expr in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("node").isNotNull()).distinct()


def linked_accounts(ids: DataFrame, edges: DataFrame, id_col: str) -> DataFrame:
    """``(id, label)``: the smallest id of each group of accounts linked through
    shared identifiers, over chains of any length.

    Every account is linked to the smallest one with the same identifier, so an
    identifier shared by many accounts costs one link each, not one per pair.
    """
    edges = checkpoint(edges)
    least = edges.groupBy("node").agg(F.min(id_col).alias("_least"))
    found = connected_components(edges.join(least, "node"), id_col, "_least")
    return (ids.select(id_col).distinct().join(found, F.col(id_col) == F.col("node"), "left")
               .select(id_col, F.coalesce("component", id_col).alias("label")))


def golden_records(accounts: DataFrame, group: str, id_col: str, updated: str, fields: list[str]) -> DataFrame:
    """One record per ``group`` of accounts: each field is taken from the account
    updated last (ties to the greater id) among those that have a value there, so a
    record may combine several accounts. NULL, and text of white space only, are no
    value. ``accounts`` is the size of the group, which is combined map-side."""
    text = {f.name for f in accounts.schema.fields if f.dataType.simpleString() == "string"}
    newest = F.struct(updated, id_col)
    known = lambda c: F.col(c).rlike(r"\S") if c in text else F.col(c).isNotNull()
    return accounts.groupBy(group).agg(
        F.count(F.lit(1)).alias("accounts"), *[F.max_by(c, F.when(known(c), newest)).alias(c) for c in fields])


def pseudonym(c: Column, key: Column) -> Column:
    """One-way keyed token: SHA-256 over the secret key and the value. Equal
    inputs give equal tokens; NULL stays NULL. The key comes as a column of the
    data, since plans and event logs show literals."""
    return F.when(c.isNotNull(), F.sha2(F.concat(key, F.lit("\0"), c.cast("string")), 256))
