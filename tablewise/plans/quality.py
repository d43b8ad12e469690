"""Data-quality and governance jobs over customer accounts and the lake:
completeness, contact validation, duplicates, identity linking across
source systems, masking for analysts, and lineage coverage."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import quality as Q
from tablewise.operators.lake import visible_objects
from tablewise.operators.mutate import remap_keys
from tablewise.session import checkpoint, new_folder
from tablewise.sources.files import write_snapshot
from tablewise.sources.tables import read_table

AS_OF = dt.date(2025, 1, 1)
REQUIRED = ["name", "email", "phone", "birth_date"]


def completeness_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of active accounts with all mandatory fields, against 98%."""
    return Q.completeness_rate(read_table(spark, data_dir, "shoppers"), REQUIRED, "active")


COMPLETENESS_RATE_SQL = """
WITH a AS (SELECT *, name IS NOT NULL AND email IS NOT NULL AND phone IS NOT NULL
                  AND birth_date IS NOT NULL AND address IS NOT NULL AND address.street IS NOT NULL
                  AND address.city IS NOT NULL AND address.postal_code IS NOT NULL
                  AND address.country IS NOT NULL AS ok FROM shoppers WHERE active)
SELECT COUNT(*)::BIGINT AS active_rows, COUNT(*) FILTER (WHERE ok)::BIGINT AS complete_rows,
       100.0 * COUNT(*) FILTER (WHERE ok) / NULLIF(COUNT(*), 0) AS completeness_pct,
       100.0 * COUNT(*) FILTER (WHERE ok) / NULLIF(COUNT(*), 0) >= 98 AS meets_target FROM a
"""


def validate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email syntax, verification age and address completeness per account."""
    s = Q.contact_flags(read_table(spark, data_dir, "shoppers"), AS_OF)
    return s.select("customer_id", "bad_email", "stale_verification", "incomplete_address", "valid")


CONTACT_FLAGS_SQL = """
f AS (SELECT customer_id, registration_date,
        NOT COALESCE(regexp_full_match(email, '[^@\\s]+@[^@\\s]+')
                     AND regexp_full_match(split_part(email, '@', 2), '.+\\..+'), false) AS bad_email,
        verified_at IS NULL OR verified_at < DATE '2024-01-01' AS stale_verification,
        NOT COALESCE(address IS NOT NULL AND trim(address.street) <> '' AND trim(address.city) <> ''
                     AND trim(address.postal_code) <> '' AND trim(address.country) <> '', false)
          AS incomplete_address FROM shoppers)"""

VALIDATE_CONTACTS_SQL = "WITH" + CONTACT_FLAGS_SQL + """
SELECT customer_id, bad_email, stale_verification, incomplete_address,
       NOT (bad_email OR stale_verification OR incomplete_address) AS valid FROM f
"""


def quality_audit(spark: SparkSession, data_dir: str, max_fail_pct: float = 5.0) -> DataFrame:
    """Contact-rule failure rate per registration quarter; > 5% is a breach."""
    s = Q.contact_flags(read_table(spark, data_dir, "shoppers"), AS_OF)
    q = F.concat(F.year("registration_date").cast("string"), F.lit("-Q"),
                 F.quarter("registration_date").cast("string"))
    out = s.groupBy(q.alias("quarter")).agg(F.count(F.lit(1)).alias("rows"),
                                            F.count_if(~F.col("valid")).alias("failed"))
    pct = 100.0 * F.col("failed") / F.col("rows")
    return out.select("quarter", "rows", "failed", pct.alias("fail_pct"),
                      (pct > max_fail_pct).alias("breach"))


QUALITY_AUDIT_SQL = "WITH" + CONTACT_FLAGS_SQL + """
SELECT CAST(year(registration_date) AS VARCHAR) || '-Q' || CAST(quarter(registration_date) AS VARCHAR) AS quarter,
       COUNT(*)::BIGINT AS rows,
       COUNT(*) FILTER (WHERE bad_email OR stale_verification OR incomplete_address)::BIGINT AS failed,
       100.0 * COUNT(*) FILTER (WHERE bad_email OR stale_verification OR incomplete_address) / COUNT(*) AS fail_pct,
       100.0 * COUNT(*) FILTER (WHERE bad_email OR stale_verification OR incomplete_address) / COUNT(*) > 5 AS breach
FROM f GROUP BY 1
"""


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts sharing a normalized email or an identity document."""
    s = read_table(spark, data_dir, "shoppers").select("customer_id", "email", "id_document")
    s = Q.shared_key_flag(s, "customer_id", Q.normalized_email(), "dup_email")
    s = Q.shared_key_flag(s, "customer_id", F.col("id_document"), "dup_document")
    return s.select("customer_id", "dup_email", "dup_document",
                    (F.col("dup_email") | F.col("dup_document")).alias("is_duplicate"))


FLAG_DUPLICATES_SQL = """
WITH e AS (SELECT lower(trim(email)) AS k FROM shoppers WHERE email IS NOT NULL
           GROUP BY 1 HAVING COUNT(DISTINCT customer_id) > 1),
d AS (SELECT id_document AS k FROM shoppers WHERE id_document IS NOT NULL
      GROUP BY 1 HAVING COUNT(DISTINCT customer_id) > 1)
SELECT customer_id, COALESCE(lower(trim(email)) IN (SELECT k FROM e), false) AS dup_email,
       COALESCE(id_document IN (SELECT k FROM d), false) AS dup_document,
       COALESCE(lower(trim(email)) IN (SELECT k FROM e), false)
         OR COALESCE(id_document IN (SELECT k FROM d), false) AS is_duplicate
FROM shoppers
"""


def crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id, source_system, canonical_id, group_size."""
    s = read_table(spark, data_dir, "shoppers")
    edges = Q.identity_edges(s, "customer_id", {"e": Q.normalized_email(),
                                                "d": F.col("id_document")})
    labels = Q.linked_accounts(s, edges, "customer_id")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (s.select("customer_id", "source_system").join(labels, "customer_id")
             .join(sizes, "label")
             .select("customer_id", "source_system", F.col("label").alias("canonical_id"),
                     "group_size"))


def identity_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical customer key of every account, written as a table."""
    return write_snapshot(crosswalk(spark, data_dir), new_folder(spark, "identity_crosswalk"))


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per person over the accounts of all source systems. Written as a
    table, with the accounts of people who have several beside it for review."""
    root, shoppers = new_folder(spark, "golden_customers"), read_table(spark, data_dir, "shoppers")
    people = crosswalk(spark, data_dir).select("customer_id", "canonical_id", "group_size")
    accounts = checkpoint(shoppers.join(people, "customer_id"))
    write_snapshot(accounts.where("group_size > 1"), f"{root}/review")
    fields = ["name", "email", "phone", "id_document", "birth_date", "address"]
    return write_snapshot(Q.golden_records(accounts, "canonical_id", "customer_id", "updated_at", fields), f"{root}/customers")


def rekey_orders_to_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders re-keyed to their canonical customer, as a new snapshot."""
    cw = crosswalk(spark, data_dir).select("customer_id", "canonical_id")
    orders = read_table(spark, data_dir, "book_orders").select("order_id", "customer_id")
    out = remap_keys(orders, "customer_id", cw, "customer_id", "canonical_id",
                     keep_as="old_customer_id")
    return write_snapshot(out.select("order_id", "old_customer_id", "customer_id"),
                          new_folder(spark, "orders_rekeyed"))


def _pseudonym_key(spark: SparkSession) -> str:
    key = spark.conf.get("tablewise.pseudonym.key", None)
    if not key:
        key = uuid.uuid4().hex
        spark.conf.set("tablewise.pseudonym.key", key)
    return key


def mask_sensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyst copy of the accounts: keyed pseudonyms instead of email,
    phone and identity document, the last four card digits, birth year only,
    and no name, street or postal code. The key is read from the session
    setting ``tablewise.pseudonym.key`` (a random one per session if unset)."""
    secret = spark.createDataFrame([(_pseudonym_key(spark),)], "_secret string")
    key = F.col("_secret")
    s = read_table(spark, data_dir, "shoppers").join(F.broadcast(secret))  # one row: the key stays out of the plan
    return s.select(
        "customer_id", "source_system",
        Q.pseudonym(Q.normalized_email(), key).alias("email_token"),
        Q.pseudonym(F.col("phone"), key).alias("phone_token"),
        Q.pseudonym(F.col("id_document"), key).alias("document_token"),
        F.when(F.col("card_number").isNotNull(), F.right(F.col("card_number"), F.lit(4)))
         .alias("card_last4"),
        F.year("birth_date").alias("birth_year"), F.col("address.city").alias("city"),
        F.col("address.country").alias("country"), "loyalty_tier", "registration_date", "active")


def lineage_compliance(spark: SparkSession, data_dir: str, target: float = 95.0) -> DataFrame:
    """Share of tier-one lake assets with documented lineage, against 95%."""
    assets = visible_objects(read_table(spark, data_dir, "lake_objects"))
    due = F.coalesce(F.col("metadata")["tier"] == "1", F.lit(False))
    met = due & F.coalesce(F.col("metadata")["lineage"] == "documented", F.lit(False))
    agg = assets.agg(F.count_if(due).alias("due"), F.count_if(met).alias("met"))
    pct = 100.0 * F.try_divide(F.col("met").cast("double"), F.col("due"))
    return agg.select("due", "met", pct.alias("pct"), (pct >= target).alias("meets_target"))


NEWEST_SQL = """
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY last_modified DESC,
        version_id DESC) AS rn FROM lake_objects) WHERE rn = 1)"""

LINEAGE_COMPLIANCE_SQL = "WITH" + NEWEST_SQL + """,
a AS (SELECT COALESCE(metadata['tier'] = '1', false) AS due,
             COALESCE(metadata['tier'] = '1' AND metadata['lineage'] = 'documented', false) AS met
      FROM n WHERE NOT is_delete_marker)
SELECT COUNT(*) FILTER (WHERE due)::BIGINT AS due, COUNT(*) FILTER (WHERE met)::BIGINT AS met,
       100.0 * COUNT(*) FILTER (WHERE met) / NULLIF(COUNT(*) FILTER (WHERE due), 0) AS pct,
       100.0 * COUNT(*) FILTER (WHERE met) / NULLIF(COUNT(*) FILTER (WHERE due), 0) >= 95 AS meets_target
FROM a
"""
