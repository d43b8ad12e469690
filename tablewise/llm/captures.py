"""Web captures: resolving not-modified revisits to the response they confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablewise.llm.common import stored

# Fields of a 304 reply that do not update the stored response: they describe
# the reply's own body, which is absent, or its connection.
_OWN_FIELDS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
               "proxy-authenticate", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding",
               "upgrade")


def canonical_url(url: Column) -> Column:
    """A URL without what does not change the resource: scheme, user, ``www.``,
    default port, fragment, last slash, case of the host, and order of the query.
    Host names may stand without ``//``. What names no host, as a URN, is only
    trimmed."""
    trimmed = F.regexp_replace(url, r"^\s+|\s+$", "")
    url = F.when(trimmed.rlike(r"^[^\s/?#:@]+\.[^\s/?#:@]+(:\d+)?([/?#]|$)"), F.concat(F.lit("//"), trimmed)).otherwise(url)
    parts = lambda group: F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:[wW]{3}\.)?([^/?#:]*)(:\d*)?([^?#]*)(\?[^#]*)?", group)
    port = F.regexp_replace(parts(2), r"^:(80|443)?$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_replace(parts(4), r"^\?", ""), "&")), "&")
    located = F.concat(F.lower(parts(1)), port, F.regexp_replace(parts(3), r"/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(url.rlike(r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//"), located).otherwise(trimmed)


def _field(headers: str, name: str) -> Column:
    return F.try_element_at(F.transform(F.filter(headers, lambda h: F.lower(h["name"]) == name), lambda h: F.trim(h["value"])), F.lit(1))


def _merged(stored_: Column, reply: Column) -> Column:
    """The stored response's headers, updated by those that the reply may change."""
    dropped = F.split(F.lower(F.coalesce(F.array_join(F.transform(F.filter(
        reply, lambda h: F.lower(h["name"]) == "connection"), lambda h: h["value"]), ","), F.lit(""))), r"\s*,\s*")
    new = F.filter(reply, lambda h: ~F.lower(h["name"]).isin(*_OWN_FIELDS) & ~F.array_contains(dropped, F.lower(h["name"])))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored_, lambda h: ~F.array_contains(names, F.lower(h["name"]))), new)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Each not-modified revisit with the latest earlier full response of its URL.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``record_type``,
    ``status``, ``headers`` (an array of name and value) and ``body``. The result
    has ``record_id``, ``url``, ``captured_at``, ``outcome``, ``response_id`` and
    the restored ``status``, ``headers`` and ``body``.

    URLs are compared in canonical form. ``outcome`` is ``resolved`` if the entity
    tags agree or, if one side has none, the modification dates; ``mismatch`` if
    they do not agree; ``unverified`` if no validator stands on both sides; and
    ``missing`` if there is no earlier response. Only the first restores anything.
    Rows without an id, URL or time take no part. Of responses at one time the
    largest id counts; of records with one id, the earliest.

    Captures are dealt into ranges of URL and time, so a URL with most of them
    fills many ranges. Each range hands the last response of its last URL on to the
    ranges that begin with that URL, which takes two rows a range.
    """
    spark = records.sparkSession
    full = (F.col("record_type") == "response") & (F.col("status") == 200)
    revisit = (F.col("record_type") == "revisit") | ((F.col("record_type") == "response") & (F.col("status") == 304))
    timed = records.select(
        "record_id", canonical_url(F.col("url")).alias("key"), F.unix_micros("captured_at").alias("at"),
        F.coalesce(full, F.lit(False)).alias("full"), F.coalesce(revisit, F.lit(False)).alias("revisit")).where(
        "record_id IS NOT NULL AND key IS NOT NULL AND at IS NOT NULL AND (full OR revisit)")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(timed.repartitionByRange(ranges, "key", "at").withColumn("part", F.spark_partition_id()), "captures")
    response = F.when(F.col("full"), F.struct("at", "record_id"))
    edges = dealt.groupBy("part").agg(F.min("key").alias("first"), F.max(F.struct("key", response.alias("tail"))).alias("end"))
    passed = edges.select("part", F.inline(F.array(
        F.struct(F.col("first").alias("key"), F.lit(None).cast(edges.schema["end"].dataType["tail"].dataType).alias("tail")),
        F.struct(F.col("end.key").alias("key"), F.col("end.tail").alias("tail")))))
    ranges_before = Window.partitionBy("key").orderBy("part").rangeBetween(Window.unboundedPreceding, -1)
    carried = (passed.withColumn("carried", F.max("tail").over(ranges_before)).where("carried IS NOT NULL")
               .groupBy("part", "key").agg(F.max("carried").alias("carried")))
    earlier = Window.partitionBy("part", "key").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (dealt.withColumn("own", F.max(response).over(earlier)).where("revisit")
             .join(F.broadcast(carried), ["part", "key"], "left")
             .select("record_id", F.coalesce("own", "carried")["record_id"].alias("response_id")))
    once = lambda df: df.groupBy("record_id").agg(F.min_by(F.struct(*[c for c in df.columns if c != "record_id"]), "captured_at").alias("r"))
    revisits = once(records.where(revisit).select("record_id", "url", "captured_at", "headers"))
    responses = once(records.where(full).select("record_id", "captured_at", "status", "headers", "body"))
    pairs = (found.groupBy("record_id").agg(F.min("response_id").alias("response_id"))
             .join(revisits, "record_id").select("record_id", "response_id", "r.*")
             .join(responses.select(F.col("record_id").alias("response_id"), F.col("r").alias("base")), "response_id", "left"))
    tag = lambda headers: F.regexp_replace(_field(headers, "etag"), r"^W/", "")
    same_tag = tag("headers") == tag("base.headers")
    same_date = _field("headers", "last-modified") == _field("base.headers", "last-modified")
    agree = F.coalesce(same_tag, same_date)
    outcome = (F.when(F.col("base").isNull(), "missing").when(agree.isNull(), "unverified")
               .when(agree, "resolved").otherwise("mismatch"))
    resolved = F.col("outcome") == "resolved"
    return pairs.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", "response_id", F.when(resolved, F.col("base.status")).alias("status"),
        F.when(resolved, _merged(F.col("base.headers"), F.coalesce("headers", F.array().cast("array<struct<name:string,value:string>>")))).alias("headers"),
        F.when(resolved, F.col("base.body")).alias("body"))
