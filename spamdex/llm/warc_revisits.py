"""Resolve not-modified web captures to the response they confirm.

A crawler that is told "304 Not Modified" stores no page. Such a capture stands
for the latest earlier full response of the same address, with some of its
headers brought up to date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 response may update (RFC 9110, 15.4.5).
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")
SLICE_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """The address without scheme, ``www.``, default port, fragment and last slash, its parameters sorted."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"(?s)#.*$", ""), r"(?i)^[a-z][a-z0-9+.-]*://(www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"(?s)^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"(?s)\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def header_list(headers: Column) -> Column:
    """The headers as (name, value) sorted by name, names in lower case and each once."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("name"), e["value"].alias("value")))
    names = F.array_sort(F.array_distinct(F.transform(entries, lambda e: e["name"])))
    one = F.transform(names, lambda n: F.array_max(F.filter(entries, lambda e: e["name"] == n)))
    return F.coalesce(one, F.array().cast("array<struct<name:string,value:string>>"))


def _value(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda e: e["name"] == name), F.lit(0))["value"]


def resolve_revisits(captures: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per not-modified capture, with the full response it refers to.

    ``captures`` has record_id, url, captured_at, status, headers (a map) and
    payload_digest. Captures with status 304 are resolved; those with a status
    of 200 to 299 and a digest are full responses, except 206, which holds only a
    part of the page. Returns record_id, url_key, captured_at, outcome, refers_to,
    payload_digest and headers. Outcomes:

    * ``confirmed``: the entity tags agree or, without two of them, the dates of
      last modification do;
    * ``unchecked``: the responses share no validator to compare;
    * ``changed``: the validators differ, so the stored page is not the one meant;
    * ``missing``: there is no earlier full response.

    refers_to and payload_digest are null for the last two, and headers are then
    the capture's own. Earlier means strictly earlier; of several responses at
    one time the greatest record_id counts. Repeated rows are resolved each, and
    captures without address or time are ``missing``. To keep the captures of a
    busy address apart, they are searched by slices of time, and the last
    response of each slice is handed on to the later ones.
    """
    rows = captures.select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", "status",
        header_list(F.col("headers")).alias("headers"), "payload_digest",
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("micros"),
    ).withColumn("slice", F.floor(F.col("micros") / (slice_seconds * 1_000_000)))
    is_full = F.col("status").between(200, 299) & (F.col("status") != 206) & F.col("payload_digest").isNotNull()
    stored = F.when(is_full, F.struct("micros", "record_id", "payload_digest", "headers"))

    known = F.col("url_key").isNotNull() & F.col("micros").isNotNull()
    before = Window.partitionBy("url_key", "slice").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    near = rows.where(known).withColumn("stored", F.max(stored).over(before)).where("status = 304")
    slices = rows.where(known & is_full).groupBy("url_key", "slice").agg(F.max(stored).alias("latest"))
    needed = slices.unionByName(near.select("url_key", "slice").distinct().withColumn("latest", F.lit(None)))
    earlier = Window.partitionBy("url_key").orderBy("slice").rangeBetween(Window.unboundedPreceding, -1)
    handed = (
        needed.groupBy("url_key", "slice").agg(F.max("latest").alias("latest"))
        .select("url_key", "slice", F.max("latest").over(earlier).alias("handed"))
    )
    found = near.join(handed, ["url_key", "slice"], "left").withColumn("stored", F.coalesce("stored", "handed")).drop("handed")
    lost = rows.where(~known & (F.col("status") == 304)).withColumn("stored", F.lit(None).cast(found.schema["stored"].dataType))
    every = found.unionByName(lost)

    def weak(tag: Column) -> Column:
        return F.regexp_replace(tag, "^W/", "")

    old = F.col("stored.headers")
    same_tag = weak(_value(F.col("headers"), "etag")) == weak(_value(old, "etag"))
    same_date = _value(F.col("headers"), "last-modified") == _value(old, "last-modified")
    same = F.coalesce(same_tag, same_date)
    outcome = F.when(F.col("stored").isNull(), "missing").when(same.isNull(), "unchecked").when(same, "confirmed").otherwise("changed")
    fresh = F.filter("headers", lambda e: e["name"].isin(*UPDATED_HEADERS))
    kept = F.filter(old, lambda e: ~F.array_contains(F.transform(fresh, lambda f: f["name"]), e["name"]))
    usable = F.col("outcome").isin("confirmed", "unchecked")
    return every.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", "outcome",
        F.when(usable, F.col("stored.record_id")).alias("refers_to"),
        F.when(usable, F.col("stored.payload_digest")).alias("payload_digest"),
        F.map_from_entries(F.when(usable, F.array_sort(F.concat(kept, fresh))).otherwise(F.col("headers"))).alias("headers"),
    )
