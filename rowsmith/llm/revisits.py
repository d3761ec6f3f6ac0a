"""Not-modified captures of a web archive, resolved to the response that they confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a not-modified answer may update in the stored response.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """A URL without scheme, "www.", default port and fragment, its host in lower case and its path at least "/"."""
    rest = F.regexp_replace(F.regexp_replace(url, "(?s)#.*", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_extract(rest, r"(?s)^[^/?]*(.*)", 1)
    return F.concat(host, F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)))


def _header(name: str) -> Column:
    """A header's value, its name in any case; null if there is none."""
    return F.get(F.map_values(F.map_filter("headers", lambda k, v: F.lower(k) == name)), F.lit(0))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit record the body and headers of the response that it stands for.

    `records` has record_id (unique), url, captured_at, kind ("response" or "revisit"),
    status, headers (a map) and payload. A revisit refers to the latest response of status
    200 with the same canonical URL that was captured before it, at one instant the one of
    the largest record_id. Their ETags must agree, weak or strong; where one side has none,
    their Last-Modified dates.

    Returns a row for each revisit: record_id, url, captured_at, refers_to, outcome, headers
    and payload. The outcome is "resolved", "changed" (validators differ or are missing; only
    refers_to is given) or "missing" (no earlier response, or a null URL or time). Merged
    headers are those of the response with the permitted ones of the revisit in their place.
    """
    full = F.expr("kind = 'response' and status = 200")
    events = records.where(full | (F.col("kind") == "revisit")).select(
        "record_id", canonical_url(F.col("url")).alias("page"), F.unix_micros("captured_at").alias("at"), full.alias("full"),
        F.regexp_replace(_header("etag"), "^W/", "").alias("etag"), _header("last-modified").alias("modified"),
    ).where("page is not null and at is not null")
    response = F.when(F.col("full"), F.struct("at", "record_id", "etag", "modified"))
    events = events.withColumn("response", response).withColumn("hour", F.expr("at div 3600000000"))
    # A page may hold a large share of all captures, so only an hour of it is sorted at a time;
    # what came before the hour follows from one row for each hour.
    within = Window.partitionBy("page", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("page", "hour").agg(F.max("response").alias("last")).select("page", "hour", F.max("last").over(before).alias("earlier"))
    asked = events.withColumn("same_hour", F.max("response").over(within)).where("not full").join(hours, ["page", "hour"])
    found = F.coalesce("same_hour", "earlier")
    agree = F.coalesce(F.col("etag") == found["etag"], F.col("modified") == found["modified"], F.lit(False))
    referred = asked.select("record_id", found["record_id"].alias("refers_to"), agree.alias("agree"))

    revisits = records.where("kind = 'revisit'").select("record_id", "url", "captured_at", F.col("headers").alias("sent")).join(referred, "record_id", "left")
    bodies = records.where(full).select(F.col("record_id").alias("refers_to"), F.lit(True).alias("agree"), F.col("headers").alias("stored"), "payload")
    update = F.map_filter("sent", lambda k, v: F.lower(k).isin(*PERMITTED_HEADERS))
    names = F.transform(F.map_keys(update), lambda k: F.lower(k))
    kept = F.map_filter("stored", lambda k, v: ~F.array_contains(names, F.lower(k)))
    outcome = F.when(F.col("refers_to").isNull(), "missing").when(F.col("agree"), "resolved").otherwise("changed")
    return revisits.join(bodies, ["refers_to", "agree"], "left").select(
        "record_id", "url", "captured_at", "refers_to", outcome.alias("outcome"), F.coalesce(F.map_concat(kept, update), "stored").alias("headers"), "payload",
    )
