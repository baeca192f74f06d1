"""Resolution of "not modified" captures in a web archive.

A crawler that is told a page hasn't changed stores a revisit record without
content. It is resolved to the latest earlier full response for the same
canonical URL, if the validators agree, and takes over its content and headers;
headers that a 304 answer may update come from the revisit.

The as-of join never needs all captures of a URL in one task: it runs within a
day, and a summary with one row for each URL and day carries the latest response over to later days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 answer sends anew, in lower case.
UPDATED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
TRACKING = r"(?i)(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid|sessionid)=[^&]*&?"


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, user, default port, fragment, tracking parameters and closing slash."""
    bare = F.regexp_replace(F.trim(url), r"^(?i:https?)://(?:[^/@]*@)?(?i:www\.)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_replace(bare, r"^[^/?]*", ""), TRACKING, "")
    return F.concat(host, F.regexp_replace(path, r"[?&]+$|/+(?=\?|$)|/+[?&]+$", ""))


def _validator(etag: Column) -> Column:
    """An entity tag for weak comparison."""
    return F.regexp_replace(etag, r"^\s*W/", "")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve the revisits of ``captures`` and return them, one row each.

    ``captures`` has ``record_id`` (unique), ``url``, ``captured_at``, ``type`` (``response`` or ``revisit``), ``headers`` (a
    map with lower-case names) and ``payload``. The result has ``record_id``, ``url``, ``captured_at``,
    ``refers_to`` (the response's ``record_id``), ``status``, ``headers`` and ``payload``.

    ``status`` is ``resolved``; ``no response`` if none is earlier; or ``changed`` if an
    entity tag, or else a modification date, is known on both sides and differs. Only resolved
    records get a payload and merged headers. Captures at the same time come by ``record_id``. Revisits without URL or time have no response.
    Rows that repeat a ``record_id`` are copies of one capture and count once; other columns are left out.
    """
    columns = ["record_id", "url", "captured_at", "type", "headers", "payload"]
    captures = captures.select(*columns)
    order = F.struct("captured_at", "record_id")
    full = F.col("type") == "response"
    light = captures.where("type IN ('response', 'revisit')").select(
        "record_id", "type", canonical_url(F.col("url")).alias("page"), F.to_date("captured_at").alias("day"),
        order.alias("at"), F.when(full, order).alias("response"),
    )
    known = light.where("page IS NOT NULL AND day IS NOT NULL")
    days = known.groupBy("page", "day").agg(F.max("response").alias("last"))
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("page", "day", F.max("last").over(before).alias("carried"))
    within = Window.partitionBy("page", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    matched = (
        known.withColumn("latest", F.max("response").over(within))
        .where("type = 'revisit'")
        .join(carried, ["page", "day"])
        .groupBy("record_id")
        .agg(F.max(F.coalesce("latest", "carried"))["record_id"].alias("refers_to"))
    )
    # The joins below need both sides by this key anyway.
    once = captures.dropDuplicates(["record_id"])
    sources = once.where(full).select(
        F.col("record_id").alias("refers_to"), F.col("headers").alias("stored"), F.col("payload").alias("content")
    )
    joined = (
        once.where("type = 'revisit'").drop("payload").join(matched, "record_id", "left").join(sources, "refers_to", "left")
    )
    headers = F.coalesce("headers", F.create_map().cast("map<string,string>"))
    stored = F.coalesce("stored", F.create_map().cast("map<string,string>"))
    tags = _validator(headers["etag"]), _validator(stored["etag"])
    dates = headers["last-modified"], stored["last-modified"]
    differs = F.coalesce(tags[0] != tags[1], dates[0] != dates[1], F.lit(False))
    status = F.when(F.col("refers_to").isNull(), "no response").when(differs, "changed").otherwise("resolved")
    renewed = F.map_filter(headers, lambda name, _: name.isin(UPDATED))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(renewed, name)), renewed)
    return joined.withColumn("status", status).select(
        "record_id", "url", "captured_at", "refers_to", "status",
        F.when(F.col("status") == "resolved", merged).otherwise(headers).alias("headers"),
        F.when(F.col("status") == "resolved", F.col("content")).alias("payload"),
    )
