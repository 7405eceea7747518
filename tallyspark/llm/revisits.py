"""Web archive records whose page had not changed since an earlier capture.

A crawler that is told "not modified" stores a revisit record without a body.
Each revisit is resolved to the latest earlier full response of the same
canonical address, if the validators of both allow it, and gets that
response's body and headers, with the headers that a "not modified" answer may
renew taken from the revisit.

The captures of all addresses are laid out in one order by address and time.
The last response before a revisit is then carried along inside each partition
and over partition borders, so an address with any number of captures is
spread over many tasks.

Results: `status` is `resolved`; `no_earlier` if the address has no earlier
full response; or `mismatch` if a validator that both records carry differs,
in which case nothing is merged. A response at the very time of a revisit
counts as earlier. Of several responses at one time the one with the greatest
record_id is taken. Revisits without an address or a time are `no_earlier`.
Repeated rows are resolved each; without revisits the result is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.columns import sent_if_small
from tallyspark.llm.layout import PART, POSITION, ROW, lay_out, numbered
from tallyspark.session import stage

# Headers that a "not modified" answer sends anew; all others stay those of the stored response.
RENEWED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "set-cookie",
                   "vary", "warning")
# Query parameters that only track visitors.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid|sessionid)"


def canonical_url(url: Column) -> Column:
    """The address under which captures of one page are filed.

    Scheme, `www.`, default port, fragment, tracking parameters and a closing
    slash do not matter, nor do capitals in the host.
    """
    bare = F.regexp_replace(F.trim(url), r"#.*$|(?<=[?&])" + TRACKING + r"=[^&#]*(?:&|(?=#|$))", "")
    host = F.regexp_extract(F.lower(bare), r"^(?:https?://)?(?:www\.)?([^/?#]*)", 1)
    path = F.regexp_extract(bare, r"^(?i:https?://)?[^/?#]*(.*)$", 1)
    return F.concat(F.regexp_replace(host, r":(?:80|443)$", ""), F.regexp_replace(path, r"[?&]+$|/+(?=\?|$)", ""))


def header_map(headers: Column) -> Column:
    """Headers under lower-case names; of names that then repeat, the last value in name order."""
    none = F.create_map().cast("map<string,string>")
    pairs = F.array_sort(F.transform(F.map_entries(headers), lambda e: F.struct(
        F.lower(e["key"]).alias("key"), e["value"].alias("value"))))
    return F.coalesce(F.aggregate(pairs, none, lambda kept, e: F.map_concat(
        F.map_filter(kept, lambda k, _: k != e["key"]), F.create_map(e["key"], e["value"]))), none)


def weak(etag: Column) -> Column:
    """An entity tag without its mark for weak comparison."""
    return F.regexp_replace(F.trim(etag), "^W/", "")


def last_response(captures: DataFrame) -> DataFrame:
    """(ROW, source): per revisit, the number of the latest response before it.

    `captures` has ROW, site, captured_at, record_id and is_response.
    """
    order = [F.col("site"), F.col("captured_at"), F.desc("is_response"), F.col("record_id"), F.col(ROW)]
    laid = lay_out(captures, order, "captures")
    own = F.when(F.col("is_response"), F.struct("site", F.col(ROW).alias("row")))
    so_far = Window.partitionBy(PART).orderBy(POSITION).rowsBetween(Window.unboundedPreceding, 0)
    ends = laid.where("is_response").groupBy(PART).agg(F.max_by(own, POSITION).alias("end"))
    # One row per partition: the last response of any partition before it.
    parts = laid.select(PART).distinct().join(ends, PART, "left")
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(PART, F.last("end", True).over(earlier).alias("carried"))
    found = laid.withColumn("found", F.last(own, True).over(so_far)).where(~F.col("is_response")).join(carried, PART)
    latest = F.coalesce("found", "carried")
    return found.select(ROW, F.when(latest["site"] == F.col("site"), latest["row"]).alias("source"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Per revisit: record_id, url, captured_at, status, source_id, headers and body.

    Reads record_id, record_type (`response` or `revisit`), url, captured_at,
    http_status, headers (a map) and body. Full responses are those of status 200.
    """
    held = numbered(records.select(
        "record_id", "url", "captured_at", "body", canonical_url(F.col("url")).alias("site"),
        header_map(F.col("headers")).alias("headers"),
        ((F.col("record_type") == "response") & (F.col("http_status") == 200)).alias("is_response"),
        (F.col("record_type") == "revisit").alias("is_revisit")), "records")
    usable = held.where("is_response OR is_revisit").where("site IS NOT NULL AND captured_at IS NOT NULL")
    links = stage(last_response(usable.select(
        ROW, "site", "captured_at", "record_id", "is_response")).where("source IS NOT NULL"), "revisit_sources")
    revisits = held.where("is_revisit").drop("body", "is_response", "is_revisit", "site").join(
        sent_if_small(links), ROW, "left")
    stored = held.select(F.col(ROW).alias("source"), F.col("record_id").alias("source_id"), F.col("body"),
                         F.col("headers").alias("stored"))
    needed = stored.join(sent_if_small(stage(links.select("source").distinct(), "revisited")), "source", "left_semi")
    both = revisits.join(needed, "source", "left")
    differs = F.coalesce(weak(F.col("headers")["etag"]) != weak(F.col("stored")["etag"]), F.lit(False)) | F.coalesce(
        F.col("headers")["last-modified"] != F.col("stored")["last-modified"], F.lit(False))
    status = F.when(F.col("source").isNull(), "no_earlier").when(differs, "mismatch").otherwise("resolved")
    renewed = F.map_filter("headers", lambda k, _: k.isin(*RENEWED_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda k, _: ~F.map_contains_key(renewed, k)), renewed)
    resolved = F.col("status") == "resolved"
    return both.withColumn("status", status).select(
        "record_id", "url", "captured_at", "status", F.when(resolved, F.col("source_id")).alias("source_id"),
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"), F.when(resolved, F.col("body")).alias("body"))
