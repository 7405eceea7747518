"""Revisit records resolved against hand-worked and brute-force answers."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tallyspark.llm.revisits import canonical_url, resolve_revisits

FIELDS = "record_id long, record_type string, url string, captured_at timestamp, http_status int, headers map<string,string>, body string"


def at(hour):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)


def test_merging_and_odd_records(spark):
    rows = [
        (1, "response", "http://a.com/x/", at(1), 200, {"ETag": '"v1"', "Content-Type": "text/html", "Date": "d1"}, "one"),
        (2, "response", "http://a.com/x", at(2), 404, {}, "missing"),
        (3, "revisit", "https://www.A.com/x?utm_source=z#top", at(3), 304, {"etag": 'W/"v1"', "content-type": "no", "Date": "d3"}, None),
        (4, "revisit", "http://a.com/x", at(4), 304, {"ETag": '"v2"'}, None),
        (5, "revisit", "http://a.com/x", at(0), 304, None, None),
        (6, "revisit", None, at(9), 304, {}, None),
        (7, "response", "http://b.com/", at(5), 200, None, "b"),
        (8, "revisit", "http://b.com", at(5), 304, None, None),
        (9, "revisit", "http://a.com/x", None, 304, {}, None),
    ]
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, FIELDS)).collect()}
    assert {i: (r.status, r.source_id, r.body) for i, r in found.items()} == {
        3: ("resolved", 1, "one"), 4: ("mismatch", None, None), 5: ("no_earlier", None, None),
        6: ("no_earlier", None, None), 8: ("resolved", 7, "b"), 9: ("no_earlier", None, None)}
    assert found[3].headers == {"etag": 'W/"v1"', "content-type": "text/html", "date": "d3"}
    assert resolve_revisits(spark.createDataFrame([], FIELDS)).count() == 0


def test_one_address_with_most_captures(spark):
    draw = random.Random(2)
    rows = []
    for i in range(3000):
        site = "http://hot/" if draw.random() < 0.7 else f"http://s{draw.randint(0, 200)}/"
        kind = "response" if draw.random() < 0.02 else "revisit"
        rows.append((i, kind, site, at(draw.randint(0, 400)), 200 if kind == "response" else 304, {}, str(i)))
    found = {r.record_id: r.source_id for r in resolve_revisits(spark.createDataFrame(rows, FIELDS)).collect()}
    full = sorted((r[2], r[3], r[0]) for r in rows if r[1] == "response")
    for r in rows:
        if r[1] == "revisit":
            earlier = [i for site, when, i in full if site == r[2] and when <= r[3]]
            assert found[r[0]] == (earlier[-1] if earlier else None)


def test_spellings_of_one_address(spark):
    urls = ["http://a.com:80/p/?b=2&utm_medium=q", "HTTPS://www.a.com/p?b=2#f", "a.com/p/?fbclid=1&b=2"]
    assert {r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()} == {"a.com/p?b=2"}
