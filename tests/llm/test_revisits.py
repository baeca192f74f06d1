"""Revisit records against a search through all earlier captures; the records are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerflow.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, type string, headers map<string,string>, payload string"


def searched(rows: list[tuple]) -> dict:
    out = {}
    for i, url, at, kind, headers, _ in rows:
        if kind != "revisit":
            continue
        earlier = [r for r in rows if r[3] == "response" and url and at and r[1] == url and r[2] and (r[2], r[0]) < (at, i)]
        found = max(earlier, key=lambda r: (r[2], r[0]), default=None)
        if found is None:
            out[i] = (None, "no response", headers or {}, None)
        else:
            pairs = [((headers or {}).get(h), (found[4] or {}).get(h)) for h in ("etag", "last-modified")]
            known = next((p for p in pairs if None not in p), None)
            if known and known[0].removeprefix("W/") != known[1].removeprefix("W/"):
                out[i] = (found[0], "changed", headers or {}, None)
            else:
                renewed = {k: v for k, v in (headers or {}).items() if k != "server"}
                out[i] = (found[0], "resolved", (found[4] or {}) | renewed, found[5])
    return out


def test_same_as_a_search(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 6))
        headers = {"etag": rng.choice(['"a"', 'W/"a"', '"b"']), "last-modified": rng.choice("xy"), "server": str(i), "date": str(at)}
        for name in rng.sample(["etag", "last-modified"], rng.randrange(3)):
            del headers[name]
        rows.append((i, rng.choice(["a.org/1", "a.org/2", "b.org", None]), rng.choice([at] * 9 + [None]), rng.choice(["response", "revisit", "revisit", "request", None]), rng.choice([headers] * 9 + [None]), f"text {i}"))
    # Some rows are given twice, and two columns have names that the result uses.
    table = spark.createDataFrame(rows + rows[::7], SCHEMA).withColumns({"refers_to": F.lit(1), "status": F.lit("x")})
    found = resolve_revisits(table.repartition(4)).collect()
    got = {r.record_id: (r.refers_to, r.status, r.headers, r.payload) for r in found}
    assert got == searched(rows) and len(found) == len(got)
    assert resolve_revisits(table.limit(0)).collect() == []


def test_canonical_urls(spark):
    same = ["https://www.A.org/x/?utm_source=feed", "http://a.org:80/x#top", "HTTP://a.org/x/", "https://user@a.org/x?ref=1&utm_id=2"]
    other = ["https://a.org/x?page=2&ref=x", "https://a.org/X", "https://a.org"]
    table = spark.createDataFrame([(u,) for u in same + other], "url string")
    got = [r[0] for r in table.select(canonical_url(F.col("url"))).collect()]
    assert got == ["a.org/x"] * 4 + ["a.org/x?page=2", "a.org/X", "a.org"]
