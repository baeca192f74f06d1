"""Order-feed reports, checks and staging against SQL statements of the same results."""

from __future__ import annotations

import pytest
from support import assert_same_rows, data_dir, duck_rows

from ledgerflow.plans import feed

CASES = [
    (feed.status_frequency, feed.STATUS_FREQUENCY_SQL),
    (feed.batch_file_stats, feed.BATCH_FILE_STATS_SQL),
    (feed.late_rows_report, feed.LATE_ROWS_REPORT_SQL),
    (feed.resent_rows_report, feed.RESENT_ROWS_REPORT_SQL),
    (feed.duplicate_keys, feed.DUPLICATE_KEYS_SQL),
    (feed.timestamp_range, feed.TIMESTAMP_RANGE_SQL),
    (feed.numeric_profile, feed.NUMERIC_PROFILE_SQL),
    (feed.strict_batch_load, feed.STRICT_BATCH_LOAD_SQL),
    (feed.stage_feed_typed, feed.STAGE_FEED_TYPED_SQL),
    (feed.quarantine_feed_rows, feed.QUARANTINE_FEED_ROWS_SQL),
    (feed.constraint_violations, feed.CONSTRAINT_VIOLATIONS_SQL),
    (feed.csv_roundtrip, feed.CSV_ROUNDTRIP_SQL),
    (feed.daily_order_stats, feed.DAILY_ORDER_STATS_SQL),
    (feed.customer_order_history, feed.CUSTOMER_ORDER_HISTORY_SQL),
    (feed.top_feed_customers, feed.TOP_FEED_CUSTOMERS_SQL),
    (feed.feed_revenue_by_name, feed.FEED_REVENUE_BY_NAME_SQL),
    (feed.feed_unknown_customers, feed.FEED_UNKNOWN_CUSTOMERS_SQL),
    (feed.status_variants, feed.STATUS_VARIANTS_SQL),
    (feed.file_numeric_profile, feed.FILE_NUMERIC_PROFILE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, fn, sql, which):
    base = data_dir(which)
    assert_same_rows(fn(spark, base), base, sql)


def test_preview_batch(spark):
    """Ties among identical lines make the expected rows ambiguous only in order, so compare as sets per file."""
    base = data_dir("odd")
    assert_same_rows(feed.preview_batch(spark, base), base, feed.PREVIEW_BATCH_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_profile_within_one_percent_rank(spark, which):
    base = data_dir(which)
    exact = {r["column"]: r for r in feed.numeric_profile(spark, base).collect()}
    approx = {r["column"]: r for r in feed.approx_numeric_profile(spark, base).collect()}
    _, vals = duck_rows(base, feed.PARSED_FEED_SQL + """
        SELECT 'order_id', list(order_id::DOUBLE ORDER BY order_id) FROM p UNION ALL
        SELECT 'customer_id', list(customer_id::DOUBLE ORDER BY customer_id) FROM p WHERE customer_id IS NOT NULL UNION ALL
        SELECT 'amount', list(amt::DOUBLE ORDER BY amt) FROM p WHERE amt IS NOT NULL""")
    import bisect

    for col, xs in vals:
        xs = [x for x in xs if x is not None]
        n = len(xs)
        e, a = exact[col], approx[col]
        for k in ("count", "min", "max"):
            assert e[k] == a[k]
        assert abs(e["mean"] - a["mean"]) <= 1e-9 * max(1.0, abs(e["mean"]))
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = a[name]
            lo, hi = bisect.bisect_left(xs, v), bisect.bisect_right(xs, v)
            target = q * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (col, q, v)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_amount_quantiles_rank(spark, which):
    base = data_dir(which)
    _, rows = duck_rows(base, feed.PARSED_FEED_SQL + "SELECT list(amt::DOUBLE ORDER BY amt) FROM c")
    xs = rows[0][0] or []
    n = len(xs)
    got = feed.approx_amount_quantiles(spark, base).collect()
    assert len(got) == (3 if n else 0)
    import bisect

    for r in got:
        at_most = bisect.bisect_right(xs, float(r.amount))
        assert abs(at_most - r.q * n) <= 0.01 * n + 1, (r, at_most, n)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_distinct_customers_daily(spark, which):
    base = data_dir(which)
    _, rows = duck_rows(base, feed.PARSED_FEED_SQL + """
        SELECT ts::DATE, count(DISTINCT customer_id) FROM p WHERE ts IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1""")
    exact = dict(rows)
    got = {r.day: r.customers_est for r in feed.approx_distinct_customers_daily(spark, base).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n, (d, got[d], n)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_top_customers(spark, which):
    base = data_dir(which)
    _, rows = duck_rows(base, "SELECT customer_id, count(*) FROM order_feed WHERE customer_id IS NOT NULL GROUP BY 1")
    n = sum(c for _, c in rows)
    got = {r.customer_id: r.lines_est for r in feed.approx_top_customers(spark, base).collect()}
    true = dict(rows)
    for cid, c in true.items():
        if c >= 0.05 * n:
            assert cid in got
    for cid, est in got.items():
        assert true[cid] >= 0.04 * n
        assert abs(est - true[cid]) <= 0.01 * n
