"""Operator edge cases on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D


from support import data_dir

from ledgerflow.functions.parsing import landed_at, lenient_timestamp, parse_amount
from ledgerflow.operators.aggregates import exact_quantiles, numeric_profile
from ledgerflow.operators.keys import insert_absent
from ledgerflow.operators.loading import row_level_inserts, upsert
from ledgerflow.operators.order_lines import parse_order_lines
from ledgerflow.sources.csv import read_csv_typed, write_csv

FEED = "order_id bigint, order_ts string, customer_id bigint, amount string, status string, batch_file string"


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x int")
    got = {r.p: r.value for r in exact_quantiles(df, ["x"]).collect()}
    assert got == {0.25: 1.75, 0.5: 2.5, 0.75: 3.25}
    prof = numeric_profile(df, ["x"]).first()
    assert prof["count"] == 4 and abs(prof["std"] - 1.2909944487) < 1e-9
    assert (prof["min"], prof["max"]) == (1.0, 4.0)


def test_quartiles_with_one_heavy_value_across_partitions(spark):
    rows = [(7,)] * 3000 + [(i,) for i in range(100)]
    df = spark.createDataFrame(rows, "x int").repartition(5)
    got = {r.p: r.value for r in exact_quantiles(df, ["x"]).collect()}
    xs = sorted(r[0] for r in rows)

    def interp(p):
        h = p * (len(xs) - 1)
        lo = int(h)
        return xs[lo] + (xs[min(lo + 1, len(xs) - 1)] - xs[lo]) * (h - lo)

    assert got == {p: interp(p) for p in (0.25, 0.5, 0.75)}


def test_parsers(spark):
    df = spark.createDataFrame(
        [("2024-03-05 10:15:07.123456+00:00", "12.345", "orders_20240305_101507.csv"),
         ("2024-01-01T00:40:13Z", "1e3", "orders_2024.csv"),
         ("not a date", "n/a", None),
         ("2024-02-30 10:00:00", "99999999999.999", "orders_20241301_000000.csv"),
         (" 2024-01-01 00:00:00", " 1.5", "x"),
         ("2024-01-01 00:00:00", "-0.005", "orders_20240101_000000.csv")],
        "t string, a string, f string",
    )
    got = df.select(lenient_timestamp("t").alias("t"), parse_amount("a").alias("a"), landed_at("f").alias("f")).collect()
    assert [r.t for r in got] == [dt.datetime(2024, 3, 5, 10, 15, 7, 123456), dt.datetime(2024, 1, 1, 0, 40, 13),
                                  None, None, None, dt.datetime(2024, 1, 1)]
    assert [r.a for r in got] == [D("12.35"), D("1000.00"), None, None, None, D("-0.01")]
    assert [r.f for r in got] == [dt.datetime(2024, 3, 5, 10, 15, 7), None, None, None, None, dt.datetime(2024, 1, 1)]


def test_first_broken_rule_order(spark):
    lines = spark.createDataFrame(
        [(1, "bad", None, "x", "NEW", "f"), (2, "2024-01-01 00:00:00", None, "x", "NEW", "f"),
         (3, "2024-01-01 00:00:00", 5, "x", "NEW", "f"), (4, "2024-01-01 00:00:00", 5, "1", "N" * 51, "f"),
         (5, "2024-01-01 00:00:00", 5, "1", "N" * 50, "f")], FEED)
    got = {r.order_id: r.reason for r in parse_order_lines(lines).collect()}
    assert got == {1: "order_ts", 2: "customer_id", 3: "amount", 4: "status", 5: None}


def test_insert_absent_keeps_first_of_batch(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    batch = spark.createDataFrame([(13, "c"), (12, "c"), (14, None), (15, None), (16, "a")], "id bigint, name string")
    got = sorted((r.id, r.name) for r in insert_absent(target, batch, "name", "id").collect())
    assert got == [(12, "c"), (14, None), (15, None)]


def test_conflicting_lines_are_quarantined_and_upsert_leaves_them(spark):
    lines = parse_order_lines(spark.createDataFrame(
        [(1, "2024-01-01 00:00:00", 5, "1.00", "NEW", "f1"), (1, "2024-01-01 00:00:00", 5, "2.00", "NEW", "f1"),
         (2, "2024-01-01 00:00:00", 5, "3.00", "NEW", "f1"), (2, "2024-01-02 00:00:00", 6, "4.00", "DONE", "f2"),
         (3, "bad", 5, "1.00", "NEW", "f1")], FEED))
    target = spark.createDataFrame([], "order_id bigint")
    inserts, rejected = row_level_inserts(lines, target)
    assert sorted(r.order_id for r in inserts.collect()) == [2]
    assert inserts.first().amount == D("3.00")
    assert sorted((r.order_id, r.reason) for r in rejected.collect()) == [(1, "conflict"), (3, "order_ts")]
    stored = spark.createDataFrame([(1, dt.datetime(2023, 1, 1), 9, D("9.00"), "OLD")],
                                   "order_id bigint, order_ts timestamp_ntz, customer_id bigint, amount decimal(12,2), status string")
    merged = {r.order_id: (r.amount, r.status) for r in upsert(stored, lines).collect()}
    assert merged == {1: (D("9.00"), "OLD"), 2: (D("4.00"), "DONE")}


def test_csv_keeps_awkward_text(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, " lead and trail "), (4, 'say "hi", then; go'), (5, "line\nbreak"),
            (6, "Кириллица ёж"), (7, "+7 (900) 123-45-67"), (8, "   "), (9, "\u0001"), (10, "\u0001\u0001"), (11, "\u0001a")]
    df = spark.createDataFrame(rows, "id bigint, s string")
    for sep in (",", ";"):
        path = write_csv(df, str(tmp_path / f"csv{ord(sep)}"), sep=sep)
        back = sorted(read_csv_typed(spark, path, df.schema, sep=sep).collect())
        assert back == sorted(df.collect())


def test_skew_split_join_matches_plain_join(spark):
    from ledgerflow.operators.joins import hot_keys, skew_split_left_join

    # Key 1 holds half the rows; key 9 has no dimension row; NULL keys stay unmatched.
    left = spark.createDataFrame([(i, 1 if i % 2 == 0 else (i % 7 if i % 5 else 9)) for i in range(400)]
                                 + [(1000, None)], "order_id bigint, customer_id bigint")
    right = spark.createDataFrame([(k, f"c{k}") for k in range(0, 7)], "customer_id bigint, name string")
    assert sorted(r.customer_id for r in hot_keys(left, "customer_id", 0.3).collect()) == [1]
    got = sorted(skew_split_left_join(left, right, "customer_id", ["name"], 0.3).collect())
    want = sorted(left.join(right, "customer_id", "left").select("order_id", "customer_id", "name").collect())
    assert got == want


def test_strict_typed_csv_fails_on_a_bad_value(spark, tmp_path):
    import pytest

    from ledgerflow.sources.csv import read_csv_inferred, strict_typed_csv

    good = tmp_path / "good"
    good.mkdir()
    (good / "a.csv").write_text("id,amount,ts\n1,2.50,2024-01-01 10:00:00\n2,,2024-01-02 00:00:00\n", encoding="utf-8")
    st = spark.createDataFrame([], "id bigint, amount decimal(12,2), ts timestamp_ntz").schema
    rows = strict_typed_csv(spark, str(good), st).collect()
    assert [(r.id, r.amount) for r in sorted(rows)] == [(1, D("2.50")), (2, None)]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "a.csv").write_text("id,amount,ts\n1,2.50,2024-01-01 10:00:00\n2,n/a,2024-01-02 00:00:00\n", encoding="utf-8")
    with pytest.raises(Exception):
        strict_typed_csv(spark, str(bad), st).write.format("noop").mode("overwrite").save()
    inferred = read_csv_inferred(spark, str(bad), null_tokens=("n/a",))
    assert dict(inferred.dtypes)["id"] == "int"
    assert inferred.where("amount IS NULL").count() == 1


def test_sql_over_registered_tables(spark):
    from support import assert_same_rows, data_dir

    from ledgerflow.sources.tables import run_sql

    base = data_dir("odd")
    query = """
        SELECT 'student_count' AS total, CAST(COUNT(name) AS DECIMAL(38,2)) AS `values` FROM student_signups
        UNION ALL
        SELECT 'rows', CAST(COUNT(*) AS DECIMAL(38,2)) FROM student_signups"""
    got = run_sql(spark, base, query, ["student_signups"])
    assert_same_rows(got, base, query.replace("`values`", '"values"'))


def test_grouped_profile_matches_sql(spark):
    from support import data_dir, duck_rows

    from ledgerflow.operators.aggregates import grouped_numeric_profile
    from ledgerflow.plans import feed

    base = data_dir("odd")
    got = grouped_numeric_profile(feed.parsed_feed(spark, base), "batch_file", ["order_id", "amount"])
    _, rows = duck_rows(base, feed.PARSED_FEED_SQL + """
        SELECT batch_file, 'amount', count(amt), quantile_cont(amt::DOUBLE, 0.25), quantile_cont(amt::DOUBLE, 0.75)
        FROM p GROUP BY batch_file""")
    want = {r[0]: r[2:] for r in rows}
    have = {r.batch_file: (r["count"], r.q25, r.q75) for r in got.where("column = 'amount'").collect()}
    assert set(have) == set(want)
    for k, (n, q25, q75) in want.items():
        assert have[k][0] == n
        assert abs(have[k][1] - q25) < 1e-9 and abs(have[k][2] - q75) < 1e-9


def test_amounts_are_rounded_once_and_extreme_exponents_read_at_once(spark):
    from decimal import Decimal as D

    cases = {
        "0.0049999999999999999999": D("0.00"), "0.005": D("0.01"), "-0.005": D("-0.01"), "1e-100000000": D("0.00"),
        "1e100000000": None, "0e99999999999": D("0.00"), "1.2345e2": D("123.45"), "-12345E-3": D("-12.35"), ".5e1": D("5.00"),
        "9.999999999e9": D("9999999999.00"), "1e10": None, "9999999999.995": None, "4.4e-3": D("0.00"), "5e-3": D("0.01"),
        "12.": D("12.00"), "+7": D("7.00"), "0012.3": D("12.30"), "00100e-2": D("1.00"), "e5": None, "": None, "1e": None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", parse_amount("t").alias("v")).collect()
    assert {r.t: r.v for r in rows} == cases


def test_offending_rows_name_every_broken_rule(spark):
    from ledgerflow.operators.quality import in_range, not_null, offending_rows, passing_rows

    df = spark.createDataFrame([(1, "a", 20), (2, None, 15), (3, "c", None), (4, None, 30)], "id int, name string, age int")
    rules = [not_null("name"), in_range("age", 16, 100, "age_in_range")]
    got = {r.id: sorted(r.broken_rules) for r in offending_rows(df, rules).collect()}
    assert got == {2: ["age_in_range", "name_not_null"], 3: ["age_in_range"], 4: ["name_not_null"]}
    assert [r.id for r in passing_rows(df, rules).collect()] == [1]


def test_written_reports_read_back_in_order(spark, tmp_path):
    from ledgerflow.plans import sales, staff
    from ledgerflow.sources.text import write_report

    lines = [(k, f"line {k}; ё \"quoted\"" if k % 7 else "") for k in range(1, 3001)]
    reports = {"made": spark.createDataFrame(lines, "line_no bigint, line string").repartition(5)}
    base = data_dir("sf0.001")
    reports |= {"staff": staff.employee_report_lines(spark, base)}
    reports |= {r: sales.sales_report_lines(spark, base).where(f"report = '{r}'") for r in ("summary", "detail")}
    for name, report in reports.items():
        expected = [r.line for r in report.orderBy("line_no").collect()]
        write_report(report, str(tmp_path / name))
        parts = sorted((tmp_path / name).glob("part-*"))
        assert expected and "".join(p.read_text() for p in parts) == "".join(line + "\n" for line in expected)
