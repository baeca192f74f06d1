"""People merged from repeated signups, and reports from SQL text."""

from __future__ import annotations

import random

import pytest
from support import assert_same_rows, data_dir, duck_rows, normalise

from ledgerflow.operators.components import linked_groups
from ledgerflow.plans import people, school


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_people_and_report(spark, which, tmp_path):
    base = data_dir(which)
    assert_same_rows(people.student_person_merge(spark, base), base, people.STUDENT_PERSON_MERGE_SQL)
    assert_same_rows(school.school_sql_report(spark, base), base, school.STUDENT_CREDITS_SQL)


def test_every_signup_has_a_person(spark, tmp_path):
    rows = [(1, "An", "a@x", None), (2, "An", None, "1-2"), (3, "An", " A@X\t", "(12)"), (4, "an", "a@x", "12"), (5, "An", "", "-"), (6, "An", None, None)]
    rows += [(10 + k, "Bo", f"b{k}@x", str(k // 2 + 100)) for k in range(20)] + [(50 + k, "Bo", f"b{k}@x", str((k + 1) // 2 + 100)) for k in range(20)]
    table = spark.createDataFrame(rows, "id long, name string, email string, phone string").selectExpr("*", "1 AS age", "timestamp_ntz'2024-01-01' AS created_at")
    assert people.merge_people(table, str(tmp_path / "map")).count() == 5
    got = dict(map(tuple, spark.read.parquet(str(tmp_path / "map")).collect()))
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6} | {i: 10 for i, *_ in rows[6:]}


def test_groups_of_chains_and_stars(spark):
    chain = random.Random(4).sample(range(1000), 60)
    links = list(zip(chain, chain[1:])) + [(5000, k) for k in range(5001, 5040)] + [(7000, 7000)]
    groups = dict(map(tuple, linked_groups(spark.createDataFrame(links, "a long, b long")).collect()))
    assert groups == dict.fromkeys(chain, min(chain)) | dict.fromkeys(range(5000, 5040), 5000)


def test_report_takes_any_query_and_reads_back(spark, tmp_path):
    base, query = data_dir("odd"), "SELECT grade, count(*) AS n, min(last_name) AS first FROM school_students GROUP BY grade"
    got = school.school_sql_report(spark, base, query, str(tmp_path / "report"))
    assert normalise(got.collect()) == normalise(duck_rows(base, query)[1])
    parts = [p.read_text() for p in (tmp_path / "report").glob("*.csv")]
    assert parts and all(p.startswith("grade;n;first\n") for p in parts)
