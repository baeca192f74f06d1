"""What a task holds stays small however large the tables are; rows made up for the test."""

from __future__ import annotations

from support import data_dir

from ledgerflow.plans import feed, files
from ledgerflow.sources.csv import read_landed_csv, write_csv


def plan(df, capsys):
    """The physical plan as text, from the result down to the scan."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_resent_rows_are_shuffled_once(spark, capsys):
    assert plan(feed.resent_rows_report(spark, data_dir("sf0.001")), capsys).count("Exchange") == 1


def test_orders_are_not_gathered_before_the_shuffle(spark, capsys):
    below = plan(feed.approx_amount_quantiles(spark, data_dir("sf0.001")), capsys).rpartition("Exchange")[2]
    assert "Scan" in below and "Aggregate" not in below


def test_file_profiles_sort_each_line_once_and_not_each_value(spark, capsys):
    text = plan(feed.file_numeric_profile(spark, data_dir("sf0.001")), capsys)
    assert text.index("Generate") < text.index("Exchange"), "values are stacked after the aggregation"


def test_duplicate_keys_are_shuffled_once(spark, capsys):
    assert plan(feed.duplicate_keys(spark, data_dir("sf0.001")), capsys).count("Exchange") == 1


def test_orders_on_one_line_are_dropped_before_the_grouping(spark, capsys):
    for report in (feed.duplicate_keys, feed.resent_rows_report):
        grouped, _, below = plan(report(spark, data_dir("sf0.001")), capsys).partition("Window")
        assert "Aggregate" in grouped and "Filter" in grouped and "Aggregate" not in below


def test_csv_is_written_in_files_of_bounded_size(spark, tmp_path):
    write_csv(spark.range(600_000).coalesce(1), str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 3


def test_many_landed_files_are_listed_in_few_tasks(spark, tmp_path):
    for k in range(90):
        (tmp_path / f"batch_file=f{k}").mkdir()
        (tmp_path / f"batch_file=f{k}" / "part.csv").write_text("a,b\n1,2\n")
    context = spark.sparkContext
    context.setJobGroup("listing", "")
    lines = read_landed_csv(spark, str(tmp_path), ["a", "b"])
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * context.defaultParallelism < 90
    assert lines.count() == 90


def test_each_csv_value_is_matched_once_against_each_type(spark, tmp_path, capsys):
    (tmp_path / "batch_file=f").mkdir()
    (tmp_path / "batch_file=f" / "part.csv").write_text("a,b\n1,2\n")
    text = plan(files.file_column_types(spark, str(tmp_path), ["a", "b"]), capsys)
    assert text.count("RLIKE") == 2 * len(files.TYPE_BITS)


def test_column_types_of_unlike_values(spark, tmp_path):
    values = {
        "integer": ["1", "-7", "+9223372036854775807", "NA", ""],
        "number": ["1", "2.50", "-1e5", "9223372036854775808"],
        "timestamp": ["2024-02-29 10:00:00", "2024-01-01T00:00:00.5Z", "null"],
        "text": ["2023-02-29 10:00:00", "1", "2."],
        "mixed": ["2024-02-29 10:00:00", "1"],
        "spaced": [" 12"],
        "empty": ["", "None"],
    }
    for name, column in values.items():
        (tmp_path / f"batch_file={name}").mkdir()
        (tmp_path / f"batch_file={name}" / "part.csv").write_text("k,a\n" + "".join(f"x,{v}\n" for v in column))
    got = files.file_column_types(spark, str(tmp_path), ["k", "a"]).where("position = 2").collect()
    assert {r.batch_file: (r.present, r.inferred_type) for r in got} == {
        "integer": (3, "integer"), "number": (4, "number"), "timestamp": (2, "timestamp"), "text": (3, "text"),
        "mixed": (2, "text"), "spaced": (1, "text"), "empty": (0, None),
    }
