"""Keyed merges into stored tables. Every row here is made up for the test."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from covermart.sinks import store
from covermart.sinks.store import Stored, merge_extract, read_store

TABLES = {"line": Stored("id", "at"), "note": Stored("id")}
SCHEMA = "id long, a string, b string, at long, kind string"  # kind clashes with a column the merge adds
DAY = 86_400_000


def extract(spark, lines, notes=()):
    return {"line": spark.createDataFrame(lines, SCHEMA), "note": spark.createDataFrame(list(notes), "id long, text string")}


def stored(spark, folder, name="line"):
    return Counter(tuple(r) for r in read_store(spark, folder)[name].collect())


def counts(result):
    return {r.table_name: tuple(r)[1:] for r in result.collect()}


FIRST = [(1, "x", None, 0, "k"), (2, "x", "y", 40 * DAY, None), (3, None, None, None, "k"), (3, None, None, None, "k")]


def test_merges_replace_changed_rows(spark, tmp_path):
    folder = str(tmp_path)
    assert counts(merge_extract(extract(spark, FIRST), folder, TABLES)) == {"line": (0, 3, 0, 0, 3), "note": (0, 0, 0, 0, 0)}
    assert stored(spark, folder) == Counter(set(FIRST)) and stored(spark, folder, "note") == Counter()
    # Row 1 moves a value to another column, row 2 is missing, row 4 is new.
    second = [(1, None, "x", 0, "k"), FIRST[2], (4, "n", None, 41 * DAY, None), (None, "no key", None, 0, None)]
    assert counts(merge_extract(extract(spark, second, [(7, "t")]), folder, TABLES)) == {"line": (3, 1, 1, 2, 4), "note": (0, 1, 0, 0, 1)}
    wanted = Counter([second[0], FIRST[1], FIRST[2], second[2]])
    assert stored(spark, folder) == wanted and stored(spark, folder, "note") == Counter([(7, "t")])
    state = sorted(p.name for p in (tmp_path / "_state").iterdir())
    assert counts(merge_extract(extract(spark, second, [(7, "t")]), folder, TABLES))["line"] == (4, 0, 0, 4, 4)
    assert sorted(p.name for p in (tmp_path / "_state").iterdir()) == state and stored(spark, folder) == wanted


def test_broken_merge_leaves_all_tables(spark, tmp_path):
    folder = str(tmp_path)
    merge_extract(extract(spark, FIRST, [(1, "old")]), folder, TABLES)
    broken = extract(spark, [(9, "new", None, 0, None)], [(1, "new")])
    broken["note"] = broken["note"].withColumn("text", F.raise_error(F.lit("the source went away")).cast("string"))
    with pytest.raises(Exception, match="went away"):
        merge_extract(broken, folder, TABLES)
    assert stored(spark, folder) == Counter(set(FIRST)) and stored(spark, folder, "note") == Counter([(1, "old")])
    merge_extract(extract(spark, [(9, "new", None, 0, None)], [(1, "new")]), folder, TABLES)
    assert len(stored(spark, folder)) == 4 and stored(spark, folder, "note") == Counter([(1, "new")])


def test_months_in_many_parts_are_joined(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MOST_PARTS", 2)
    rows = [(i, "x", None, i, None) for i in range(6)]
    for n in range(1, 7):
        merge_extract({"line": extract(spark, rows[:n])["line"]}, str(tmp_path), {"line": TABLES["line"]})
        assert stored(spark, str(tmp_path)) == Counter(rows[:n])
    assert len(store._state(spark, str(tmp_path))["line"]) <= 4


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_copies_that_differ_and_rows_without_time(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(store, "BROADCAST_VALUES", most)  # keys joined by a shuffle, or broadcast
    rows = [(1, "x", None, 0, None), (1, "y", None, 0, None), (2, "x", None, None, None), (3, "x", None, DAY, None)]
    one = {"line": TABLES["line"]}
    assert counts(merge_extract({"line": extract(spark, rows)["line"]}, str(tmp_path), one))["line"] == (0, 3, 0, 0, 3)
    taken = stored(spark, str(tmp_path))
    assert len(taken) == 3 and all(taken[r] == 1 for r in rows[2:])
    assert counts(merge_extract({"line": extract(spark, rows)["line"]}, str(tmp_path), one))["line"] == (3, 0, 0, 3, 3)
    later = [*rows[:2], (2, "new", None, None, None), rows[3], (4, "x", None, 90 * DAY, None)]
    assert counts(merge_extract({"line": extract(spark, later)["line"]}, str(tmp_path), one))["line"] == (3, 1, 1, 2, 4)
    assert stored(spark, str(tmp_path)) == taken - Counter([rows[2]]) + Counter([later[2], later[4]])


def test_added_column_reaches_stored_rows(spark, tmp_path):
    one = {"note": TABLES["note"]}
    merge_extract(extract(spark, FIRST, [(1, "t"), (2, "t")]), str(tmp_path), one)
    later = extract(spark, FIRST, [(1, "t"), (2, "t")])["note"].withColumn("author", F.when(F.col("id") == 1, "me"))
    merge_extract({"note": later}, str(tmp_path), one)
    assert stored(spark, str(tmp_path), "note") == Counter([(1, "t", "me"), (2, "t", None)])
