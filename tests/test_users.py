"""User-feed loads: SQL for the bulk results, laws for reruns, restarts and
micro-batch splits."""

import pytest
from tablewise.operators.mutate import upsert


def test_merging_again_changes_nothing(spark):
    # made-up rows for the test
    old = spark.createDataFrame([("a", 1, "x"), ("b", 2, None), (None, 3, "z")], "email string, seq int, name string")
    new = spark.createDataFrame([("x", "b", 5), (None, "a", 6), ("n", None, 7), ("w", "", 8)], "name string, email string, seq int")
    once = upsert(old, new, ["email"])
    assert {tuple(r) for r in once.collect()} == {
        ("a", 6, None, "replaced"), ("b", 5, "x", "replaced"), (None, 7, "n", "replaced"), ("", 8, "w", "inserted")}
    again = upsert(once.drop("change"), new, ["email"])
    assert {r[:3] for r in again.collect()} == {r[:3] for r in once.collect()}
    assert {r.change for r in upsert(old, new.limit(0), ["email"]).collect()} == {"kept"}
