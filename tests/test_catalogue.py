"""Profiles of all tables and merged customer records against pandas."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import pytest

from conftest import data_dir
from tablewise.operators.profile import profile_by_type
from tablewise.plans import quality


def test_profile_of_odd_columns(spark):
    rows = [(0.0, "b", None, [1]), (-0.0, "a", None, None), (float("nan"), " ", None, [2])]
    df = spark.createDataFrame(rows, "`a.b` double, t string, n int, o array<int>")
    got = {r.column_name: tuple(r)[1:] for r in profile_by_type(df).collect()}
    assert got["a.b"][:3] == ("numeric", 3, 2) and got["a.b"][3] == 1
    assert got["t"][3] == 3 and got["t"][-2:] == (" ", 1)
    assert got["n"] == ("numeric", 3, 0, 0, *[None] * 6) and got["o"] == ("other", 3, 2, *[None] * 7)
    assert profile_by_type(df.select("o")).count() == 1 and profile_by_type(df.limit(0)).count() == 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_golden_records(spark, folder):
    people = {r.customer_id: r.canonical_id for r in quality.crosswalk(spark, data_dir(folder)).collect()}
    con = duckdb.connect()
    rows = con.execute(f"SELECT * FROM '{data_dir(folder)}/shoppers.parquet'")
    names = [d[0] for d in rows.description]
    groups = defaultdict(list)
    for row in sorted((dict(zip(names, r)) for r in rows.fetchall()), key=lambda r: (r["updated_at"], r["customer_id"])):
        groups[people[row["customer_id"]]].append(row)
    value = lambda v: v is not None and (not isinstance(v, str) or v.strip() != "")
    expected = {g: (len(a), *[next((r[f] for r in reversed(a) if value(r[f])), None) for f in (
        "name", "email", "phone", "id_document", "birth_date", "address")]) for g, a in groups.items()}
    got = {r.canonical_id: tuple(r)[1:-1] + (r.address and r.address.asDict(),) for r in quality.customer_golden_records(spark, data_dir(folder)).collect()}
    assert got == expected and any(a[0] > 1 for a in got.values())
