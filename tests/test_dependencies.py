"""Dependency and key discovery: Armstrong relations with known answers, and brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pandas as pd
import pytest

from quarry.operators import dependencies as dep
from quarry.plans import wine, wine_profile
from tests.conftest import data_root


def brute_determines(keyed: pd.DataFrame, lhs: tuple[str, ...], a: str) -> bool:
    """``keyed``: the rows as text (NULL as 'None'), de-duplicated."""
    return bool((keyed.groupby(list(lhs))[a].nunique() <= 1).all())


def brute_superkey(pdf: pd.DataFrame, cols: tuple[str, ...]) -> bool:
    rows = pdf.astype(str).drop_duplicates()
    return not rows.duplicated(subset=list(cols)).any()


@pytest.fixture(scope="module")
def abcd(spark):
    # Armstrong relation of AB -> C, AD -> B, B -> D: each row after the first agrees with
    # it exactly on one closed set (A, C, D, AC, BD, CD, BCD, none), so no other FD holds
    rows = [(0, 0, 0, 0), (0, 1, 1, 1), (2, 2, 0, 2), (3, 3, 3, 0), (0, 4, 0, 4), (5, 0, 5, 0),
            (6, 6, 0, 0), (7, 0, 0, 0), (8, 8, 8, 8)]
    return spark.createDataFrame(rows, "A int, B int, C int, D int")


def test_candidate_keys_of_armstrong_relation(spark, abcd):
    superkeys, minimal = dep.search_keys(abcd, max_size=4)
    assert set(minimal) == {("A", "B"), ("A", "D")}
    assert {("A", "B", "C"), ("A", "B", "D"), ("A", "C", "D")} <= set(superkeys)
    pdf = abcd.toPandas()
    for size in range(1, 5):
        for s in combinations("ABCD", size):
            assert (s in superkeys) == brute_superkey(pdf, s), s


def test_closure_and_check_key(spark):
    rows = [("ball", "red", "toys", "sport", 3.0), ("ball", "red", "gym", "sport", 4.0),
            ("kite", "blue", "toys", "sport", 3.0), ("kite", "blue", "food", "shop", 1.0),
            ("yo", None, "toys", "sport", 2.0), ("yo", None, "food", "shop", 1.0)]
    df = spark.createDataFrame(rows, "name string, color string, category string, department string,"
                                     " price double")
    assert dep.attribute_closure(df, ["name"]) == ["name", "color"]
    assert sorted(r["attribute"] for r in dep.attribute_closure_frame(df, ["name"]).collect()) == ["color", "name"]
    assert dep.check_key(df, ["name", "category"]) == (True, True)
    assert dep.check_key(df, ["name", "category", "price"]) == (True, False)
    assert dep.check_key(df, ["category"]) == (False, False)


def test_fd_violations_counts_null_as_value(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "b"), (2, "b"), (None, "x"), (None, "y")],
                               "k int, v string")
    got = {(r["lhs"], r["variants"]) for r in dep.fd_violations(df, [(["k"], ["v"])]).collect()}
    assert got == {("1", 2), (None, 2)}


def test_discover_fds_sales_matches_brute_force(spark):
    data = f"{data_root()}/odd"
    got = {(r["lhs"], r["rhs"]) for r in wine_profile.discover_fds_sales(spark, data).collect()}
    pdf = wine.sales(spark, data).toPandas().astype(str).drop_duplicates()
    cols = list(pdf.columns)
    want = set()
    for k in (1, 2):
        for lhs in combinations(cols, k):
            for a in cols:
                if a not in lhs and brute_determines(pdf, lhs, a):
                    want.add((",".join(lhs), a))
    assert got == want


def test_keys_of_production_match_brute_force(spark):
    data = f"{data_root()}/sf0.001"
    supers = {r["keyset"] for r in wine_profile.discover_superkeys_production(spark, data).collect()}
    minimal = {r["keyset"] for r in wine_profile.discover_candidate_keys_production(spark, data).collect()}
    pdf = wine.production(spark, data).toPandas()
    cols = list(pdf.columns)
    want = {",".join(s) for k in range(1, 5) for s in combinations(cols, k) if brute_superkey(pdf, s)}
    assert supers == want
    assert minimal <= supers
    assert not any(set(a.split(",")) < set(b.split(",")) for a in minimal for b in minimal)


def test_check_key_sales_one_row(spark):
    rows = wine_profile.check_key_sales(spark, f"{data_root()}/sf0.001").collect()
    assert len(rows) == 1 and rows[0]["attributes"] == "nb,nv,dates,lieu"
    assert not (rows[0]["is_minimal"] and not rows[0]["is_superkey"])


def test_pairs_give_their_difference_sets(spark):
    df = spark.createDataFrame([(1, None, 0.0), (1, "", -0.0), (2, "", 0.0), (2, "", 0.0)], "a int, b string, c double")
    assert dep.pair_differences(df, df.columns) == {0b010, 0b011, 0b001}


def test_candidates_that_few_rows_leave_open_are_settled_on_all(spark, monkeypatch):
    rng = random.Random(8)
    rows = [tuple(rng.choice([None, "x", "y", "z"][:rng.randint(2, 4)]) for _ in range(5)) for _ in range(60)]
    rows = [(*row, f"{row[0]}{row[1]}") for row in rows]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    cols, frame = df.columns, df.toPandas().astype(str).drop_duplicates()
    monkeypatch.setattr(dep, "FIRST_LOOK", 4)
    sides = [side for k in (1, 2) for side in combinations(cols, k)]
    assert set(dep.discover_fds(df)) == {(side, a) for side in sides for a in cols if a not in side and brute_determines(frame, side, a)}
    superkeys, minimal = dep.search_keys(df, max_size=6)
    assert set(superkeys) == {side for k in range(1, 7) for side in combinations(cols, k) if brute_superkey(frame, side)}
    assert minimal == [s for s in superkeys if not any(set(k) < set(s) for k in superkeys)]


def test_only_broken_groups_are_compared_in_full(spark):
    df = spark.createDataFrame([(i, "long text " * 9 + str(i % 7), None if i % 2 else i) for i in range(50)], "a int, b string, c int")
    claims = {("a",): {"b", "c"}}
    assert dep.broken_groups(df, claims).isEmpty()
    assert dep.group_differences(df, df.columns, claims) == set()
    assert dep.group_differences(df, df.columns, {("b",): {"a"}, ("a",): {"b"}}) == {0b101}


def test_repeated_rows_break_no_key(spark, monkeypatch):
    df = spark.createDataFrame([(1, None, "x"), (1, "x", None), (2, None, "x")] * 3, "a int, b string, c string")
    monkeypatch.setattr(dep, "FIRST_LOOK", 1)
    assert dep.broken_groups(df, {("a", "b"): {"c"}}).isEmpty() and not dep.broken_groups(df, {("b", "c"): {"a"}}).isEmpty()
    superkeys, minimal = dep.search_keys(df)
    assert superkeys == [("a", "b"), ("a", "c"), ("a", "b", "c")] and minimal == superkeys[:2]


def test_only_keys_that_hold_are_tested_on_all_rows(spark, monkeypatch):
    monkeypatch.setattr(dep, "FIRST_LOOK", 2)
    whole, look = [], dep.group_differences

    def watched(df, cols, claims, part=1):
        found = look(df, cols, claims, part)
        whole.extend([(claims, found)] if part == 1 else [])
        return found

    monkeypatch.setattr(dep, "group_differences", watched)
    # b, c and their pair repeat in many groups; "once" repeats in a single one.
    df = spark.range(4000).selectExpr("id", "id % 50 as b", "id % 70 as c", "if(id = 17, 18, id) as once")
    superkeys, keys = dep.search_keys(df, max_size=2)
    assert keys == [("id",), ("b", "once"), ("c", "once")]
    assert {("id", "b"), ("id", "c"), ("id", "once")} <= set(superkeys)
    refuted = [claims for claims, found in whole if found]
    assert all(("once",) in claims and ("b",) not in claims and ("c",) not in claims for claims in refuted)
