"""Operators checked against brute-force Python on small built rows."""

import math
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions import dist
from tidewater.operators.adjust import bh_adjust
from tidewater.operators.ranking import exact_quantiles, global_rank, sequence_in_group


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    # one hot group holds most rows; values repeat; one group has a single row
    rows = [("hot", i, float(rnd.randint(0, 50))) for i in range(3000)]
    rows += [("b", i, float(rnd.randint(0, 5))) for i in range(40)] + [("c", 0, 1.5)]
    return rows, spark.createDataFrame(rows, "g string, id long, v double")


def test_global_rank_matches_sorting(spark, skewed):
    rows, df = skewed
    out = global_rank(df, [F.col("v").desc(), F.col("id").asc()], ["g"], value="v", partitions=8).collect()
    got = {(r["g"], r["id"]): (r["rank"], r["running_v"]) for r in out}
    for g in {r[0] for r in rows}:
        srt = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        run = 0.0
        for k, r in enumerate(srt, start=1):
            run += r[2]
            assert got[(g, r[1])] == (k, pytest.approx(run))


def test_global_rank_without_groups(spark, skewed):
    rows, df = skewed
    out = global_rank(df, [F.col("v").asc(), F.col("g").asc(), F.col("id").asc()], partitions=5).collect()
    ranks = sorted(r["rank"] for r in out)
    assert ranks == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("probs", [[0.0, 0.2, 0.5], [0.25, 0.75, 1.0]])
def test_exact_quantiles_match_numpy(spark, skewed, probs):
    rows, df = skewed
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([r[2] for r in rows if r[0] == g])
        for p in probs:
            assert got[g][f"q{int(round(p * 100))}"] == pytest.approx(np.quantile(vals, p), rel=1e-12)
    overall = exact_quantiles(df.withColumn("v", F.when(F.col("id") % 7 == 0, None).otherwise(F.col("v"))),
                              "v", [0.5]).first()
    vals = np.array([r[2] for r in rows if r[1] % 7 != 0])
    assert overall["q50"] == pytest.approx(np.quantile(vals, 0.5))


def test_a_value_most_rows_share_is_ranked_once(spark):
    df = spark.range(2000).select(F.when(F.col("id") % 20 == 0, F.col("id")).otherwise(0).alias("v"))
    vals = [r["v"] for r in df.collect()]
    got = exact_quantiles(df, "v", [0.2, 0.951, 0.99], names=["a", "b", "c"])
    assert list(got.first()) == pytest.approx(np.quantile(vals, [0.2, 0.951, 0.99]).tolist())
    assert exact_quantiles(df.where("v < 0"), "v", [0.5]).first()["q50"] is None


def test_quantiles_of_a_null_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0)], "g string, v double")
    assert {r["g"]: r["q50"] for r in exact_quantiles(df, "v", [0.5], ["g"]).collect()} == {None: 2.0, "a": 5.0}


def test_bh_matches_definition(spark):
    # made-up p-values with ties and nulls in two groups
    rows = [("a", "x1", 0.01), ("a", "x2", 0.04), ("a", "x3", 0.04), ("a", "x4", None), ("a", "x5", 0.5),
            ("b", "y1", 0.2), ("b", "y2", None), ("b", "y3", 0.001), ("b", "y4", 0.03)]
    df = spark.createDataFrame(rows, "grp string, name string, p double")
    got = {r["name"]: r["p_bh"] for r in bh_adjust(df, ["grp"], "p", "p_bh", tie=["name"]).collect()}
    for grp in ("a", "b"):
        ps = sorted((p, n) for g, n, p in rows if g == grp and p is not None)
        m = len(ps)
        for i, (p, n) in enumerate(ps):
            expect = min(min(1.0, ps[j][0] * m / (j + 1)) for j in range(i, m))
            tied = [min(min(1.0, ps[j][0] * m / (j + 1)) for j in range(k, m)) for k in range(m) if ps[k][0] == p]
            assert got[n] == pytest.approx(min(tied + [expect]))
    assert got["x4"] is None and got["y2"] is None


def test_distributions():
    assert dist.t_sf(2.0, 10) == pytest.approx(0.036694017, rel=1e-7)
    assert dist.t_quantile(0.975, 10) == pytest.approx(2.228138852, rel=1e-8)
    assert dist.f_sf(3.0, 2, 20) == pytest.approx(1.3 ** -10, rel=1e-9)
    assert dist.normal_two_sided(1.959964) == pytest.approx(0.05, rel=1e-6)
    assert dist.tukey_sf(3.577935, 3, 20) == pytest.approx(0.05, abs=1e-6)
    assert dist.tukey_sf(3.845401, 4, 30) == pytest.approx(0.05, abs=1e-6)
    assert math.isnan(dist.t_sf(1.0, 0))


def test_sequence_in_group_matches_row_number(spark):
    import datetime as dt
    rnd = random.Random(11)
    start = dt.datetime(2020, 1, 1)
    # a hot key over many days, same-instant ties, null times and a null key
    rows = [("hot", f"o{i:05d}", start + dt.timedelta(hours=rnd.randint(0, 24 * 40)))
            for i in range(2000)]
    rows += [("hot", "o99998", start), ("hot", "o99997", start), ("hot", "o99996", None)]
    rows += [("b", "x1", start + dt.timedelta(days=3)), ("b", "x0", None), (None, "n1", start),
             (None, "n0", start)]
    df = spark.createDataFrame(rows, "k string, oid string, ts timestamp_ntz")
    got = {r["oid"]: r["seq"] for r in sequence_in_group(df, "k", "ts", "oid").collect()}
    far = dt.datetime.max
    for k in {r[0] for r in rows}:
        srt = sorted((r for r in rows if r[0] == k), key=lambda r: (r[2] is None, r[2] or far, r[1]))
        for i, r in enumerate(srt, start=1):
            assert got[r[1]] == i


# Property tests: each example runs Spark jobs, so they are few but varied.
_GROUPED_VALUES = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),
              st.one_of(st.none(), st.integers(-5, 5).map(float))),
    min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=_GROUPED_VALUES, p=st.sampled_from([0.0, 0.1, 0.5, 0.9, 1.0]))
def test_exact_quantiles_property(spark, rows, p):
    df = spark.createDataFrame([(g, i, v) for i, (g, v) in enumerate(rows)], "g string, id long, v double")
    got = {r["g"]: r["q"] for r in exact_quantiles(df, "v", [p], ["g"], names=["q"]).collect()}
    for g in {g for g, _ in rows}:
        vals = [v for gg, v in rows if gg == g and v is not None]
        if vals:
            assert got[g] == pytest.approx(float(np.quantile(np.array(vals), p)), abs=1e-12)
        else:
            assert got.get(g) is None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "a", None]),
                               st.one_of(st.none(), st.integers(0, 96))), min_size=1, max_size=60))
def test_sequence_in_group_property(spark, rows):
    import datetime as dt
    base = dt.datetime(2021, 3, 1)
    data = [(k, f"o{i:03d}", None if h is None else base + dt.timedelta(hours=h)) for i, (k, h) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, oid string, ts timestamp_ntz")
    got = {r["oid"]: r["seq"] for r in sequence_in_group(df, "k", "ts", "oid").collect()}
    for k in {r[0] for r in data}:
        srt = sorted((r for r in data if r[0] == k), key=lambda r: (r[2] is None, r[2] or base, r[1]))
        assert [got[r[1]] for r in srt] == list(range(1, len(srt) + 1))
