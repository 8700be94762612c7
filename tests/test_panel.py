import os

import numpy as np
import pytest

from tests.conftest import assert_matches_sql
from tidewater.plans import panel as p

# Means rounded half to even can land on either side of a tie when two
# engines sum floats in a different order: allow one unit of the last place.
ROUNDED_TOL = {"panel_descriptives": 0.0100001}

CASES = [
    (p.panel_build, p.PANEL_SQL),
    (p.panel_descriptives, p.PANEL_DESCRIPTIVES_SQL),
    (p.panel_round_changes, p.PANEL_ROUND_CHANGES_SQL),
    (p.panel_first_last_change, p.PANEL_FIRST_LAST_CHANGE_SQL),
    (p.panel_baseline_attached, p.PANEL_BASELINE_ATTACHED_SQL),
    (p.participant_maturity, p.PARTICIPANT_MATURITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sql, sf01, abs_tol=ROUNDED_TOL.get(job.__name__, 1e-9))


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_odd_rows(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(job(spark, odd), sql, odd, abs_tol=ROUNDED_TOL.get(job.__name__, 1e-9))


def test_descriptive_table_rounds_each_test_to_its_digits(spark, sf01):
    from tests.conftest import duck
    sql = p._over_panel("""
    SELECT test, "group", time, COUNT(*) AS n, AVG(value) AS m,
           CASE WHEN COUNT(*) > 1 THEN stddev_samp(value) END AS s
    FROM panel GROUP BY 1, 2, 3""")
    res = duck(sf01).execute(sql).fetchall()
    want = {(t, g, tm): (n, m, sd) for t, g, tm, n, m, sd in res}
    got = p.panel_descriptive_table(spark, sf01).collect()
    assert len(got) == len(want)
    order = [(p.TESTS.index(r["test"]), p.GROUPS.index(r["group"]), r["time"]) for r in got]
    assert order == sorted(order)
    for r in got:
        n, m, sd = want[(r["test"], r["group"], r["time"])]
        largest = max(abs(v[1]) for k, v in want.items() if k[0] == r["test"])
        d = 0 if largest >= 100 else 1 if largest >= 10 else 2
        assert r["n"] == n and r["digits"] == d
        for value, exact in ((r["mean"], m), (r["sd"], sd)):
            if exact is None:
                assert value is None
                continue
            assert abs(value - exact) <= 0.5 * 10 ** -d + 1e-9
            assert abs(value * 10 ** d - round(value * 10 ** d)) < 1e-6
