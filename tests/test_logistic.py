"""Where a logistic model has no finite estimate; the rows are made up."""

import numpy as np
import pytest

from tidewater.operators import regression as reg

TERMS = ["one", "x", "z"]


def _fit(spark, rows, **more):
    df = spark.createDataFrame([(int(y), 1.0, float(x), float(z)) for y, x, z in rows], "y int, one double, x double, z double")
    return reg.logistic_fit(df, "y", TERMS, **more)


MIXED = [(0, 1, 2), (1, 2, 1), (0, 3, 5), (1, 1, 4), (0, 2, 2), (1, 4, 3), (1, 3, 1), (0, 4, 4)]


def test_estimate_that_exists_solves_the_likelihood_equations(spark):
    fit = _fit(spark, MIXED)
    x = np.array([[1, a, b] for _, a, b in MIXED], float)
    p = np.array([reg.logistic_probability(fit, row) for row in x])
    assert np.abs(x.T @ (np.array([r[0] for r in MIXED]) - p)).max() < 1e-6


@pytest.mark.parametrize("rows", [
    [],
    [(1, x, z) for _, x, z in MIXED],                             # one class
    [(int(x > 2), x, z) for _, x, z in MIXED],                    # x separates
    [(int(x + z > 5), x, z) for _, x, z in MIXED],                # a combination separates
    [*[(y, 0, z) for y, _, z in MIXED], (1, 1, 3), (1, 1, 4)],    # separated but for equal values
    [(y, x, 2 * x) for y, x, _ in MIXED],                         # dependent terms
    [(y, x, 0) for y, x, _ in MIXED],                             # a term without values
], ids=["none", "one_class", "one_term", "combination", "partly", "dependent", "zero"])
def test_no_estimate(spark, rows):
    fit = _fit(spark, rows)
    assert fit["beta"] is None and fit["cov"] is None and fit["n"] == len(rows)
    assert reg.logistic_probability(fit, [1, 0, 0]) is None
    assert all(r["estimate"] is None and r["std_error"] is None for r in reg.logistic_terms(spark, fit, TERMS).collect())
