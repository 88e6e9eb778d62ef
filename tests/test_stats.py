"""Numerical kernels checked against direct, loop-based formulas."""

from __future__ import annotations

import math

import numpy as np
import pytest

from demandkit.functions import stats


def _nw_bruteforce(X, e, xtx_inv, L):
    k = X.shape[1]
    s = np.zeros((k, k))
    n = len(e)
    for lag in range(0, L + 1):
        w = 1.0 if lag == 0 else 1.0 - lag / (L + 1.0)
        for t in range(lag, n):
            g = np.outer(X[t] * e[t], X[t - lag] * e[t - lag])
            s += w * (g if lag == 0 else g + g.T)
    return xtx_inv @ s @ xtx_inv


def test_newey_west_matches_the_double_sum():
    rng = np.random.default_rng(0)
    X = np.column_stack([np.ones(25), rng.normal(size=25), rng.normal(size=25)])
    y = X @ [1.0, 2.0, -1.0] + rng.normal(size=25)
    beta, resid, pinv, rank = stats.ols(X, y)
    assert rank == 3
    for L in (0, 1, 4):
        assert np.allclose(stats.newey_west_cov(X, resid, pinv, L), _nw_bruteforce(X, resid, pinv, L))


def test_normal_p_value_of_a_published_effect():
    # An effect of 989 with a standard error of 469.6 has a two-sided normal p of 0.0352.
    assert stats.normal_two_sided_p(989 / 469.6) == pytest.approx(0.0352, abs=5e-5)


@pytest.mark.parametrize("t,df,p", [(2.0, 10, 0.07338803), (1.0, 3, 0.39100221), (3.5, 30, 0.00147681)])
def test_student_t_p_values(t, df, p):
    assert stats.student_t_two_sided_p(t, df) == pytest.approx(p, rel=1e-5)


def test_ridge_matches_augmented_least_squares():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(30, 4))
    y = rng.normal(size=30)
    b0, beta = stats.ridge_fit(X, y, 1.0)
    A = np.vstack([np.column_stack([np.ones(30), X]), np.column_stack([np.zeros(4), np.eye(4)])])
    coef = np.linalg.lstsq(A, np.concatenate([y, np.zeros(4)]), rcond=None)[0]
    assert b0 == pytest.approx(coef[0]) and np.allclose(beta, coef[1:])


def test_r_squared_of_a_constant_target_is_undefined():
    assert math.isnan(stats.r_squared(np.ones(5), np.zeros(5)))
