"""Results that must not depend on the unit of prices, on rounding noise or on how a symbol is spelled."""

import datetime

import numpy as np
import pytest

from equitylens.operators.autoregression import solve_min_norm
from equitylens.operators.diagnostics import unit_root_test
from equitylens.operators.panel import unpivot_panel

DAY = datetime.date(2024, 1, 1)


@pytest.mark.parametrize("unit", [1e-6, 1.0, 1e5, 1e9])
def test_lag_coefficients_do_not_depend_on_the_unit(unit):
    z = np.random.default_rng(7).normal(0.3, 1.0, 300)
    x = np.column_stack((np.ones(298), z[1:-1], z[:-2]))
    want = np.linalg.lstsq(x, z[2:], rcond=None)[0]
    scaled = x * np.array([1, unit, unit])
    got = solve_min_norm(scaled.T @ scaled, scaled.T @ (z[2:] * unit))
    assert got == pytest.approx(want * np.array([unit, 1, 1]), rel=1e-8)


@pytest.mark.parametrize("step", [0.0, 2.5, 3e5])
def test_flat_and_straight_prices_get_the_shortest_solution(step):
    x = np.column_stack((np.ones(50), np.full(50, step), np.full(50, step)))
    y = np.full(50, step)
    assert solve_min_norm(x.T @ x, x.T @ y) == pytest.approx(np.linalg.lstsq(x, y, rcond=None)[0], abs=1e-9)


def test_exact_fit_is_not_stationary(spark):
    prices = [(s, DAY + datetime.timedelta(days=k), p) for s, series in {"A": (10.1, 11.3, 12.9), "B": (99.7, 45.1, 80.3), "C": (1.1, 1.7, 1.3)}.items()
              for k, p in enumerate(series)]
    rows = unit_root_test(spark.createDataFrame(prices, "symbol string, date date, close_price double"), "close_price").collect()
    assert {(r.test_stat, r.conclusion) for r in rows} == {(0.0, "Non-Stationary")}
