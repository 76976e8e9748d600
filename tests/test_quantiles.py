import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import collect_sorted
from yieldframe.operators import quantiles
from yieldframe.runtime import create_small_df

PROBABILITIES = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "high": 0.95, "highest": 1.0}

random = np.random.default_rng(1)
DISTRIBUTIONS = {
    "smooth": random.normal(0, 10, 900),
    "crowded": 400 + random.random(900) * 1e-9,
    "two scales": np.concatenate(
        [400 + random.random(800) * 1e-9, 400 + random.random(100)]
    ),
    "mostly one value": np.where(
        random.random(900) < 0.6, 3.0, random.normal(3, 0.01, 900)
    ),
    "wide": random.choice([-1, 0, 1], 900) * 10.0 ** random.uniform(-200, 200, 900),
    "single": np.array([7.0]),
    "pair": np.array([1.0, 2.0]),
}


@pytest.fixture(params=[8, quantiles.CELLS_PER_SPLIT], ids=["many steps", "usual"])
def values(spark, request, monkeypatch):
    monkeypatch.setattr(quantiles, "CELLS_PER_SPLIT", request.param)
    rows = [
        (name, float(value))
        for name, sample in DISTRIBUTIONS.items()
        for value in sample
    ]
    invalid_rows = [("blank", None), ("blank", np.inf), ("pair", np.nan), (None, 1.0)]
    return create_small_df(
        spark, rows + invalid_rows, "shape string, x double"
    ).repartition(3)


def expected_quantiles(distribution: str):
    return pytest.approx(
        np.quantile(DISTRIBUTIONS[distribution], list(PROBABILITIES.values())),
        rel=1e-15,
        abs=0,
    )


def test_grouped_quantiles_are_exact(values):
    actual = collect_sorted(
        quantiles.grouped_quantiles(values, ["shape"], "x", **PROBABILITIES)
    )
    assert [row[:2] for row in actual] == sorted(
        (name, len(sample)) for name, sample in DISTRIBUTIONS.items()
    )
    for distribution, _, *actual_quantiles in actual:
        assert actual_quantiles == expected_quantiles(distribution)


def test_column_quantiles_are_exact(values):
    wide_df = values.selectExpr(
        *(
            f"if(shape = '{name}', x, null) AS `{name}`"
            for name in (*DISTRIBUTIONS, "blank")
        )
    )
    actual = quantiles.column_quantiles(
        wide_df, wide_df.columns, list(PROBABILITIES.values())
    )
    assert actual == {name: expected_quantiles(name) for name in DISTRIBUTIONS} | {
        "blank": [None] * len(PROBABILITIES)
    }


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e12, 1e12), min_size=1, max_size=40))
def test_quartiles_match_numpy_for_arbitrary_values(spark, sample):
    df = create_small_df(spark, [(value,) for value in sample], "x double")
    assert quantiles.column_quartiles(df, ["x"])["x"] == pytest.approx(
        np.quantile(sample, [0.25, 0.5, 0.75])
    )
