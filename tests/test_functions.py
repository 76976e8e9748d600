import pytest
from pyspark.sql import functions as F

from tests.support import column, panel, collect_sorted
from yieldframe.functions import climate, numeric, text
from yieldframe.runtime import create_small_df


def apply(spark, function, values, dtype="string") -> list:
    df = create_small_df(spark, enumerate(values), f"row_id int, x {dtype}")
    return column(df.withColumn("x", function(F.col("x"))), "x")


def test_parses_only_plain_finite_decimals(spark):
    valid = {"12": 12, "12.": 12, " -.5\t": -0.5, "+3.1E0": 3.1, "7\r\n": 7}
    invalid = [
        "***",
        "NaN",
        "Infinity",
        "1e999",
        "1,204.5",
        "12d",
        "0x1p3",
        "٣",
        ".",
        "1 2",
        "",
        None,
    ]
    assert apply(spark, text.number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_integer_parsing_truncates_toward_zero(spark):
    years = {"2019.0": 2019, "2019.7": 2019, "-1.9": -1, "3e9": None, "2019Q2": None}
    assert apply(spark, text.whole_number, years) == list(years.values())


def test_names_are_standardised(spark):
    countries = ["\tUnited States ", "united states", "Russian Federation", " ", None]
    assert apply(spark, text.standard_country, countries) == [
        "USA",
        "united states",
        "Russia",
        None,
        None,
    ]
    assert apply(spark, text.standard_crop, ["Rice, Paddy", " CORN", "ÉPEAUTRE"]) == [
        "rice",
        "maize",
        "épeautre",
    ]


def test_headers_and_column_names_normalise_to_same_key(spark):
    keys = {
        " Yield (t/ha) ": "yield_t_ha",
        "Land (%)": "land_pct",
        "A  b": "a_b",
        "A - b": "a__b",
    }
    assert (
        apply(spark, text.name_key, keys)
        == list(map(text.column_key, keys))
        == list(keys.values())
    )


def test_near_ties_round_half_even(spark):
    values = [0.25, 0.35, 0.25 + 1e-12, 0.2501, -0.25, None]
    assert apply(spark, lambda x: numeric.round_half_even(x, 1), values, "double") == [
        0.2,
        0.4,
        0.2,
        0.3,
        -0.2,
        None,
    ]


def test_clip_preserves_nulls(spark):
    assert apply(spark, numeric.clip, [-1.0, 0.5, 2.0, None], "double") == [
        0,
        0.5,
        1,
        None,
    ]


def test_monthly_aggregates_ignore_nulls(spark):
    months = [[1.0, None, 5.0], [None, None]]
    assert apply(spark, numeric.sum_of_present, months, "array<double>") == [6, None]
    assert apply(spark, numeric.mean_of_present, months, "array<double>") == [3, None]


def test_climate_formulas(spark):
    overrides = {"temperature": 22.0, "co2_emission": 420.0}
    df = panel(
        spark,
        *(
            overrides | {"rainfall": rainfall}
            for rainfall in (600.0, 700.0, 701.0, -1.0)
        ),
    )

    def evaluate(formula) -> list:
        return column(df.withColumn("x", formula()), "x")

    assert evaluate(climate.growing_season_quality)[:3] == pytest.approx(
        [0.94, 0.94, 0.830182], abs=1e-6
    )
    assert evaluate(climate.temp_rain_ratio)[::3] == [pytest.approx(22 / 601), None]
    assert evaluate(climate.extreme_weather_risk)[0] == pytest.approx(
        0.096364, abs=1e-6
    )
    assert evaluate(climate.co2_fertilization_effect)[0] == pytest.approx(
        2.027326, abs=1e-6
    )
