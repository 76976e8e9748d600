"""Small input tables of edge-case rows. All names, files and corrupted texts are synthetic test data."""

import itertools
import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import reports

COUNTRIES = [
    "Aland",
    "Aland",
    "Aland",
    "Borduria",
    " Borduria\t",
    "BORDURIA",
    'Île, "Sud"',
    "USA",
    "",
    None,
]
CROPS = ["wheat", "wheat", "rice", "maize", "soybean", " Wheat", "ÉPEAUTRE", "", None]
NUMBERS = [
    "12",
    " 7.5\t",
    "-.5",
    "+3.1E0",
    "12.",
    "0",
    "***",
    "NaN",
    "1,204.5",
    "12d",
    "0x10",
    "1e999",
    "٣",
    "",
    None,
]
YEARS = ["2001", "2002.9", " 2003 ", "2e3", "-0.5", "3000000000", "2001Q2", "", None]

BODIES = {
    "fao": [
        '\ufeff\r\nArea,Item,Year,Element,Value\r\n"United States ","Rice, paddy",2001,Production,10,extra\r\n \r\n'
        "USA,rice,2001.0,Area harvested,4\r\nUSA,rice,2001\r\nArea,Item,Year,Element,Value",
        "Area,Country,Crop,Year,Production,production,Yield (t/ha),Yield hg,\n"
        "0,Aland,Corn,2001,5,99,,\n2,Aland,maize,2002,5,1,3,4",
        "Country,Crop,Year\nAland,wheat,2001",
        "Country,Crop,Value\nAland,wheat,3",
    ],
    "world_bank": [
        "year,Country,countryiso3code,Country Code,,Land (%),land_pct\n"
        '2001,"A ""big"" land",X,,1,2,3\nsoon,Aland\n2002,Aland',
        "Country,Year",
    ],
    "nasa": [
        " year is not the header\nYEAR,Jan,February,JAN,Mean\n2001,1,***,7,9\n2001,5,5\n2002,***,\n2002,2,4\nYear,Jan",
        "Year,Annual,J-D\n2001,1,***\n2003,1,-.25\nThe end",
        "Year,Smoothed\n2001,1",
        "2001,1",
    ],
    "noaa": [
        "country,ISO3,year,Jan,Precipitation (mm),Dec\nAland,,2001,1,,2\nAland,AL,2001,1,9,2\nAland,AA,2002",
        "Country,Year\nAland,2001",
    ],
    "usgs": [
        "Country,Year,Streamflow,streamflow/index\nAland,2001,1,2\n Aland,2001,3",
        "Basin,Year\nx,2001",
    ],
    "panel": [
        "Yield,Country,Remarks,Synthetic Data Used,Extreme_Weather_Events\n"
        'NaN," A, b ","x, ""y""", TRUE ,2.9\n,,\n1,"",,no,-1e1,surplus',
    ],
}


def _api_record(country, date, value, **overrides) -> dict:
    return {
        "country": {"id": "X", "value": country},
        "countryiso3code": "",
        "date": date,
        "value": value,
        **overrides,
    }


FETCH_METADATA = {"indicator": "SP.POP.TOTL", "fetched_at": datetime(2026, 1, 1)}
PAYLOADS = [
    json.dumps(
        [
            {},
            [
                _api_record("Aland", "2001", 1),
                7,
                None,
                [],
                "text",
                _api_record("Aland", "2001", "2.5"),
                {},
            ],
        ]
    ),
    json.dumps(
        [
            None,
            [
                _api_record("Aland", "2001", None, countryiso3code="AL"),
                _api_record(" United States", "2002.0", True),
            ],
        ]
    ),
    json.dumps([{}, [_api_record("World", "2001", 3, region={"value": "Aggregates"})]]),
    json.dumps([{}, [json.dumps(_api_record("Quoted", "2001", 4))]]),
    json.dumps([{}, [_api_record("Trailing", "2001", 5)]]) + " and more",
    json.dumps([{}, [_api_record("Cut", "2001", 6)]])[:-1],
    json.dumps([{}, {"country": {"value": "Object"}, "date": "2001"}]),
    "<html>busy</html>",
    "",
    None,
]


def edge_case_rows(first_id: int = 10**6) -> dict[str, list[dict]]:
    """Generate edge-case rows for each input table that grows with the data, with ids starting at ``first_id``."""
    rng = random.Random(7)

    def random_measurement(
        low: float, high: float, *edge_values: float
    ) -> float | None:
        return rng.choices(
            [round(rng.uniform(low, high), 3), rng.choice(edge_values), None],
            [16, 2, 2],
        )[0]

    def random_climate() -> dict:
        return {
            "temperature": random_measurement(-5, 45, -50, 60, -99.9),
            "rainfall": random_measurement(0, 2000, -1, 400, 700, 10_000),
            "co2_emission": random_measurement(300, 580, 0, 280, 999.9),
            "humidity": random_measurement(0, 100, 0, 100, 140),
        }

    def random_timestamp() -> datetime | None:
        return rng.choice(
            [
                datetime(2005, 1, 1),
                datetime(2010, 1, 1),
                datetime(2019, 12, 31, 23, 59, 59),
                None,
            ]
        )

    panel_rows = [
        {
            "country": rng.choice(COUNTRIES),
            "crop": rng.choice(CROPS),
            "year": rng.choice([1999, 2001, 2002, 2003, 2010, 2019, 2020, 2025, None]),
            **random_climate(),
            "yield": random_measurement(0, 9, 0, -1, 40),
            "area": random_measurement(1, 500, 0, -1),
            "production": random_measurement(1, 4000, 0, -1),
            "extreme_weather_events": rng.choice([0, 0, 1, 2, 3, 9, None]),
            "synthetic_data_used": rng.choice([True, False, False, None]),
            "data_source": rng.choice(
                ["Census", "Census", "census", "Registry", "", None]
            ),
            "reported_at": random_timestamp(),
        }
        for _ in range(300)
    ]
    panel_rows += (
        panel_rows[:20]
        + [panel_rows[20] | {"humidity": None}] * 9
        + [{}, {"year": 2001}]
    )
    requests = [
        {
            "request_id": first_id + i,
            "requested_at": datetime(2026, 1, 1),
            "country": rng.choice([*COUNTRIES, "Nowhere"]),
            "crop": rng.choice([*CROPS, "Rice"]),
            "year": rng.choice([-5, 2030, 2050, None]),
            **random_climate(),
            "model": rng.choice(
                [
                    "statistical",
                    "random_forest",
                    "sampled_boosting",
                    "Random_Forest",
                    "",
                    None,
                ]
            ),
        }
        for i in range(80)
    ]
    degenerate_climate = {
        "temperature": 20.0,
        "rainfall": -1.0,
        "co2_emission": 0.0,
        "humidity": 0.0,
    }
    requests[0] |= {"crop": "rice", "year": 2030, **degenerate_climate}
    files = [
        (source, body)
        for source, bodies in BODIES.items()
        for body in (*bodies, "", " \n", None)
    ]
    file_names = [
        "fao_production.csv",
        "fao_crop_data.csv",
        "nasa_temperature.csv",
        "world_bank_context.csv",
        "other.csv",
    ]
    return {
        "crop_panel": [
            {"row_id": first_id + i, **report} for i, report in enumerate(panel_rows)
        ],
        "whatif_requests": requests + requests[:10],
        "crop_export": [
            {
                "area": rng.choice(
                    [*COUNTRIES, "United States of America", "united states"]
                ),
                "item": rng.choice([*CROPS, "Corn", "RICE, PADDY "]),
                "year": rng.choice(YEARS),
                "element": rng.choice(
                    [
                        "Production",
                        "Area (harvested)",
                        " AREA",
                        "Yield (t/ha)",
                        "Stocks",
                        None,
                    ]
                ),
                "value": rng.choice(NUMBERS),
            }
            for _ in range(600)
        ],
        "station_rainfall": [
            {
                "station_id": first_id,
                "country": rng.choice(COUNTRIES),
                "iso3": rng.choice(["AL", " A", "", None]),
                "year": rng.choice(YEARS),
                **{
                    name: rng.choice(NUMBERS)
                    for name in ("precipitation_mm", "jan", "dec")
                },
            }
            for _ in range(100)
        ],
        "hydrology_readings": [
            {
                "site_id": first_id,
                "country": rng.choice([*COUNTRIES, "Russian Federation"]),
                "country_code": rng.choice(["BO", "", None]),
                "year": rng.choice([2001, 2002, None]),
                "measured_at": random_timestamp(),
                "soil_moisture": rng.choice([0.2, None]),
                "streamflow": random_measurement(0, 1, 0),
            }
            for _ in range(50)
        ],
        "indicator_payloads": [
            {"payload_id": first_id + i, "body": body, **FETCH_METADATA}
            for i, body in enumerate(PAYLOADS)
        ],
        "landed_files": [
            {
                "file_id": first_id + i,
                "drop_id": first_id + i % 2,
                "source_key": source,
                "folder": rng.choice(["raw", "cache"]),
                "file_name": rng.choice(file_names),
                "modified_at": datetime(2026, 1, 1),
                "body": body,
            }
            for i, (source, body) in enumerate(files)
        ],
    }


def synthetic_reports() -> list[dict]:
    """Generate reports whose yield is a per-series baseline minus a heat penalty, plus Gaussian noise."""
    rng, rows = random.Random(11), []
    for country, crop in itertools.product(
        range(20), ["maize", "rice", "soybean", "wheat"]
    ):
        base_yield = rng.uniform(3, 14)
        for year in range(2000, 2022):
            temperature = rng.gauss(20, 3)
            area = rng.uniform(50, 500)
            crop_yield = base_yield - 0.1 * (temperature - 20) + rng.gauss(0, 0.2)
            weather = {
                "rainfall": rng.gauss(600, 90),
                "co2_emission": 2 * year - 3630,
                "humidity": rng.gauss(60, 5),
            }
            measurements = {
                "temperature": temperature,
                "yield": crop_yield,
                "area": area,
                "production": crop_yield * area,
            }
            rows.append(
                {
                    "country": f"Land {country}",
                    "crop": crop,
                    "year": year,
                    **weather,
                    **measurements,
                }
            )
    corruptions = [
        {"country": None},
        {"yield": None},
        {"rainfall": None},
        {"humidity": 140.0},
        {"area": None},
        {},
    ]
    return reports(*(row | rng.choice(corruptions) for row in rows[::15]), *rows)


def write_tables(
    sample_dir: Path,
    target_dir: Path,
    extra_rows: dict[str, list[dict]],
    keep_sample: bool,
) -> str:
    """Write each sample table with its ``extra_rows`` appended, or replaced by them if ``keep_sample`` is false."""
    for name in (
        *extra_rows,
        "fallback_panel",
        "country_profiles",
        "crop_profiles",
        "saved_trees",
    ):
        table = pq.read_table(sample_dir / f"{name}.parquet")
        if name in extra_rows:
            extra_table = pa.Table.from_pylist(extra_rows[name], table.schema)
            table = (
                pa.concat_tables([table, extra_table]) if keep_sample else extra_table
            )
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)
