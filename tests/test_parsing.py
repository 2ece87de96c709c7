"""Tests for parsing numbers, incomes, prices and WKT geometry. Malformed values are synthetic."""

import pytest

from lodgelens.functions import parsing
from lodgelens.operators.profiling import null_profile
from lodgelens.plans.income import clean_income
from lodgelens.plans.listings import clean_listings, get_rejected_listings
from lodgelens.plans.tracts import describe_polygons
from lodgelens.schemas import create_small_df
from tests.builders import make_input_df, polygon_wkt, record

NON_NUMERIC_CASES = dict.fromkeys(
    ["", " ", "+", "n/a", "NaN", "-Infinity", "$1,200", "34,5", "1 2", "１２"]
)


@pytest.mark.parametrize(
    ("formula", "readings"),
    [
        (
            parsing.parse_number("text", "bigint"),
            {" +12\t": 12, "-007": -7, str(2**63 - 1): 2**63 - 1}
            | dict.fromkeys([str(2**63), "12.0", "6.1E+17", "16+", "12L"])
            | NON_NUMERIC_CASES,
        ),
        (
            parsing.parse_number("text", "int"),
            {str(2**31 - 1): 2**31 - 1, str(2**31): None},
        ),
        (
            parsing.parse_number("text", "double"),
            {" 1.5\n": 1.5, ".5": 0.5, "5.": 5.0, "-1E+2": -100.0, "1e308": 1e308}
            | dict.fromkeys(["1e999", "12d", "12F", "0x1p3", "1e", ".", "inf"])
            | NON_NUMERIC_CASES,
        ),
        (
            parsing.parse_income("text"),
            {"250,000+": 250_000, "2,500-": 2500}
            | dict.fromkeys(["-", "-666666666", "N", ""]),
        ),
        (
            parsing.parse_price("text"),
            {"$1,250.00": 1250, " $ 80 ": 80, "99.5": 99.5}
            | dict.fromkeys(["34,5", "-$4", "$"]),
        ),
        (
            parsing.parse_permit_number("text"),
            {" STR-1 ": "str-1", "Exempt": None, "Pending": None},
        ),
    ],
    ids=["bigint", "int", "double", "income", "price", "permit"],
)
def test_parsers_are_strict_and_return_null_for_invalid_input(spark, formula, readings):
    input_df = create_small_df(
        spark, [[text] for text in [*readings, None]], {"text": "string"}
    )
    assert dict(input_df.selectExpr("text", formula).collect()) == readings | {
        None: None
    }


def test_each_record_is_accepted_or_rejected_with_first_failure_reason(spark):
    coordinates = [
        ("90", "-180"),
        (None, "x"),
        ("x", "999"),
        ("90.0001", "0"),
        (" 1e1 ", "0"),
    ]
    rows = [
        record(i, latitude=lat, longitude=lon)
        for i, (lat, lon) in enumerate(coordinates)
    ]
    raw_df = make_input_df(spark, "listings_raw", rows)
    assert dict(clean_listings(raw_df).select("listing_id", "latitude").collect()) == {
        0: 90,
        4: 10,
    }
    reasons = dict(get_rejected_listings(raw_df).select("id", "reason").collect())
    assert reasons == {"1": "missing", "2": "malformed", "3": "out_of_range"}


def test_clean_income_keeps_only_well_formed_tract_ids(spark):
    valid_id = "1400000US01001000100"
    geo_ids = [
        valid_id,
        valid_id + "\n",
        valid_id + "0",
        valid_id[:-1],
        valid_id.lower(),
        "1500000US01001000100",
        None,
    ]
    raw_df = make_input_df(
        spark, "tract_income_raw", [{"geo_id": geo_id} for geo_id in geo_ids]
    )
    assert [row.tract_geoid for row in clean_income(raw_df).collect()] == [
        "01001000100"
    ]


def test_describe_polygons_validates_wkt_and_computes_metrics(spark):
    large_polygon_wkt = polygon_wkt(
        [(x, 0) for x in range(20_000)] + [(19_999, 1), (0, 1), (0, 0)]
    )
    valid_cases = {
        "polygon((0 0,2 0,2 2,0 0))": (1, 0, 4, 2.0),
        "\tPOLYGON (\n( +0 0. , 2e0\t0,2 2,.0 -0 ) ) ": (1, 0, 4, 2.0),
        "POLYGON ((0 0, 0 4, 4 4, 4 0, 0 0), (1 1, 1 2, 2 2, 1 1))": (1, 1, 9, 15.5),
        "MULTIPOLYGON(((0 0,4 0,4 4,0 0),(2 1,3 1,3 2,2 1)),\n( (5 5,6 5,6 6,5 5)))": (
            2,
            1,
            12,
            8,
        ),
        large_polygon_wkt: (1, 0, 20_003, 19_999.0),
    }
    empty_cases = [None, "POLYGON EMPTY", " multipolygon empty "]
    invalid_cases = [
        "",
        "POINT (1 2)",
        "POLYGON ((0 0, 1 0, 1 1, 0 1))",
        "POLYGON ((0 0, 1 1, 0 0))",
        "POLYGON ((0 0, 1 0, 1 1, 0 0)",
        "POLYGON ((0 0, 1 0, 1 1, 0 0)) x",
        "POLYGON ((0 0 0, 1 0 0, 1 1 0, 0 0 0))",
        "POLYGON ((0 0, 1e999 0, 1 1, 0 0))",
        "POLYGON ((0 0, NaN 0, 1 1, 0 0))",
        "POLYGON ((0 0, 1-2 0, 1 1.2.3, 0 0))",
        "MULTIPOLYGON ((0 0, 1 0, 1 1, 0 0))",
    ]
    expected = [("ok", *metrics) for metrics in valid_cases.values()]
    expected += [("empty", *[None] * 4)] * 3 + [("unreadable", *[None] * 4)] * len(
        invalid_cases
    )
    wkt_values = [*valid_cases, *empty_cases, *invalid_cases]
    shapes = [
        {"geoid": f"{i:02}", "geometry_wkt": wkt} for i, wkt in enumerate(wkt_values)
    ]
    summary_df = describe_polygons(
        make_input_df(spark, "tract_shapes", shapes)
    ).orderBy("tract_geoid")
    metrics = summary_df.select(
        "status", "piece_count", "hole_count", "point_count", "area"
    )
    assert metrics.collect() == expected


def test_null_profile_percentages_round_half_up(spark):
    df = spark.range(4000 * 400).selectExpr(
        "10 * (id div 4000) + 1 AS nulls", "if(id % 4000 < nulls, NULL, 1) AS value"
    )
    profile = null_profile(df, {"value": "value"}, by=["nulls"], percent=True).collect()
    assert all(row.pct_null_value == (5 * row.nulls + 1) // 2 / 100 for row in profile)
