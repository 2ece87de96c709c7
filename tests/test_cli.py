"""End-to-end CLI tests, from synthetic downloads to tables, views and data quality checks."""

import gzip
import json

import pyarrow.parquet as pq
import pytest

from lodgelens.cli import main
from lodgelens.jobs.downloads import CorruptShapefileError
from lodgelens.queries.catalog import QUERIES
from lodgelens.schemas import INPUT_SCHEMAS
from tests.builders import (
    make_arrow_table,
    csv_text,
    make_dbf_bytes,
    record,
    make_shp_bytes,
    make_square,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def places(tmp_path) -> dict[str, list[str]]:
    """Write bronze files for two cities sharing a shapefile and return the CLI path options."""
    header = [
        "id",
        "latitude",
        "longitude",
        "neighbourhood_cleansed",
        "host_id",
        "amenities",
    ]
    income_rows = [
        ["GEO_ID", "NAME", "B19013_001E"],
        ["Geography", "Geographic Area Name", "Estimate"],
        ["1400000US01001000100", "Tract 1, Ash County", "250,000+"],
    ]

    def make_listings_gzip(*rows) -> bytes:
        return gzip.compress(csv_text([header, *rows]).encode())

    files = {
        "city=ashby/snapshot_date=2025-03-01/listings.csv.gz": make_listings_gzip(
            [1, 0.5, 0.5, "Quay", 7, '["Wifi",\n"Oven"]'], [2, "n/a", 0.5, "Quay", 7]
        ),
        "city=ashby/snapshot_date=2020-01-01/listings.csv.gz": make_listings_gzip(
            [9, 0.5, 0.5]
        ),
        "city=birkmoor/snapshot_date=2025-03-01/listings.csv.gz": make_listings_gzip(
            [3, 0.5, 1.5, "Fen", 7]
        ),
        "city=ashby/shapes/tracts.shp": make_shp_bytes(
            [[make_square(0, 0, 1)], [make_square(1, 0, 1)]]
        ),
        "city=ashby/shapes/tracts.dbf": make_dbf_bytes(
            [("01001000100", 5), ("01001000200", 5)]
        ),
        "city=ashby/income/data.csv": csv_text(
            income_rows, "\r\n", quote_all=True
        ).encode("utf-8-sig"),
    }
    for name, content in files.items():
        path = tmp_path / "bronze" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    shared_config = {
        "shape_set": "city=ashby/shapes",
        "income_file": "city=ashby/income/data.csv",
        "snapshots": ["2025-03-01"],
    }
    city_codes = {"ashby": "ASH", "birkmoor": "BIR"}
    cities = [
        {"city": city, "city_code": code, **shared_config}
        for city, code in city_codes.items()
    ]
    (tmp_path / "cities").write_text(json.dumps(cities))
    return {
        name: [f"--{name}", str(tmp_path / name)]
        for name in ("bronze", "cities", "lake")
    }


def test_run_deliver_and_publish_end_to_end(spark, places, tmp_path):
    path_options = sum(places.values(), [])
    assert (
        main(["run", *path_options, "--database", "market", "--retry-delay", "0"]) == 0
    )
    silver_df = spark.read.parquet(str(tmp_path / "lake/silver/listings_enriched"))
    assert_same_rows(
        silver_df.select(
            "listing_id", "tract_geoid", "median_income", "extra_columns.amenities"
        ),
        [
            (1, "01001000100", 250_000.0, '["Wifi",\n"Oven"]'),
            (3, "01001000200", None, None),
        ],
    )
    concentration_df = spark.table("market.vw_host_concentration").select(
        "city", "largest_host_size"
    )
    assert_same_rows(concentration_df, [("ashby", 2), ("birkmoor", 2)])

    correction = make_arrow_table(
        [record(4, delivery_id=1)], INPUT_SCHEMAS["listing_deliveries"]
    )
    pq.write_table(correction, tmp_path / "correction.parquet")
    assert (
        main(
            [
                "deliver",
                *path_options,
                "--records",
                str(tmp_path / "correction.parquet"),
            ]
        )
        == 0
    )
    assert (
        main(["publish", *places["cities"], *places["lake"], "--database", "market"])
        == 0
    )
    all_cities_df = spark.table("market.FACT_LISTING_ALL").select("listing_id", "city")
    assert_same_rows(all_cities_df, [(4, "ASH"), (3, "BIR")])


def test_checks_fail_on_duplicate_load_until_gold_is_rebuilt(spark, places, tmp_path):
    assert main(["silver", *sum(places.values(), [])]) == 0
    assert main(["gold", *places["lake"]]) == 0
    host_summary_path = str(tmp_path / "lake/gold/fact_host_summary")
    spark.read.parquet(host_summary_path).write.mode("append").parquet(
        host_summary_path
    )
    assert main(["check", *places["lake"]]) == 1
    assert main(["gold", *places["lake"]]) == 0
    assert main(["check", *places["lake"]]) == 0


def test_corrupt_shapefile_fails_silver_job(spark, places, tmp_path):
    (tmp_path / "bronze/city=ashby/shapes/tracts.dbf").write_bytes(b"")
    with pytest.raises(CorruptShapefileError, match="tracts"):
        main(["silver", *sum(places.values(), [])])


def test_query_command_saves_result(spark, sample_tables, tmp_path):
    data_dir = str(sample_tables / "sf0.001")
    result_path = str(tmp_path / "result")
    options = ["--data", data_dir, "--output", str(tmp_path), "--save", result_path]
    assert main(["query", "listing_rejects", *options]) == 0
    assert (
        pq.read_table(result_path).num_rows
        == pq.read_table(tmp_path / "quarantine").num_rows
        > 0
    )


def test_list_command_prints_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
