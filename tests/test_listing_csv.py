"""Tests for the CSV readers. All test data, including the malformed files, is synthetic."""

import random
from pathlib import Path

from lodgelens.plans.income import clean_income
from lodgelens.schemas import LISTING_FILE_COLUMNS
from lodgelens.sources.income_csv import read_income_files
from lodgelens.sources.landing import land_listing_files
from lodgelens.sources.listing_csv import BRONZE_SCHEMA, read_listing_files
from tests.builders import JUNE, MARCH, csv_text, make_input_df
from tests.comparison import assert_same_rows
from tests.expectations import parse_file_records

FRAGMENTS = [
    "a",
    "1",
    " ",
    ",",
    '"',
    '""',
    "\\",
    "\n",
    "\r\n",
    "#",
    "é",
    "🌿",
    "null",
    "id",
    "\t",
]


def make_file_rows(texts, snapshot_date=MARCH) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "city": "ashby",
            "snapshot_date": snapshot_date,
            "csv_text": text,
        }
        for file_id, text in enumerate(texts)
    ]


def land_files(folder, files) -> None:
    files_df = make_input_df(folder.spark, "listing_files", files)
    assert land_listing_files(files_df, folder) == len(files)


def random_csv_text(rng: random.Random) -> str:
    def random_field() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 2, 5])))

    header = rng.sample([*LISTING_FILE_COLUMNS, "other", "ID"], k=rng.randint(1, 8))
    rows = [
        [random_field() for _ in range(rng.randint(0, len(header) + 2))]
        for _ in range(20)
    ]
    line_terminator = rng.choice(["\n", "\r\n"])
    text = csv_text([header, *rows], line_terminator, quote_all=rng.random() < 0.3)
    return text.removesuffix(line_terminator) if rng.random() < 0.3 else text


def test_parsed_records_match_python_csv_module(folder):
    rng = random.Random(5)
    edge_cases = [
        "",
        "id,price",
        "\r\n\nid,price\r\n1,2\n3,4\r\n\r\n,\r\n",
        csv_text([["description", "id"], ["long, " * 100_000, "1"]]),
        'id,listing_name,price\n1,"abc\r",\n',
        "\r\nlisting_name,id\r\nlisting_name,7\r\nx,8\r\n",
        'id,"a\nb",price\n1,2,3\n',
        "id,price\n1,2" + ",surplus" * 21_000 + "\n3,4\n",
        csv_text([[*range(3000), "id"], [*range(3000), "5"]]),
    ]
    files = make_file_rows([*edge_cases, *(random_csv_text(rng) for _ in range(150))])
    land_files(folder, files)
    expected = [row.values() for file in files for row in parse_file_records(file)]
    assert_same_rows(read_listing_files(folder).select(*BRONZE_SCHEMA), expected)


def test_malformed_files_do_not_affect_valid_files(folder):
    malformed = [
        'id,price\n1,"never closed\n2,3\n',
        "id,id\n1,2\n",
        '"id,price\n1,2\n',
        'id\n"a"b"\n',
    ]
    land_files(folder, make_file_rows(["price,id\n9,1\n", *malformed, "x" * 200_000]))
    valid_df = read_listing_files(folder).filter("file_id = 0")
    assert valid_df.select("id", "price").collect() == [("1", "9")]


def test_extra_columns_are_preserved_without_overwriting_schema_columns(folder):
    land_files(
        folder, make_file_rows(["id,instant_bookable,city,ID\n1,t,elsewhere,2\n"])
    )
    (row,) = read_listing_files(folder).collect()
    assert (row.id, row.city) == ("1", "ashby")
    assert row.extra_columns == {
        "instant_bookable": "t",
        "city": "elsewhere",
        "ID": "2",
    }


def test_bare_carriage_return_is_not_a_line_terminator(folder):
    land_files(folder, make_file_rows(["id,price\r\n1\r2,\r\r\n3,4\r"]))
    actual_df = read_listing_files(folder).select("id", "price")
    assert_same_rows(actual_df, [("1\r2", "\r"), ("3", "4\r")])


def test_each_income_file_is_parsed_with_its_own_header(folder):
    geo_id = "1400000US01001000100"
    files = {
        "007": [["GEO_ID", "B19013_001E"], ["Geography", "Estimate"], [geo_id, "-"]],
        "b": [["B19013_001E", "more", "GEO_ID"], ["250,000+", 'a "b",\nc', geo_id]],
        "empty": [],
    }
    for name, rows in files.items():
        (folder / f"income_file={name}").create()
        Path(folder.path, f"income_file={name}", "data.csv").write_text(csv_text(rows))
    income_df = clean_income(read_income_files(folder))
    assert_same_rows(
        income_df, [("007", geo_id[9:], None), ("b", geo_id[9:], 250_000.0)]
    )


def test_reads_only_snapshots_in_manifest(spark, folder):
    land_files(
        folder, make_file_rows(["id\n1\n"], MARCH) + make_file_rows(["id\n2\n"], JUNE)
    )
    manifest_df = make_input_df(spark, "snapshot_manifest", make_file_rows([""], JUNE))
    assert [row.id for row in read_listing_files(folder, manifest_df).collect()] == [
        "2"
    ]
