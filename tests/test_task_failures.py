"""Tests that jobs neither lose nor duplicate rows when tasks fail partway and are retried."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from lodgelens.jobs.lake import Lake
from lodgelens.sources.landing import land_listing_files
from lodgelens.sources.listing_csv import read_listing_files
from tests.builders import JUNE, MARCH, make_input_df, record, make_two_tract_geography


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits all its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_files_are_landed_exactly_once_with_task_retries(spark, folder):
    files = [
        {
            "file_id": i,
            "city": "ashby",
            "snapshot_date": MARCH,
            "csv_text": f"id\n{i}\n",
        }
        for i in range(10)
    ]
    assert (
        land_listing_files(
            fail_first_task_attempt(make_input_df(spark, "listing_files", files)),
            folder,
        )
        == 10
    )
    assert sorted(int(row.id) for row in read_listing_files(folder).collect()) == list(
        range(10)
    )


def test_silver_records_are_written_exactly_once_with_task_retries(spark, folder):
    rows = [
        record(i, snapshot_date=snapshot_date)
        for i, snapshot_date in enumerate([MARCH, JUNE] * 5)
    ]
    lake = Lake(folder)
    lake.build_silver(
        fail_first_task_attempt(make_input_df(spark, "listings_raw", rows)),
        make_two_tract_geography(spark),
    )
    assert sorted(row.listing_id for row in lake.silver.read().collect()) == list(
        range(10)
    )
