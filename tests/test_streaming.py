"""Streaming tests, including failure after a batch is written but before Spark commits it."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lodgelens.plans.listings import clean_listings
from lodgelens.schemas import INPUT_SCHEMAS
from lodgelens.sources.listing_csv import read_listing_files
from lodgelens.storage.keyed_table import KeyedTable
from lodgelens.storage.parquet import ParquetTable
from lodgelens.streaming import running_totals
from lodgelens.streaming.file_ingest import FileIngest
from lodgelens.streaming.inbox import Inbox
from lodgelens.streaming.replay import replay_table
from lodgelens.streaming.runner import STATE_SETTINGS, run_available_now, start
from tests.builders import (
    JUNE,
    MARCH,
    SEPTEMBER,
    make_arrow_table,
    make_input_df,
    record,
)
from tests.comparison import assert_same_rows, get_parquet_mtimes


def make_populated_inbox(folder, table_name: str, batches) -> Inbox:
    inbox = Inbox(folder / "inbox", INPUT_SCHEMAS[table_name], files_per_batch=1)
    inbox.folder.create()
    for batch_index, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(rows, inbox.schema),
            f"{inbox.folder.path}/{batch_index}.parquet",
        )
    return inbox


def stop_after_second_batch(batch_handler):
    def wrapper(self, batch_df, batch_id):
        batch_handler(self, batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped")

    return wrapper


def test_replayed_batch_updates_state_exactly_once(spark, folder, monkeypatch):
    batches = [
        [record(1, snapshot_date=JUNE, number_of_reviews=5)],
        [
            record(1, snapshot_date=SEPTEMBER, number_of_reviews=9, host_id=2),
            record(None),
        ],
        [record(1, number_of_reviews=2, host_id=2), record(1, number_of_reviews=None)],
    ]
    stream_df = make_populated_inbox(folder, "listings_raw", batches).read_stream()
    totals_df = running_totals.aggregate_listing_state(clean_listings(stream_df))
    table = KeyedTable(
        folder / "table", dict(totals_df.dtypes), running_totals.LISTING_KEY
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", stop_after_second_batch(KeyedTable.upsert))
        run_available_now(
            spark, running_totals.upsert_into(totals_df, table, folder / "checkpoint")
        )
    run_available_now(
        spark, running_totals.upsert_into(totals_df, table, folder / "checkpoint")
    )
    assert table.read().collect() == [("ashby", 1, MARCH, SEPTEMBER, 3, 2, 2, 9, 7)]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_loads_each_file_once_and_quarantines_unlisted_files(
    spark, folder, monkeypatch
):
    files = [
        {
            "file_id": file_id,
            "city": "ashby",
            "snapshot_date": snapshot_date,
            "csv_text": "id\n1\n1\n2\n",
        }
        for file_id, snapshot_date in enumerate([JUNE, MARCH])
    ]
    stream_df = make_populated_inbox(
        folder, "listing_files", [files[:1], files[1:]]
    ).read_stream()
    ingest = FileIngest(folder, make_input_df(spark, "snapshot_manifest", files[1:]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(FileIngest, "load", stop_after_second_batch(FileIngest.load))
        run_available_now(spark, ingest.writer(stream_df))
    run_available_now(spark, ingest.writer(stream_df))
    ledger_df = ingest.ledger.read().select(
        "file_id", "status", "records", "listing_ids"
    )
    assert_same_rows(ledger_df, [(0, "unlisted", 0, 0), (1, "loaded", 3, 2)])
    assert [row.file_id for row in ingest.bronze.read().collect()] == [1, 1, 1]
    assert [
        row.file_id for row in read_listing_files(folder / "set_aside").collect()
    ] == [0, 0, 0]


@pytest.mark.parametrize("files", [1, 7])
def test_replay_emits_each_row_once_across_batches(spark, folder, files):
    table = ParquetTable(folder / "table", {"id": "bigint"})
    ids_by_batch = {}
    table.replace(spark.range(0, 100, numPartitions=files))

    def collect_batch(batch_df, batch_id):
        ids_by_batch[batch_id] = [row.id for row in batch_df.collect()]

    def build_writers(stream_df):
        writer = stream_df.writeStream.foreachBatch(collect_batch)
        return [writer.option("checkpointLocation", (folder / "checkpoint").path)]

    replay_table(table, build_writers, folder / "work")
    assert len(ids_by_batch) == 3 and all(ids_by_batch.values())
    assert sorted(sum(ids_by_batch.values(), [])) == list(range(100))
    assert get_parquet_mtimes(folder / "work") == {}

    spark.range(100, 110).write.parquet(table.folder.path, mode="append")
    replay_table(table, build_writers, folder / "work")
    assert sorted(sum(ids_by_batch.values(), [])) == list(range(110))


def test_duplicate_listings_are_combined_before_shuffle(spark, folder):
    stream_df = make_populated_inbox(
        folder, "listings_raw", [[record(1)] * 5000]
    ).read_stream()
    writer = running_totals.aggregate_listing_state(
        clean_listings(stream_df)
    ).writeStream.format("noop")
    writer = writer.outputMode("update").option(
        "checkpointLocation", (folder / "state").path
    )
    query = start(spark, writer.trigger(availableNow=True))
    query.awaitTermination()
    state_operators = query.recentProgress[0].stateOperators
    (dedupe_op,) = (op for op in state_operators if op.operatorName == "dedupe")
    assert (
        dedupe_op.numRowsUpdated,
        dedupe_op.customMetrics["numDroppedDuplicateRows"],
    ) == (1, 0)
