"""Check each query against its SQL definition or expectation on sample, edge-case and empty data."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lodgelens.operators.components import MAX_EDGES_PER_TASK_SETTING
from lodgelens.queries import streams
from lodgelens.queries.catalog import QUERIES
from lodgelens.queries.definitions import list_definition_names
from lodgelens.schemas import SILVER_SCHEMA
from lodgelens.storage.folder import Folder
from tests import awkward_market
from tests.builders import polygon_wkt, make_square
from tests.comparison import (
    Result,
    assert_same_result,
    assert_same_rows,
    run_sql_definition,
)
from tests.expectations import EXPECTATIONS

STREAMING_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == streams.__name__
]
GRAPH_QUERIES = [
    "listing_hotspots",
    "host_operator_groups",
    "dense_tract_regions",
    "relisted_listing_match",
    "home_churn",
]


def run(spark, name: str, data: Path, output: Path | None = None) -> Result:
    writes_output = (
        output and "output_dir" in inspect.signature(QUERIES[name]).parameters
    )
    result_df = QUERIES[name](
        spark, str(data), **({"output_dir": str(output)} if writes_output else {})
    )
    return Result(result_df.dtypes, result_df.collect())


def assert_query_result(name: str, result: Result, data: Path) -> None:
    if name in EXPECTATIONS:
        EXPECTATIONS[name](result, data)
    else:
        assert_same_result(result, run_sql_definition(name, data))


@pytest.fixture(scope="module")
def data_sets(sample_tables, tmp_path_factory) -> dict[str, Path]:
    return {
        "sample": sample_tables / "sf0.01",
        "awkward": awkward_market.write_tables(tmp_path_factory.mktemp("awkward")),
        "empty": awkward_market.write_tables(
            tmp_path_factory.mktemp("empty"), empty=True
        ),
    }


@pytest.fixture(scope="module")
def pool():
    """Yield a thread pool to run queries concurrently, as each leaves most cores idle on small data."""
    pool = ThreadPoolExecutor(6)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_sets, pool, tmp_path_factory):
    """Submit the selected queries and return their futures, keyed by test name.

    Each batch query runs on the data sets sequentially and reuses one output directory.
    """

    def run_after(previous_future, name: str, data_set: str) -> Result:
        if previous_future:
            previous_future.exception()
        output = (
            output_root / name / (data_set if name in STREAMING_QUERIES else "reused")
        )
        return run(spark, name, data_sets[data_set], output)

    output_root = tmp_path_factory.mktemp("outputs")
    latest_by_query = {}
    futures = {}
    for item in request.session.items:
        if "outcomes" in item.fixturenames:
            params = item.callspec.params
            futures[item.name] = pool.submit(
                run_after, latest_by_query.get(params["name"]), **params
            )
            latest_by_query[params["name"]] = futures[item.name]
    return futures


@pytest.mark.parametrize("files", [1, 7])
def test_streaming_queries_resume_after_interruption(
    spark, data_sets, pool, tmp_path, monkeypatch, files
):
    source_dir = data_sets["awkward"]
    split_dir = tmp_path / "data"
    original_mark = Folder.mark
    for source in source_dir.iterdir():
        table = pq.read_table(source)
        (split_dir / source.name).mkdir(parents=True)
        for part in range(files):
            start, end = (len(table) * n // files for n in (part, part + 1))
            pq.write_table(
                table[start:end], split_dir / source.name / f"{part}.parquet"
            )

    def interrupt_after_first_batch(folder: Folder, name: str) -> None:
        if name == "wave-0":
            raise InterruptedError
        original_mark(folder, name)

    def submit_all() -> dict:
        return {
            name: pool.submit(run, spark, name, split_dir, tmp_path / name)
            for name in STREAMING_QUERIES
        }

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "mark", interrupt_after_first_batch)
        assert {type(future.exception()) for future in submit_all().values()} == {
            InterruptedError
        }
    for name, future in submit_all().items():
        assert_query_result(name, future.result(), source_dir)


def test_distributed_graph_queries_match_single_task_results(
    spark, data_sets, pool, configure
):
    def run_all() -> list[Result]:
        return list(
            pool.map(lambda name: run(spark, name, data_sets["sample"]), GRAPH_QUERIES)
        )

    single_task_results = run_all()
    configure({MAX_EDGES_PER_TASK_SETTING: "3"})
    for distributed, expected in zip(run_all(), single_task_results):
        assert_same_result(distributed, expected)


def test_queries_write_side_outputs(spark, data_sets, pool, tmp_path):
    names = ["silver_from_files", "approx_income_tiers", "tract_shapefile_read"]
    list(pool.map(lambda name: run(spark, name, data_sets["awkward"], tmp_path), names))

    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / name))

    assert (
        read_output("silver/listings_enriched")
        .filter("extra_columns.instant_bookable = 't'")
        .first()
    )
    assert set(read_output("listing_tiers").columns) > set(SILVER_SCHEMA)
    assert_same_rows(
        read_output("damaged_shapefiles").select("shapefile_id"), [(1,), (2,)]
    )
    geometry = (
        read_output("decoded_tracts").filter("record_number = 3").first().geometry_wkt
    )
    assert geometry == polygon_wkt(make_square(-3.0, 5.0, 1))


def test_every_query_is_documented():
    overview = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in overview] == []


def test_no_query_has_both_a_definition_and_an_expectation():
    assert not list_definition_names() & set(EXPECTATIONS)
