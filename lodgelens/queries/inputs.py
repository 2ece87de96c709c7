"""Input table access and the base transformations shared by most queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lodgelens.plans import listings
from lodgelens.plans.facts import FACT_BUILDERS, FACT_INPUT_COLUMNS
from lodgelens.plans.silver import Geography, enrich_listings
from lodgelens.sources.tables import get_input_table
from lodgelens.storage.folder import Folder
from lodgelens.storage.parquet import ParquetTable
from lodgelens.storage.scratch import checkpointed


@dataclass(frozen=True)
class QueryInputs:
    """Query inputs derived from the tables in ``data_dir``. Nothing is cached between queries."""

    spark: SparkSession
    data_dir: str

    def stored(self, name: str) -> ParquetTable:
        return get_input_table(Folder(self.spark, str(self.data_dir)), name)

    def table(self, name: str) -> DataFrame:
        return self.stored(name).read()

    def cities(self) -> DataFrame:
        return self.stored("city_sources").read_lookup()

    def manifest(self) -> DataFrame:
        return self.stored("snapshot_manifest").read_lookup()

    def geography(self) -> Geography:
        return Geography(
            self.table("tract_shapes"), self.table("tract_income_raw"), self.cities()
        )

    def clean(self) -> DataFrame:
        return listings.clean_listings(self.table("listings_raw"))

    def observations(self, up_to: str = listings.OBSERVATION_COLUMNS[-1]) -> DataFrame:
        return listings.deduplicate_listings(
            self.clean(), listings.get_observation_columns_through(up_to)
        )

    def current(self) -> DataFrame:
        return listings.current_listings(self.clean())

    def silver(self) -> DataFrame:
        return enrich_listings(self.clean(), self.geography())

    def fact(self, name: str) -> DataFrame:
        return self.facts(name)[name]

    def facts(self, *names: str) -> dict[str, DataFrame]:
        """Build the named gold fact tables, checkpointing silver if it is read more than once."""
        silver = self.silver()
        if len(names) > 1 or "fact_host_summary" in names:
            required_columns = sorted(
                {column for name in names for column in FACT_INPUT_COLUMNS[name]}
            )
            silver = checkpointed(silver.selectExpr(*required_columns))
        return {name: FACT_BUILDERS[name](silver) for name in names}
