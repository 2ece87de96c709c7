"""Data lake layers: silver listings and the gold fact tables built from them."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.jobs.concurrency import run_concurrently
from lodgelens.operators.joins import union_by_name
from lodgelens.plans import facts
from lodgelens.plans.listings import clean_listings
from lodgelens.plans.silver import Geography, enrich_listings
from lodgelens.schemas import (
    EXTRA_COLUMNS_SCHEMA,
    FACT_SCHEMAS,
    SILVER_SCHEMA,
    SNAPSHOT_KEY,
)
from lodgelens.storage.folder import Folder
from lodgelens.storage.keyed_table import KeyedTable
from lodgelens.storage.parquet import ParquetTable, VersionedTable

log = logging.getLogger(__name__)

FACT_PARTITIONS = {
    "fact_neighborhood_month": ("city", "year"),
    "fact_host_summary": (),
    "fact_listing_summary": ("city", "year"),
}

# Lineage columns, set when a load, delivery or census release overwrites a snapshot after a full build.
_LINEAGE = {"load_id": "string", "delivery_id": "bigint", "shape_set": "string"}


@dataclass(frozen=True)
class Lake:
    """``silver/listings_enriched`` and ``gold/<fact>`` under one folder."""

    folder: Folder

    @property
    def silver(self) -> ParquetTable:
        """The enriched listings table, including lineage columns for each snapshot."""
        schema = SILVER_SCHEMA | EXTRA_COLUMNS_SCHEMA | _LINEAGE
        return ParquetTable(
            self.folder / "silver" / "listings_enriched", schema, SNAPSHOT_KEY
        )

    @property
    def host_rows(self) -> KeyedTable:
        """The state table of counts used to build the host fact table, updated by each delivery."""
        return KeyedTable(
            self.folder / "state" / "host_rows",
            facts.HOST_ROWS_SCHEMA,
            facts.HOST_ROWS_KEY,
        )

    def fact(self, name: str) -> ParquetTable:
        table_cls = ParquetTable if FACT_PARTITIONS[name] else VersionedTable
        return table_cls(
            self.folder / "gold" / name, FACT_SCHEMAS[name], FACT_PARTITIONS[name]
        )

    def read_gold(self) -> dict[str, DataFrame]:
        """Read the three fact tables, keyed by name."""
        return {name: self.fact(name).read() for name in FACT_SCHEMAS}

    def build_silver(self, raw_df: DataFrame, geography: Geography) -> DataFrame:
        """Clean and enrich raw records, overwriting only their snapshot partitions.

        Returns the loaded snapshots, read back from silver.
        """
        load_id = uuid.uuid4().hex
        enriched_df = enrich_listings(clean_listings(raw_df), geography)
        self.silver.replace_partitions(
            enriched_df.withColumn("load_id", F.lit(load_id))
        )
        return self.silver.read().filter(F.col("load_id") == load_id)

    def rebuild_silver(self, raw_df: DataFrame, geography: Geography) -> None:
        """Rebuild the entire silver table from raw records, dropping snapshots not in the input."""
        self.silver.replace(
            enrich_listings(clean_listings(raw_df), geography, by_city=True),
            grouped=True,
        )

    def build_fact(self, name: str) -> None:
        """Rebuild a fact table from silver and log a five-row preview of the written data."""
        if name == "fact_host_summary":
            self.host_rows.replace(facts.host_rows(self.silver.read()))
            self.fact(name).replace(facts.summarise_hosts(self.host_rows.read()))
        else:
            # The listing fact preserves silver's rows, already grouped into files by city and snapshot.
            is_grouped = name == "fact_listing_summary"
            self.fact(name).replace(
                facts.FACT_BUILDERS[name](self.silver.read()), is_grouped
            )
        log_preview(name, self.fact(name).read(), 5)

    def build_gold(self) -> None:
        """Rebuild all three fact tables concurrently."""
        run_concurrently(self.folder.spark, self.build_fact, FACT_SCHEMAS)

    def partition_summary(self) -> DataFrame:
        """Return the delivery id, counts and enrichment coverage of each silver partition."""
        partitions = self.silver.read().groupBy(*SNAPSHOT_KEY)
        return partitions.agg(
            F.max("delivery_id").alias("delivery_id"),
            F.count("*").alias("row_count"),
            F.count_distinct("listing_id").alias("listing_count"),
            F.try_sum("number_of_reviews").alias("review_count"),
            F.count("tract_geoid").alias("rows_with_tract"),
            F.count("median_income").alias("rows_with_income"),
        )

    def control_totals(self) -> DataFrame:
        """Count rows, listings and neighbourhoods per fact table and city for reconciliation."""
        listing_count_exprs = {
            "fact_neighborhood_month": F.col("listing_count"),
            "fact_host_summary": F.col("total_listings"),
            "fact_listing_summary": F.isnotnull("listing_id").cast("bigint"),
        }
        combined_df = union_by_name(
            fact_df.withColumns(
                {"fact_name": F.lit(name), "listings": listing_count_exprs[name]}
            )
            for name, fact_df in self.read_gold().items()
        )
        return combined_df.groupBy("fact_name", "city").agg(
            F.count("*").alias("row_count"),
            F.sum("listings").alias("listing_total"),
            F.count_distinct("neighbourhood_cleansed").alias("neighbourhoods"),
        )


def log_preview(title: str, df: DataFrame, num_rows: int) -> None:
    """Log the first ``num_rows`` rows of a DataFrame for monitoring."""
    log.info(
        "%s:\n%s", title, "\n".join(str(row.asDict()) for row in df.take(num_rows))
    )
