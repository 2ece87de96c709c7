"""Resumable full refresh of silver, gold, warehouse tables and marts."""

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.jobs.concurrency import run_concurrently
from lodgelens.jobs.lake import Lake
from lodgelens.jobs.publish import create_marts, publish_gold
from lodgelens.operators.joins import union_by_name
from lodgelens.plans.marts import MARTS
from lodgelens.plans.silver import Geography
from lodgelens.schemas import FACT_SCHEMAS, create_small_df
from lodgelens.storage.folder import Folder
from lodgelens.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each stage starts after the previous one succeeds. Steps within a stage run concurrently.
STAGES = {"silver": ("silver",), "gold": tuple(FACT_SCHEMAS), "publish": ("publish",)}
STEPS = tuple(step for steps in STAGES.values() for step in steps)


@dataclass(frozen=True)
class FullRefresh:
    """A run that rebuilds all layers. Each stage reads only the previous stage's stored output.

    Each completed stage writes a success marker to ``_runs/<run_id>``. Rerunning with the same
    ``run_id`` skips completed stages and restarts the others, overwriting any partial output.
    ``read_sources`` returns the raw records and their geography data, and is called only if
    silver needs to be built.
    """

    read_sources: Callable[[], tuple[DataFrame, Geography]]
    lake: Lake
    warehouse: Warehouse
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    retry_delay_seconds: float = 0

    @property
    def record(self) -> Folder:
        return self.lake.folder / "_runs" / self.run_id

    def run(self, stop_after: str | None = None) -> list[str]:
        """Run unfinished stages through the ``stop_after`` step and return the steps executed."""
        requested_steps = (
            STEPS if stop_after is None else STEPS[: STEPS.index(stop_after) + 1]
        )
        executed_steps = []
        for stage, steps in STAGES.items():
            if self._is_finished(stage):
                log.info("run %s: %s is already finished", self.run_id, stage)
                continue
            pending_steps = tuple(step for step in steps if step in requested_steps)
            run_concurrently(self.lake.folder.spark, self._run_step, pending_steps)
            if pending_steps == steps:
                self.record.mark(stage)
            executed_steps += pending_steps
        return executed_steps

    def report(self) -> DataFrame:
        """Return the row count of every dataset, table and view built by a completed run."""
        datasets = {
            ("silver", "silver_listings_enriched"): self.lake.silver.read(),
            **{
                ("gold", name): fact_df
                for name, fact_df in self.lake.read_gold().items()
            },
            **{
                ("warehouse", name.upper()): self.warehouse.read(name)
                for name in FACT_SCHEMAS
            },
            **{("mart", name): self.warehouse.read(name) for name in MARTS},
        }
        spark = self.lake.folder.spark
        counts = run_concurrently(spark, lambda df: df.count(), datasets.values())
        return create_small_df(
            spark,
            [(*key, count) for key, count in zip(datasets, counts)],
            {"layer": "string", "object_name": "string", "row_count": "bigint"},
        )

    def rows_per_city(self, cities_df: DataFrame) -> DataFrame:
        """Count rows per city in silver and the three published tables, including zero counts."""
        sources = {
            "silver_rows": self.lake.silver.read(),
            "neighborhood_rows": self.warehouse.read("fact_neighborhood_month"),
            "host_rows": self.warehouse.read("fact_host_summary"),
            "listing_rows": self.warehouse.read("fact_listing_summary"),
        }
        source_flags_df = union_by_name(
            df.select("city", F.lit(True).alias(name)) for name, df in sources.items()
        )
        grouped_by_city = union_by_name(
            [source_flags_df, cities_df.select("city")]
        ).groupBy("city")
        return grouped_by_city.agg(*(F.count(name).alias(name) for name in sources))

    def _is_finished(self, stage: str) -> bool:
        if not (self.record / stage).exists():
            return False
        # Without a metastore, tables do not outlive the session, so the marker alone is not enough.
        return stage != "publish" or all(
            self.warehouse.has(name) for name in (*FACT_SCHEMAS, *MARTS)
        )

    def _run_step(self, step: str) -> None:
        log.info("run %s: starting %s", self.run_id, step)
        try:
            self._build(step)
        except Exception:
            log.warning(
                "run %s: %s failed; trying once more", self.run_id, step, exc_info=True
            )
            time.sleep(self.retry_delay_seconds)
            self._build(step)

    def _build(self, step: str) -> None:
        if step == "silver":
            self.lake.rebuild_silver(*self.read_sources())
        elif step == "publish":
            publish_gold(self.lake, self.warehouse)
            create_marts(self.warehouse)
        else:
            self.lake.build_fact(step)
