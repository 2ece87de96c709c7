"""Replay a stored table through streaming jobs to backfill their state and output."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lodgelens.operators.joins import union_by_name
from lodgelens.storage.folder import Folder
from lodgelens.storage.parquet import ParquetTable
from lodgelens.streaming.inbox import Inbox
from lodgelens.streaming.runner import run_available_now

# Matches no files, since Spark ignores names that start with an underscore.
_NO_MATCH_GLOB = "_"


def replay_table(
    table: ParquetTable,
    build_writers: Callable[[DataFrame], Sequence[DataStreamWriter]],
    work_dir: Folder,
    num_trials: int = 2,
) -> None:
    """Stream every row once through the jobs from ``build_writers``, reading the table in place.

    The jobs first process ``num_trials`` small batches, each a subset of one file, and restart
    after each. A job that cannot recover from its checkpoint therefore fails before the main
    backfill rather than at its first outage. Progress is tracked in ``work_dir``: to resume, call
    again with the same folder. Later calls process only newly added files.
    """
    trial_file = _select_trial_file(table, work_dir)
    for phase in range(num_trials + 1):
        if phase < num_trials and (work_dir / f"wave-{phase}").exists():
            continue
        for writer in build_writers(
            _build_replay_stream(table, trial_file, num_trials, phase)
        ):
            run_available_now(work_dir.spark, writer)
        work_dir.mark(f"wave-{phase}")


def _select_trial_file(table: ParquetTable, work_dir: Folder) -> str:
    """Return the name of a non-empty file, persisting the choice so later calls reuse it."""
    marker_dir = work_dir / "trial_file"
    if not marker_dir.names():
        first_row = table.read().select("_metadata.file_name").first()
        marker_dir.mark(
            f"{first_row.file_name if first_row else _NO_MATCH_GLOB}.chosen"
        )
    return marker_dir.names()[0].removesuffix(".chosen")


def _build_replay_stream(
    table: ParquetTable, trial_file: str, num_trials: int, max_phase: int
) -> DataFrame:
    """Union one source per replay phase. Sources after ``max_phase`` match no files.

    All sources are always included because a checkpoint requires the same ones on every restart.
    """
    inbox = Inbox(table.folder, table.schema)
    in_trial_file = F.col("_metadata.file_name") == trial_file
    # Hash only two columns: each column in a filter doubles the constraints that Catalyst infers.
    bucket = F.pmod(F.hash(*list(table.schema)[:2]), num_trials + 1)
    row_phase = F.when(in_trial_file, bucket).otherwise(num_trials)
    patterns = [*[re.sub(r"[^\w.-]", "?", trial_file)] * num_trials, "*"]
    return union_by_name(
        inbox.read_stream(pattern if phase <= max_phase else _NO_MATCH_GLOB).filter(
            row_phase == phase
        )
        for phase, pattern in enumerate(patterns)
    )
