"""Input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from lodgelens.schemas import INPUT_SCHEMAS
from lodgelens.storage.folder import Folder
from lodgelens.storage.parquet import ParquetTable


def get_input_table(data_folder: Folder, name: str) -> ParquetTable:
    """Return an input table with its declared schema, which avoids a schema inference job."""
    return ParquetTable(data_folder / f"{name}.parquet", INPUT_SCHEMAS[name])
