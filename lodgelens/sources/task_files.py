"""Executor-side CSV file I/O for cases that Spark's data sources do not support.

These functions run inside ``mapInArrow`` and access files through Arrow's file systems.
"""

import csv
import gzip
import io
import re
import sys
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Characters that Spark percent-encodes in partition folder names.
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

_BATCH_CHARS = 4 * 2**20
# Per-record overhead, added to the text length when estimating batch size.
_RECORD_CHARS = 512
# Python's CSV parser ends a record at a lone CR. This placeholder never occurs in decoded text.
_LONE_CR, _STAND_IN = re.compile("\r(?!\n)"), "\ud800"


def write_files(batches: Batches, folder_uri: str) -> Batches:
    """Write each row's ``csv_text`` as a gzip file in its snapshot folder; yield ``files`` counts.

    Each file is moved to its final path only once complete. Writes are idempotent: a retried task
    writes the same bytes to the same path.
    """
    file_system, root = _resolve_filesystem(folder_uri)
    for batch in batches:
        for row_index in range(batch.num_rows):
            (file,) = batch.slice(row_index, 1).to_pylist()
            city = _PATH_ESCAPE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", file["city"]
            )
            partition_path = f"city={city}/snapshot_date={file['snapshot_date']}"
            parent = "/".join(filter(None, [root, file["subfolder"], partition_path]))
            temp_path = f"{parent}/.{uuid.uuid4().hex}"
            file_system.create_dir(parent)
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(
                    gzip.compress(file["csv_text"].encode(), compresslevel=1, mtime=0)
                )
            file_system.move(temp_path, f"{parent}/listings_{file['file_id']}.csv.gz")
        yield pa.record_batch({"files": [batch.num_rows]})


def read_records(batches: Batches, folder_uri: str, columns: Sequence[str]) -> Batches:
    """Expand each ``path`` into its CSV records, with ``columns`` and an ``extra_columns`` map."""
    file_system, root = _resolve_filesystem(folder_uri)
    for files in batches:
        rows, buffered_chars = [], 0
        for file_index, path in enumerate(files["path"].to_pylist()):
            with file_system.open_input_stream(
                root + path.removeprefix(folder_uri)
            ) as stream:
                for record in _records(stream):
                    buffered_chars += _RECORD_CHARS + sum(map(len, record.values()))
                    known_values = [record.pop(name, None) for name in columns]
                    rows.append(
                        (file_index, *known_values, list(record.items()) or None)
                    )
                    if buffered_chars >= _BATCH_CHARS:
                        yield _to_record_batch(files, rows, columns)
                        rows, buffered_chars = [], 0
        if rows:
            yield _to_record_batch(files, rows, columns)


def _records(stream: pa.NativeFile) -> Iterator[dict[str, str]]:
    """Yield the non-empty fields of each CSV record, keyed by header name."""
    has_placeholder = False

    def read_lines() -> Iterator[str]:
        nonlocal has_placeholder
        for line in io.TextIOWrapper(
            stream, "utf-8-sig", errors="replace", newline="\n"
        ):
            line, replacement_count = _LONE_CR.subn(_STAND_IN, line)
            has_placeholder |= replacement_count > 0
            yield line

    csv.field_size_limit(sys.maxsize)
    header = None
    for fields in filter(None, csv.reader(read_lines())):
        if has_placeholder:
            fields, has_placeholder = [
                field.replace(_STAND_IN, "\r") for field in fields
            ], False
        if header is None:
            header = fields
        else:
            yield {name: field for name, field in zip(header, fields) if field}


def _to_record_batch(
    files: pa.RecordBatch, rows: list[tuple], columns: Sequence[str]
) -> pa.RecordBatch:
    file_indices, *known_values, extras = zip(*rows)
    batch = files.drop_columns("path").take(pa.array(file_indices))
    for name, values in zip(columns, known_values):
        batch = batch.append_column(name, pa.array(values, pa.string()))
    return batch.append_column(
        "extra_columns", pa.array(extras, pa.map_(pa.string(), pa.string()))
    )


def _resolve_filesystem(folder_uri: str) -> tuple[FileSystem, str]:
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder_uri), "/:@"))
