"""Move processed files from an inbox to its archive.

The archive keeps the latest processed delivery for each file name. Older deliveries of that name
are kept in the ``_replaced`` subfolder. The inbox and archive must be on the same file system.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassebog.functions.file_names import escape_name
from kassebog.sources.deliveries import get_latest_deliveries
from kassebog.storage import Location, TaskFileSystem

REPLACED_FOLDER = "_replaced"
MOVE_SCHEMA = (
    "file_id bigint, file_name string, location string, n_bytes bigint, error string"
)


def archive_files(
    listing: DataFrame, processed: DataFrame, inbox: str, archive: str
) -> DataFrame:
    """Archive the listed files and return the outcome of each move.

    ``processed`` is the full history of processed deliveries. Files are moved lazily when the
    result is evaluated, so write it only once. ``location`` is 'archive', 'replaced', or 'inbox'
    with an ``error`` if the move failed. A failed move does not stop the others.
    """
    inbox_uri, archive_uri = (
        Location(listing.sparkSession, f).uri for f in (inbox, archive)
    )

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inbox_fs = TaskFileSystem(inbox_uri)
        archive_fs = TaskFileSystem(archive_uri)
        for batch in batches:
            files = zip(
                *(batch[name].to_pylist() for name in ("path", "name", "is_newest"))
            )
            outcomes = pa.array(
                [_move_file(inbox_fs, archive_fs, *file) for file in files],
                pa.struct(
                    {
                        "location": pa.string(),
                        "n_bytes": pa.int64(),
                        "error": pa.string(),
                    }
                ),
            )
            yield pa.record_batch(
                [batch["file_id"], batch["file_name"], *outcomes.flatten()],
                ["file_id", "file_name", "location", "n_bytes", "error"],
            )

    join_keys = ["file_id", "file_name"]
    latest = get_latest_deliveries(processed).select(
        *join_keys, F.lit(True).alias("is_newest")
    )
    return (
        listing.join(latest, join_keys, "left")
        .select(
            *join_keys,
            "path",
            escape_name(F.col("file_name")).alias("name"),
            "is_newest",
        )
        .mapInArrow(move_files, MOVE_SCHEMA)
    )


def _move_file(
    inbox: TaskFileSystem,
    archive: TaskFileSystem,
    path: str,
    name: str,
    is_newest: bool,
) -> tuple[str, int | None, str | None]:
    """Move one file idempotently. A missing source means an earlier task attempt moved it."""
    try:
        if inbox.size(path) is not None:
            replaced_path = f"{REPLACED_FOLDER}/{uuid.uuid4().hex[:12]}-{name}"
            if is_newest and archive.size(name) is not None:
                archive.move(name, archive, replaced_path)
            inbox.move(path, archive, name if is_newest else replaced_path)
        return (
            ("archive", archive.size(name), None)
            if is_newest
            else ("replaced", None, None)
        )
    except OSError as error:
        return "inbox", None, str(error)
