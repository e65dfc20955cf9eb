"""Write files with custom names, which Spark's built-in writers do not support."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame

from kassebog.storage import Location, TaskFileSystem


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write ``content`` to ``path`` under ``folder`` and return the rows without ``content``.

    Each task writes its own files lazily, when the result is evaluated. Consecutive rows with the
    same path are streamed as chunks of one file, which is never fully buffered. Writes are atomic
    and existing files are skipped, so task retries and job reruns are idempotent.
    """
    location = Location(files.sparkSession, folder)
    location.make_folder()
    uri = location.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystem(uri)
        current_path = None
        stream = None
        with ExitStack() as stack:
            for batch in batches:
                for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                    if path != current_path:
                        stack.close()
                        current_path, is_new = path, fs.size(path) is None
                        stream = (
                            stack.enter_context(fs.create(path)) if is_new else None
                        )
                    if stream is not None:
                        stream.write(content.as_buffer())
                yield batch.drop_columns("content")

    return files.mapInArrow(write_partition, files.drop("content").schema)
