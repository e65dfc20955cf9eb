"""Locate and read tokenizer files."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import SparkSession

from kassebog.errors import SettingsError
from kassebog.storage import Location, TaskFileSystem

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Tokenizer files are sent to every executor. The largest published ones are a tenth of this size.
MAX_TOKENIZER_BYTES = 512 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise SettingsError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return posixpath.join(folder, name)


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a URI or a local path on the machine that submits the job."""
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    file = Location(spark, uri)
    if not file.exists() or file.size() > MAX_TOKENIZER_BYTES:
        raise SettingsError(f"{path} is missing, or too large to be a tokenizer")
    folder, name = posixpath.split(uri)
    return TaskFileSystem(Location(spark, folder).uri).read(name)
