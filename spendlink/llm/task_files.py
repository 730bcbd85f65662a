"""Direct binary file I/O from Spark tasks.

Files are opened through Arrow, which supports shared local folders, HDFS, S3, Google Cloud Storage and Azure.
"""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from spendlink.sources.files import Folder

_BUFFER_BYTES = 4 * 2**20


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return a folder URI that any task can resolve."""
    return quote(Folder(spark, folder).path, safe="/:@")


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its URI. Raise ``FileExistsError`` if it exists and is not empty."""
    target = Folder(spark, folder)
    if target.children():
        raise FileExistsError(f"{target.path} is not empty.")
    target.create()
    return resolve_folder_uri(spark, folder)


def open_input_file(uri: str) -> BinaryIO:
    fs, path = _resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


@contextmanager
def created(uri: str) -> Iterator[BinaryIO]:
    """Write a file atomically. A retried task overwrites the output of its previous attempt."""
    fs, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    fs.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
