"""Binary files that tasks write to and read from shared storage."""

from __future__ import annotations

import contextlib
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def full_uri(spark: SparkSession, folder: str) -> str:
    """The folder with its scheme, so that tasks write where Spark would: a bare path is in the cluster's default file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)


@contextlib.contextmanager
def new_file(folder: str, suffix: str):
    """Yield ``(uri, stream)`` for a file under a name that no other attempt of the task uses.

    A lost or repeated attempt leaves a file that no manifest names, so readers
    that go by the manifest never see it.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = _located(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(path) as stream:
        yield uri, stream


@contextlib.contextmanager
def opened(uri: str):
    """A stream that reads the file from its start to its end."""
    store, path = _located(uri)
    with store.open_input_stream(path) as stream:
        yield stream
