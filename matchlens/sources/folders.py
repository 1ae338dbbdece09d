"""Distributed listing, reading and writing of directory trees with many small text files.

Spark's file sources hold the entire listing on the driver, skip empty files and names that start with
``_`` or ``.``, and offer no control over output file names. Season archives run into all three
limitations, so here the listing is itself a DataFrame. Paths are relative to the root and use ``/``.
"""

import io
import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, lit, sequence

from matchlens.sources.hadoop import make_folder, get_qualified_uri
from matchlens.sources.scratch import materialize
from matchlens.sources.tables import create_small_df

LISTING_SCHEMA = "path string, size_bytes bigint"
# Batch size for listing output. Once a task has listed this many entries, it returns any further
# subdirectories to Spark for redistribution across tasks.
ENTRIES_PER_TASK = 10_000
# Target Arrow batch size for writes. A writer holds several copies of each batch, and Spark's default is 64 MB.
WRITE_BATCH_BYTES = 2 * 1024 * 1024
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

Batches = Iterator[pa.RecordBatch]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def _iter_records(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _iter_folder_entries(
    filesystem: fs.FileSystem, directory: str
) -> Iterator[fs.FileInfo]:
    """Yield a directory's entries. Local listings are streamed; Arrow loads any other listing eagerly."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(directory) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(fs.FileSelector(directory))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the ``path`` and ``size_bytes`` of every file under ``root``."""
    uri = get_qualified_uri(spark, root)
    entry_schema = pa.schema([("path", pa.string()), ("size_bytes", pa.int64())])

    def list_partition(batches: Batches) -> Batches:
        """List the given directories. Unvisited subdirectories are emitted with a null size."""
        filesystem, base_path = _resolve_filesystem(uri)
        pending_dirs = [record["path"] for record in _iter_records(batches)]
        entry_count = 0
        while pending_dirs:
            directory = pending_dirs.pop()
            entry_iter = _iter_folder_entries(
                filesystem, posixpath.join(base_path, directory)
            )
            while children := list(islice(entry_iter, ENTRIES_PER_TASK)):
                entry_count += len(children)
                entries = []
                for child in children:
                    path = posixpath.join(directory, child.base_name)
                    if (
                        child.type == fs.FileType.Directory
                        and entry_count < ENTRIES_PER_TASK
                    ):
                        pending_dirs.append(path)
                    elif child.type in (fs.FileType.Directory, fs.FileType.File):
                        entries.append({"path": path, "size_bytes": child.size})
                yield pa.RecordBatch.from_pylist(entries, entry_schema)

    files_df = create_small_df(spark, [], LISTING_SCHEMA)
    # Build from an RDD so that the DataFrame has no size estimate. Otherwise Spark would assume that
    # everything read from the tree is as small as this single root row, and broadcast it.
    unvisited_df = spark.createDataFrame(
        spark.sparkContext.parallelize([("", None)], 1), LISTING_SCHEMA
    )
    while True:
        entries_df = materialize(
            unvisited_df.mapInArrow(list_partition, LISTING_SCHEMA)
        )
        files_df = files_df.union(entries_df.filter("size_bytes IS NOT NULL"))
        unvisited_df = entries_df.filter("size_bytes IS NULL")
        if unvisited_df.isEmpty():
            return files_df
        unvisited_df = unvisited_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )


def read_files(files_df: DataFrame, root: str) -> DataFrame:
    """Read each listed file into a row of ``path`` and ``content``. Invalid UTF-8 is replaced with U+FFFD."""
    uri = get_qualified_uri(files_df.sparkSession, root)

    def read_partition(batches: Batches) -> Batches:
        filesystem, base_path = _resolve_filesystem(uri)
        for record in _iter_records(batches):
            with filesystem.open_input_stream(
                f"{base_path}/{record['path']}", compression=None
            ) as stream:
                content = stream.read().decode(errors="replace")
            yield pa.RecordBatch.from_pydict(
                {"path": [record["path"]], "content": [content]}
            )

    return files_df.select("path").mapInArrow(
        read_partition, "path string, content string"
    )


def read_line_blocks(
    files_df: DataFrame, root: str, block_bytes: int, num_partitions: int
) -> DataFrame:
    """Read the listed files in splits of ``block_bytes``, returning ``path``, ``block`` and ``lines``.

    Each line belongs to the block it starts in. Line endings (LF or CRLF) and the byte-order mark are stripped.
    """
    uri = get_qualified_uri(files_df.sparkSession, root)
    schema = pa.schema(
        [("path", pa.string()), ("block", pa.int64()), ("lines", pa.list_(pa.string()))]
    )

    def read_partition(batches: Batches) -> Batches:
        filesystem, base_path = _resolve_filesystem(uri)
        for record in _iter_records(batches):
            offset = record["block"] * block_bytes
            with io.BufferedReader(
                filesystem.open_input_file(f"{base_path}/{record['path']}")
            ) as stream:
                if offset:
                    stream.seek(offset - 1)
                    stream.readline(block_bytes + 1)
                content = stream.read(offset + block_bytes - stream.tell())
                if content and not content.endswith(b"\n"):
                    content += stream.readline()
            text = content.decode(
                "utf-8" if offset else "utf-8-sig", errors="replace"
            ).replace("\r\n", "\n")
            lines = text.removesuffix("\n").split("\n") if text else []
            yield pa.RecordBatch.from_pylist([record | {"lines": lines}], schema)

    last_block = floor((col("size_bytes") - 1) / block_bytes)
    blocks_df = files_df.filter("size_bytes > 0").select(
        "path", explode(sequence(lit(0), last_block)).alias("block")
    )
    return blocks_df.repartition(num_partitions, "path", "block").mapInArrow(
        read_partition, "path string, block bigint, lines array<string>"
    )


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to ``WRITE_BATCH_BYTES``, unless the user has configured a limit."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_BYTES_KEY, WRITE_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def write_files(chunks_df: DataFrame, root: str, preamble: str = "") -> None:
    """Write rows of ``path`` and ``content`` under ``root``, concatenating consecutive rows with the same path.

    Every file starts with ``preamble``. Files are written to a temporary path and then renamed, so readers
    never see a partial file and task retries are idempotent.
    """
    uri = get_qualified_uri(chunks_df.sparkSession, root)

    def write_partition(batches: Batches) -> Batches:
        filesystem, base_path = _resolve_filesystem(uri)
        for path, records in groupby(_iter_records(batches), itemgetter("path")):
            if path.startswith("/") or ".." in path.split("/"):
                raise ValueError(f"{path!r} leads out of the folder tree")
            parent_dir = posixpath.dirname(f"{base_path}/{path}")
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
            filesystem.create_dir(parent_dir)
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(preamble.encode())
                for record in records:
                    stream.write(record["content"].encode())
            filesystem.move(temp_path, f"{base_path}/{path}")
        yield from ()

    make_folder(chunks_df.sparkSession, root)
    with _limit_arrow_batch_size(chunks_df.sparkSession):
        chunks_df.select("path", "content").mapInArrow(
            write_partition, "path string"
        ).write.save(format="noop", mode="append")
