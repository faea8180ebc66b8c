"""``landing_files``: every file of a landing area, as a batch or streaming source.

Spark's built-in file sources hide names that start with ``_`` or ``.``, but a
landing directory is a plain folder where such names are ordinary files (a
stray ``_notes.txt`` must still be listed and counted).  This Python data
source lists the directories under a root and returns one row per file:
``path`` (relative to the root, with a leading ``/``), ``file_name``,
``directory`` (the file's parent directory name), ``modified_at``, ``size``
and optionally its ``text``.

Batch reads list and read one directory per task, on executors.  As a stream
the offset is a landing time: when a file came to stand where it is, which the
file system notes by itself and which writers cannot set.  A file moved into
place with an old modification time is therefore read like any other.  An
offset is only used once the clock has passed it, so no later file can share
it.  Restarts on the same checkpoint re-read nothing.  Write files elsewhere
and move them into place, and leave them alone there: changing a landed file
or its permissions lands it anew.

As a sink (append mode, columns ``path`` and ``text``) it writes one file per
row at ``path`` below the root.  A file is written beside the landing area and
moved into place once it is complete, so readers never see half a file.  A file
that already holds the same text is left alone, so writing rows again lands
nothing anew.  A failed job leaves whole files only, and its rerun the rest.

Options: ``path`` (the root), ``depth`` (directory levels below the root that
hold files, default 2, as in ``landing/<feed>/<file>``), ``directories``
(comma-separated names of the directories to read, default all) and ``text``
(``true`` to return contents, default ``true``).
"""

from __future__ import annotations

import datetime as _dt
import os
import shutil
import time
import uuid
from dataclasses import dataclass

from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceStreamReader, DataSourceWriter, InputPartition, WriterCommitMessage)

#: A landing time counts as passed this long after it; file systems note times a few milliseconds late.
SETTLE_SECONDS = 0.1

#: Files are handed to Spark in batches of about this size, however many a directory holds.
BATCH_BYTES = 8 << 20

SCHEMA = "path STRING, file_name STRING, directory STRING, modified_at TIMESTAMP, size BIGINT, text STRING"


def local_path(path: str) -> str:
    """A path of the mounted file system, without the ``file:`` scheme and the slashes that may follow it."""
    return "/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path


def _directories(root: str, depth: int, names: frozenset[str] = frozenset()) -> list[str]:
    """Directories exactly ``depth`` levels below ``root`` (those that hold the files), of these names if any are given."""
    level = [root]
    for _ in range(depth):
        nxt = []
        for d in level:
            with os.scandir(d) as it:
                nxt.extend(sorted(e.path for e in it if e.is_dir()))
        level = nxt
    return [d for d in level if not names or os.path.basename(d) in names]


def _files(directory: str):
    with os.scandir(directory) as it:
        for e in it:
            if e.is_file():
                yield e


def _row(root: str, entry, with_text: bool):
    st = entry.stat()
    rel = "/" + os.path.relpath(entry.path, root).replace(os.sep, "/")
    text = None
    if with_text:
        with open(entry.path, "rb") as fh:
            text = fh.read().decode("utf-8", errors="replace")
    modified = _dt.datetime.fromtimestamp(st.st_mtime_ns / 1e9, tz=_dt.timezone.utc)
    return (rel, entry.name, os.path.basename(os.path.dirname(entry.path)), modified, st.st_size, text)


class _DirectoryPartition(InputPartition):
    def __init__(self, directory: str, after_ns: int | None = None, upto_ns: int | None = None):
        super().__init__(directory)
        self.directory = directory
        self.after_ns = after_ns
        self.upto_ns = upto_ns


def _in_batches(rows):
    """The rows as Arrow batches of about ``BATCH_BYTES``; Spark itself would count rows only, however long."""
    import pyarrow as pa

    schema = pa.schema([
        ("path", pa.string()), ("file_name", pa.string()), ("directory", pa.string()),
        ("modified_at", pa.timestamp("us", "UTC")), ("size", pa.int64()), ("text", pa.string())])

    def batch(held):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 256 + len(row[-1] or "")
        if size >= BATCH_BYTES:
            yield batch(held)
            held, size = [], 0
    if held:
        yield batch(held)


def _read_partition(root: str, partition: _DirectoryPartition, with_text: bool):
    for entry in _files(partition.directory):
        landed_ns = entry.stat().st_ctime_ns
        if partition.after_ns is not None and landed_ns <= partition.after_ns:
            continue
        if partition.upto_ns is not None and landed_ns > partition.upto_ns:
            continue
        yield _row(root, entry, with_text)


class _BatchReader(DataSourceReader):
    def __init__(self, root: str, depth: int, with_text: bool, names: frozenset[str]):
        self.root, self.depth, self.with_text, self.names = root, depth, with_text, names

    def partitions(self):
        return [_DirectoryPartition(d) for d in _directories(self.root, self.depth, self.names)]

    def read(self, partition):
        yield from _in_batches(_read_partition(self.root, partition, self.with_text))


class _StreamReader(DataSourceStreamReader):
    def __init__(self, root: str, depth: int, with_text: bool, names: frozenset[str]):
        self.root, self.depth, self.with_text, self.names = root, depth, with_text, names

    def initialOffset(self) -> dict:
        return {"landed_ns": -1}

    def latestOffset(self) -> dict:
        latest = -1
        for d in _directories(self.root, self.depth, self.names):
            for entry in _files(d):
                latest = max(latest, entry.stat().st_ctime_ns)
        time.sleep(max(0.0, min(SETTLE_SECONDS, latest / 1e9 + SETTLE_SECONDS - time.time())))
        return {"landed_ns": latest}

    def partitions(self, start: dict, end: dict):
        after, upto = start["landed_ns"], end["landed_ns"]
        if upto <= after:
            return []
        return [_DirectoryPartition(d, after, upto) for d in _directories(self.root, self.depth, self.names)]

    def read(self, partition):
        yield from _in_batches(_read_partition(self.root, partition, self.with_text))

    def commit(self, end: dict) -> None:
        pass


@dataclass
class _Landed(WriterCommitMessage):
    """What a task did: files it moved into place, and files that were there already."""

    written: int
    unchanged: int


class _FileWriter(DataSourceWriter):
    def __init__(self, root: str):
        self.root = os.path.normpath(root)
        self.unfinished = f"{self.root}.unfinished-{uuid.uuid4().hex}"  # beside the root: moving must not copy

    def write(self, rows):
        os.makedirs(self.unfinished, exist_ok=True)
        landed = _Landed(0, 0)
        for row in rows:
            target = os.path.normpath(f"{self.root}/{row['path']}")
            if not target.startswith(self.root + os.sep):
                raise ValueError(f"path {row['path']!r} leaves the landing area")
            text = (row["text"] or "").encode("utf-8")
            if os.path.exists(target):
                with open(target, "rb") as fh:
                    if fh.read() == text:
                        landed.unchanged += 1
                        continue
            part = os.path.join(self.unfinished, uuid.uuid4().hex)
            with open(part, "wb") as fh:
                fh.write(text)
                fh.flush()
                os.fsync(fh.fileno())
            os.makedirs(os.path.dirname(target), exist_ok=True)
            os.replace(part, target)
            landed.written += 1
        return landed

    def commit(self, messages) -> None:
        shutil.rmtree(self.unfinished, ignore_errors=True)

    def abort(self, messages) -> None:
        """Files in place are whole and stay; what was being written goes."""
        shutil.rmtree(self.unfinished, ignore_errors=True)


class LandingFiles(DataSource):
    """Data source ``landing_files`` (register with ``spark.dataSource.register(LandingFiles)``)."""

    @classmethod
    def name(cls) -> str:
        return "landing_files"

    def schema(self) -> str:
        return SCHEMA

    def _settings(self):
        root = local_path(self.options["path"]).rstrip("/")
        depth = int(self.options.get("depth", "2"))
        with_text = self.options.get("text", "true").lower() == "true"
        names = frozenset(n for n in self.options.get("directories", "").split(",") if n)
        return root, depth, with_text, names

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(*self._settings())

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(*self._settings())

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("landing_files only adds files: use append mode")
        missing = {"path", "text"} - set(schema.names)
        if missing:
            raise ValueError(f"landing_files needs the columns path and text; missing: {', '.join(sorted(missing))}")
        return _FileWriter(self._settings()[0])


def register(spark) -> None:
    """Make ``spark.read.format("landing_files")`` and ``readStream`` available in this session."""
    spark.dataSource.register(LandingFiles)
