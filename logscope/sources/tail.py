"""Following log files while they are written: a streaming source that reads only what was added.

The source remembers how many bytes of each file it has read. What was added since is cut into
ranges. A large one is read by a task of its own, and small ones share a task. A line belongs to the range in which it ends, so an
unfinished last line waits for its end, wherever files and ranges are cut.

A line ends at CR LF, CR or LF. A CR ends its line at once; if an LF follows later, it belongs to that end.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Python workers get the source by value, so executors need no copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "log_tail"
RANGE_BYTES = 32 << 20
OPEN_BYTES = 1 << 19  # opening a file takes about as long as reading so many bytes
LOOK_BACK = 1 << 12
ROWS = 10_000

SCHEMA = "file_name string, begin long, place long, raw binary"


@dataclass
class Range:
    """Bytes of one file, from ``begin`` to before ``end``."""

    name: str
    begin: int
    end: int


@dataclass
class Ranges(InputPartition):
    """What one task reads, one range after another."""

    ranges: list[Range]


def shared_out(ranges: Iterable[Range]) -> list[Ranges]:
    """Ranges in their order, as many to a task as :data:`RANGE_BYTES` allow, so tasks grow with the bytes and not with the files."""
    tasks, room = [], 0
    for part in ranges:
        cost = part.end - part.begin + OPEN_BYTES
        if cost > room:
            tasks.append(Ranges([]))
            room = RANGE_BYTES
        tasks[-1].ranges.append(part)
        room -= cost
    return tasks


def lines_between(file, begin: int, end: int) -> list[bytes]:
    """The lines whose end lies in ``[begin, end)`` of an open file."""
    # The range's first line may have begun long before it.
    start, found = begin, -1
    while start and found < 0:
        back = max(0, start - LOOK_BACK)
        file.seek(back)
        part = file.read(start - back)
        found = max(part.rfind(b"\n"), part.rfind(b"\r"))
        start = back if found < 0 else back + found + 1
    file.seek(start)
    data = file.read(end - start)
    if data[:1] == b"\n" and start:
        file.seek(start - 1)
        if file.read(1) == b"\r":  # this belongs to the end of the line before
            data = data[1:]
    return re.split(rb"\r\n|\r|\n", data)[:-1]


class TailReader(DataSourceStreamReader):
    """Offsets are the bytes read of each file."""

    def __init__(self, path: str):
        self.path = path

    def _files(self):
        from pyarrow import fs

        return fs.FileSystem.from_uri(self.path) if ":" in self.path.split("/")[0] else (fs.LocalFileSystem(), self.path)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        from pyarrow import fs

        system, base = self._files()
        base = base.rstrip("/")
        found = system.get_file_info(fs.FileSelector(base, recursive=True, allow_not_found=True))
        return {f.path[len(base) + 1:]: f.size for f in found if f.type == fs.FileType.File and not f.base_name.startswith((".", "_"))}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return shared_out(Range(name, at, min(at + RANGE_BYTES, size)) for name, size in sorted(end.items())
                          for at in range(start.get(name, 0), size, RANGE_BYTES))

    def read(self, partition: Ranges) -> Iterator:
        import pyarrow as pa

        system, base = self._files()
        for part in partition.ranges:
            with system.open_input_file(f"{base.rstrip('/')}/{part.name}") as file:
                lines = lines_between(file, part.begin, part.end)
            for at in range(0, len(lines), ROWS):
                some = lines[at:at + ROWS]
                yield pa.record_batch({"file_name": pa.array([part.name] * len(some), pa.string()), "begin": pa.array([part.begin] * len(some), pa.int64()),
                                       "place": pa.array(range(at, at + len(some)), pa.int64()), "raw": pa.array(some, pa.binary())})


class LogTail(DataSource):
    """``spark.readStream.format("log_tail").load(folder)``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return TailReader(self.options["path"])


def follow(spark: SparkSession, path: str) -> DataFrame:
    """What is added to the files in the folder ``path`` and its folders, as a stream.

    Each finished line has its ``file_name`` (the path below the folder), the first byte of the range it
    was read in (``begin``), its ``place`` in that range from 0, and its ``raw`` bytes. Files may only grow.
    The folder can be in any file system that Arrow opens, and must be visible to all executors. Progress
    holds one number for each file there, so files that are complete should be moved away in time.
    """
    spark.dataSource.register(LogTail)
    return spark.readStream.format(FORMAT).load(path)
