"""A streaming source for logs of messages: a folder of files to which producers append lines.

    spark.dataSource.register(MessageLog)
    lines = spark.readStream.format("message_log").load("/shared/messages")

The position of a stream is the number of bytes read of each file.  Spark keeps it in the stream's
checkpoint, so a restart goes on with the first line that is not yet done.  Only complete lines are read,
and a long backlog is read by several tasks.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from carepipe.streaming.events import MESSAGE_SCHEMA

PART_BYTES = 32 << 20
TAIL_BYTES = 1 << 16


@dataclass
class LogPart(InputPartition):
    """The lines of a file that start from ``start`` on and before ``stop``."""

    file: str
    start: int
    stop: int
    within: bool  # a line that began before ``start`` belongs to the part before


class MessageLog(DataSource):
    @classmethod
    def name(cls) -> str:
        return "message_log"

    def schema(self) -> str:
        return "file string, position bigint, line string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return LogReader(self.options["path"])


class LogReader(DataSourceStreamReader):
    def __init__(self, folder: str):
        self.folder = folder

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        system, path = open_folder(self.folder)
        files = system.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return {f.base_name: end_of_lines(system, f.path, f.size) for f in files if f.is_file and f.base_name[0] not in "._"}

    def partitions(self, start: dict, end: dict) -> list[LogPart]:
        found = [LogPart(name, at, min(at + PART_BYTES, stop), at > start.get(name, 0))
                 for name, stop in sorted(end.items()) for at in range(start.get(name, 0), stop, PART_BYTES)]
        return found or [LogPart("", 0, 0, False)]

    def read(self, partition: LogPart) -> Iterator[tuple]:
        if not partition.file:
            return
        system, path = open_folder(self.folder)
        with io.BufferedReader(system.open_input_file(f"{path}/{partition.file}")) as file:
            # from the byte before, so that a line that starts with the part is not taken for a rest
            at = partition.start - partition.within
            file.seek(at)
            if partition.within:
                at += len(file.readline())
            while at < partition.stop:
                line = file.readline()
                yield partition.file, at, line.rstrip(b"\r\n").decode("utf-8", "replace")
                at += len(line)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)


def end_of_lines(system: fs.FileSystem, path: str, size: int) -> int:
    """The place after the last complete line."""
    with system.open_input_file(path) as file:
        stop = size
        while stop:
            start = max(0, stop - TAIL_BYTES)
            found = file.read_at(stop - start, start).rfind(b"\n")
            if found >= 0:
                return start + found + 1
            stop = start
    return 0


def read_message_log(spark: SparkSession, folder: str) -> DataFrame:
    """The event messages of a log whose lines are JSON objects with an id, a publish time and a payload.

    Lines that are no such object have null columns but keep their text as payload, for the dead letters.
    """
    spark.dataSource.register(MessageLog)
    message = F.from_json("line", MESSAGE_SCHEMA)
    return spark.readStream.format("message_log").load(folder).select(
        message["message_id"].alias("message_id"), message["publish_time"].alias("publish_time"),
        F.coalesce(message["payload"], F.col("line")).alias("payload"))
