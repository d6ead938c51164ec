"""A streaming source of text files in the order of their names.

Spark's own file source goes by modification time, which changes when a file is
copied. Log files are named in the order they were written, and that order decides verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "log_file string, line_no int, line string"
CHUNK_BYTES = 8 << 20
#: So many of the last names are remembered. A file that comes late is still read if it sorts among
#: them; one that sorts before them all is taken for a file that was read long ago.
RECENT_FILES = 1000


@dataclass
class NamedFile(InputPartition):
    name: str


class NamedLogFiles(DataSource):
    """Lines (log_file, line_no, line) of a folder's files, each micro-batch with all new files.

    Lines end at a line feed; a carriage return just before it is dropped. A file is complete
    when it appears under its name, and read in small pieces by one task. The folder may
    be in any store that pyarrow opens. Names that start with a dot or underscore are left alone.
    """

    @classmethod
    def name(cls) -> str:
        return "named_log_files"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> NamedFilesReader:
        return NamedFilesReader(self.options["path"])


class NamedFilesReader(DataSourceStreamReader):
    """The offset says which files are done: all up to ``floor``, and those in ``recent``."""

    def __init__(self, path: str) -> None:
        self.path = path

    def store(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path)

    def names(self) -> list[str]:
        store, folder = self.store()
        files = store.get_file_info(fs.FileSelector(folder))
        return sorted(f.base_name for f in files if f.type == fs.FileType.File and f.base_name[0] not in "._")

    def initialOffset(self) -> dict:
        return {"floor": "", "recent": []}

    def latestOffset(self) -> dict:
        names = self.names()
        return {"floor": "".join(names[:-RECENT_FILES][-1:]), "recent": names[-RECENT_FILES:]}

    def partitions(self, start: dict, end: dict) -> list[NamedFile]:
        done, there = set(start["recent"]), set(end["recent"])
        new = [n for n in self.names() if n > start["floor"] and n not in done and (n in there or n <= end["floor"])]
        return [NamedFile(name) for name in new]

    def read(self, partition: NamedFile) -> Iterator[pa.RecordBatch]:
        store, folder = self.store()
        count, rest = 0, b""
        with store.open_input_stream(f"{folder}/{partition.name}") as file:
            while chunk := file.read(CHUNK_BYTES):
                *lines, rest = (rest + chunk).split(b"\n")
                yield numbered(partition.name, count, lines)
                count += len(lines)
        if rest:
            yield numbered(partition.name, count, [rest])


def numbered(name: str, before: int, lines: list[bytes]) -> pa.RecordBatch:
    texts = [line.removesuffix(b"\r").decode(errors="replace") for line in lines]
    numbers = pa.array(range(before + 1, before + 1 + len(lines)), pa.int32())
    columns = [pa.array([name] * len(lines), pa.string()), numbers, pa.array(texts, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["log_file", "line_no", "line"])
