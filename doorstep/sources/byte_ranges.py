"""Reads arbitrary byte ranges of a file within a task, which Spark's built-in readers cannot do."""

import re
import sys
from collections.abc import Iterable, Iterator

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gaps up to this size are read rather than skipped. An object store request costs about as much
# as reading a megabyte; on other file systems the OS page cache makes seeks nearly free.
_GAP_BYTES = {"local": 64, "hdfs": 4096}
_OBJECT_STORE_GAP_BYTES = 2**20
_MAX_READ_BYTES = 2**23

Range = tuple[int, int]


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolves a fully qualified URI to a file system that tasks can use and a path within it."""
    return FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))


def read_ranges(
    file_system: FileSystem, path: str, ranges: Iterable[Range]
) -> Iterator[bytes]:
    """Yields the bytes of each (start, end) range, coalescing nearby ranges into one read.

    ``ranges`` must be in ascending order.
    """
    max_gap = _GAP_BYTES.get(file_system.type_name, _OBJECT_STORE_GAP_BYTES)
    with file_system.open_input_file(path) as file:
        for group in _group_nearby_ranges(ranges, max_gap):
            offset = group[0][0]
            data = file.read_at(group[-1][1] - offset, offset)
            yield from (data[start - offset : end - offset] for start, end in group)


def _group_nearby_ranges(
    ranges: Iterable[Range], max_gap: int
) -> Iterator[list[Range]]:
    group = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > max_gap or end - group[0][0] > _MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group
