"""Fingerprint a page's structure by the tag path of each element, ignoring text content."""

import sys
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column

from doorstep.functions.markup import TreeReader, map_pages

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tag_paths(html: Column, root: str = "") -> Column:
    """Return the sorted, distinct 64-bit hashes of the tag paths, each prefixed with ``root``.

    Each hash is derived from its parent's, so time and space are linear at any nesting depth.
    """

    def make_reader() -> Callable[[str], list[int]]:
        tree_reader = TreeReader()
        extend_hash = lru_cache(maxsize=4096)(_extend_path_hash)

        def hash_paths(page: str) -> list[int]:
            hashes = [extend_hash(0, root)]
            for element in tree_reader.read(page)[0]:
                hashes.append(extend_hash(hashes[element.parent + 1], element.tag))
            return sorted(set(hashes[1:]))

        return hash_paths

    return map_pages("tag_paths", make_reader, pa.list_(pa.int64()), html)


def _extend_path_hash(path: int, tag: str) -> int:
    return int.from_bytes(
        blake2b(f"{path}/{tag}".encode(), digest_size=8).digest(), signed=True
    )
