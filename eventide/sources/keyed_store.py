"""A keyed table in Parquet files that is read by key only.

The files' own statistics tell which row groups can hold a key; only those are read.  Sorted by key,
the table costs a lookup one row group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs

from eventide.operators.tables import StoreClient


class ParquetStore(StoreClient):
    """Reads rows of the table at ``path`` by the whole numbers in its column ``key``, which is unique."""

    def __init__(self, path: str, key: str, columns: Sequence[str]) -> None:
        self.path, self.key, self.columns = path, key, list(dict.fromkeys([key, *columns]))
        self.groups_read = 0

    def open(self) -> None:
        """Read the files' footers, which say where each range of keys is."""
        system, path = fs.FileSystem.from_uri(self.path)
        info = system.get_file_info(path)
        paths = [path] if info.type == fs.FileType.File else [f.path for f in system.get_file_info(fs.FileSelector(path, recursive=True)) if f.path.endswith(".parquet")]
        self.files = [pq.ParquetFile(system.open_input_file(p)) for p in sorted(paths)]
        self.ranges = []
        for file in self.files:
            column = file.schema_arrow.get_field_index(self.key)
            for group in range(file.num_row_groups):
                stats = file.metadata.row_group(group).column(column).statistics
                known = stats is not None and stats.has_min_max
                self.ranges.append((file, group, stats.min if known else None, stats.max if known else None))

    def get_many(self, keys: list) -> dict:
        """The row of each key that the table has, as a dict."""
        wanted = np.unique(np.array(keys, dtype=np.int64))
        found = {}
        for file, group, least, most in self.ranges:
            asked = wanted if least is None else wanted[np.searchsorted(wanted, least):np.searchsorted(wanted, most, side="right")]
            if len(asked):
                rows = file.read_row_group(group, columns=self.columns)
                self.groups_read += 1
                rows = rows.filter(pc.is_in(rows[self.key], value_set=pa.array(asked)))
                found.update((r[self.key], r) for r in rows.to_pylist())
        return found

    def close(self) -> None:
        for file in self.files:
            file.close()
