"""Point reads from a keyed Parquet table touch only the row groups that can hold the keys."""

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from eventide.sources.keyed_store import ParquetStore


def test_only_asked_groups_are_read():
    folder = tempfile.mkdtemp(prefix="eventide-store-")
    big = 1 << 60
    for part in range(2):
        ids = [big + i for i in range(part * 1000, part * 1000 + 1000)]
        pq.write_table(pa.table({"id": ids, "name": [None if i % 10 == 0 else str(i) for i in ids], "other": ids}), f"{folder}/part-{part}.parquet", row_group_size=100)
    store = ParquetStore(folder, "id", ["name"])
    store.open()
    assert store.get_many([big + 5, big + 10, big + 1999, 7]) == {
        big + 5: {"id": big + 5, "name": str(big + 5)}, big + 10: {"id": big + 10, "name": str(big + 10)}, big + 1999: {"id": big + 1999, "name": str(big + 1999)}}
    assert store.groups_read == 2
    assert store.get_many([1, 2]) == {} and store.groups_read == 2
    store.close()
