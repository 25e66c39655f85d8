"""Write small arrival tables as landed files, oldest first, for stream and scheduled-run tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq


def land_files(spark, arrivals, root: str) -> list[str]:
    """Write one Parquet file per ``source_file`` with its last ``received_at`` as modification time."""
    table = arrivals.toArrow()
    paths = []
    for rel in sorted(set(table.column("source_file").to_pylist())):
        part = table.filter(pa.compute.equal(table.column("source_file"), rel))
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(part, path)
        last = max(part.column("received_at").to_pylist())
        stamp = last.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths
