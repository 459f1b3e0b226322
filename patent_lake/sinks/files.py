"""Writing binary values as one file each, from the executors.

Each partition opens the target file system once (``pyarrow.fs``: local
folders, HDFS or object stores by URI) and writes its rows' bytes. Writing a
file again with the same bytes gives the same result, so a retried task is
harmless.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patent_lake.session import ship_package


def _open_fs(root: str):
    from urllib.parse import urlparse

    from pyarrow import fs as pafs

    if root.startswith("file:"):
        return pafs.LocalFileSystem(), urlparse(root).path
    if ":" not in root.split("/", 1)[0]:
        return pafs.LocalFileSystem(), root
    return pafs.FileSystem.from_uri(root)


def write_files(df: DataFrame, root: str, path_col: str, content_col: str) -> DataFrame:
    """Write ``content_col`` of each row to ``root/<path_col>``; returns the
    rows without the content, with ``path`` set to the full file path.
    Lazy: the files are written when the result is computed."""
    ship_package(df.sparkSession)
    keep = [c for c in df.columns if c != content_col]
    out_schema = df.select(*keep).schema
    root = root.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _open_fs(root)
        made: set[str] = set()
        for batch in batches:
            rel = batch.column(path_col).to_pylist()
            data = batch.column(content_col).to_pylist()
            full = []
            for r, b in zip(rel, data):
                target = f"{base}/{r}"
                parent = target.rsplit("/", 1)[0]
                if parent not in made:
                    fs.create_dir(parent, recursive=True)
                    made.add(parent)
                with fs.open_output_stream(target) as f:
                    f.write(b if b is not None else b"")
                full.append(f"{root}/{r}")
            cols = {c: batch.column(c) for c in keep}
            cols[path_col] = pa.array(full, pa.string())
            yield pa.RecordBatch.from_pydict(cols, schema=pa.schema(
                [batch.schema.field(c) if c != path_col else pa.field(c, pa.string()) for c in keep]))

    return df.mapInArrow(write, out_schema)


def relative_name(key_col: str, suffix: str = ".bin") -> F.Column:
    """A file name unique per key: the hex SHA-1 of the key, spread over 256
    sub-folders so no folder grows too large."""
    h = F.sha1(F.col(key_col).cast("binary"))
    return F.concat(F.substring(h, 1, 2), F.lit("/"), h, F.lit(suffix))
