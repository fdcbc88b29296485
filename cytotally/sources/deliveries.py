"""Restore delivered exports from the archive, a table with each file's id, name and full content."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from cytotally.sources.csv_exports import FILE_KEY, ExportFolder
from cytotally.sources.files import Folder


def _to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to the form that PyArrow file systems expect."""
    scheme, _, path = uri.partition(":")
    return {"file": path, "s3a": f"s3:{path}"}.get(scheme, uri)


def restore_deliveries(deliveries: DataFrame, folder: str) -> ExportFolder:
    """Write archived deliveries as ``<file_id>.csv`` and return an ``ExportFolder`` with their original names.

    Files are written on the executors. Each is published atomically and existing files are skipped, so task retries
    and reruns are idempotent.
    """
    target = Folder(deliveries.sparkSession, folder)
    target.create()
    target_uri = _to_arrow_uri(target.uri)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(target_uri)
        for batch in batches:
            for name, content in zip(*batch.columns):
                path = f"{root}/{name}"
                temp_path = f"{root}/_{uuid.uuid4().hex}"
                if filesystem.get_file_info(path).type == fs.FileType.NotFound:
                    with filesystem.open_output_stream(
                        temp_path, compression=None
                    ) as stream:
                        stream.write(content.as_buffer())
                    filesystem.move(temp_path, path)
            yield batch.select(["name"])

    # Name files by id: an original name could be too long, point outside the folder, or have a compression extension.
    files = deliveries.selectExpr(
        "concat(file_id, '.csv') AS name", "coalesce(content, '') AS content"
    )
    files.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
    return ExportFolder(
        deliveries.sparkSession, folder, names=deliveries.select(*FILE_KEY)
    )
