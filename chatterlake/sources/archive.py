"""Restore a drop folder from an archive table of ``(file_path, line_no, line_text)`` rows."""

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from chatterlake.sources import files


def restore_files(archive_df: DataFrame, folder: str) -> None:
    """Write each archived file to its original relative path under ``folder``.

    Spark's writers generate their own file names, so the tasks write the files directly. Spark sorts the lines, and
    each task streams them out one batch at a time. Each file is written to a temporary path and renamed when
    complete, which makes task retries idempotent and keeps readers watching the folder from seeing partial files.
    """
    spark = archive_df.sparkSession
    files.make_folder(spark, folder)
    uri = quote(files.qualify_path(spark, folder), safe=":/@").replace(
        "s3a://", "s3://", 1
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for path, chunks in groupby(_iter_file_chunks(batches), key=itemgetter(0)):
            if path.startswith("/") or ".." in path.split("/"):
                raise ValueError(f"archived path {path!r} leaves the folder")
            target_path = f"{root}/{path}"
            temp_path = f"{posixpath.dirname(target_path)}/{uuid.uuid4().hex}.draft"
            fs.create_dir(posixpath.dirname(target_path))
            with fs.open_output_stream(temp_path) as stream:
                for _, content in chunks:
                    stream.write(content)
                    stream.write(b"\n")
            fs.move(temp_path, target_path)
            yield pa.record_batch({"file_path": [path]})

    sorted_df = archive_df.repartition("file_path").sortWithinPartitions(
        "file_path", "line_no"
    )
    written_paths_df = sorted_df.select("file_path", "line_text").mapInArrow(
        write_files, "file_path string"
    )
    written_paths_df.write.format("noop").mode("append").save()


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield ``(path, content)`` chunks, joining each batch's consecutive lines from the same file with newlines."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_path"])
        lines = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["line_text"].cast(pa.string())
        )
        for path, content in zip(runs.values.to_pylist(), pc.binary_join(lines, "\n")):
            yield path, content.as_buffer()
