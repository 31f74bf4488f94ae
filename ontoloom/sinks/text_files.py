"""Writers for text files with explicit file names, which Spark's built-in writers don't support."""

import hashlib
import posixpath
import uuid
from collections.abc import Callable
from itertools import groupby

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from ontoloom.operators.tables import expand_rows, repartition_and_sort
from ontoloom.storage.filesystem import to_uri, create_marker
from ontoloom.storage.scratch import materialize


def write_text_files(files: DataFrame, id_col: str, output_dir: str) -> DataFrame:
    """Write each row's ``body``, ordered by ``piece``, to ``OUTPUT_DIR/ID/FILE_PATH``, taking the ID from ``id_col``.

    Return a manifest with each file's ``line_count``, ``byte_count`` and ``sha256``. Chunks are streamed, so a file may
    be larger than memory. Each file is written to a temporary path and renamed when complete, so a failed or retried
    task leaves no partial file at the target path.
    """
    return write_sorted_files(
        repartition_and_sort(files, [id_col, "file_path"], "piece"), id_col, output_dir
    )


def write_sorted_files(
    files: DataFrame,
    id_col: str,
    output_dir: str,
    format_subdir: Callable[[int | None], str] = str,
) -> DataFrame:
    """Write files like :func:`write_text_files`, assuming each file's rows are already sorted within one partition.

    ``format_subdir`` maps each ``id_col`` value to its subdirectory name.
    """
    uri = to_uri(files.sparkSession, output_dir)

    def write_partition(sorted_rows):
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(f"{root}/_incoming")
        for (id_value, file_path), chunks in groupby(
            sorted_rows, key=lambda row: row[:2]
        ):
            if ".." in file_path.split("/"):
                raise ValueError(f"{file_path} leads out of its folder")
            temp_path = f"{root}/_incoming/{uuid.uuid4().hex}"
            target_path = f"{root}/{format_subdir(id_value)}/{file_path}"
            digest = hashlib.sha256()
            line_count = 0
            byte_count = 0
            with fs.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
                for *_, text in chunks:
                    data = text.encode()
                    digest.update(data)
                    line_count += text.count("\n")
                    byte_count += stream.write(data)
            fs.create_dir(posixpath.dirname(target_path))
            fs.move(temp_path, target_path)
            yield id_value, file_path, line_count, byte_count, digest.hexdigest()

    schema = f"{id_col} long, file_path string, line_count long, byte_count long, sha256 string"
    manifest = materialize(
        expand_rows(files.select(id_col, "file_path", "body"), write_partition, schema),
        "manifest",
    )
    create_marker(files.sparkSession, f"{output_dir}/_SUCCESS")
    return manifest
