"""Write and read a corpus as entropy-coded token files, in parallel.

The files (see :mod:`ontoloom.llm.token_format`) form one token stream in ascending ``doc_id`` order. The Parquet
table ``FOLDER/manifest`` lists them with their offsets in that stream, and is written last. Each task attempt uses
unique file names, so orphan files from failed or retried tasks are never listed in the manifest or read.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontoloom.llm.batches import runs, sanitize_text
from ontoloom.llm.offsets import with_start_offset
from ontoloom.llm.token_format import DOCUMENT_DTYPE, TokenFile, write_file
from ontoloom.llm.tokenization import ENCODING_RUN_BYTES, Encoder
from ontoloom.storage import filesystem
from ontoloom.storage.scratch import materialize

TOKENS_PER_FILE = 1 << 22
_TOKENS_PER_BATCH = 1 << 20
_FILES_PER_TASK = 8
_FILE_METADATA_SCHEMA = "file_name string, range long, part long, n_documents long, n_tokens long, n_bytes long"


def _batch_documents_by_file(
    documents: Iterable[tuple[int | None, np.ndarray]], file_tokens: int
) -> Iterator[tuple]:
    """Batch consecutive documents until they reach ``file_tokens``, yielding each batch's index and token ids."""
    index, id_arrays, batch_size = [], [], 0
    for doc_id, ids in documents:
        index.append((doc_id or 0, doc_id is not None, len(ids)))
        id_arrays.append(ids)
        # Each entry uses about as much memory as 100 token ids, which matters for nearly empty documents.
        batch_size += max(len(ids), 100)
        if batch_size >= file_tokens:
            yield np.array(index, DOCUMENT_DTYPE), np.concatenate(id_arrays)
            index, id_arrays, batch_size = [], [], 0
    if index:
        yield np.array(index, DOCUMENT_DTYPE), np.concatenate(id_arrays)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Write each document's token ids and ``end_id`` to files of about ``file_tokens`` tokens in a new ``folder``.

    A null or empty text produces only ``end_id``, and a document is never split across files. Rows with a duplicate
    ``doc_id`` are all written, ordered by text; null ids sort first. Empty input produces an empty manifest. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    if filesystem.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    encoder = Encoder(spark, tokenizer_path)
    uri = filesystem.to_uri(spark, folder)

    def write_partition(batches):
        encode = encoder.for_documents(end_id)
        partition_id = TaskContext.get().partitionId()
        encoded = (
            zip(batch["doc_id"].to_pylist(), encode(batch["text"]))
            for batch in runs(batches, ENCODING_RUN_BYTES)
        )
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        for part, (index, ids) in enumerate(
            _batch_documents_by_file(chain.from_iterable(encoded), file_tokens)
        ):
            file_name = (
                f"tokens-{partition_id:07d}-{part:05d}-{uuid.uuid4().hex[:12]}.rans"
            )
            with fs.open_output_stream(f"{root}/{file_name}") as stream:
                write_file(stream, index, ids)
                sizes = {
                    "n_documents": len(index),
                    "n_tokens": len(ids),
                    "n_bytes": stream.tell(),
                }
            yield pa.RecordBatch.from_pylist(
                [{"file_name": file_name, "range": partition_id, "part": part, **sizes}]
            )

    texts = documents.select(F.col("doc_id").cast("long"), sanitize_text())
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    file_metadata = materialize(
        sorted_texts.mapInArrow(write_partition, _FILE_METADATA_SCHEMA), "token-files"
    )
    with_start_offset(file_metadata, "n_tokens", "range", "part").write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per file with its name, sizes and ``start`` offset in the token stream."""
    return spark.read.schema(f"{_FILE_METADATA_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids`` (32-bit little-endian).

    Every checksum is verified, so a corrupt file fails the job.
    """
    uri = filesystem.to_uri(spark, folder)

    def read_partition(batches):
        fs, root = FileSystem.from_uri(uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{entry['file_name']}") as stream:
                file = TokenFile(stream)
                ids = file.read(0, file.bounds[-1])
            index, starts = file.documents, file.bounds[:-1]
            buffers = [
                None,
                pa.py_buffer((file.bounds * 4).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            columns = {
                "doc_id": pa.array(index["doc_id"].copy(), mask=~index["has_id"]),
                "start": starts + entry["start"],
                "n_tokens": np.diff(file.bounds),
                "ids": pa.Array.from_buffers(pa.binary(), len(index), buffers),
            }
            batch_starts = np.flatnonzero(
                np.diff(starts // _TOKENS_PER_BATCH, prepend=-1)
            )
            yield from (
                pa.record_batch(columns)[start:end]
                for start, end in pairwise([*batch_starts, len(index)])
            )

    manifest = read_manifest(spark, folder).select("file_name", "start")
    n_partitions = max(
        spark.sparkContext.defaultParallelism, manifest.count() // _FILES_PER_TASK
    )
    return manifest.repartition(n_partitions).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
