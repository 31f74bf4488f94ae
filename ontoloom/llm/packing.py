"""Pack documents into fixed-capacity training sequences, splitting only those too long for one sequence.

Spark builds a histogram of piece lengths, :mod:`ontoloom.llm.packing_plan` turns it into packing patterns, and each
piece is assigned a slot by its rank among pieces of the same length. The packing is global, but each task processes
only its share of the pieces, even if they all have the same length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ontoloom.llm.batches import runs, sanitize_text
from ontoloom.llm.packing_plan import PackingPattern, plan_patterns
from ontoloom.llm.token_format import ids_crc32
from ontoloom.llm.tokenization import ENCODING_RUN_BYTES, Encoder
from ontoloom.operators.tables import column
from ontoloom.storage.scratch import materialize

DEFAULT_SEQUENCE_LENGTH = 2048
MAX_PIECES_PER_SLICE = 50_000

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)
_SLOT_FIELDS = (
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``capacity`` tokens; the last may be shorter.

    Each row has ``doc_id``, ``piece`` (0-based), ``start`` (offset in the document), ``length``, ``ids_crc32`` and the
    token ``ids``, which are little-endian and 16 bits wide if the vocabulary allows, otherwise 32. A null or empty text
    produces only the end id. Duplicate rows and null ids are processed like any others, empty input returns no rows,
    and other columns are ignored.
    """
    encoder = Encoder(documents.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(_PIECE_SCHEMA))

    def tokenize_partition(batches):
        encode = encoder.for_documents(end_id)
        for batch in runs(batches, ENCODING_RUN_BYTES):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append(
                        (
                            doc_id,
                            start // capacity,
                            start,
                            len(piece),
                            ids_crc32(piece),
                            piece.tobytes(),
                        )
                    )
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    texts = documents.select(F.col("doc_id").cast("long"), sanitize_text())
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def _iter_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and piece length, mapping a range of piece ranks to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * num_sequences, sequence_id, per_sequence, offset
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        sequence_id += num_sequences


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Add each piece's ``sequence_id`` (0-based) and ``offset`` in that sequence, replacing columns of those names.

    ``pieces`` needs ``doc_id``, ``piece``, ``ids_crc32`` and a ``length`` from 1 to ``capacity``. Other columns are
    passed through, so drop ``ids`` first if only the layout is needed. Each duplicate row gets its own position.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan = [
        dict(zip(("length", *_SLOT_FIELDS), slot))
        for slot in _iter_slots(plan_patterns(histogram, capacity))
    ]
    slots = pa.Table.from_pylist(
        plan, pa.schema((name, pa.int64()) for name in ("length", *_SLOT_FIELDS))
    )

    # Salt each length into hashed slices, rank within each slice, then add the row count of the preceding slices.
    slice_size = min(MAX_PIECES_PER_SLICE, sum(histogram.values()) // capacity + 1)
    slice_counts = ", ".join(
        str(histogram.get(length, 0) // slice_size + 1)
        for length in range(capacity + 1)
    )
    salted = pieces.select(
        F.struct(*map(column, pieces.columns)).alias("row"),
        "length",
        F.pmod(
            F.xxhash64("doc_id", "piece", "ids_crc32"),
            F.expr(f"array({slice_counts})[length]"),
        ).alias("slice"),
    )
    preceding_slices = (
        Window.partitionBy("length")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        salted.groupBy("length", "slice")
        .count()
        .withColumn("before", F.sum("count").over(preceding_slices))
    )
    slice_window = Window.partitionBy("length", "slice").orderBy(
        "row.doc_id", "row.piece", "row.ids_crc32"
    )
    ranked = (
        salted.withColumn("rank", F.row_number().over(slice_window) - 1)
        .join(slice_offsets, ["length", "slice"])
        .withColumn("rank", F.col("rank") + F.zeroifnull("before"))
    )
    # Safe to broadcast: the capacity bounds the number of patterns, since each one either exhausts a length or leaves
    # fewer of its pieces than one sequence takes.
    with_slots = ranked.join(F.broadcast(spark.createDataFrame(slots)), "length")
    return with_slots.where("rank >= first_rank and rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence as sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length as offset",
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids``, ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("members")
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "members.doc_id as doc_ids",
            "members.length as lengths",
            "aggregate(members.ids, X'', (joined, ids) -> concat(joined, ids)) as ids",
        )
    )
