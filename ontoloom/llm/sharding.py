"""Shuffling a corpus into shards of equal row counts, with built-in functions only.

This is the two-pass external shuffle (Rao, 1961; Sandelius, 1962). A seeded hash scatters the records over buckets
that fit in memory, and each bucket is put in Fisher-Yates order and written. The buckets end to end are a uniform
permutation of the corpus, and the shards are equal stretches of it. The records cross the network once.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontoloom.llm.offsets import with_start_offset
from ontoloom.operators.tables import column
from ontoloom.sinks.tables import write_table

BUCKET_BYTES = 64 << 20
BUCKET_ROWS = 200_000
RECORD_OVERHEAD_BYTES = 16
# A record is moved twice on average, and k times with a chance of about 2**-k. A longer journey raises an error.
_MAX_MOVES = 80


def record_size_bytes(text: Column) -> Column:
    """The bytes that a record takes: its text in UTF-8, none if null, and a fixed overhead."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + RECORD_OVERHEAD_BYTES


def fisher_yates_shuffle(buckets: DataFrame, seed: int) -> DataFrame:
    """For each ``bucket`` of ``size`` records, the ``places`` where the Fisher-Yates shuffle leaves them.

    Step i of the shuffle swaps place i with a place drawn from 0 to i. SQL can't swap in an array without copying
    it, so each record is followed instead. Record i goes to the place that step i draws. The next step that draws
    this place moves it to that step's own place, and so on. This gives the very same permutation in a few sorts.
    """
    steps = buckets.select(
        "bucket",
        F.explode(F.sequence(F.lit(0), F.col("size").cast("int") - 1)).alias("step"),
    )
    draws = steps.withColumn(
        "drawn",
        F.pmod(F.xxhash64(F.lit(seed), "bucket", "step"), F.col("step") + 1).cast(
            "int"
        ),
    )
    draws = draws.withColumn(
        "drawn_again",
        F.lead("step").over(Window.partitionBy("bucket", "drawn").orderBy("step")),
    )
    by_place = (
        draws.selectExpr(
            "bucket",
            """stack(2, step, drawn, drawn_again, int(null), drawn, int(null), int(null), nullif(step, drawn))
               as (place, drawn, drawn_again, drawn_by)""",
        )
        .groupBy("bucket", "place")
        .agg(
            *(F.min(name).alias(name) for name in ("drawn", "drawn_again", "drawn_by"))
        )
        .groupBy("bucket")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, drawn, drawn_again, drawn_by))) as steps"
            )
        )
    )
    journey = f"""aggregate(
        sequence(1, {_MAX_MOVES}),
        own.drawn_again,
        (place, move) -> coalesce(steps[place].drawn_by, place),
        place -> if(steps[place].drawn_by is null, place, raise_error('a record is still moving; try another seed')))"""
    return by_place.selectExpr(
        "bucket",
        f"transform(steps, own -> if(own.drawn_again is null, own.drawn, {journey})) as places",
    )


def shuffle_into_shards(
    documents: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """The rows with their ``shard`` and their ``slot`` in it, both from 0. Row counts of shards differ by at most one.

    The order depends on the seed and on each row's ``doc_id`` and ``text``, never on how the input is partitioned.
    Equal texts are scattered like any others. Null ids and texts are values like any other, and each copy of a
    repeated row gets its own slot. Columns already named ``shard`` or ``slot`` are replaced, and others are kept.
    A row of any size is moved whole, and an empty table gives no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    rows, size = documents.select(
        F.count("*"), F.zeroifnull(F.sum(record_size_bytes(F.col("text"))))
    ).first()
    bucket_count = max(shards, ceil(size / bucket_bytes), ceil(rows / BUCKET_ROWS))
    record = F.struct(*map(column, documents.drop("shard", "slot").columns))
    scattered = documents.select(
        record.alias("record"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("hash")
    )
    scattered = scattered.withColumn("bucket", F.pmod("hash", F.lit(bucket_count)))

    sizes = (
        scattered.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .repartition(bucket_count, "bucket")
    )
    orders = fisher_yates_shuffle(sizes, seed).join(
        with_start_offset(sizes, "size", "bucket"), "bucket"
    )
    arrival = (
        F.row_number().over(
            Window.partitionBy("bucket").orderBy("hash", "record.doc_id")
        )
        - 1
    )
    placed = (
        scattered.repartition(bucket_count, "bucket")
        .withColumn("arrival", arrival)
        .join(orders.hint("merge"), "bucket")
        .selectExpr("record", "start + places[arrival] as position")
        .withColumn("shard", F.expr(f"position * {shards} div {max(rows, 1)}"))
    )
    slot = f"position - (shard * {rows} + {shards - 1}) div {shards}"
    return placed.selectExpr("record.*", "int(shard) as shard", f"{slot} as slot")


def write_shards(
    documents: DataFrame, folder: str, shards: int, seed: int = 0
) -> DataFrame:
    """Write :func:`shuffle_into_shards` as Parquet to ``FOLDER/shard=N``, each file by slot, and return that table."""
    shuffled = shuffle_into_shards(documents, shards, seed)
    return write_table(shuffled.sortWithinPartitions("shard", "slot"), folder, "shard")
