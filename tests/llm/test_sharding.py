"""Tests for sharding: the permutation matches Fisher-Yates, and shards are balanced, contiguous and deterministic."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from ontoloom.llm import queries
from ontoloom.llm.offsets import with_start_offset
from ontoloom.llm.sharding import (
    fisher_yates_shuffle,
    shuffle_into_shards,
    write_shards,
)
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    group_rows,
    read_rows,
    collect_tuples,
)
from tests.llm.corpus import documents, odd_rows, generate_text


def _assert_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    rows_by_shard = group_rows(rows, "shard")
    sizes = [len(rows_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )


def test_shuffle_matches_sequential_fisher_yates(spark):
    sizes = [1, 2, 3, 17, 5000]
    buckets_df = spark.createDataFrame(list(enumerate(sizes)), "bucket long, size long")
    steps_df = buckets_df.selectExpr(
        "bucket", "explode(sequence(0, int(size) - 1)) as step"
    )
    swaps = sorted(
        collect_tuples(
            steps_df.selectExpr(
                "bucket", "step", "pmod(xxhash64(7, bucket, step), step + 1) as drawn"
            )
        )
    )
    permutations = [list(range(size)) for size in sizes]
    for bucket, i, j in swaps:
        permutations[bucket][i], permutations[bucket][j] = (
            permutations[bucket][j],
            permutations[bucket][i],
        )
    assert sorted(collect_tuples(fisher_yates_shuffle(buckets_df, 7))) == list(
        enumerate(np.argsort(permutation).tolist() for permutation in permutations)
    )


def test_permutations_are_uniformly_distributed(spark):
    permutations_df = fisher_yates_shuffle(
        spark.range(12_000).selectExpr("id as bucket", "4 as size"), 0
    )
    counts = Counter(
        tuple(positions) for (positions,) in collect_tuples(permutations_df, "places")
    )
    assert (
        len(counts) == 24
        and sum((count - 500) ** 2 / 500 for count in counts.values()) < 50
    )


def test_order_depends_on_seed_but_not_partitioning(spark):
    rows = [(doc_id, "same" if doc_id % 3 else str(doc_id)) for doc_id in range(3000)]

    def collect_assignments(num_partitions: int, seed: int) -> list[tuple]:
        shuffled_df = shuffle_into_shards(
            documents(spark, rows, num_partitions), 7, seed, bucket_bytes=5000
        )
        return sorted(collect_tuples(shuffled_df, "doc_id", "shard", "slot"))

    baseline = collect_assignments(1, 0)
    assert baseline == collect_assignments(5, 0) != collect_assignments(5, 1)
    assert abs(np.corrcoef(np.transpose(baseline))[0, 1:]).max() < 0.08


@pytest.mark.parametrize(
    ("rows", "shards"),
    [(odd_rows() * 3, 5), ([*odd_rows(), (1, generate_text(1, 300_000))], 20), ([], 3)],
)
def test_written_shards_contain_every_row_once(spark, tmp_path, rows, shards):
    input_df = documents(spark, rows)
    written_df = write_shards(
        input_df.withColumn("slot", input_df["text"]), f"{tmp_path}/shards", shards
    )
    assert_same_rows(written_df.drop("shard", "slot"), collect_tuples(input_df))
    _assert_balanced_and_contiguous(collect_dicts(written_df), shards)
    for path in tmp_path.glob("shards/shard=*/part-*"):
        assert (np.diff(pq.read_table(path)["slot"]) > 0).all()


def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, capsys):
    shuffle_into_shards(
        spark.range(9).selectExpr("id as doc_id", "'a' as text"), 2
    ).explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_prefix_sums_across_blocks(spark):
    input_df = spark.range(0, 30_000, 7).selectExpr("id as place", "id % 5 as amount")
    amounts = [position % 5 for position in range(0, 30_000, 7)]
    assert [
        row[2]
        for row in sorted(
            collect_tuples(with_start_offset(input_df, "amount", "place"))
        )
    ] == [0, *np.cumsum(amounts)[:-1]]


def test_sample_data_shards_are_balanced_and_complete(spark, data_root):
    assignments = collect_dicts(
        queries.shuffled_shards(spark, str(data_root / "sf0.001"))
    )
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(data_root / "sf0.001", "documents")
    }
    _assert_balanced_and_contiguous(assignments, 40)
    assert_same_rows(
        [
            (
                row["doc_id"],
                row["size"],
                row["text_crc32"],
                row["law"],
                row["grown_shard"],
            )
            for row in assignments
        ],
        [
            (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
            for doc_id, text in texts.items()
        ],
    )
