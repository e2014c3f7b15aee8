"""Test shard assignment against the optimum computed by dynamic programming."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests import brute_force
from tests.builders import values
from tests.llm.prose import add_conflicting_columns
from tillbook.llm.jobs import NUM_SHARDS, document_shards, read_table
from tillbook.llm.sharding import assign_shards, write_shards

pytestmark = pytest.mark.usefixtures("many_partitions")


def run_assign_shards(spark, rows: list, num_shards: int, **options):
    df = spark.createDataFrame(rows, "id long, family long, bytes long")
    df = add_conflicting_columns(df, "shard slot row size offset rank _slice")
    return assign_shards(
        df, num_shards, size="bytes", group="family", order="id", **options
    )


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            np.maximum(best[: n + 1], total - prefix_sums[: n + 1]).min()
            for n, total in enumerate(prefix_sums)
        ]
    return best[-1]


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize(("hot_rows", "probes"), [(0, 20_000), (0, 30), (700, 30)])
def test_max_shard_size_is_optimal(spark, hot_rows, probes):
    rng = random.Random(hot_rows + probes)
    rows = [
        (n, rng.randrange(900), int(rng.lognormvariate(5, 1)) + 1) for n in range(1400)
    ]
    rows += [(2000 + n, 333, 200) for n in range(hot_rows)]

    actual = run_assign_shards(spark, rows, 7, probes=probes).collect()

    group_sizes, shard_sizes = Counter(), Counter()
    for row in actual:
        group_sizes[row.family] += row.bytes
        shard_sizes[row.shard] += row.bytes
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        [group_sizes[g] for g in sorted(group_sizes)], 7
    )
    assert sorted(shard_sizes) == list(range(7))
    assert len({(row.family, row.shard) for row in actual}) == len(group_sizes)
    assert_contiguous_slots(
        [
            (row.shard, row.slot)
            for row in sorted(actual, key=lambda r: (r.family, r.id))
        ]
    )
    assert sorted(row[:3] for row in actual) == rows and actual[0].offset == "unrelated"


def test_handles_nulls_duplicates_and_fewer_groups_than_shards(spark):
    rows = [
        (1, None, None),
        (None, None, -5),
        (2, 7, 10**15),
        (2, 7, 10**15),
        (3, 8, 0),
    ]
    actual = values(run_assign_shards(spark, rows, 5), "shard", "slot", "id")
    assert actual == [(0, 0, None), (0, 1, 1), (1, 0, 2), (1, 1, 2), (2, 0, 3)]


def test_handles_empty_input(spark, tmp_path):
    sharded_df = run_assign_shards(spark, [], 3)
    assert sharded_df.isEmpty()
    assert write_shards(sharded_df, f"{tmp_path}/shards").isEmpty()


def test_listed_files_contain_all_rows_in_slot_order(spark, tmp_path):
    rows = [(n, n if n % 3 else None, 10) for n in range(300)] + [(None, 5, None)] * 2
    sharded_df = run_assign_shards(spark, rows, 4)
    folder = f"{tmp_path}/shards"

    files = (
        write_shards(sharded_df, folder, rows_per_file=20)
        .orderBy("shard", "first_slot")
        .collect()
    )

    actual = []
    for file in files:
        file_rows = pq.ParquetFile(file.file.removeprefix("file:")).read().to_pylist()
        assert len(file_rows) == file.rows <= 20
        actual += [(file.shard, row["slot"], row["id"]) for row in file_rows]
    assert actual == values(sharded_df, "shard", "slot", "id")
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, folder)


def test_builds_manifest_for_sample_corpus(spark, sample):
    texts = dict(values(read_table(spark, sample, "documents"), "doc_id", "text"))
    manifest = sorted(document_shards(spark, sample).collect())

    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "bytes")
        for doc_id, data in encoded.items()
    ]
    assert [row[:4] for row in manifest] == expected
    assert_contiguous_slots(sorted((row.shard, row.slot) for row in manifest))
    assert {row.shard for row in manifest} == set(range(NUM_SHARDS))
    shards_by_text = brute_force.group_by_key(
        (texts[row.doc_id], row.shard) for row in manifest
    )
    assert {len(shards) for shards in shards_by_text.values()} == {1}
