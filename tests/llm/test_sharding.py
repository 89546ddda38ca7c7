"""Tests for slot-based sharding: load balance, row numbering and data movement on rebalance."""

import re
import zlib
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jobs, sharding
from holdfast.llm.sharding import SlotMap, assign_shards
from tests.helpers import get_physical_plan
from tests.llm.corpora import collect_by_id, documents, random_text


def shard_imbalance(rows, n_shards: int) -> float:
    loads = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(n_shards)
    ]
    return (max(loads) - min(loads)) * n_shards / sum(loads)


def test_job_balances_shards_numbers_rows_contiguously_and_colocates_duplicates(
    spark, sample
):
    texts = collect_by_id(spark.read.parquet(f"{sample}/documents.parquet"), "text")
    result_df = jobs.shard_assignment(spark, sample)
    rows = result_df.collect()
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert collect_by_id(result_df, "size", "text_crc32") == expected
    assert shard_imbalance(rows, 16) <= 0.01
    for shard, n_rows in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(n_rows)
        )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_heavily_duplicated_text_does_not_skew_shards(spark, tmp_path):
    rng = Random(1)
    docs_df = documents(
        spark,
        [random_text(rng, 30) for _ in range(2000)] + [random_text(rng, 30)] * 1000,
    )
    result_df = assign_shards(docs_df, 8, str(tmp_path / "map"))
    assert shard_imbalance(result_df.collect(), 8) <= 0.01

    sharding.write_shards(
        docs_df, SlotMap.load(spark, str(tmp_path / "map")), str(tmp_path / "shards")
    )
    assert collect_by_id(
        spark.read.parquet(str(tmp_path / "shards")), "shard"
    ) == collect_by_id(result_df, "shard")


def test_rebalance_updates_saved_slot_map_incrementally(spark, tmp_path):
    rng = Random(2)
    docs_df = documents(
        spark, [random_text(rng, rng.randint(1, 60)) for _ in range(3000)]
    )
    map_dir = str(tmp_path)
    initial, rerun, scaled_up, scaled_down = (
        collect_by_id(assign_shards(docs_df, n, map_dir), "shard", "map_version")
        for n in (4, 4, 5, 4)
    )
    assert rerun == initial
    target_shards = [
        shard for doc_id, (shard, _) in scaled_up.items() if shard != initial[doc_id][0]
    ]
    assert set(target_shards) == {4} and len(target_shards) < 0.25 * len(initial)
    assert all(
        scaled_down[doc_id] == (shard, 2)
        for doc_id, (shard, _) in scaled_up.items()
        if shard < 4
    )
    assert [SlotMap.load(spark, map_dir, version).n_shards for version in range(3)] == [
        4,
        5,
        4,
    ]


def test_rejects_more_shards_than_slots(spark, tmp_path):
    with pytest.raises(ValueError, match="slots"):
        assign_shards(documents(spark, ["a"]), 9, str(tmp_path), n_slots=8)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(1, 1000)), min_size=1, max_size=200
    ),
    st.integers(1, 10),
)
def test_rebalance_limits_load_gap_to_largest_slot_size(slots, n_shards):
    owners, sizes = zip(*slots)
    new_owners = sharding.rebalance_slots(
        list(owners), dict(enumerate(sizes)), n_shards, max_gap=0
    )
    loads = [
        sum(size for size, owner in zip(sizes, new_owners) if owner == shard)
        for shard in range(n_shards)
    ]
    assert sum(loads) == sum(sizes) and max(loads) - min(loads) <= max(sizes)
