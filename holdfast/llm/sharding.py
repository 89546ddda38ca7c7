"""Size-balanced sharding over fixed virtual slots, using only built-in DataFrame functions.

Each row hashes to one of several thousand slots, and a persisted map assigns each slot to a shard. When the corpus
grows or the shard count changes, a new map version reassigns a few slots and all other rows keep their shard.

Rows are hashed by text, so duplicates share a shard and cannot leak between dataset splits made of whole shards. A
duplicate group is distributed by `doc_id` only if it is too large for the shards to be balanced.

Every row is assigned, including duplicates and rows with a null id. A row's size is the UTF-8 byte length of its text
plus one for a separator; a null text has length zero.
"""

import heapq
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.sql import array, one_of
from holdfast.llm.corpus import select_id_and_text
from holdfast.session import shuffle_partitions
from holdfast.sources.storage import Journal, checkpoint

N_SLOTS = 4096
TOLERANCE = 0.01

# Each slot's rows are numbered in this many independent buckets, so no single task gets all duplicates of one text.
_BUCKETS_PER_SLOT = 64
# Duplicate groups above these fractions of the target shard size are distributed by `doc_id`. The thresholds are tried
# in order until the shards are balanced.
_SPREAD_THRESHOLDS = (1, 1 / 2, 1 / 4, 1 / 8, 1 / 16, 1 / 32)
_TEXT_HASH = "xxhash64(coalesce(string(text), ''))"


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping.

    `owners[slot]` is the slot's shard. `spread` lists the hot keys: text hashes whose rows are distributed by `doc_id`.
    """

    version: int
    n_shards: int
    owners: list[int]
    spread: list[int]

    @classmethod
    def load(
        cls, spark: SparkSession, slot_map_dir: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load the given version. By default, load the latest, or return None if no map has been saved."""
        journal = Journal(spark, slot_map_dir)
        stored = journal.last() if version is None else journal.read(version)
        return cls(**stored) if stored else None

    def slot(self, text_hash: str = _TEXT_HASH) -> Column:
        """Return a column that computes each row's slot from its `doc_id` and text hash."""
        hash_expr = f"if({one_of(text_hash, self.spread)}, xxhash64(bigint(doc_id)), {text_hash})"
        return F.expr(f"int(pmod({hash_expr}, {len(self.owners)}))")

    def shard(self, slot: Column) -> Column:
        return F.expr(array(map(str, self.owners)))[slot]


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    slot_map_dir: str,
    n_slots: int = N_SLOTS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Assign each row to a shard, creating or rebalancing the slot map in `slot_map_dir`.

    Returns `doc_id`, `size`, `text_crc32`, `virtual_slot`, `shard`, `position` (contiguous from 0 within the shard) and
    `map_version`. Slots are moved until shard sizes differ by at most `tolerance` times the target size, or no move
    improves the balance. A new version is written only if the map changed. The first version fixes `n_slots`, which
    should be much larger than `n_shards`.
    """
    spark = docs.sparkSession
    stored_map = SlotMap.load(spark, slot_map_dir)
    if not 0 < n_shards <= (len(stored_map.owners) if stored_map else n_slots):
        raise ValueError(
            "There must be at least one shard, and no more shards than slots"
        )
    metadata_exprs = (
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        f"{_TEXT_HASH} AS text_hash",
    )
    records = checkpoint(select_id_and_text(docs).selectExpr("doc_id", *metadata_exprs))

    base_map = stored_map or SlotMap(
        -1, n_shards, [slot % n_shards for slot in range(n_slots)], []
    )
    slot_map = _rebalance_slot_map(
        records, replace(base_map, n_shards=n_shards), tolerance
    )
    if slot_map != stored_map:
        slot_map = replace(slot_map, version=base_map.version + 1)
        Journal(spark, slot_map_dir).write(asdict(slot_map), slot_map.version)
    return _assign_row_numbers(records, slot_map)


def write_shards(
    docs: DataFrame, slot_map: SlotMap, path: str, shard_column: str = "shard"
) -> None:
    """Write the rows as Parquet, partitioned by shard. An existing column named by `shard_column` is replaced."""
    sharded = docs.withColumn(shard_column, slot_map.shard(slot_map.slot()))
    files_per_shard = max(shuffle_partitions(docs.sparkSession) // slot_map.n_shards, 1)
    file_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(files_per_shard))
    sharded.repartition(shard_column, file_bucket).write.parquet(
        path, partitionBy=shard_column
    )


def rebalance_slots(
    assignment: list[int], slot_sizes: dict[int, int], n_shards: int, max_gap: float
) -> list[int]:
    """Reassign slots until shard sizes differ by at most `max_gap` bytes, or no single move reduces a gap."""
    new_assignment = [
        shard if shard < n_shards else slot % n_shards
        for slot, shard in enumerate(assignment)
    ]
    slots_by_shard: list[set[int]] = [set() for _ in range(n_shards)]
    loads = [0] * n_shards

    def assign_slot(slot: int, shard: int) -> None:
        new_assignment[slot] = shard
        slots_by_shard[shard].add(slot)
        loads[shard] += slot_sizes[slot]

    # Slots from removed shards are assigned last, largest first, each to the least-loaded shard.
    for slot in sorted(
        slot_sizes,
        key=lambda slot: (assignment[slot] >= n_shards, -slot_sizes[slot], slot),
    ):
        assign_slot(
            slot,
            (
                assignment[slot]
                if assignment[slot] < n_shards
                else loads.index(min(loads))
            ),
        )

    load_heap = [(-load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(load_heap)
    while load_heap:
        _, source_shard = heapq.heappop(load_heap)
        target_shard = loads.index(min(loads))
        gap = loads[source_shard] - loads[target_shard]
        movable_slots = [
            slot for slot in slots_by_shard[source_shard] if slot_sizes[slot] < gap
        ]
        if gap > max_gap and movable_slots:
            slot = min(
                movable_slots, key=lambda slot: (abs(gap - 2 * slot_sizes[slot]), slot)
            )
            slots_by_shard[source_shard].remove(slot)
            loads[source_shard] -= slot_sizes[slot]
            assign_slot(slot, target_shard)
            for shard in (source_shard, target_shard):
                heapq.heappush(load_heap, (-loads[shard], shard))
    return new_assignment


def _rebalance_slot_map(
    records: DataFrame, base_map: SlotMap, tolerance: float
) -> SlotMap:
    """Rebalance the map. Only one sum per slot and fewer than 32 hot keys per shard are collected to the driver."""
    target_size = (records.agg(F.sum("size")).first()[0] or 0) / base_map.n_shards
    groups = records.groupBy("text_hash").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")
    )
    large_groups = groups.filter(
        (F.col("n") > 1) & (F.col("size") > target_size * _SPREAD_THRESHOLDS[-1])
    ).collect()

    result = None
    for threshold in _SPREAD_THRESHOLDS:
        hot_keys = sorted(
            {
                *base_map.spread,
                *(
                    group.text_hash
                    for group in large_groups
                    if group.size > target_size * threshold
                ),
            }
        )
        if result and hot_keys == result.spread:
            continue
        result = replace(base_map, spread=hot_keys)
        slot_sizes = dict(
            records.groupBy(result.slot("text_hash")).agg(F.sum("size")).collect()
        )
        result = replace(
            result,
            owners=rebalance_slots(
                base_map.owners, slot_sizes, base_map.n_shards, target_size * tolerance
            ),
        )
        loads = [0] * base_map.n_shards
        for slot, size in slot_sizes.items():
            loads[result.owners[slot]] += size
        if max(loads) - min(loads) <= target_size * max(
            tolerance, _SPREAD_THRESHOLDS[-1]
        ):
            break
    return result


def _assign_row_numbers(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Number the rows within each shard, using per-bucket offsets to avoid sorting a whole shard in one task."""
    bucket_keys = ["virtual_slot", "lane"]
    bucketed = records.withColumns(
        {
            "virtual_slot": slot_map.slot("text_hash"),
            "lane": F.pmod(F.hash("doc_id"), F.lit(_BUCKETS_PER_SLOT)),
        }
    )
    offsets = (
        bucketed.groupBy(bucket_keys)
        .count()
        .withColumn("shard", slot_map.shard(F.col("virtual_slot")))
        .withColumn(
            "offset",
            F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_keys))
            - F.col("count"),
        )
    )
    position_in_bucket = (
        F.row_number().over(
            Window.partitionBy(bucket_keys).orderBy("doc_id", "text_hash")
        )
        - 1
    )
    return bucketed.join(offsets, bucket_keys).select(
        "doc_id",
        "size",
        "text_crc32",
        "virtual_slot",
        "shard",
        (F.col("offset") + position_in_bucket).alias("position"),
        F.lit(slot_map.version).alias("map_version"),
    )
