"""Efficient, deterministic partitioning of training data and aggregation of per-task results."""

import math
import sys
import threading
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, xxhash64

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_SEED = 42

PARTITION_ROWS_SETTING = "spark.rxlake.trainingRowsPerPartition"
DEFAULT_PARTITION_ROWS = 4_000
# Target upper bound on a partition's shuffle output over a whole fit, as a multiple of the partition's size.
SUMMARY_RATIO = 1.5
MAX_PARTITION_BYTES = 2**29

# Maximum number of partial sums merged by any one task or by the driver.
FAN_IN = 16
_SUMS_PER_ROW = 2**15
_SUMS_SCHEMA = "task int, offset long, sums array<double>"


class PartitionSizing(NamedTuple):
    """Caps the partition count at `few` until each has `full` rows, since every pass starts one task per partition."""

    few: int = 8
    full: int = 200_000


class TrainingSet:
    """Training rows uniquely identified by `key`. They are scanned several times, so they should come from a table.

    Fits on the same instance share cached samples, and concurrent fits also share persisted DataFrames.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], count: int | None = None):
        self.rows, self.key = rows, list(key)
        self.count = rows.count() if count is None else count
        self._lock = threading.RLock()
        self._draws: dict[tuple, np.ndarray] = {}
        self._layouts: dict[Hashable, DataFrame] = {}
        self._users: Counter[Hashable] = Counter()

    def partitions(
        self,
        values_per_row: int = 1,
        summary_bytes: int = 0,
        sizing: PartitionSizing = PartitionSizing(),
    ) -> int:
        """Return the number of partitions to use when each emits `summary_bytes` regardless of its row count.

        Tree learners emit one histogram per node per partition, so small partitions inflate the shuffle. Partitions
        are sized to keep it within `SUMMARY_RATIO` times the data size, subject to `MAX_PARTITION_BYTES`, with
        `spark.rxlake.trainingRowsPerPartition` as an approximate minimum row count. When `summary_bytes` is nonzero,
        `sizing` also caps the partition count.
        """
        min_rows = int(
            self.rows.sparkSession.conf.get(
                PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS)
            )
        )
        data_bytes = self.count * values_per_row * 8
        sizing_limit = max(sizing.few, math.ceil(self.count / sizing.full))
        max_partitions = (
            min(math.floor(SUMMARY_RATIO * data_bytes / summary_bytes), sizing_limit)
            if summary_bytes
            else self.count
        )
        return max(
            1,
            min(math.ceil(self.count / min_rows), max_partitions),
            math.ceil(data_bytes / MAX_PARTITION_BYTES),
        )

    def in_stable_order(
        self, *columns: str, partitions: int | None = None
    ) -> DataFrame:
        """Select the key and the given columns, deterministically partitioned and sorted by key.

        MLlib generates random numbers per partition and row, so a seed alone would not reproduce the model on
        another cluster, after executor loss, or when unrelated rows change.
        """
        df = self.rows.select(*dict.fromkeys([*self.key, *columns]))
        return df.repartition(
            partitions or self.partitions(), *self.key
        ).sortWithinPartitions(*self.key)

    @contextmanager
    def laid_out(
        self, form: Hashable, build_df: Callable[[], DataFrame]
    ) -> Iterator[DataFrame]:
        """Persist the result of `build_df` once per cache key `form`, and unpersist it when no fit is using it."""
        with self._lock:
            if not self._users[form]:
                self._layouts[form] = build_df().persist()
            self._users[form] += 1
        try:
            yield self._layouts[form]
        finally:
            with self._lock:
                self._users[form] -= 1
                if not self._users[form]:
                    self._layouts.pop(form).unpersist()

    def draw(self, columns: Sequence[str], count: int, seed: int) -> np.ndarray:
        """Return a deterministic sample of up to `count` rows as an array of shape (columns, sampled rows).

        Selects the rows with the lowest hash of seed and key. Hashes are uniform, so rows are pre-filtered by a hash
        threshold; otherwise every partition would send `count` rows to one task. Falls back to ranking all rows if
        too few pass the filter.
        """
        with self._lock:
            if (cache_key := (tuple(columns), count, seed)) not in self._draws:
                self._draws[cache_key] = self._draw(*cache_key)
            return self._draws[cache_key].copy()

    def _draw(self, columns: Sequence[str], count: int, seed: int) -> np.ndarray:
        key_hash = xxhash64(lit(seed), *self.key)

        def collect_sample(rows: DataFrame) -> np.ndarray:
            return np.array(
                rows.orderBy(key_hash).select(*columns).limit(count).toArrow().columns,
                float,
            )

        if self.count > 2 * count:
            sample = collect_sample(
                self.rows.filter(key_hash < 2**64 * 2 * count // self.count - 2**63)
            )
            if sample.shape[1] == count:
                return sample
        return collect_sample(self.rows)


def sum_in_order(
    rows: DataFrame,
    num_partitions: int,
    summarise: Callable[[Any], np.ndarray],
    size: int,
    pieces: Callable[[pa.RecordBatch], Iterable] | None = None,
) -> np.ndarray:
    """Sum the length-`size` vectors that `summarise` returns for each batch, or for each chunk yielded by `pieces`.

    `rows` must be in stable order. Partial sums are tree-aggregated in partition ID order, `FAN_IN` adjacent
    partitions at a time. This bounds each task's input and makes the total bitwise reproducible.
    """
    sums_df = rows.mapInArrow(
        partial(_summarise_partition, summarise=summarise, size=size, pieces=pieces),
        _SUMS_SCHEMA,
    )
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        grouped_df = sums_df.repartitionById(
            num_partitions, floor(col("task") / FAN_IN).cast("int")
        )
        sums_df = grouped_df.sortWithinPartitions("task").mapInArrow(
            lambda batches: _sums_to_batches(_sum_batches(batches, size)), _SUMS_SCHEMA
        )
    return _sum_batches(sums_df.toArrow().sort_by("task").to_batches(), size)


def _summarise_partition(
    batches: Iterator[pa.RecordBatch],
    summarise: Callable[[Any], np.ndarray],
    size: int,
    pieces: Callable | None,
) -> Iterator[pa.RecordBatch]:
    chunks = chain.from_iterable(map(pieces, batches)) if pieces else batches
    return _sums_to_batches(sum(map(summarise, chunks), np.zeros(size)))


def _sums_to_batches(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    offsets = np.arange(0, len(sums), _SUMS_PER_ROW)
    partition_ids = np.full(len(offsets), TaskContext.get().partitionId(), np.int32)
    chunks = pa.ListArray.from_arrays(np.append(offsets, len(sums)), sums)
    yield pa.record_batch({"task": partition_ids, "offset": offsets, "sums": chunks})


def _sum_batches(batches: Iterable[pa.RecordBatch], size: int) -> np.ndarray:
    total = np.zeros(size)
    for batch in batches:
        for offset, chunk in zip(batch["offset"].to_pylist(), batch["sums"]):
            total[offset : offset + len(chunk)] += chunk.values.to_numpy()
    return total
