"""Find the keys extracted from a corpus that occur more than once.

Both deduplication operators extract a key every few words, and most keys are unique. Stored as
rows, they would be the job's largest shuffle and be shuffled twice: once to count and once to join.
Here they are shuffled once, packed by hash bucket, and only duplicate keys are expanded into rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taxiway.llm.arrays import (
    mix64,
    concat_ranges,
    duplicate_mask,
    find_runs,
    split_batches,
)

KEYS_PER_BUCKET = 1 << 18
KEYS_PER_FLUSH = 1 << 19

KeyExtractor = Callable[[pa.RecordBatch], Sequence[np.ndarray]]


def find_shared_keys(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    columns: Sequence[str],
    expected: float,
) -> DataFrame:
    """Return the extracted entries whose key occurs at least twice, as long-typed ``columns``.

    ``extract_keys`` maps a batch of ``texts`` to one array per column, with the keys first.
    ``expected`` is the estimated number of entries, and determines the number of buckets.

    Hot keys are salted to avoid skew. Entries whose key repeats within a task are known duplicates,
    so one goes to the key's bucket to match entries from other tasks and the rest are spread evenly.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(num_partitions, math.ceil(expected / KEYS_PER_BUCKET))

    def bucket_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for batch in split_batches(batches):
            buffer.append(
                np.column_stack(
                    [column.astype(np.int64) for column in extract_keys(batch)]
                )
            )
            if sum(map(len, buffer)) >= KEYS_PER_FLUSH:
                yield _pack_buckets(np.concatenate(buffer), num_buckets)
                buffer = []
        if buffer:
            yield _pack_buckets(np.concatenate(buffer), num_buckets)

    def select_duplicates(bucket: pa.Table) -> pa.Table:
        packed = b"".join(bucket["entries"].to_pylist())
        entries = np.frombuffer(packed, "<i8").reshape(-1, len(columns) + 1)
        duplicates = entries[duplicate_mask(entries[:, 0]) | (entries[:, -1] > 0)]
        return pa.table(
            {name: duplicates[:, index] for index, name in enumerate(columns)}
        )

    # Bucket assignment depends on row order within a task, so sort to make retries deterministic.
    return (
        texts.sortWithinPartitions(*texts.columns)
        .mapInArrow(bucket_entries, "bucket long, entries binary")
        .groupBy("bucket")
        .applyInArrow(select_duplicates, ", ".join(f"{name} long" for name in columns))
    )


def _pack_buckets(entries: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack entries into one row per bucket, appending a known-duplicate flag to each entry."""
    key_order = np.argsort(entries[:, 0], kind="stable")
    keys = entries[key_order, 0]
    _, key_counts = find_runs(keys)
    bucket_ids = (
        mix64(mix64(keys) + concat_ranges(0, key_counts).view(np.uint64)) % num_buckets
    ).view(np.int64)
    bucket_order = np.argsort(bucket_ids)
    is_duplicate = np.repeat(key_counts > 1, key_counts)[bucket_order]
    flagged = np.column_stack([entries[key_order[bucket_order]], is_duplicate]).astype(
        "<i8", copy=False
    )
    starts, lengths = find_runs(bucket_ids[bucket_order])
    packed = [
        flagged[start:end].tobytes() for start, end in zip(starts, starts + lengths)
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_order[starts]],
            "entries": pa.array(packed, pa.binary()),
        }
    )
