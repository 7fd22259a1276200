"""Look up a batch's keys in a large Parquet table without a full table scan.

Most keys in a batch are clustered and can be covered by a few range predicates. Late-arriving rows have keys from across
the table's history, so ranges covering them would match the whole table. These keys are pushed down as IN lists
instead: Bloom filters skip row groups that contain none of them, and because the remaining row groups are sorted by
key, the page index narrows the read to one small page per key.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, percentile_approx

from strataloom.runtime import new_scratch_path, run_concurrently

_PAGE_ROWS = 100
_QUANTILES = 256
_MIN_KEYS_PER_RANGE = 16
# Keys with an average gap this small touch nearly every page in their range.
_DENSE_GAP = 16
_MOST_LISTS = 64
_KEYS_PER_IN_LIST = 256
# Estimated cost of one extra scan with full IN lists, in rows read.
_ROWS_PER_SCAN = 50_000_000
_MAX_CONCURRENT_SCANS = 8
_MAX_BROADCAST_KEYS = 250_000
# For IN lists above this threshold, Parquet checks only the min and max values against its page index.
_IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"

Range = tuple[int, int]


def get_lookup_write_options(key: str) -> dict[str, str]:
    """Return Parquet write options for files that are sorted by ``key`` and queried with :class:`BatchKeys`."""
    return {
        f"parquet.bloom.filter.enabled#{key}": "true",
        f"parquet.bloom.filter.fpp#{key}": "0.00001",
        f"parquet.bloom.filter.candidates.number#{key}": "8",
        "parquet.bloom.filter.adaptive.enabled": "true",
        # Parquet writes no Bloom filter for a fully dictionary-encoded column.
        f"parquet.enable.dictionary#{key}": "false",
        "parquet.block.row.count.limit": "250000",
        "parquet.page.row.count.limit": str(_PAGE_ROWS),
    }


class BatchKeys:
    """The distinct integer ``key`` values of a materialized ``df``, as ``ranges`` and a list of ``scattered`` keys.

    Keys are divided into quantile buckets, and the sparsest buckets are looked up with IN lists, up to about 16,000
    keys per scan. A batch with more scattered keys uses multiple scans if the table is large enough to justify the
    cost. Otherwise it falls back to wider ranges, which give the same result.
    """

    def __init__(self, df: DataFrame, key: str):
        self._key = key
        self._keys = df.select(key).dropna().distinct()
        quantiles = percentile_approx(
            key,
            expr(
                f"array({_format_in_list(n / _QUANTILES for n in range(_QUANTILES + 1))})"
            ),
        )
        count, bounds = self._keys.agg(F.count("*"), quantiles).first()
        # Broadcast explicitly: Spark would only detect that the key set is small after shuffling the table.
        self._join_side = (
            broadcast(self._keys) if count <= _MAX_BROADCAST_KEYS else self._keys
        )
        sparse, self._dense = _groups(bounds or [], count)
        keys_per_bucket = max(1, count / max(1, len(sparse) + len(self._dense)))
        num_in_list_buckets = min(len(sparse), int(_keys_per_scan() / keys_per_bucket))
        self._scans_needed = math.ceil(len(sparse) * keys_per_bucket / _keys_per_scan())
        self.ranges = _merge_ranges([*sparse[num_in_list_buckets:], *self._dense])
        # Quantiles are computed as doubles, which lose precision for integers beyond 2**53.
        may_have_uncovered_keys = num_in_list_buckets > 0 or any(
            abs(bound) >= 2**53 for bound in bounds or []
        )
        self.scattered = (
            sorted(value for (value,) in self._outside(self.ranges).collect())
            if may_have_uncovered_keys
            else []
        )

    def select(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` that match the batch's keys.

        Ranges and IN lists are scanned separately, because a single range in the predicate disables Bloom filter pruning.
        """
        conf = table.sparkSession.conf
        if conf.get(_IN_FILTER_THRESHOLD_SETTING, None) is None:
            conf.set(_IN_FILTER_THRESHOLD_SETTING, str(_KEYS_PER_IN_LIST))
        if (
            self._scans_needed > 1
            and table.count() > self._scans_needed * _ROWS_PER_SCAN
        ):
            ranges = _merge_ranges(self._dense)
            in_list_df = self._in_several_scans(table, self._outside(ranges))
        else:
            ranges = self.ranges
            in_list_df = table.filter(self._is_one_of(self.scattered))
        in_range_df = table.filter(self._is_within(ranges))
        return in_list_df.unionByName(
            in_range_df.join(self._join_side, self._key, "left_semi")
        )

    def _in_several_scans(self, table: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Look up keys in multiple scans, streaming them to the driver a few scans' worth at a time.

        The keys are sorted so that each scan reads different row groups.
        """
        spark = table.sparkSession
        folder = new_scratch_path(spark, "lookup")
        scan_ids = itertools.count()

        def run_scan(scan_id: int, keys: list[int]) -> None:
            table.filter(self._is_one_of(keys)).hint("rebalance").write.parquet(
                f"{folder}/{scan_id}"
            )

        sorted_keys_df = keys_df.repartitionByRange(
            self._scans_needed, self._key
        ).sortWithinPartitions(self._key)
        key_chunks = _iter_chunks(
            (value for (value,) in sorted_keys_df.toLocalIterator()), _keys_per_scan()
        )
        for concurrent_chunks in _iter_chunks(key_chunks, _MAX_CONCURRENT_SCANS):
            run_concurrently(
                spark,
                *(
                    functools.partial(run_scan, next(scan_ids), keys)
                    for keys in concurrent_chunks
                ),
            )
        reader = spark.read.schema(table.schema).option("recursiveFileLookup", True)
        return reader.parquet(folder) if next(scan_ids) else table.limit(0)

    def _outside(self, ranges: list[Range]) -> DataFrame:
        return self._keys.filter(f"NOT ({self._is_within(ranges)})")

    def _is_within(self, ranges: list[Range]) -> str:
        return (
            " OR ".join(
                f"`{self._key}` >= {low} AND `{self._key}` <= {high}"
                for low, high in ranges
            )
            or "false"
        )

    def _is_one_of(self, keys: list[int]) -> str:
        return (
            " OR ".join(
                f"`{self._key}` IN ({_format_in_list(chunk)})"
                for chunk in _iter_chunks(keys, _KEYS_PER_IN_LIST)
            )
            or "false"
        )


def _groups(bounds: list[int], count: int) -> tuple[list[Range], list[Range]]:
    """Return the sparse and dense quantile buckets, each ordered widest first."""
    while len(bounds) > 2 and count < _MIN_KEYS_PER_RANGE * (len(bounds) - 1):
        bounds = bounds[::2]
    buckets = sorted(
        itertools.pairwise(bounds), key=lambda bucket: bucket[0] - bucket[1]
    )
    num_sparse = sum(
        (high - low) * len(buckets) > _DENSE_GAP * count for low, high in buckets
    )
    return buckets[:num_sparse], buckets[num_sparse:]


def _merge_ranges(groups: list[Range]) -> list[Range]:
    merged = []
    for low, high in sorted(groups):
        merged.append(
            (merged.pop()[0] if merged and merged[-1][1] >= low else low, high)
        )
    return merged


def _keys_per_scan() -> int:
    return max(1, _MOST_LISTS * _KEYS_PER_IN_LIST)


def _iter_chunks(values: Iterable, length: int) -> Iterator[list]:
    iterator = iter(values)
    while chunk := list(itertools.islice(iterator, length)):
        yield chunk


def _format_in_list(values: Iterable[float]) -> str:
    return ", ".join(map(str, values))
