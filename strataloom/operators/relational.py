"""General-purpose relational operators that are robust to key skew."""

import functools
import itertools
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnan,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from strataloom.runtime import materialize

# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
_ROW_BITS = 33
_MOST_BROADCAST_VALUES = 1_000_000
_MAX_HOT_KEYS = 1_000
_MIN_ROWS_PER_SALT = 256


def map_columns(df: DataFrame, mappings: Mapping[str, str | Column]) -> DataFrame:
    """Select each source column or SQL expression under its target name; the target ``*`` is left unaliased."""
    sources = {
        target: expr(source) if isinstance(source, str) else source
        for target, source in mappings.items()
    }
    return df.select(
        [
            source if target == "*" else source.alias(target)
            for target, source in sources.items()
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_isin(column: Column, values: Collection) -> Column:
    """Like ``isin``, but null matches ``None``."""
    is_in_values = column.isin([value for value in values if value is not None])
    return is_in_values | column.isNull() if None in values else is_in_values


def argmax_by_support(value_col: str, support_col: str) -> Column:
    """Aggregate to the ``value_col`` with the highest ``support_col``, breaking ties by the smallest value."""
    return F.min(struct(-col(support_col), value_col))[value_col]


def lookup(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a ``table`` that has just been aggregated by the join keys.

    A plain join would reuse the aggregate's partitioning, and Spark splits a skewed partition only if both sides come
    directly from a shuffle. Recomputing the key with a no-op expression hides that partitioning from the planner.
    Spark's size check still decides whether to broadcast the table instead.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        table.withColumn(join_keys[0], greatest(join_keys[0], join_keys[0])),
        join_keys,
        how,
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a materialized ``df`` to ``table``, salting hot keys on ``salt_by`` to spread them across tasks.

    A key is hot if it has more than 0.1% of the rows. There are therefore at most 1,000 hot keys, whose hashes are
    broadcast, and replication adds at most 2,000 rows to the table.
    """
    rows_per_salt = max(df.count() / _MAX_HOT_KEYS, _MIN_ROWS_PER_SALT)
    salt_counts = df.groupBy(xxhash64(key).alias("_hot")).agg(
        ceil(F.count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys = broadcast(materialize(salt_counts.filter("_salts > 1")))
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.withColumn("_hot", xxhash64(key)).join(
            hot_keys, "_hot", "left"
        )
        return with_salt_counts.select(*side.columns, salt.alias("_salt"))

    salted = add_salt(df, pmod(xxhash64(*salt_by), num_salts))
    return salted.join(
        add_salt(table, explode(sequence(lit(0), num_salts - 1))), [key, "_salt"], how
    ).drop("_salt")


def broadcast_if_small(table: DataFrame, value_count: int) -> DataFrame:
    """Add a broadcast hint if the table's count of fixed-width values is small; larger tables use a shuffle join."""
    return broadcast(table) if value_count <= _MOST_BROADCAST_VALUES else table


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    count: int,
    number: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based row number in the column ``number``.

    Spark applies a rank limit of up to 1,000 in every map task before the shuffle, so a hot key shuffles only ``count``
    rows per task.
    """
    numbered = df.withColumn(
        number, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return numbered.filter(col(number) <= count)


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] | None = None
) -> DataFrame:
    """Keep the first row per key by ``order_by``, which defaults to all columns ascending with nulls last."""
    sort_order = order_by or [asc_nulls_last(name) for name in df.columns]
    return top_n_per_key(df, keys, sort_order, 1, "_place").drop("_place")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], number: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in sort order without moving all rows to one partition, as ``row_number`` would.

    The rows are range-partitioned, sorted and checkpointed, which keeps their positions stable across task retries.
    Only one count per partition is collected, to compute each partition's starting offset.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(sorted_df.withColumn(number, monotonically_increasing_id()))
    partition_id = shiftright(number, _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = itertools.accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return indexed.withColumn(number, partition_offset + col(number) % (1 << _ROW_BITS))


def with_group_row_number(
    df: DataFrame, key: str, order_by: Sequence[str | Column], number: str
) -> DataFrame:
    """Add a skew-safe ``row_number`` per group, using each row's global offset from the group's first row."""
    numbered = with_global_row_number(df, [key, *order_by], number)
    group_starts = numbered.groupBy(struct(key).alias("_group")).agg(
        F.min(number).alias("_first")
    )
    joined = lookup(numbered.withColumn("_group", struct(key)), group_starts, "_group")
    return joined.withColumn(number, col(number) - col("_first") + 1).select(
        numbered.columns
    )


def with_lag(
    df: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    lag_columns: Mapping[str, str],
) -> DataFrame:
    """Add skew-safe ``lag`` columns per key; ``lag_columns`` maps each output name to its source column.

    Uses a self-join on a global row number, so no group has to fit in a single task.
    """
    numbered = with_global_row_number(df, [key, *order_by], "_place")
    values = [col(source).alias(name) for name, source in lag_columns.items()]
    lagged = numbered.select(key, (col("_place") + 1).alias("_place"), *values)
    return numbered.join(lagged, [key, "_place"], "left").drop("_place")


def max_per_entity(
    entities: DataFrame, facts: DataFrame, key: str, foreign_key: str, value: str
) -> DataFrame:
    """Add each entity's ``fact_count`` and the ``max_value`` of its facts. The maximum ignores nulls and NaN."""
    fact_stats = facts.groupBy(col(foreign_key).alias(key)).agg(
        F.count("*").alias("fact_count"),
        F.max(when(~isnan(value), col(value))).alias("max_value"),
    )
    return entities.join(fact_stats, key, "left").fillna(0, ["fact_count"])
