"""Slowly changing dimensions (SCD): Type 1 (overwrite) and Type 2 (full version history).

A Type 2 dimension also has the columns ``start_date`` and ``end_date``, both inclusive, and ``is_current``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    length,
    lit,
    struct,
    unix_date,
    when,
)

from strataloom.functions.dates import OPEN_END_DATE
from strataloom.operators.relational import (
    lookup,
    with_global_row_number,
    union_all,
    with_lag,
)


@dataclass(frozen=True)
class Dimension:
    """The column names of a dimension."""

    surrogate_key: str
    business_key: str
    attributes: tuple[str, ...]


PRODUCT = Dimension(
    "product_sk", "product_id", ("product_name", "category", "current_price")
)
CUSTOMER = Dimension("customer_sk", "customer_id", ("email", "city", "country"))


def get_max_surrogate_key(members: DataFrame, dimension: Dimension) -> int:
    """Return the highest surrogate key in use, or 0 if the dimension is empty."""
    return members.agg(coalesce(F.max(dimension.surrogate_key), lit(0))).first()[0]


def assign_surrogate_keys(
    df: DataFrame, members: DataFrame, dimension: Dimension, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive surrogate keys after the maximum in ``members``, returning the same columns as ``members``."""
    with_keys = with_global_row_number(
        df,
        order_by,
        dimension.surrogate_key,
        start=get_max_surrogate_key(members, dimension) + 1,
    )
    return with_keys.select(members.columns)


def build_new_members(
    source: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return source rows missing from the dimension, with new surrogate keys assigned in business key order.

    ``source`` must have one row per business key.
    """
    new_rows = source.join(
        members.select(dimension.business_key).distinct(),
        dimension.business_key,
        "left_anti",
    )
    return assign_surrogate_keys(new_rows, members, dimension, [dimension.business_key])


def upsert_scd1(
    source: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the full dimension after a Type 1 upsert, with each row's ``outcome``: inserted, updated or unchanged."""
    attributes = struct(*dimension.attributes)
    incoming = col("incoming")
    joined = lookup(
        members,
        source.select(dimension.business_key, attributes.alias("incoming")),
        dimension.business_key,
    )
    outcome = when(
        incoming.isNull() | incoming.eqNullSafe(attributes), "unchanged"
    ).otherwise("updated")
    updates = {
        name: coalesce(incoming, attributes)[name] for name in dimension.attributes
    }
    existing = joined.withColumns({**updates, "outcome": outcome}).select(
        *members.columns, "outcome"
    )
    return existing.unionByName(
        build_new_members(source, members, dimension).withColumn(
            "outcome", lit("inserted")
        )
    )


def detect_changes(
    snapshots: DataFrame, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return snapshots that need a new version, with ``change_type`` (new or changed) and ``existing_sk_to_expire``.

    ``snapshots`` must have one row per business key and ``effective_date``. Each snapshot is compared with the key's
    previous snapshot, or with its current version if there is none, so any number of days takes one dimension scan.
    If a key has multiple current rows, the highest surrogate key is used. Fully expired keys are not reopened.
    """
    key = dimension.business_key
    attributes = struct(*dimension.attributes)
    version = struct(
        col(dimension.surrogate_key).alias("surrogate_key"), attributes.alias("values")
    )
    current_versions = versions.groupBy(key).agg(
        F.max(when(col("is_current"), version)).alias("current")
    )
    joined = snapshots.join(
        current_versions.withColumn("is_known", lit(True)), key, "left"
    )
    new_or_active = joined.filter(col("is_known").isNull() | col("current").isNotNull())

    previous_attributes = lag(attributes).over(
        Window.partitionBy(key).orderBy("effective_date")
    )
    with_previous = new_or_active.withColumn(
        "before", coalesce(previous_attributes, col("current.values"))
    )
    return with_previous.filter(~attributes.eqNullSafe(col("before"))).select(
        key,
        when(col("before").isNull(), "new").otherwise("changed").alias("change_type"),
        *dimension.attributes,
        col("current.surrogate_key").alias("existing_sk_to_expire"),
        "effective_date",
    )


def expire_versions(
    versions: DataFrame, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the dimension with all current rows of each changed key end-dated to the day before its first change."""
    end_dates = changes.groupBy(dimension.business_key).agg(
        date_sub(F.min("effective_date"), 1).alias("last_day")
    )
    should_expire = col("is_current") & col("last_day").isNotNull()
    updates = {
        "end_date": when(should_expire, col("last_day")).otherwise(col("end_date")),
        "is_current": col("is_current") & ~should_expire,
    }
    return (
        lookup(versions, end_dates, dimension.business_key)
        .withColumns(updates)
        .select(versions.columns)
    )


def apply_changes(
    versions: DataFrame, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Apply the output of :func:`detect_changes` and return the full dimension.

    New surrogate keys are assigned in order of start date, then business key.
    """
    next_effective_date = lead("effective_date").over(
        Window.partitionBy(dimension.business_key).orderBy("effective_date")
    )
    new_versions = changes.select(
        dimension.business_key,
        *dimension.attributes,
        col("effective_date").alias("start_date"),
        coalesce(date_sub(next_effective_date, 1), lit(OPEN_END_DATE)).alias(
            "end_date"
        ),
        next_effective_date.isNull().alias("is_current"),
    )
    inserted = assign_surrogate_keys(
        new_versions, versions, dimension, ["start_date", dimension.business_key]
    )
    return expire_versions(versions, changes, dimension).unionByName(inserted)


def audit_versions(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Validate Type 2 history, returning one row per business key and ``problem``, with the key's ``version_count``."""
    key = dimension.business_key
    periods = versions.select(
        key, dimension.surrogate_key, "start_date", "end_date", "is_current"
    )
    history = with_lag(
        periods,
        key,
        ["start_date", dimension.surrogate_key],
        {"previous_end": "end_date"},
    )
    days_since_previous = date_diff("start_date", "previous_end")
    checks = {
        "no_current": count_if("is_current") == 0,
        "several_current": count_if("is_current") > 1,
        "ends_before_start": bool_or(col("end_date") < col("start_date")),
        "overlap": bool_or(days_since_previous <= 0),
        "gap": bool_or(days_since_previous > 1),
    }
    violations = array_compact(
        array([when(condition, name) for name, condition in checks.items()])
    )
    results = history.groupBy(key).agg(
        violations.alias("problems"), count("*").alias("version_count")
    )
    return results.select(key, explode("problems").alias("problem"), "version_count")


def get_latest_keys(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the highest surrogate key per business key, so that lookups cannot fan out fact rows."""
    return members.groupBy(dimension.business_key).agg(
        F.max(dimension.surrogate_key).alias(dimension.surrogate_key)
    )


def get_keys_as_of(
    events: DataFrame, date_column: str, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the highest valid surrogate key for each business key and date in ``events`` (point-in-time lookup).

    A range join would compare every date of a key with every version of it. Instead, each validity period is split at
    the highest bit where its start and end day numbers differ. One segment runs from the start date to the end of an
    aligned block of ``2**level`` days, and the other from the start of the next block to the end date. Within a block,
    the lookup is then a running maximum in each direction. Overlapping versions need no special handling, a window
    holds at most two rows per calendar day, and each date is looked up once per level used by its key.
    """
    key = dimension.business_key
    surrogate_key = dimension.surrogate_key
    start_day, end_day, event_day = (
        unix_date(name).cast("bigint") + 2**31
        for name in ("start_date", "end_date", date_column)
    )
    periods = versions.filter(start_day <= end_day).withColumn(
        "level", length(F.bin(start_day.bitwiseXOR(end_day))) - 1
    )
    endpoints = inline(
        array(
            struct(start_day.alias("number"), lit(True).alias("opens")),
            struct(end_day.alias("number"), lit(False).alias("opens")),
        )
    )
    segments = (
        periods.select(key, surrogate_key, "level", endpoints)
        .groupBy(key, "level", "number")
        .agg(
            F.max(when(col("opens"), col(surrogate_key))).alias("valid_from"),
            F.max(when(~col("opens"), col(surrogate_key))).alias("valid_until"),
        )
    )
    event_dates = events.select(key, date_column).dropna().distinct()
    probes = event_dates.join(periods.select(key, "level").distinct(), key).withColumn(
        "number", event_day
    )

    block_window = Window.partitionBy(key, "level", expr("shiftright(number, level)"))
    valid_key = greatest(
        F.max("valid_from").over(block_window.orderBy("number")),
        F.max("valid_until").over(block_window.orderBy(desc("number"))),
    )
    keys_by_level = (
        union_all([segments, probes])
        .withColumn("valid", valid_key)
        .filter(col(date_column).isNotNull())
    )
    return keys_by_level.groupBy(key, date_column).agg(
        F.max("valid").alias(surrogate_key)
    )
