"""Keyed upserts of change batches into a current-state table.

A batch is every record of one loader run; batches apply in ascending run
order. Within a batch the record with the greatest stamp wins per key (ties to
the later page, then row). It replaces the current row unless that row's stamp
is greater (a NULL stamp loses to any stamp; equal stamps go to the batch). The
replacement sets every column that the batch names anywhere -- to the
record's value, or NULL where the record omits it -- and leaves columns the
batch never names untouched. Nothing is deleted.

Applying many batches is a fold per key, computed here in one pass:

1. Per (key, batch) only the winning record matters, so records are first
   reduced with a partial aggregate: a key with very many versions collapses
   map-side instead of landing whole in one task.
2. With the stamp carried along, batch ``i`` applies exactly when its stamp is
   at least the greatest stamp of every earlier entry for the key (the running
   maximum equals the current row's stamp at that point).
3. Each column ends with its value from the last applied batch that names it.
   Columns that the same batches name end with values of the same record, so they
   are taken from it together.

Only keys touched by the batches are folded; the untouched rest of the table
passes through a filter. Where the touched keys are too many to be sent to every
task, both are told apart after one shuffle of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Stands for a NULL stamp in comparisons: earlier than any real stamp.
EARLIEST = "0001-01-01 00:00:00"


def batch_winners(records: DataFrame, columns: list[str], key: str, stamp: str, batch: str,
                  order: list[str]) -> DataFrame:
    """The winning record per (key, batch): greatest stamp, then greatest ``order`` columns."""
    rank = F.struct(F.coalesce(F.col(stamp), F.lit(EARLIEST).cast("timestamp_ntz")), *[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in columns])
    return (
        records.groupBy(key, batch)
        .agg(F.max_by(payload, rank).alias("_rec"))
        .select(key, batch, *[F.col(f"_rec.{c}").alias(c) for c in columns if c != key])
    )


def named_columns(records: DataFrame, columns: list[str], batch: str) -> DataFrame:
    """Per batch, whether any of its records names each column (flags ``has_<column>``)."""
    return records.groupBy(batch).agg(*[F.max(f"has_{c}").alias(f"named_{c}") for c in columns])


def _named_alike(named: DataFrame, columns: list[str]) -> list[list[str]]:
    """``columns`` in groups that the same batches name; reads the few different sets of names that batches have."""
    sets = named.select(*[f"named_{c}" for c in columns]).distinct().collect()
    groups: dict[tuple, list[str]] = {}
    for c in columns:
        groups.setdefault(tuple(names[f"named_{c}"] for names in sets), []).append(c)
    return list(groups.values())


def _entries(current: DataFrame | None, records: DataFrame, columns: list[str], key: str, stamp: str,
             batch: str, order: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """Current rows of touched keys and batch winners as one relation of ordered entries.

    Returns (entries, untouched current rows).
    """
    winners = batch_winners(records, columns, key, stamp, batch, order)
    named = named_columns(records, columns, batch)
    batch_entries = winners.join(named, batch).withColumn("_seq", F.col(batch).cast("long"))
    if current is None:
        return batch_entries, None
    touched = records.select(key).distinct()
    # Without rows that have no key, which no batch touches, both joins read the same rows and share their shuffle.
    base = current.select(*columns).where(F.col(key).isNotNull())
    keyless = current.select(*columns).where(F.col(key).isNull())
    untouched = base.join(touched, key, "left_anti").select(*columns).unionByName(keyless)
    base_entries = base.join(touched, key, "left_semi").select(
        *columns,
        F.lit(None).cast(records.schema[batch].dataType).alias(batch),
        *[F.lit(True).alias(f"named_{c}") for c in columns],
        F.lit(None).cast("long").alias("_seq"),
    )
    return base_entries.unionByName(batch_entries.select(base_entries.columns)), untouched


def _applied(entries: DataFrame, key: str, stamp: str) -> DataFrame:
    s = F.coalesce(F.col(stamp), F.lit(EARLIEST).cast("timestamp_ntz"))
    before = Window.partitionBy(key).orderBy(F.col("_seq").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    prior = F.max(s).over(before)
    return entries.withColumn("_applied", prior.isNull() | (s >= prior))


def upsert_batches(current: DataFrame | None, records: DataFrame, columns: list[str], key: str = "id",
                   stamp: str = "data_loaded_at", batch: str = "run_id",
                   order: tuple[str, ...] = ("page_no", "row_no"), only_touched: bool = False) -> DataFrame:
    """The table after applying every batch of ``records`` to ``current`` in batch order.

    ``records`` holds ``columns``, the ``batch`` and ``order`` columns and a
    ``has_<column>`` flag per column. ``current`` may be None (no table yet).
    The result has ``columns`` in order, one row per key of either input, or
    with ``only_touched`` one per key of ``records``.
    """
    entries, untouched = _entries(current, records, columns, key, stamp, batch, list(order))
    applied = _applied(entries, key, stamp)
    seq = F.coalesce(F.col("_seq"), F.lit(-(2**62)))
    groups = _named_alike(named_columns(records, columns, batch), [c for c in columns if c != key])
    final = applied.groupBy(key).agg(
        *[F.max_by(F.struct(*group), F.when(F.col("_applied") & F.col(f"named_{group[0]}"), seq)).alias(f"_group{i}")
          for i, group in enumerate(groups)]
    ).select(key, *[f"_group{i}.{c}" for i, group in enumerate(groups) for c in group]).select(*columns)
    return final if untouched is None or only_touched else untouched.unionByName(final).select(*columns)


def upsert_history(current: DataFrame | None, records: DataFrame, columns: list[str], key: str = "id",
                   stamp: str = "data_loaded_at", batch: str = "run_id",
                   order: tuple[str, ...] = ("page_no", "row_no"),
                   compare: dict | None = None) -> DataFrame:
    """Every version of each touched key that became current while the batches applied.

    One row per key and version: the full row, ``batch`` (NULL for the stored
    row), ``version`` (1, 2, ...), ``changed_columns`` against the previous
    version (sorted), ``is_current`` and ``valid_to``. An applied batch that
    changes nothing adds no version. ``compare`` maps a column to an
    expression used in place of its value when testing for change (for
    example a canonical form of JSON text).
    """
    compare = compare or {}
    entries, _ = _entries(current, records, columns, key, stamp, batch, list(order))
    applied = _applied(entries, key, stamp).where(F.col("_applied"))
    upto = Window.partitionBy(key).orderBy(F.col("_seq").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0)
    state = applied.select(
        key, batch, "_seq",
        *[F.last(F.when(F.col(f"named_{c}"), F.struct(F.col(c).alias("v"))), ignorenulls=True).over(upto)
          .getField("v").alias(c) for c in columns if c != key],
    )
    by_seq = Window.partitionBy(key).orderBy(F.col("_seq").asc_nulls_first())
    value_cols = [c for c in columns if c != key]

    def cmp(c: str):
        return compare[c](F.col(c)) if c in compare else F.col(c)

    changed = F.filter(
        F.array(*[F.when(~cmp(c).eqNullSafe(F.lag(cmp(c)).over(by_seq)), F.lit(c)) for c in sorted(value_cols)]),
        lambda x: x.isNotNull(),
    )
    versions = (
        state.withColumn("_first", F.row_number().over(by_seq) == 1)
        .withColumn("changed_columns",
                    F.when(F.col("_first"), F.array().cast("array<string>")).otherwise(changed))
        .where(F.col("_first") | (F.size("changed_columns") > 0))
        .drop("_first")
    )
    ordered = Window.partitionBy(key).orderBy(F.col("_seq").asc_nulls_first())
    return (
        versions.withColumn("version", F.row_number().over(ordered))
        .withColumn("valid_to", F.lead(stamp).over(ordered))
        .withColumn("is_current", F.lead("version").over(ordered).isNull())
        .drop("_seq")
    )
