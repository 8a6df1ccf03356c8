"""Table maintenance: constraint checks, cascading deletes, refreshes, clustering.

Plain Parquet folders have no transactions, so every operator that replaces
stored data validates first and only then writes; a rejected load writes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class TableRules:
    """Declared constraints of one table."""

    name: str
    key: str
    not_null: Sequence[str] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    exact_length: dict[str, int] = field(default_factory=dict)


@dataclass
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_key: str


def repeated_key_rows(df: DataFrame, key: str) -> DataFrame:
    """One-row frame: rows whose non-null ``key`` occurs on two or more rows.

    Keys are counted with partial aggregation, so a key repeated many times costs
    one partial row per task.
    """
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= 2)
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One-row frame: child rows with a non-null reference matching no parent key."""
    keys = (parent.where(F.col(parent_key).isNotNull())
            .select(F.col(parent_key).alias("_k")).distinct())
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_k"), "left_anti")
            .agg(F.count(F.lit(1)).alias("violations")))


def _rule_row(name: str, count: Column) -> Column:
    return F.struct(F.lit(name).alias("rule"), count.cast("bigint").alias("violations"))


def constraint_check(tables: dict[str, DataFrame], rules: Sequence[TableRules],
                     fks: Sequence[ForeignKey] = ()) -> DataFrame:
    """Violation count per rule, one row per rule (0 when nothing fails).

    Rule names are ``<table>_<column>_null``, ``<table>_<key>_repeated``,
    ``<table>_<column>_too_long``, ``<table>_<column>_bad_length`` and
    ``<table>_<column>_orphan``. Lengths are counted in code points. Each table is
    scanned once for its row-level rules; repeated keys and orphans add one
    aggregation each. The result is a handful of rows.
    """
    parts: list[DataFrame] = []
    for r in rules:
        df = tables[r.name]
        checks = [_rule_row(f"{r.name}_{r.key}_null", F.count_if(F.col(r.key).isNull()))]
        for c in r.not_null:
            if c == r.key:
                continue
            checks.append(_rule_row(f"{r.name}_{c}_null", F.count_if(F.col(c).isNull())))
            if c in r.max_length:
                checks.append(_rule_row(f"{r.name}_{c}_too_long",
                                        F.count_if(F.char_length(c) > r.max_length[c])))
            if c in r.exact_length:
                checks.append(_rule_row(f"{r.name}_{c}_bad_length",
                                        F.count_if(F.char_length(c) != r.exact_length[c])))
        row_level = df.agg(F.array(*checks).alias("_r")).select(F.inline("_r"))
        repeated = repeated_key_rows(df, r.key).select(
            F.lit(f"{r.name}_{r.key}_repeated").alias("rule"), "violations")
        parts += [row_level, repeated]
        for fk in fks:
            if fk.child == r.name:
                parts.append(orphan_rows(df, fk.column, tables[fk.parent], fk.parent_key)
                             .select(F.lit(f"{r.name}_{fk.column}_orphan").alias("rule"),
                                     "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_delete(parent: DataFrame, parent_key: str, child: DataFrame, child_fk: str,
                   predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Delete parent rows matching ``predicate`` and every child of a deleted key.

    Returns (surviving parents, surviving children). A child survives when its
    reference is null or names no deleted key; children of a key that also has a
    surviving parent row are still deleted. Orphans survive.
    """
    hit = F.coalesce(predicate, F.lit(False))
    deleted = parent.where(hit).select(F.col(parent_key).alias("_del")).distinct()
    parents = parent.where(~hit)
    children = (child.join(deleted, F.col(child_fk) == F.col("_del"), "left_anti")
                .select(*child.columns))
    return parents, children


def clustered_write(df: DataFrame, path: str, keys: Sequence[str], files: int | None = None,
                    mode: str = "overwrite", range_keys: Sequence[str] | None = None) -> None:
    """Write ``df`` range-partitioned on ``range_keys`` and sorted by ``keys`` (nulls first).

    ``files`` fixes the number of ranges; by default adaptive execution sizes them.

    ``range_keys`` defaults to the leading key, so files cover disjoint ranges of it
    and each file is sorted by all ``keys``; Parquet min/max statistics then let
    lookups on the leading keys skip most files and row groups. One value of the
    leading key is never split across files, so a value holding a large share of
    the rows is written by one task; passing more ``range_keys`` spreads it over
    neighbouring files whose ranges then meet at that value.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    by = [F.col(k).asc_nulls_first() for k in (range_keys or keys[:1])]
    ranged = df.repartitionByRange(files, *by) if files else df.repartitionByRange(*by)
    ranged.sortWithinPartitions(*order).write.mode(mode).parquet(path)
