"""Merging changes into a production table: update, delete and insert.

Plain Parquet has no MERGE statement, so a merge is a keyed join of the
production rows with the staged changes, written to a new location by the
caller.  Three forms are provided:

* ``upsert_changes`` applies a change feed: per key only the change with
  the greatest sequence number counts; deletes remove, upserts replace
  the changed columns or insert a new row.
* ``merge_newer_versions`` merges a batch of full rows: a row replaces the
  production row only when its version is greater.
* ``upsert`` replaces whole rows by the newest staged version per key, with
  an optional delete flag and composite keys.

All are idempotent: applying the same batch again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.versions import pick_per_key

SEQ_COL = "__change_seq"
DELETED_COL = "__deleted"


def start_change_state(target: DataFrame) -> DataFrame:
    """Production rows with the bookkeeping a change feed needs.

    ``__change_seq`` is the last applied change of the key (none yet) and
    ``__deleted`` marks a key that a change removed.  Deleted keys stay as
    tombstones holding their last columns, so a redelivered older change
    cannot bring them back, and a later upsert restores the other columns.
    """
    return target.withColumns({SEQ_COL: F.lit(None).cast("bigint"), DELETED_COL: F.lit(False)})


def newest_changes(changes: DataFrame, key: str = "trip_id", seq_col: str = "change_seq", op_col: str = "op",
                   update_columns: Sequence[str] = (), delete_value: str = "delete",
                   upsert_value: str = "upsert") -> DataFrame:
    """The change of each key that counts in a batch (see ``apply_changes``), with only the columns a merge needs."""
    keyed = changes.filter(F.col(key).isNotNull() & F.col(seq_col).isNotNull())
    newest = pick_per_key(keyed.select(key, seq_col, op_col, *update_columns), [key], [seq_col])
    return newest.filter(F.col(op_col).isin(upsert_value, delete_value))


def apply_changes(state: DataFrame, changes: DataFrame, key: str = "trip_id",
                  seq_col: str = "change_seq", op_col: str = "op",
                  update_columns: Sequence[str] = (), delete_value: str = "delete",
                  upsert_value: str = "upsert") -> DataFrame:
    """Apply a batch of changes to a change state (see ``start_change_state``).

    Within the batch the change with the greatest sequence per key counts;
    it applies only when newer than the key's last applied change.  Changes
    without a key or a sequence number take no part.  If the greatest change
    has an op other than ``upsert_value`` or ``delete_value``, the batch
    changes nothing for its key.
    """
    staged = newest_changes(changes, key, seq_col, op_col, update_columns, delete_value, upsert_value).select(
        key,
        F.col(seq_col).alias("__new_seq"),
        F.col(op_col).alias("__new_op"),
        *[F.col(c).alias(f"__new_{c}") for c in update_columns],
    )
    joined = state.join(staged, key, "full_outer")
    applies = F.col("__new_seq").isNotNull() & (
        F.col(SEQ_COL).isNull() | (F.col("__new_seq") > F.col(SEQ_COL)))
    is_delete = F.coalesce(F.col("__new_op") == F.lit(delete_value), F.lit(False))
    updated = {
        c: F.when(applies & ~is_delete, F.col(f"__new_{c}")).otherwise(F.col(c))
        for c in update_columns
    }
    updated[SEQ_COL] = F.when(applies, F.col("__new_seq")).otherwise(F.col(SEQ_COL))
    updated[DELETED_COL] = F.when(applies, is_delete).otherwise(F.col(DELETED_COL))
    return joined.withColumns(updated).select(*state.columns)


def finish_change_state(state: DataFrame) -> DataFrame:
    """The production rows of a change state: tombstones and bookkeeping removed."""
    return state.filter(~F.col(DELETED_COL)).drop(SEQ_COL, DELETED_COL)


def upsert_changes(target: DataFrame, changes: DataFrame, key: str = "trip_id",
                   seq_col: str = "change_seq", op_col: str = "op",
                   update_columns: Sequence[str] = (), delete_value: str = "delete",
                   upsert_value: str = "upsert") -> DataFrame:
    """Merge a change feed into a target table by update, delete and insert.

    Per key the change with the greatest sequence counts.  A delete removes
    the key; an upsert replaces ``update_columns`` (nulls included) and keeps
    the others, or inserts a row with only the key and those columns.
    """
    state = apply_changes(start_change_state(target), changes, key, seq_col, op_col,
                          update_columns, delete_value, upsert_value)
    return finish_change_state(state)


def merge_newer_versions(production: DataFrame, batch: DataFrame, key: str = "trip_id",
                         version: str = "record_updated_at") -> DataFrame:
    """Production after merging a batch: per key the row with the greatest version.

    A batch row replaces the production row only when its version is
    greater, and inserts when the key is new; equal versions are identical
    rows, so replaying a batch changes nothing.
    """
    return pick_per_key(production.unionByName(batch), [key], [version])


def upsert(target: DataFrame, staged: DataFrame, keys: str | Sequence[str], version_col: str | None = None,
           delete_col: str | None = None) -> DataFrame:
    """Merge staged rows into a target table by whole-row replacement.

    Per key (one or several columns, matched null-safely) the staged row with
    the greatest ``version_col`` counts; without a version column the
    staged keys must be unique.  A counted row whose ``delete_col`` is true
    removes the key; any other counted row replaces the target row or is
    inserted.  Target columns missing from the staged rows become null.

    Planned as an anti join of the target with the staged keys plus a union
    of the staged rows, so target rows are only filtered, never combined.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    latest = staged if version_col is None else pick_per_key(staged, keys, [version_col])
    staged_keys = latest.select(*[F.col(k).alias(f"__staged_{k}") for k in keys])
    match = None
    for k in keys:
        cond = target[k].eqNullSafe(staged_keys[f"__staged_{k}"])
        match = cond if match is None else match & cond
    untouched = target.join(staged_keys, match, "left_anti")
    kept = latest if delete_col is None else latest.filter(~F.coalesce(F.col(delete_col), F.lit(False)))
    replacements = kept.select(*[
        F.col(c) if c in latest.columns else F.lit(None).cast(target.schema[c].dataType).alias(c)
        for c in target.columns])
    return untouched.unionByName(replacements)
