"""Table-agnostic DataFrame operators for duplicate repair.

Every operator takes and returns DataFrames, keeps unknown columns and their order, and
is built from joins, aggregates and built-in expressions only.
"""

from keymend.operators.collisions import find_key_collisions, split_collisions
from keymend.operators.compare import change_counts, change_log, delete_only_counts
from keymend.operators.delete import delete_matching
from keymend.operators.duplicates import case_variants, find_duplicates, key_groups, map_copies
from keymend.operators.nulls import not_in, present_patterns
from keymend.operators.remap import (
    lookup_columns,
    normalize_column,
    remap_column,
    remap_key_part,
)
from keymend.operators.sizing import broadcast_if_small

__all__ = [
    "broadcast_if_small",
    "case_variants",
    "change_counts",
    "change_log",
    "delete_matching",
    "delete_only_counts",
    "find_duplicates",
    "find_key_collisions",
    "key_groups",
    "lookup_columns",
    "map_copies",
    "normalize_column",
    "not_in",
    "present_patterns",
    "remap_column",
    "remap_key_part",
    "split_collisions",
]
