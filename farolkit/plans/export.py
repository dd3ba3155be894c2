"""Per-branch export of the default action list, names masked."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators.filters import filter_clients
from ..operators.lists import ACTION_COLUMNS, action_list
from ..storage import write_version

EXPORT_COLUMNS = ("branch_code", "rank") + ACTION_COLUMNS


def masked_action_rows(month_rows: DataFrame) -> DataFrame:
    """Filtered rows of each branch in priority order, numbered within the branch; names
    masked, client ids left out."""
    ranked = action_list(filter_clients(month_rows), sort_by="priority", show_pii=False,
                         keep=("branch_code",), per=["branch_code"])
    return ranked.select(*EXPORT_COLUMNS)


def export_action_lists(month_rows: DataFrame, path: str) -> str:
    """Write the lists as a new version of ``path``, one folder per branch
    (`branch_code=...`), and return its folder.  A branch without rows has no folder there."""
    return write_version(masked_action_rows(month_rows), path, partition_by=["branch_code"])
