"""Reusable DataFrame operators."""

from mercato.operators.aggregates import distinct_aggregate, group_aggregate, table_max, trailing_window, value_counts
from mercato.operators.dedup import drop_duplicate_rows
from mercato.operators.joins import keep_known, lookup_join, orphan_rows, period_over_period, resolve_key
from mercato.operators.ranking import (
    global_row_number,
    latest_per_group,
    quantile_score,
    quintile_from_rank,
    top_n_per_group,
)

__all__ = [
    "distinct_aggregate",
    "drop_duplicate_rows",
    "global_row_number",
    "group_aggregate",
    "keep_known",
    "latest_per_group",
    "lookup_join",
    "orphan_rows",
    "period_over_period",
    "quantile_score",
    "quintile_from_rank",
    "resolve_key",
    "table_max",
    "top_n_per_group",
    "trailing_window",
    "value_counts",
]
