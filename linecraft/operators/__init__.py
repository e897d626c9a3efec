"""Relational operators built from Spark DataFrame steps."""

from linecraft.operators.aggregate import (collect_postings, count_by, distinct_rows,
                                           filter_min_count, term_frequency, tokenize)
from linecraft.operators.joins import broadcast_if_small, fits_broadcast
from linecraft.operators.order import global_row_number, smallest
from linecraft.operators.window import blocked_running_sum, top_k_per_group

__all__ = [
    "blocked_running_sum", "broadcast_if_small", "collect_postings", "count_by",
    "distinct_rows", "filter_min_count", "fits_broadcast", "global_row_number",
     "smallest",
    "term_frequency", "tokenize", "top_k_per_group",
]
