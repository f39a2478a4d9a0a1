"""Exact medians, ranks, rank correlations and noise for Spark DataFrames of any size and skew."""

from rankloom.operators.kendall import concordance_counts, kendall, pair_measure
from rankloom.operators.matrices import kendall_matrix, spearman_matrix
from rankloom.operators.noise import add_noise, noise_audit
from rankloom.operators.order import (
    median,
    order_statistic,
    quantiles,
    values_at,
    weighted_median,
)
from rankloom.operators.ranks import average_rank, average_ranks, sorted_index
from rankloom.operators.spearman import rank_differences, spearman, spearman_summary
from rankloom.plans.workspace import materialize, scratch_scope
from rankloom.sources.text import read_numbers, read_pairs

__all__ = [
    "add_noise",
    "average_rank",
    "average_ranks",
    "concordance_counts",
    "kendall",
    "kendall_matrix",
    "materialize",
    "median",
    "noise_audit",
    "order_statistic",
    "pair_measure",
    "quantiles",
    "rank_differences",
    "read_numbers",
    "read_pairs",
    "scratch_scope",
    "sorted_index",
    "spearman",
    "spearman_matrix",
    "spearman_summary",
    "values_at",
    "weighted_median",
]
