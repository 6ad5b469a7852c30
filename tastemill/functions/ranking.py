"""Ranking metrics for a single recommendation list, with binary relevance.

``hits`` holds the 1-based positions of the relevant tracks in the list, in ascending order, and
``n_relevant`` is the number of relevant tracks in the ground truth. A list without hits scores 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def average_precision(hits: Column, n_relevant: Column) -> Column:
    """Return average precision over the full list: the sum of the precision at each hit, divided by ``n_relevant``."""
    return _safe_divide(
        _array_sum(F.transform(hits, lambda pos, i: (i + 1) / pos)), n_relevant
    )


def precision_at(hits: Column, k: Column) -> Column:
    """Return precision@k. The denominator is ``k`` even if the list is shorter."""
    return F.size(_filter_top_k(hits, k)) / k


def recall_at(
    hits: Column, hit_tracks: Column, n_relevant: Column, k: Column
) -> Column:
    """Return recall@k over distinct tracks. ``hit_tracks`` holds the track id of each hit."""
    retrieved = F.array_distinct(F.slice(hit_tracks, 1, F.size(_filter_top_k(hits, k))))
    return _safe_divide(F.size(retrieved), n_relevant)


def hit_at(hits: Column, k: Column) -> Column:
    """Return hit@k: 1 if the top ``k`` contains a relevant track, else 0."""
    return F.exists(hits, lambda pos: pos <= k).cast("double")


def ndcg_at(hits: Column, n_relevant: Column, k: Column) -> Column:
    """Return NDCG@k: discounted cumulative gain, normalised by that of the ideal ranking."""
    ideal_hits = F.sequence(F.lit(1), F.greatest(F.least(k, n_relevant), F.lit(1)))
    return _discounted_gain(_filter_top_k(hits, k)) / _discounted_gain(ideal_hits)


def _filter_top_k(hits: Column, k: Column) -> Column:
    return F.filter(hits, lambda pos: pos <= k)


def _discounted_gain(hits: Column) -> Column:
    return _array_sum(F.transform(hits, lambda pos: 1 / F.log2(pos + 1)))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
