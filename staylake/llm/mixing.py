"""Sample a corpus so that its tokens match target shares by source, language and topic simultaneously.

Token counts are aggregated per cell, a combination of the three. Iterative proportional fitting (raking;
Deming and Stephan, 1940) then scales the cell weights to each margin in turn, until all margins match.
The weights, capped at 1, are the documents' sampling probabilities.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.texts import (
    Chunks,
    EncodedWords,
    add_columns_with_arrow,
    deterministic_uniform,
)
from staylake.sources.scratch import materialize, release

log = logging.getLogger(__name__)

MARGINS = ("source", "lang", "topic")

# Shorter words are mostly function words, which say nothing about a topic.
_CONTENT_WORD_LETTERS = 6
_MAX_SWEEPS = 1000
_TOLERANCE = 1e-6

# Treat a weight that was scaled to 1 as saturated despite floating-point rounding.
_SATURATION_THRESHOLD = 1 - 1e-12


def with_topics(docs: DataFrame, bits: int = 3) -> DataFrame:
    """Add `n_tokens` and `topic` columns to a corpus that lacks them.

    Tokens are words split on ASCII whitespace. The topic is one of `2 ** bits` buckets obtained by hashing
    content-word counts with fixed random hyperplanes (SimHash), so texts with similar vocabulary tend to
    share a topic. A null or empty text has no tokens and topic 0.
    """

    def compute_features(chunks: Chunks) -> Iterator[tuple]:
        for texts in chunks:
            words = EncodedWords.of(pc.utf8_lower(texts))
            hashes = words.vocabulary_hashes()
            is_content = (
                pc.utf8_length(words.vocabulary).to_numpy() >= _CONTENT_WORD_LETTERS
            )
            content_mask = is_content[words.codes]
            rows = np.repeat(np.arange(len(texts)), words.counts)[content_mask]
            codes = words.codes[content_mask]
            topics = np.zeros(len(texts), np.int64)
            for bit in range(bits):
                normal = np.where(hashes >> bit & 1, 1.0, -1.0)
                topics += (np.bincount(rows, normal[codes], len(texts)) > 0) << bit
            yield words.counts, topics

    return add_columns_with_arrow(
        docs, "n_tokens bigint, topic int", compute_features, chunk_bytes=2 << 20
    )


def _level_join_key(margin: str, shares: Mapping[str, float] | None) -> Column:
    """Build a non-null join key: '=' plus the value, or '' for nulls and levels that `shares` omits."""
    value = F.col(margin).cast("string")
    is_named = (
        value.isNotNull()
        if shares is None
        else value.isin([str(level) for level in shares])
    )
    return F.when(is_named, F.concat(F.lit("="), value)).otherwise("").alias(margin)


def _target_weight(
    margin: str, shares: Mapping[str, float] | None, temperature: float
) -> Column:
    if shares is None:
        return F.pow("supply", 1 / temperature)
    targets = {f"={level}": share for level, share in shares.items()} | {
        "": round(1 - sum(shares.values()), 9)
    }
    lookup = F.map_from_arrays(
        F.lit(list(targets)),
        F.lit([max(float(share), 0.0) for share in targets.values()]),
    )
    return lookup[F.col(margin)]


def _allocate_token_budget(
    cells: DataFrame, margin: str, target_weight: Column, budget: float
) -> DataFrame:
    """Split the budget across levels by `target_weight`, redistributing any level's shortfall to the others."""
    levels = (
        cells.groupBy(margin)
        .agg(F.sum("tokens").alias("supply"))
        .withColumn("wish", target_weight)
    )
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("wish") * rate > F.col("supply")
        n_capped, capped_tokens, uncapped_weight = levels.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("supply"))),
            F.sum(F.when(~is_capped, F.col("wish"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return levels.select(
                margin, F.least(F.col("wish") * rate, "supply").alias(f"{margin}_goal")
            )
        rate = (budget - (capped_tokens or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _has_converged(error: float, change: float) -> bool:
    """Return whether the targets are met, or conflict so that a sweep no longer changes the weights."""
    return error < _TOLERANCE or change < _TOLERANCE * error


def _warn_if_targets_missed(error: float) -> None:
    if error > 0.01:
        log.warning(
            "The corpus cannot meet all target shares at once; one is missed by %.1f%%.",
            100 * error,
        )


def _scale_to_margin(
    tokens: np.ndarray, weights: np.ndarray, level: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights scaled to one margin's targets, and the absolute error in tokens before scaling.

    A level's total is all tokens of its saturated cells (weight of 1 or more) plus those sampled from the
    rest. Only the latter respond to scaling until the smallest saturated weight drops below 1. Accounting
    for this saves sweeps when many levels are kept in full, and never overshoots a target.
    """

    def min_weight_by_level(mask: np.ndarray) -> np.ndarray:
        minima = np.full(len(target), np.inf)
        np.minimum.at(minima, level[mask], weights[mask])
        return np.where(np.isinf(minima), 1, minima)

    is_active = (tokens > 0) & (weights > 1e-100)
    is_saturated = (tokens > 0) & (weights >= _SATURATION_THRESHOLD)
    available, saturated, sampled = (
        np.bincount(level, tokens * part, len(target))
        for part in (is_active, is_saturated, weights * ~is_saturated)
    )
    min_active = min_weight_by_level(is_active)
    min_saturated = min_weight_by_level(is_saturated)
    with np.errstate(all="ignore"):
        factors = np.select(
            [
                target == 0,
                available == 0,
                target >= available,
                (sampled > 0) & (target > saturated + sampled / min_saturated),
            ],
            [0, 1, 1 / min_active, (target - saturated) / sampled],
            target / (saturated * min_saturated + sampled),
        )
    return (weights * factors[level]).clip(max=1e100), np.abs(
        saturated + sampled - target
    ).sum()


def rake(
    tokens: np.ndarray, levels: Sequence[np.ndarray], targets: Sequence[np.ndarray]
) -> np.ndarray:
    """Fit sampling probabilities for cells of `tokens` so that each margin's `levels` meet their `targets`.

    If the targets conflict, a warning is logged and the first margin takes priority.
    """
    weights = np.ones(len(tokens))
    budget = max(targets[0].sum(), 1)
    for _ in range(_MAX_SWEEPS):
        previous, error = weights, 0.0
        for level, target in zip(reversed(levels), reversed(targets), strict=True):
            weights, margin_error = _scale_to_margin(tokens, weights, level, target)
            error = max(error, margin_error / budget)
        # A weight decreasing towards 1 counts as progress, even though its probability has not changed yet.
        changes = np.maximum(
            (previous - weights) / previous.clip(min=1),
            weights.clip(max=1) - previous.clip(max=1),
        )
        if _has_converged(error, (tokens * changes).sum() / budget):
            break
    _warn_if_targets_missed(error)
    return weights.clip(max=1)


def _rake_in_memory(cells: DataFrame) -> DataFrame:
    """Run `rake` on the driver for a small table of cells, each of which includes its levels' targets."""
    table = cells.toArrow().sort_by([(margin, "ascending") for margin in MARGINS])
    levels = [
        table[margin].combine_chunks().dictionary_encode().indices.to_numpy()
        for margin in MARGINS
    ]
    targets = [
        table[f"{margin}_goal"].to_numpy()[np.unique(level, return_index=True)[1]]
        for margin, level in zip(MARGINS, levels, strict=True)
    ]
    raked = table.select(MARGINS).append_column(
        "probability", [rake(table["tokens"].to_numpy(), levels, targets)]
    )
    return F.broadcast(cells.sparkSession.createDataFrame(raked))


def _scale_to_margin_distributed(cells: DataFrame, margin: str) -> DataFrame:
    """Scale a DataFrame of cells as `_scale_to_margin` does, splitting each level's error evenly across its cells."""
    is_active = "tokens > 0 AND weight > 1e-100"
    is_saturated = f"tokens > 0 AND weight >= {_SATURATION_THRESHOLD}"
    levels = cells.groupBy(margin).agg(
        F.expr(f"max({margin}_goal) AS goal"),
        F.expr("count(*) AS cells"),
        F.expr(f"sum(if({is_active}, tokens, 0)) AS supply"),
        F.expr(f"sum(if({is_saturated}, tokens, 0)) AS full"),
        F.expr(f"sum(if({is_saturated}, 0, tokens * weight)) AS drawn"),
        F.expr(f"min(weight) FILTER (WHERE {is_active}) AS lightest"),
        F.expr(
            f"coalesce(min(weight) FILTER (WHERE {is_saturated}), 1) AS lightest_full"
        ),
    )
    factor_sql = """CASE
        WHEN goal = 0 THEN 0
        WHEN supply = 0 THEN 1
        WHEN goal >= supply THEN 1 / lightest
        WHEN drawn > 0 AND goal > full + drawn / lightest_full THEN (goal - full) / drawn
        ELSE goal / (full * lightest_full + drawn)
    END AS factor"""
    factors = levels.selectExpr(
        margin, factor_sql, f"abs(full + drawn - goal) / cells AS {margin}_miss"
    )
    return (
        cells.join(factors, margin)
        .withColumn("weight", F.expr("least(weight * factor, 1e100)"))
        .drop("factor")
    )


def _rake_distributed(cells: DataFrame) -> DataFrame:
    """Run the sweeps of `rake` in Spark for any number of cells, collecting only a few totals per sweep."""
    weighted = materialize(cells.withColumn("weight", F.lit(1.0)))
    targets = weighted.groupBy(MARGINS[0]).agg(
        F.max(f"{MARGINS[0]}_goal").alias("goal")
    )
    budget = max(targets.agg(F.sum("goal")).first()[0], 1)
    changes = F.expr(
        "tokens * greatest((before - weight) / greatest(before, 1), least(weight, 1) - least(before, 1))"
    )
    for _ in range(_MAX_SWEEPS):
        scaled = weighted.select(
            *cells.columns, "weight", F.col("weight").alias("before")
        )
        for margin in reversed(MARGINS):
            scaled = _scale_to_margin_distributed(scaled, margin)
        previous, weighted = weighted, materialize(scaled)
        release(previous)
        total_change, *errors = weighted.agg(
            F.sum(changes), *(F.sum(f"{margin}_miss") for margin in MARGINS)
        ).first()
        error = max(errors) / budget
        if _has_converged(error, total_change / budget):
            break
    _warn_if_targets_missed(error)
    return weighted.selectExpr(*MARGINS, "least(weight, 1) AS probability")


def mix(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    keep_share: float = 0.5,
    temperature: float = 2.0,
    seed: int = 0,
    cells_in_memory: int = 100_000,
) -> DataFrame:
    """Add each document's sampling `probability` and a `sampled` flag, to keep `keep_share` of all tokens.

    `docs` needs `n_tokens` and the `MARGINS` columns; see `with_topics`. `targets` maps any margin to the
    target shares of named levels; null and all other levels share the remainder up to 1. A margin
    without targets uses temperature sampling, which raises its shares to the power `1 / temperature`.
    In that case every level, including null, gets its own target, however small it is.
    A level that is too small for its target is kept in full; no document is upsampled.

    Up to `cells_in_memory` combinations of levels are raked on the driver, which saves several Spark jobs
    per sweep. Larger tables run the same sweeps as joins, so the limit affects only memory and runtime.

    Documents are read twice, and shuffled only if the table of cells is too large to broadcast. The random
    draw is determined by `seed`, `doc_id` and `text`, even if null, so duplicate rows are sampled or
    dropped together. A null `n_tokens` counts as 0.
    """
    targets = targets or {}
    if unknown := set(targets) - set(MARGINS):
        raise ValueError(
            f"Targets can be set for {MARGINS}, but not for {sorted(unknown)}."
        )
    join_keys = [_level_join_key(margin, targets.get(margin)) for margin in MARGINS]
    cells = materialize(
        docs.groupBy(*join_keys).agg(
            F.sum(F.greatest("n_tokens", F.lit(0))).alias("tokens")
        )
    )
    n_cells, n_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    with_targets = cells
    for margin in MARGINS:
        weight = _target_weight(margin, targets.get(margin), temperature)
        with_targets = with_targets.join(
            _allocate_token_budget(cells, margin, weight, keep_share * (n_tokens or 0)),
            margin,
        )
    raked = (
        _rake_in_memory(with_targets)
        if n_cells <= cells_in_memory
        else _rake_distributed(with_targets)
    )
    release(cells)

    draw = deterministic_uniform("doc_id", "text", F.lit(seed)).alias("draw")
    return (
        docs.drop("probability", "sampled")
        .select(F.struct("*").alias("row"), *join_keys, draw)
        .join(raked, list(MARGINS), "left")
        .select(
            "row.*",
            "probability",
            (F.col("draw") < F.col("probability")).alias("sampled"),
        )
    )


def sample_mixture(docs: DataFrame, **options) -> DataFrame:
    """Return the documents sampled by `mix`, using topics from `with_topics`, with their original columns."""
    enriched = with_topics(
        docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("original"))
    )
    return mix(enriched, **options).filter("sampled").select("original.*")
