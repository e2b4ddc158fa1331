"""Mix sources to target weights by sampling whole documents to fill each source's budget."""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waxledger.llm.texts import word_count
from waxledger.operators.small_tables import create_small_dataframe
from waxledger.workspace import materialize

# Limits the size of the sources table, which is collected to the driver and broadcast.
MAX_SOURCES = 100_000
# Documents of the same source and size are ranked in 2 ** _BUCKET_BITS hash buckets to avoid skew on common sizes.
_BUCKET_BITS = 10


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings. Use the key `None` in `weights` for a null source. Sources without a weight are excluded.

    The total budget is `share` times the corpus size, split across sources by weight. Each source is capped at
    `max_epochs` times its own size, and any excess budget is redistributed among the others.
    """

    weights: Mapping[str | None, float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, Fraction]:
        weights = {source: Fraction(self.weights.get(source, 0)) for source in sizes}
        if self.share < 0 or any(weight < 0 for weight in weights.values()):
            raise ValueError("Weights and the share cannot be negative")
        targets = dict.fromkeys(sizes, Fraction(0))
        budget = Fraction(self.share) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        # Process sources in the order they reach their cap, so a single pass redistributes all excess budget.
        for source in sorted(
            filter(weights.get, sizes), key=lambda name: sizes[name] / weights[name]
        ):
            targets[source] = min(
                budget * weights[source] / remaining_weight,
                Fraction(self.max_epochs * sizes[source]),
            )
            budget -= targets[source]
            remaining_weight -= weights[source]
        return targets


def source_names(docs: DataFrame) -> list[str | None]:
    """Return the distinct sources sorted by code point, with null last."""
    names = [
        row.source for row in _collect_source_rows(docs.select("source").distinct())
    ]
    return sorted(names, key=lambda name: (name is None, name))


def plan_mix(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies` for each row of `docs`.

    `size` is the document length in any unit (word count by default), and `taken` is `size * copies`. Each document
    gets one copy per full epoch that fits in its source's target. For the remainder, `allocate_budget` determines how
    many documents of each size get an extra copy, and a seeded hash of the id selects them.

    Documents of size 0, such as null and empty texts, get no copies. Duplicate rows and rows with a null id each count
    as a separate document. The result does not depend on how `docs` is partitioned.
    """
    metadata = materialize(docs.select(*_metadata_columns(size)))
    return _with_copy_counts(metadata, config, []).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Replicate each row of `docs` by its `plan_mix` copy count. Copies keep their id. Texts are shuffled once."""
    packed = docs.select(*_metadata_columns(size), F.struct("*").alias("row"))
    with_copies = _with_copy_counts(packed, config, [F.xxhash64("row.text")])
    return with_copies.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def allocate_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many of the `counts` documents of each size to select for `budget`.

    `sizes` must be positive and ascending. Most of a large budget is allocated proportionally, which preserves the
    size distribution. The remainder, between one and three times the largest size, is passed to `subset_sum`, so its
    dynamic programming table does not grow with the corpus.
    """
    fraction = max(budget - 2 * int(sizes[-1]), 0) / int(sizes @ counts)
    base_counts = np.diff(
        np.floor(np.cumsum(counts) * fraction).astype(np.int64), prepend=0
    )
    return base_counts + subset_sum(
        sizes, counts - base_counts, budget - int(sizes @ base_counts), seed
    )


def subset_sum(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Select at most `counts` of each size so that the total is closest to `budget`. Ties resolve to the lower total.

    Solves a bounded knapsack with dynamic programming. Each count is split into bundles of 1, 2, 4 and so on, and
    each reachable sum records the bundle that first reached it, for backtracking. Sizes are tried in seeded random
    order, stopping early if the budget is met exactly.
    """
    reachable = np.zeros(budget + min(budget, int(sizes.max())) + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), np.int32)
    bundles = []
    for index in np.random.default_rng(seed).permutation(len(sizes)):
        if reachable[budget]:
            break
        remaining = min(counts[index], (len(reachable) - 1) // sizes[index])
        quantity = 1
        while (quantity := min(quantity, remaining)) > 0:
            weight = quantity * sizes[index]
            new_sums = (
                np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
            )
            reachable[new_sums], last_bundle[new_sums] = True, len(bundles)
            bundles.append((index, quantity))
            remaining = remaining - quantity
            quantity = 2 * quantity
    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected_counts = np.zeros(len(sizes), np.int64)
    while total:
        index, quantity = bundles[last_bundle[total]]
        selected_counts[index] += quantity
        total -= quantity * sizes[index]
    return selected_counts


def _metadata_columns(size: Column | None) -> list[Column | str]:
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    return ["doc_id", "source", size.alias("size")]


def _with_copy_counts(
    docs: DataFrame, config: MixConfig, tie_breakers: list[Column]
) -> DataFrame:
    """Add a `copies` column by ranking the documents of each source and size by a seeded hash of their id.

    Ranking has two stages: compute the offset of each hash bucket (`lane`), then rank the documents within it.
    """
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    # A struct join key is null-safe, since null fields compare equal, so a null source still matches. The cast gives
    # the key the type it has once materialized; without it, the join and the window would each trigger a shuffle.
    bucket_key = F.struct(
        F.struct("source", "size"), F.shiftright(sample_hash, 64 - _BUCKET_BITS)
    )
    bucketed = docs.withColumn(
        "lane",
        bucket_key.cast(
            "struct<kind: struct<source: string, size: long>, number: long>"
        ),
    )
    bucket_counts = materialize(bucketed.groupBy("lane").count()).withColumn(
        "kind", F.col("lane.kind")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("kind").orderBy("lane.number")
    ) - F.col("count")
    quotas = bucket_counts.withColumn("ahead", bucket_offset).join(
        _compute_quotas(bucket_counts, config), "kind"
    )
    rank = F.col("ahead") + F.row_number().over(
        Window.partitionBy("lane").orderBy(sample_hash, *tie_breakers)
    )
    return bucketed.join(quotas, "lane").withColumn(
        "copies", F.col("epochs") + (rank <= F.col("extra")).cast("int")
    )


def _compute_quotas(bucket_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the full `epochs` and the number of documents with an `extra` copy for each source and size (`kind`).

    A source of total size N has at most sqrt(2N) distinct sizes, so its histogram always fits in one task.
    """
    histogram = bucket_counts.groupBy("kind.source", "kind.size").agg(
        F.sum("count").alias("count")
    )
    sizes = dict(
        _collect_source_rows(
            bucket_counts.groupBy("kind.source").agg(
                F.sum(F.col("kind.size") * F.col("count"))
            )
        )
    )
    sources = create_small_dataframe(
        bucket_counts.sparkSession,
        [
            (source, sizes[source], float(target), round(target))
            for source, target in config.targets(sizes).items()
        ],
        "source string, source_size long, target double, budget long",
    )
    seed = config.seed

    def compute_source_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        size = group["size"].to_numpy()
        count = group["count"].to_numpy()
        epochs, remainder = divmod(
            group["budget"][0].as_py(), max(group["source_size"][0].as_py(), 1)
        )
        extra = np.zeros(len(size), np.int64)
        non_empty = size > 0
        if remainder:
            extra[non_empty] = allocate_budget(
                size[non_empty], count[non_empty], remainder, seed
            )
        passthrough_columns = {
            name: group[name] for name in ("source", "size", "source_size", "target")
        }
        return pa.table(
            passthrough_columns
            | {"epochs": (epochs * non_empty).astype(np.int32), "extra": extra}
        )

    with_budgets = histogram.join(
        F.broadcast(sources), histogram.source.eqNullSafe(sources.source)
    ).drop(sources.source)
    schema = "source string, size long, source_size long, target double, epochs int, extra long"
    quotas = with_budgets.groupBy("source").applyInArrow(compute_source_quotas, schema)
    return quotas.withColumn("kind", F.struct("source", "size")).drop("source", "size")


def _collect_source_rows(per_source: DataFrame) -> list:
    rows = per_source.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return rows
