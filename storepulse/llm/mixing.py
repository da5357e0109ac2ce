"""Mix data sources to target weights using capped water-filling.

The budget is allocated to sources by weight. A source that would need more than ``max_epochs``
epochs is capped, and its excess is redistributed by weight until every target can be met. Each
source is then repeated for as many full epochs as fit, and the rest of its target is filled with
documents in a seeded random order. Per-source data stays in a DataFrame, and no text is shuffled as
long as the sampling plan is small enough to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.prefix_sums import prefix_sums
from storepulse.operators.skew import HotKeys
from storepulse.sources.scratch import materialize, materialize_with_metrics

_WORD = r"[^\x20\x09-\x0D]+"
_PLAN_ROW_BYTES = 96
_MAX_BROADCAST_BYTES = 32 * 2**20


@dataclass(frozen=True)
class MixSettings:
    """Configuration for a data mixture.

    Attributes:
        weights: a weight per source name, defaulting to 0 for omitted sources; or a sequence of
            weights cycled over the sources in code point order, nulls last.
        budget: the size of the mixture as a multiple of the corpus size.
        max_epochs: the maximum number of passes over a source.
        seed: random seed for sampling the documents in the final partial epoch.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < float("inf")
            for value in (*weights, self.budget, self.max_epochs)
        ):
            raise ValueError(
                "weights, budget and max_epochs must be given, finite and not negative"
            )

    def weight(self, source: Column, source_index: Column) -> Column:
        """Look up a source's weight by name, or by its zero-based ``source_index`` if the weights are a sequence."""
        if isinstance(self.weights, Mapping):
            cases = (
                F.when(source.eqNullSafe(F.lit(name)), float(value))
                for name, value in self.weights.items()
            )
            return F.coalesce(*cases, F.lit(0.0))
        return F.get(
            F.lit([float(value) for value in self.weights]),
            (source_index % len(self.weights)).cast("int"),
        )


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def with_copy_counts(docs: DataFrame, settings: MixSettings, size: Column) -> DataFrame:
    """Add ``source_size``, the source's ``target`` and the number of ``copies`` of each row in the mixture.

    ``docs`` needs ``doc_id`` and ``source``. A source's output size is within half a document of its
    target, and copy counts are independent of partitioning and row order. If the caps leave part of
    the budget unallocated, every source with a positive weight is at its cap.

    Null is treated as its own source. A null or negative size counts as 0, and a source of size 0 has
    target 0 and no copies. Rows of a source that share a ``doc_id``, including null, each count and
    are sampled together, so the deviation can reach their combined size. Empty input gives no rows.
    Input columns with the same names as the added ones are replaced; all others are kept.
    """
    # Wrap the join key in a struct to make joins null-safe.
    source = F.struct(F.col("source").cast("string").alias("name")).alias("source")
    sample_key = F.xxhash64(F.lit(settings.seed), "doc_id").alias("lot")
    doc_sizes = materialize(
        docs.select(
            source, sample_key, F.greatest(size, F.lit(0)).cast("bigint").alias("size")
        )
    )
    targets, plan_bytes = _compute_source_targets(doc_sizes, settings)

    def join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
        if plan_bytes <= _MAX_BROADCAST_BYTES:
            return df.join(F.broadcast(per_source), "source")
        return HotKeys.of(doc_sizes, "source").join(df, per_source, spread_by="lot")

    cumulative = prefix_sums(
        doc_sizes, [F.col("source.name"), F.col("lot")], F.col("size")
    ).select("row.*", "amount_before")
    midpoint = F.col("amount_before") - F.col("source_start") + F.col("size") / 2
    cutoffs = (
        join_on_source(cumulative, targets)
        .filter(midpoint < F.col("target") - F.col("epochs") * F.col("source_size"))
        .groupBy("source")
        .agg(F.max("lot").alias("last_lot"))
    )
    plan = materialize(targets.join(cutoffs, "source", "left"))

    copies = F.col("epochs") + F.when(F.col("lot") <= F.col("last_lot"), 1).otherwise(0)
    output_row = (
        F.col("row")
        .withField("source_size", F.col("source_size"))
        .withField("target", F.col("target"))
        .withField("copies", copies)
    )
    docs_with_plan = join_on_source(
        docs.select(F.struct("*").alias("row"), source, sample_key), plan
    )
    return docs_with_plan.select(output_row.alias("row")).select("row.*")


def mix(docs: DataFrame, settings: MixSettings, size: Column) -> DataFrame:
    """Build the mixture by repeating each row of ``docs``, unchanged, according to ``with_copy_counts``."""
    packed = docs.select(
        "doc_id", "source", size.alias("size"), F.struct("*").alias("document")
    )
    counted = with_copy_counts(packed, settings, F.col("size"))
    return counted.select(
        "document", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("document.*")


def _compute_source_targets(
    doc_sizes: DataFrame, settings: MixSettings
) -> tuple[DataFrame, int]:
    """Return a table of each source's size, cumulative offset, target and full epochs, and its estimated byte size."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cumulative = prefix_sums(source_sizes, [F.col("source.name")], F.col("source_size"))
    sources, metrics = materialize_with_metrics(
        cumulative.select(
            "row.*",
            F.col("amount_before").alias("source_start"),
            settings.weight(F.col("row.source.name"), F.col("rows_before")).alias(
                "weight"
            ),
            (F.col("amount") * float(settings.max_epochs)).alias("cap"),
        ),
        size=F.sum("source_size"),
        bytes=F.sum(
            F.coalesce(F.octet_length("source.name"), F.lit(0)) + _PLAN_ROW_BYTES
        ),
    )
    water_level = _solve_water_filling(
        sources, settings.budget * (metrics["size"] or 0)
    )
    target = F.least("cap", F.col("weight") * water_level)
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0)).cast(
        "int"
    )
    targets = sources.select(
        "source",
        "source_size",
        "source_start",
        target.alias("target"),
        epochs.alias("epochs"),
    )
    return targets, metrics["bytes"] or 0


def _solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the target size per unit weight for uncapped sources. Each iteration caps more sources until convergence."""
    water_level, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("cap") <= F.col("weight") * water_level
        num_capped, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return water_level
        water_level = max(
            water_level, (budget - (capped_size or 0.0)) / uncapped_weight
        )
        prev_num_capped = num_capped
