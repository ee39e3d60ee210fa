"""Weighted source mixing by hash-based sampling, using only Spark built-in functions.

Each document gets a sampling hash (``draw``) from its id. A source's target is met by full passes over it, plus one
extra copy of the documents whose hash is below the source's threshold. The threshold comes from a histogram of word
counts over the leading hash bits: the bucket where the budget runs out is split by the next bits until it holds a
single hash. Documents are never sorted or shuffled, and samples are nested: a larger target selects a superset of a
smaller one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.frames import settle, unique_column_name
from adtrail.llm.words import WORD_PATTERN
from adtrail.operators.joins import lookup_join

# Weights keyed by source name, or a sequence assigned round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

DRAW_BITS = 60
BUCKET_BITS = 12


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float,
    max_passes: float,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``documents`` (``doc_id``, ``text``, ``source``) go into the mix.

    ``budget`` times the corpus word count is allocated to the sources by weight. Each target is capped at
    ``max_passes`` times the source size, and the excess is redistributed by weight. Sources missing from ``weights``
    get a target of 0.

    The result has ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words across all copies),
    ``source`` and ``copies``. Documents are never truncated, so a source can miss its target by up to half a document.
    A null or empty text has size 0, and null is treated as a regular source. Rows with the same id, including null,
    share a hash and count as one document. Empty input gives an empty result.
    """
    sized = _compute_document_sizes(documents, seed)
    planned = lookup_join(
        sized,
        _compute_sampling_thresholds(sized, weights, budget, max_passes),
        ["source"],
    )
    copies = _copy_count(F.col("draw"), F.col("rule"))
    sampled_words = (copies * F.col("size")).alias("taken")
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies.alias("copies"),
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float,
    max_passes: float,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``documents`` by its copy count from :func:`plan_mix`, preserving all columns."""
    temp_col = unique_column_name(documents, "mix")
    thresholds = _compute_sampling_thresholds(
        _compute_document_sizes(documents, seed), weights, budget, max_passes
    )
    rules = thresholds.select(F.struct("source", "rule").alias(temp_col))
    joined = documents.join(
        rules, F.col("source").eqNullSafe(F.col(temp_col)["source"])
    )
    copies = _copy_count(_sampling_hash(seed), F.col(temp_col)["rule"])
    return joined.withColumn(
        temp_col, F.explode(F.array_repeat(F.lit(0), copies))
    ).drop(temp_col)


def with_source_targets(
    sources: DataFrame, weights: Weights, budget: float, max_passes: float
) -> DataFrame:
    """Add ``target`` to a DataFrame with one row per ``source`` and its ``source_size``. Runs in a single partition."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_passes)
    by_saturation = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    preceding_rows = by_saturation.rowsBetween(Window.unboundedPreceding, -1)
    remaining_rows = by_saturation.rowsBetween(0, Window.unboundedFollowing)
    all_rows = by_saturation.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Water-filling: each candidate level is the words per unit weight if only the preceding sources are capped.
    # The correct level is the maximum candidate.
    remaining_budget = F.sum("source_size").over(all_rows) * float(budget) - F.coalesce(
        F.sum(cap).over(preceding_rows), F.lit(0)
    )
    candidates = sources.withColumn("weight", _source_weight(weights))
    candidates = candidates.withColumn(
        "level", F.try_divide(remaining_budget, F.sum(weight).over(remaining_rows))
    )
    level = F.coalesce(F.max("level").over(all_rows), F.lit(0))
    return candidates.select(
        "source", "source_size", F.least(cap, weight * level).alias("target")
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - DRAW_BITS)


def _copy_count(doc_hash: Column, rule: Column) -> Column:
    return rule["passes"] + (doc_hash < rule["threshold"]).cast("int")


def _compute_document_sizes(documents: DataFrame, seed: int) -> DataFrame:
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return settle(
        documents.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _sampling_hash(seed).alias("draw"),
        )
    )


def _compute_sampling_thresholds(
    sized: DataFrame, weights: Weights, budget: float, max_passes: float
) -> DataFrame:
    """Return each source's size, target and ``rule``: full ``passes`` and the hash ``threshold`` for an extra copy."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    targets = settle(
        with_source_targets(sources, weights, budget, max_passes).withColumn(
            "passes", passes
        )
    )

    remaining_words = (F.col("target") - F.col("passes") * F.col("source_size")).alias(
        "wanted"
    )
    full_range = F.lit(0).alias("low"), F.lit(2**DRAW_BITS).alias("high")
    boundaries = targets.select("source", remaining_words, *full_range).filter(
        "wanted > 0"
    )
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = settle(_refine_boundaries(sized, boundaries, shift))
        if boundaries.filter("low < high").isEmpty():
            break

    should_round_up = (2 * F.col("wanted") >= F.col("words")).cast("long")
    rule = F.struct(
        "passes",
        F.coalesce(F.col("low") + should_round_up, F.lit(0)).alias("threshold"),
    )
    joined = lookup_join(targets, boundaries, ["source"], "left")
    return settle(joined.select("source", "source_size", "target", rule.alias("rule")))


def _refine_boundaries(
    sized: DataFrame, boundaries: DataFrame, shift: int
) -> DataFrame:
    """Bucket each source's hash range and keep the bucket where the cumulative word count reaches ``wanted``."""
    in_range = lookup_join(sized, boundaries, ["source"]).filter(
        F.col("draw").between(F.col("low"), F.col("high"))
    )
    histogram = in_range.groupBy("source", "wanted", F.shiftright("draw", shift)).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("low")
    ) - F.col("words")
    buckets = histogram.select(
        "source",
        (F.col("wanted") - preceding_words).alias("wanted"),
        "words",
        "low",
        "high",
    )
    return buckets.filter("wanted > 0 AND wanted <= words")
