"""Mix sources to target weights, using Efraimidis-Spirakis sampling for fractional epochs.

A source whose target is 1.4 times its size contributes every document once, plus a sample of 0.4
times its size. Each document gets an exponentially distributed key divided by its quality weight,
and the smallest keys are selected, which gives a weighted sample without replacement. The sort
reduces to one cutoff key per source, so the texts themselves are never sorted.

Any number of sources is supported, and large sources are aggregated across many tasks.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.draws import uniform_hash
from batchlens.llm.batches import iter_chunks, is_whitespace, raw_bytes, word_spans
from batchlens.llm.corpus import doc_id, with_row_numbers, row_key, text
from batchlens.operators.lineage import spill
from batchlens.operators.skew import skew_join, add_row_numbers, add_running_totals
from batchlens.session import ship_package

_MIN_QUALITY = 1e-3


@dataclass(frozen=True, eq=False)
class MixConfig:
    """Configuration for a source mix.

    ``weights`` maps sources to weights; unlisted sources get 0. A list is instead assigned to the
    sources round-robin, in code point order with nulls last. A budget of ``total_share`` times the
    corpus size is split among the sources by weight. Each is capped at ``max_epochs`` times its own
    size, and the excess is redistributed to the others by weight, up to their caps.

    ``quality`` is a document's sampling weight. The default decreases with the fraction of digits
    and symbols in the text. Null, NaN and values below 0.001 are treated as 0.001.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: float = 2.0
    quality: Column | None = None
    seed: int = 0


def mix_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies)`` for every row.

    Sizes are in words. A null or empty text has size 0, and null is treated as a regular source.
    Duplicate rows are all counted. A sampling key's random value depends only on the seed, the id
    (which may be null) and the text, so results are deterministic across reruns and task retries.
    """
    doc_metrics = spill(_document_metrics(docs, doc_id(), config))
    return _with_copy_counts(
        doc_metrics, _build_sampling_plan(doc_metrics, config)
    ).drop("key")


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of ``docs`` by its ``copies`` count from :func:`mix_counts`."""
    plan = _build_sampling_plan(
        spill(_document_metrics(docs, doc_id(), config)), config
    )
    with_counts = _with_copy_counts(
        _document_metrics(docs, F.struct("*").alias("row"), config), plan
    )
    explode_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return with_counts.select("row", explode_copies).select("row.*")


def _document_metrics(
    docs: DataFrame, passthrough_col: Column, config: MixConfig
) -> DataFrame:
    """Return ``passthrough_col`` with each row's ``source``, ``size`` and sampling ``key``."""
    ship_package(docs.sparkSession)
    metrics = F.arrow_udf(_size_and_quality, "size bigint, quality double")(text())
    quality = (
        metrics["quality"] if config.quality is None else config.quality.cast("double")
    )
    weight = F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(_MIN_QUALITY))
    sampling_key = -F.log1p(-uniform_hash(row_key(), config.seed)) / weight
    source = F.col("source").cast("string")
    return docs.select(
        passthrough_col,
        source,
        metrics["size"].alias("size"),
        sampling_key.alias("key"),
    )


def _weighted_sources(doc_metrics: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    sources = spill(
        doc_metrics.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    if isinstance(weights, Mapping):
        pairs = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = doc_metrics.sparkSession.createDataFrame(
            pairs, "name string, weight double"
        )
        return sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        ).drop("name")
    single_group = sources.withColumn("group", F.lit(0))
    ranked = add_row_numbers(single_group, ["group"], [F.asc_nulls_last("source")])
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
    return ranked.select(*sources.columns, weight.alias("weight"))


def _source_targets(doc_metrics: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the ``source_size`` and ``target`` of each ``source``."""
    sources = spill(_weighted_sources(doc_metrics, config.weights))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(config.max_epochs)
    # Water-filling: raise the level (words per unit of weight) until no more sources hit their cap.
    level, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (weight * level < cap)
        budget, capped_total, uncapped_weight, n_uncapped = sources.agg(
            F.sum("source_size") * float(config.total_share),
            F.sum(F.when((weight > 0) & ~is_uncapped, cap).otherwise(0.0)),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return sources.withColumn("target", F.least(weight * level, cap))
        level = max(level, (budget - capped_total) / uncapped_weight)
        prev_n_uncapped = n_uncapped


def _build_sampling_plan(doc_metrics: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, full ``epochs``, and ``cutoff`` key for one extra copy.

    A document is sampled if it brings the running total closer to the target remaining after the
    full epochs. Duplicate rows share a key; ``n_spare`` counts the surplus rows at the cutoff.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = _source_targets(doc_metrics, config).withColumns(
        {"epochs": epochs, "source_key": _source_key()}
    )
    remaining_target = (F.col("target") - F.col("epochs") * F.col("source_size")).alias(
        "rest"
    )
    key_totals = doc_metrics.groupBy(_source_key(), "key").agg(
        F.sum("size").alias("size"), F.count("*").alias("n_rows")
    )
    running_totals = add_running_totals(
        key_totals, ["source_key"], ["key"], F.col("size")
    )
    scaled_excess = (F.col("running_total") - F.col("rest")) * F.col("n_rows")
    n_spare = F.greatest(F.ceil(F.try_divide(scaled_excess, "size") - 0.5), F.lit(0))
    cutoffs = (
        skew_join(
            running_totals, plan.select("source_key", remaining_target), ["source_key"]
        )
        .filter((F.col("size") > 0) & (n_spare < F.col("n_rows")))
        .groupBy("source_key")
        .agg(F.max("key").alias("cutoff"), F.sum(n_spare).alias("n_spare"))
    )
    unsampled_defaults = {"cutoff": -math.inf, "n_spare": 0}
    return spill(plan.join(cutoffs, "source_key", "left").fillna(unsampled_defaults))


def _with_copy_counts(doc_metrics: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, the source's ``target`` and each row's ``copies`` in the mix."""
    keyed = doc_metrics.withColumn("source_key", _source_key())
    copies = F.col("epochs") + (F.col("key") <= F.col("cutoff")).cast("int")
    rows = skew_join(keyed, plan.drop("source"), ["source_key"], "left").withColumn(
        "copies", copies
    )
    if not plan.filter("n_spare > 0").isEmpty():
        is_tied = (F.col("key") == F.col("cutoff")) & (F.col("n_spare") > 0)
        tiebreakers = [
            F.xxhash64(F.to_json(F.struct(*doc_metrics.columns))),
            "row_number",
        ]
        tied = add_row_numbers(
            with_row_numbers(rows.filter(is_tied)), ["source_key"], tiebreakers
        )
        tied = tied.withColumn("copies", F.expr("copies - int(place <= n_spare)"))
        rows = rows.filter(~is_tied).unionByName(tied.select(rows.columns))
    return rows.select(*doc_metrics.columns, "source_size", "target", "copies")


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def _size_and_quality(texts: pa.Array) -> pa.Array:
    sizes = [np.zeros(0, np.int64)]
    qualities = [np.zeros(0)]
    for chunk in iter_chunks([pa.record_batch({"text": texts})]):
        data, offsets = raw_bytes(chunk["text"])
        is_space = is_whitespace(data)
        is_prose = ((data | 0x20) - ord("a") < 26) | (data >= 0x80) | is_space
        n_symbols = np.diff(np.searchsorted(np.flatnonzero(~is_prose), offsets))
        sizes.append(
            np.diff(np.searchsorted(word_spans(~is_space, offsets)[0], offsets))
        )
        # Square twice: unlike a general power, squaring rounds identically on every platform.
        qualities.append(
            np.square(np.square(1 - n_symbols / np.maximum(np.diff(offsets), 1)))
        )
    columns = [np.concatenate(sizes), np.concatenate(qualities)]
    return pa.StructArray.from_arrays(columns, ["size", "quality"])
