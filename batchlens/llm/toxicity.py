"""Toxicity scoring on deobfuscated text.

The classifier is a noisy-OR model over the words and word stems of the deobfuscated text: each term
has a probability of making a document toxic, learned from labels. A word counts once per document,
and a stem once per distinct word it prefixes. Benign words have zero weight, so detection does not
depend on document length and padding cannot dilute the score.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.draws import uniform_hash
from batchlens.llm.batches import (
    Batches,
    iter_chunks,
    map_batches,
    release_memory,
    run_starts,
    word_spans,
)
from batchlens.llm.character_model import (
    BOUNDARY_SYMBOL,
    CharacterModel,
    CharacterBatch,
    count_ngrams,
    boost_ngram_counts,
)
from batchlens.llm.corpus import doc_id, text, select_texts
from batchlens.llm.deobfuscation import Deobfuscator
from batchlens.llm.hashing import hash_slices
from batchlens.operators.lineage import store_with_metrics, spill
from batchlens.operators.skew import broadcast_if_small
from batchlens.session import scratch_scope, ship_package

_STEM_LENGTHS = (4, 6)
_TERM_BITS = 40
_MIN_TOXIC_COUNT = 2
# Additive smoothing: added to each term's number of occurrences in clean documents.
_CLEAN_PSEUDOCOUNT = 2.0
_TOLERANCE = 1e-4


class ToxicityModel(NamedTuple):
    """Noisy-OR model that scores a text as ``1 - exp(-(base + sum of matched term weights))``."""

    characters: CharacterModel
    terms: np.ndarray
    weights: np.ndarray
    base: float


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labels: int = 40_000, max_terms: int = 4000
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the term weights on the labelled subset.

    Training examples come from :func:`labelled_texts`. Only the ``max_terms`` terms most strongly
    associated with the toxic class get a weight. If there are no toxic examples, every score is 0.
    """
    with scratch_scope(docs.sparkSession):
        train_df = labelled_texts(docs, labels, max_labels)
        counts = boost_ngram_counts(
            count_ngrams(docs), count_ngrams(train_df.filter("toxic"))
        )
        char_model = CharacterModel.from_counts(counts)
        model_bc = docs.sparkSession.sparkContext.broadcast(char_model)
        schema = "toxic boolean, terms array<bigint>"
        examples = spill(
            map_batches(train_df, _featurize_examples, schema, characters=model_bc)
        )
        term_stats = _select_toxic_terms(examples, max_terms)
        vocab = term_stats["term"].to_numpy()
        toxic_df = examples.filter("toxic").select("terms")
        hits = map_batches(
            toxic_df, _match_terms, "hits array<int>", terms=vocab
        ).toArrow()["hits"]
        n_clean = examples.filter("not toxic").count()
    # Sort to fix the floating-point summation order, so reruns are bit-for-bit reproducible.
    sort_keys = [doc_hits.tobytes() for doc_hits in hits.to_numpy()]
    hits = hits.take(np.int64(sorted(range(len(sort_keys)), key=sort_keys.__getitem__)))
    weights, base = _fit_noisy_or(
        hits.combine_chunks(), term_stats["n_clean"].to_numpy(), n_clean
    )
    return ToxicityModel(char_model, vocab, weights, base)


def labelled_texts(docs: DataFrame, labels: DataFrame, max_labels: int) -> DataFrame:
    """Return distinct ``(toxic, text)`` rows for up to ``max_labels`` hash-sampled labelled ids.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Rows with a null are ignored, and an
    id with conflicting labels is treated as toxic. If many texts share an id, the texts are also
    downsampled to about ``max_labels``.
    """
    valid_labels = labels.select(doc_id(), F.col("toxic").cast("boolean")).dropna()
    sampled_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or("toxic").alias("toxic")
    )
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id")).limit(max_labels)
    labelled = select_texts(docs).join(
        broadcast_if_small(sampled_labels, max_labels), "doc_id"
    )
    # Deduplicate so that repeated texts do not inflate the evidence for their terms.
    deduped, metrics = store_with_metrics(
        spill, labelled.select("toxic", "text").distinct(), n=F.count("*")
    )
    return deduped.filter(uniform_hash(F.col("text"), 0) * metrics["n"] < max_labels)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for each row, with a score in [0, 1] based only on its text.

    Null or empty text gets the model's minimum score. Null and duplicate ids are passed through.
    """
    return docs.select(doc_id(), _make_scorer(docs, model)(text()).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose toxicity score is below ``threshold``."""
    return docs.filter(_make_scorer(docs, model)(text()) < threshold)


def deobfuscate_texts(docs: DataFrame, characters: CharacterModel) -> DataFrame:
    """Return ``(doc_id, text)`` as used for scoring: deobfuscated, lowercased, empty if null."""
    model_bc = docs.sparkSession.sparkContext.broadcast(characters)
    return map_batches(
        select_texts(docs),
        _deobfuscate_batches,
        "doc_id bigint, text string",
        characters=model_bc,
    )


def _make_scorer(docs: DataFrame, model: ToxicityModel):
    ship_package(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(model_bc.value.characters)
        for texts in text_batches:
            chunks = iter_chunks([pa.record_batch({"text": texts})])
            deobfuscated = (
                deobfuscator.restore(CharacterBatch.of(c["text"])) for c in chunks
            )
            scores = [_scores(batch, model_bc.value) for batch in deobfuscated]
            yield pa.array(np.concatenate([np.zeros(0), *scores]))
        release_memory()

    return score


def _scores(batch: CharacterBatch, model: ToxicityModel) -> np.ndarray:
    rows, terms = _extract_terms(batch)
    term_idx = _lookup_term_indices(terms, model.terms)
    matched = term_idx >= 0
    evidence = np.bincount(
        rows[matched], model.weights[term_idx[matched]], len(batch.offsets) - 1
    )
    return -np.expm1(-(model.base + evidence))


def _extract_terms(batch: CharacterBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted ``(row indices, term hashes)`` of each text's unique words and their stems."""
    starts, ends = word_spans(batch.symbols != BOUNDARY_SYMBOL, batch.offsets)
    n_words = np.diff(np.searchsorted(starts, batch.offsets))
    row_keys = np.repeat(np.arange(len(n_words)) << _TERM_BITS, n_words)
    lengths = ends - starts
    data = batch.points.astype("<u2").view(np.uint8)
    term_mask = (1 << _TERM_BITS) - 1
    word_keys = (
        row_keys | hash_slices(data, 2 * starts, 2 * lengths).view(np.int64) & term_mask
    )
    order = np.argsort(word_keys)
    distinct_idx = order[run_starts(word_keys[order])]
    packed_keys = [word_keys[distinct_idx]]
    for stem_length in _STEM_LENGTHS:
        word_idx = distinct_idx[lengths[distinct_idx] >= stem_length]
        hashes = hash_slices(
            data, 2 * starts[word_idx], np.full(len(word_idx), 2 * stem_length)
        )
        packed_keys.append(
            row_keys[word_idx] | (hashes.view(np.int64) + stem_length) & term_mask
        )
    packed_keys = np.sort(np.concatenate(packed_keys))
    return packed_keys >> _TERM_BITS, packed_keys & term_mask


def _lookup_term_indices(terms: np.ndarray, vocab: np.ndarray) -> np.ndarray:
    """Return each term's index in ``vocab``, or -1 if it is out of vocabulary."""
    return pc.index_in(pa.array(terms), pa.array(vocab)).fill_null(-1).to_numpy()


def _deobfuscate_batches(batches: Batches, characters: Broadcast) -> Batches:
    deobfuscator = Deobfuscator(characters.value)
    for chunk in iter_chunks(batches):
        batch = deobfuscator.restore(CharacterBatch.of(chunk["text"]))
        texts = [
            batch.string[start : end - 1] for start, end in pairwise(batch.offsets)
        ]
        yield pa.record_batch({"doc_id": chunk["doc_id"], "text": texts})


def _featurize_examples(batches: Batches, characters: Broadcast) -> Batches:
    deobfuscator = Deobfuscator(characters.value)
    for chunk in iter_chunks(batches):
        rows, terms = _extract_terms(
            deobfuscator.restore(CharacterBatch.of(chunk["text"]))
        )
        yield pa.record_batch(
            {"toxic": chunk["toxic"], "terms": _lists(rows, terms, len(chunk))}
        )


def _match_terms(batches: Batches, terms: np.ndarray) -> Batches:
    for batch in batches:
        rows = pc.list_parent_indices(batch["terms"]).to_numpy()
        term_idx = _lookup_term_indices(
            pc.list_flatten(batch["terms"]).to_numpy(), terms
        )
        matched = term_idx >= 0
        yield pa.record_batch(
            {"hits": _lists(rows[matched], term_idx[matched], len(batch))}
        )


def _lists(rows: np.ndarray, values: np.ndarray, n_rows: int) -> pa.Array:
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> pa.Table:
    """Return ``(term, n_toxic, n_clean)`` for the top toxic terms by log-likelihood ratio."""
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    counts = F.count_if("toxic").alias("n_toxic"), F.count_if(~F.col("toxic")).alias(
        "n_clean"
    )
    total_toxic, total_clean = examples.agg(*counts).first()
    prior = (total_toxic + 1) / (total_toxic + total_clean + 2)
    rate = n_toxic / (n_toxic + n_clean)
    clean_llr = F.coalesce(n_clean * F.log((1 - rate) / (1 - prior)), F.lit(0.0))
    return (
        examples.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*counts)
        .filter((n_toxic >= _MIN_TOXIC_COUNT) & (rate > prior))
        .orderBy(F.desc(n_toxic * F.log(rate / prior) + clean_llr), "term")
        .limit(max_terms)
        .toArrow()
    )


def _fit_noisy_or(
    hits: pa.Array, clean_counts: np.ndarray, n_clean: int
) -> tuple[np.ndarray, float]:
    """Estimate the maximum-likelihood term weights and base weight by expectation maximisation.

    ``hits`` lists the term indices of each toxic document. Clean documents contribute only their
    total count per term. Each iteration splits the responsibility for a toxic document among its
    terms in proportion to their weights, so terms that only co-occur with toxic ones converge to
    zero. The base weight is modelled as a bias term present in every document.
    """
    n_docs, n_terms = len(hits), len(clean_counts)
    rows = np.append(pc.list_parent_indices(hits).to_numpy(), np.arange(n_docs))
    terms = np.append(pc.list_flatten(hits).to_numpy(), np.full(n_docs, n_terms))
    total_counts = np.bincount(terms, minlength=n_terms + 1) + np.append(
        clean_counts, n_clean
    )
    weights = np.full(n_terms + 1, 0.01)
    max_delta = np.inf
    while max_delta > _TOLERANCE:
        probabilities = -np.expm1(-np.bincount(rows, weights[terms], n_docs))
        responsibilities = weights * np.bincount(
            terms, 1 / probabilities[rows], n_terms + 1
        )
        new_weights = responsibilities / (total_counts + _CLEAN_PSEUDOCOUNT)
        weights, max_delta = new_weights, np.abs(new_weights - weights).max()
        is_active = (weights[terms] > _TOLERANCE**2) | (terms == n_terms)
        rows, terms = rows[is_active], terms[is_active]
    return weights[:-1], float(weights[-1])
