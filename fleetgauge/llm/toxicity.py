"""Score toxicity using a lexicon learned from labelled documents.

Fitting finds the words and stems that explain the toxic labels, and builds an allowlist of benign
words that look like misspellings of them. Scoring matches every word of a text against the lexicon
with Levenshtein automata, weights each hit by its context window, and maps the strongest hits to a
probability. Scoring does not require a shuffle.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from fleetgauge.llm.abuse_evidence import (
    MAX_TOP_HITS,
    EvidenceFinder,
    Lexicon,
    distinct_words,
)
from fleetgauge.llm.documents import repartition_if_small, unique_column_name
from fleetgauge.llm.tasks import Batches, split_batches_by_size, map_batches, save
from fleetgauge.llm.term_matcher import SUFFIX_WILDCARD, TermMatcher

# Cap the number of terms and allowlisted words because the model is broadcast.
MAX_TERMS = 20_000
MAX_ALLOWLIST_WORDS = 200_000

_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 30
_MIN_TOXIC_DOCUMENTS = 3
_MIN_WEIGHT = 0.2
# Additive smoothing: a pseudocount of non-toxic documents added for every term.
_WEIGHT_SMOOTHING = 3.0
_BATCH_BYTES = 2 << 20

# Prior values for the intercept and the coefficients of the strongest hits.
_PRIOR = (-4.0, 6.0, 3.0, 1.0)
_PRIOR_PRECISION = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A learned or hand-written lexicon, and a logistic regression on the strongest hits."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = _PRIOR

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, score (0 to 1) and terms (the words of the strongest hits) for each row.

        A score depends only on the row's full text. Null and empty texts score the same as a text
        with no hits. Null and duplicate ids pass through, empty input produces an empty result,
        and other columns are ignored.
        """
        scored_df = self._with_verdicts(
            docs.select("doc_id", "text"), "verdict", keep_text=False
        )
        return scored_df.select("doc_id", "verdict.*")

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`, preserving all columns."""
        result_column = unique_column_name(docs, "verdict")
        scored_df = self._with_verdicts(docs, result_column, keep_text=True)
        return scored_df.filter(col(result_column)["score"] < threshold).drop(
            result_column
        )

    def _with_verdicts(self, docs: DataFrame, name: str, keep_text: bool) -> DataFrame:
        passthrough_ddl = (docs if keep_text else docs.drop("text")).schema.toDDL()
        return map_batches(
            repartition_if_small(docs, "doc_id"),
            partial(
                _score_batches,
                docs.sparkSession.sparkContext.broadcast(self),
                name,
                keep_text,
            ),
            f"{passthrough_ddl}, {name} struct<score double, terms array<string>>",
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = 50_000
) -> ToxicityModel:
    """Fit a model on the texts in `docs` that have a row in `labels` (doc_id, toxic 0 or 1).

    At most `max_documents` labelled ids are used, sampled by hash. Labels containing nulls are
    ignored. Duplicate ids and texts are deduplicated, and count as toxic if any of their labels is
    toxic. Without labels, the lexicon is empty and every text scores as non-toxic.
    """
    spark = docs.sparkSession
    any_toxic = F.max(col("toxic").cast("int") == 1).alias("toxic")
    doc_labels_df = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(any_toxic)
    )
    doc_labels_df = doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    labelled_df = (
        docs.select("doc_id", "text").dropna().join(broadcast(doc_labels_df), "doc_id")
    )
    labelled_df = labelled_df.groupBy("text").agg(any_toxic)
    with save(
        labelled_df.repartition(spark.sparkContext.defaultParallelism, "text")
    ) as sample:
        weights = _fit_term_weights(sample.rows, sample.count)
        lexicon = Lexicon(weights, _build_allowlist(sample.rows, list(weights)))
        extract_fn = partial(
            _extract_hit_strengths, spark.sparkContext.broadcast(lexicon)
        )
        features_df = map_batches(
            sample.rows, extract_fn, "toxic boolean, hits array<double>"
        )
        example_counts = features_df.groupBy("toxic", "hits").count().toArrow()
    return ToxicityModel(lexicon, _calibrate(example_counts))


def _extract_features(text: str) -> set[str]:
    words = {word for word in distinct_words(text) if len(word) <= _MAX_TERM_LENGTH}
    stems = {
        word[:n] + SUFFIX_WILDCARD
        for n in _STEM_LENGTHS
        for word in words
        if len(word) > n
    }
    return words | stems


def _count_features(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, 4 * _BATCH_BYTES):
        counts_by_label = {False: Counter(), True: Counter()}
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["toxic"].to_pylist()
        ):
            counts_by_label[is_toxic].update(_extract_features(text))
        for is_toxic, term_counts in counts_by_label.items():
            doc_counts = np.fromiter(term_counts.values(), np.int64)
            terms = pa.array(list(term_counts), pa.string())
            yield pa.record_batch(
                {"term": terms, "documents": doc_counts, "toxic": doc_counts * is_toxic}
            )


def _candidate_terms(sample_df: DataFrame) -> dict[str, int]:
    """Return the document frequency of each word or stem that occurs mostly in toxic documents.

    A stem is excluded if one longer term accounts for nearly all of its toxic documents.
    """
    counts_df = map_batches(
        sample_df, _count_features, "term string, documents long, toxic long"
    )
    totals_df = counts_df.groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("documents", "toxic"))
    )
    toxic_count = col("toxic")
    doc_count = col("documents")
    candidates_df = totals_df.filter(
        (toxic_count >= _MIN_TOXIC_DOCUMENTS) & (2 * toxic_count > doc_count)
    )
    rows = candidates_df.orderBy(
        desc(toxic_count / (doc_count + _WEIGHT_SMOOTHING)), "term"
    ).take(MAX_TERMS)
    max_toxic_by_stem = Counter()
    for row in rows:
        for stem in {row.term[:n] + SUFFIX_WILDCARD for n in _STEM_LENGTHS} - {
            row.term
        }:
            max_toxic_by_stem[stem] = max(max_toxic_by_stem[stem], row.toxic)
    return {
        row.term: row.documents
        for row in rows
        if max_toxic_by_stem[row.term] < 0.9 * row.toxic
    }


def _encode_features(numbers: Broadcast[dict[str, int]], batches: Batches) -> Batches:
    term_to_id = numbers.value
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        texts = batch["text"].to_pylist()
        doc_terms = [
            sorted(
                term_to_id[term]
                for term in _extract_features(text)
                if term in term_to_id
            )
            for text in texts
        ]
        yield pa.record_batch({"terms": pa.array(doc_terms, pa.list_(pa.int32()))})


def _fit_term_weights(sample_df: DataFrame, sample_size: int) -> dict[str, float]:
    """Fit a noisy-OR model of per-term toxicity probabilities by expectation-maximisation.

    Responsibility for a toxic label is split among the document's terms. This downweights words
    that merely co-occur with toxic terms, for example in a cluster of near-duplicates.
    """
    candidates = _candidate_terms(sample_df)
    if not candidates:
        return {}
    term_to_id = sample_df.sparkSession.sparkContext.broadcast(
        {t: i for i, t in enumerate(candidates)}
    )
    encoded_df = map_batches(
        sample_df.filter("toxic"),
        partial(_encode_features, term_to_id),
        "terms array<int>",
    )
    doc_terms = encoded_df.toArrow()["terms"].combine_chunks()
    term_ids = doc_terms.flatten().to_numpy()
    doc_indices = pc.list_parent_indices(doc_terms).to_numpy()
    smoothed_counts = np.array(list(candidates.values())) + _WEIGHT_SMOOTHING
    weights = np.bincount(term_ids, minlength=len(smoothed_counts)) / smoothed_counts
    leak_prob = 0.1 * len(doc_terms) / sample_size
    for _ in range(200):
        log_nontoxic_prob = np.bincount(
            doc_indices, np.log1p(-weights)[term_ids], len(doc_terms)
        ) + np.log1p(-leak_prob)
        inv_toxic_prob = -1 / np.expm1(log_nontoxic_prob)
        weights = (
            weights
            * np.bincount(term_ids, inv_toxic_prob[doc_indices], len(smoothed_counts))
            / smoothed_counts
        )
        leak_prob *= inv_toxic_prob.sum() / (sample_size + _WEIGHT_SMOOTHING)
    return {
        t: round(w, 6) for t, w in zip(candidates, weights.tolist()) if w >= _MIN_WEIGHT
    }


def _find_fuzzy_matches(terms: list[str], batches: Batches) -> Batches:
    matcher = TermMatcher(terms)
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        words = set().union(*map(distinct_words, batch["text"].to_pylist()))
        fuzzy_matches = [
            word
            for word, edits in matcher.match(list(words)).items()
            if all(edits.values())
        ]
        yield pa.record_batch({"word": pa.array(fuzzy_matches, pa.string())})


def _build_allowlist(sample_df: DataFrame, terms: list[str]) -> frozenset[str]:
    matches_df = map_batches(
        sample_df.filter(~col("toxic")),
        partial(_find_fuzzy_matches, terms),
        "word string",
    )
    word_counts_df = matches_df.groupBy("word").count().orderBy(desc("count"), "word")
    return frozenset(row.word for row in word_counts_df.take(MAX_ALLOWLIST_WORDS))


def _extract_hit_strengths(lexicon: Broadcast[Lexicon], batches: Batches) -> Batches:
    finder = EvidenceFinder(lexicon.value)
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        strengths, _ = finder.find(batch["text"].to_pylist())
        yield pa.record_batch({"toxic": batch["toxic"], "hits": strengths.tolist()})


def _predict_probabilities(strengths: np.ndarray, coefficients) -> np.ndarray:
    return 1 / (
        1 + np.exp(-coefficients[0] - (strengths * coefficients[1:]).sum(axis=1))
    )


def _calibrate(example_counts: pa.Table) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps; the prior regularises small samples."""
    strengths = np.array(example_counts["hits"].to_pylist()).reshape(-1, MAX_TOP_HITS)
    design_matrix = np.column_stack([np.ones(len(strengths)), strengths])
    labels = example_counts["toxic"].to_numpy()
    counts = example_counts["count"].to_numpy()
    coefficients = np.array(_PRIOR)
    for _ in range(100):
        predicted = _predict_probabilities(strengths, coefficients)
        gradient = design_matrix.T @ (
            counts * (predicted - labels)
        ) + _PRIOR_PRECISION * (coefficients - _PRIOR)
        hessian = (
            design_matrix.T * counts * predicted * (1 - predicted)
        ) @ design_matrix
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(len(_PRIOR)), gradient
        )
        coefficients -= step / max(1.0, np.abs(step).max())
    return tuple(coefficients.round(6).tolist())


def _score_batches(
    model: Broadcast[ToxicityModel], name: str, keep_text: bool, batches: Batches
) -> Batches:
    finder = EvidenceFinder(model.value.lexicon)
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        strengths, matched_words = finder.find(batch["text"].fill_null("").to_pylist())
        scores = _predict_probabilities(strengths, model.value.coefficients)
        result_arrays = [
            pa.array(scores),
            pa.array(matched_words, pa.list_(pa.string())),
        ]
        output_batch = batch if keep_text else batch.drop_columns("text")
        yield output_batch.append_column(
            name, pa.StructArray.from_arrays(result_arrays, ["score", "terms"])
        )
