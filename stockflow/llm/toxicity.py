"""Score toxicity with a k-nearest-neighbours classifier using exact TF-IDF cosine similarity.

Toxicity depends on only a few words, so plain TF-IDF would find neighbours that merely share a
text's language and topic. Each term in the toxic examples is therefore weighted by the probability
that it is a toxicity marker, which increases smoothly with the evidence. An extra wildcard term
matches every word and encodes text length in the vector. Document frequencies are computed over the
whole corpus.

The labelled examples are stored in a block-max index that is shipped to the tasks, so the scored
corpus is never shuffled. Votes are weighted by inverse distance and converted to probabilities with
Platt scaling, fitted on the examples' leave-one-out votes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.block_max import BlockMaxIndex, SparseVector
from stockflow.llm.terms import (
    count_terms,
    sum_sqrt_term_frequencies,
    plain_words,
    get_term_forms,
)
from stockflow.llm.words import prepare_for_arrow, iter_text_slices
from stockflow.session import materialize, register_module_by_value, ensure_parallelism

register_module_by_value(__name__)

# Added to every cosine distance so that an exact match gets a large but finite weight.
_MIN_DISTANCE = 0.01
_ROUNDING_TOLERANCE = 1e-12
# Weights are squared in the cosine, so all terms below this threshold add up to less than its rounding error.
_NEGLIGIBLE_WEIGHT = 1e-8
_VOTE_DIGITS = 3
_WILDCARD_TERM = "*"
_PREDICTION_SCHEMA = "score double, evidence array<struct<doc_id: long, similarity: double, toxic_share: double>>"

# Bag-of-words representation of a text: (term ids, term counts).
TermBag = tuple[tuple[int, ...], tuple[int, ...]]


@dataclass(frozen=True)
class ToxicityConfig:
    """Hyperparameters for fitting the toxicity classifier.

    A marker is a term that is ``marker_lift`` times as frequent in toxic texts as in clean ones.
    ``marker_odds`` is the prior odds that a term is a marker.

    If there are more than ``max_examples`` labelled ids, examples are sampled by a hash of their id.
    To trade recall for a smaller model, set ``max_terms`` to keep only the highest-weighted terms, or
    ``max_postings`` to sample the examples in the index.
    """

    neighbours: int = 5
    marker_lift: float = 100.0
    marker_odds: float = 0.003
    max_terms: int | None = None
    max_examples: int = 100_000
    max_postings: int | None = None


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN toxicity classifier. Examples with identical term bags share one index entry.

    ``idf`` holds each term's inverse document frequency multiplied by its weight.
    """

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    examples: np.ndarray
    toxic: np.ndarray
    neighbours: int
    intercept: float = 0.0
    slope: float = 0.0

    def verdict(self, text_col: Column | str) -> Column:
        """Return a struct column with a ``score`` from 0 to 1 and the related neighbours that voted as ``evidence``."""

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict(batch: pa.Array) -> pa.Array:
            cached_predict = cache(self._verdict)
            neighbour_type = pa.struct(
                {
                    "doc_id": pa.int64(),
                    "similarity": pa.float64(),
                    "toxic_share": pa.float64(),
                }
            )
            predictions = [
                cached_predict(bag) for bag in iter_term_bags(batch, self.terms)
            ]
            return pa.array(
                predictions,
                pa.struct(
                    {"score": pa.float64(), "evidence": pa.list_(neighbour_type)}
                ),
            )

        return predict(text_col)

    def ballot(
        self, bag: TermBag, without: tuple[int, int] = (-1, 0)
    ) -> tuple[float, list[tuple[int, float, float]]]:
        """Return the weighted fraction of toxic examples among the nearest neighbours, and those neighbours.

        ``without`` is the ``(index entry, label)`` of one example to exclude, for leave-one-out scoring.

        An example is related if it is more similar than one containing only the wildcard term would be.
        Unrelated examples share a single vote so that they cannot outweigh matches in a rare language.
        They represent the base rate and carry no information about this text, so they are not returned.
        """
        query = tf_idf(bag, self.idf)
        entries, similarities = self.index.search(query, self.neighbours + 1)
        is_related = similarities > query[1][-1:].sum() + _ROUNDING_TOLERANCE
        is_held_out = entries == without[0]
        n_examples = self.examples[entries] - is_held_out
        n_toxic = self.toxic[entries] - is_held_out * without[1]
        votes = np.diff(np.minimum(np.cumsum(n_examples), self.neighbours), prepend=0)
        votes = np.where(is_related, votes, votes / max(votes[~is_related].sum(), 1))
        toxic_shares = n_toxic / np.maximum(n_examples, 1)
        weights = votes / (1 - similarities + _MIN_DISTANCE)
        evidence = zip(
            *(
                values[is_related & (votes > 0)].tolist()
                for values in (self.doc_ids[entries], similarities, toxic_shares)
            )
        )
        return (
            float(weights @ toxic_shares / weights.sum()) if votes.any() else 0.0
        ), list(evidence)

    def _verdict(self, bag: TermBag) -> tuple[float, list[tuple[int, float, float]]]:
        vote, evidence = self.ballot(bag)
        return float(_sigmoid(self.intercept + self.slope * vote)), evidence


def fit_toxicity(
    corpus: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit a classifier on the rows of ``corpus(doc_id, text)`` labelled 0 or 1 in ``labels(doc_id, toxic)``.

    Label rows with a null or no matching document are ignored, and an id with conflicting labels is
    treated as toxic. Duplicate documents count as separate examples. With no toxic examples, or no
    examples at all, every score is low. Other columns are ignored.
    """
    corpus = prepare_for_arrow(corpus.select(F.col("doc_id").cast("long"), "text"))
    deduped_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") == 1).alias("toxic"))
    )
    sampled_labels = materialize(
        deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            config.max_examples
        )
    )
    examples = corpus.join(F.broadcast(sampled_labels), "doc_id")

    terms, weights = _compute_term_weights(examples, config)
    idf = _compute_idf(corpus, terms) * np.append(weights, 1)
    entries = _entries(examples, terms, config.max_postings)
    vectors = [
        tf_idf((ids.values, counts.values), idf)
        for ids, counts in zip(entries["terms"], entries["counts"])
    ]
    # Every text has the wildcard term, so blocks can be skipped only if its weight is similar within each block.
    order = np.lexsort(
        (
            entries["digest"].to_numpy(),
            [-term_weights[-1:].sum() for _, term_weights in vectors],
        )
    )
    entries, index = entries.take(order), BlockMaxIndex(
        [vectors[entry] for entry in order], len(idf)
    )
    columns = (entries[name].to_numpy() for name in ("doc_id", "examples", "toxic"))
    model = ToxicityModel(terms, idf, index, *columns, config.neighbours)
    indexed_entries = entries.append_column("entry", [np.arange(len(entries))])
    return _calibrate(model, corpus.sparkSession.createDataFrame(indexed_entries))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` and ``evidence`` for each row's ``text``, overwriting any columns with those names.

    The evidence lists only examples that share weighted terms with the text, so it is empty for many
    clean texts. A text that is null or has no words has no neighbours and gets the minimum score.
    Texts are never truncated, identical texts get identical scores, and ties between neighbours are
    broken deterministically. All rows and other columns are preserved, so empty input returns no rows.
    """
    prediction = model.verdict("text")
    return prepare_for_arrow(docs).withColumns(
        {"score": prediction["score"], "evidence": prediction["evidence"]}
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return prepare_for_arrow(docs).filter(model.verdict("text")["score"] < threshold)


def iter_term_bags(batch: pa.Array, terms: pa.Array) -> Iterator[TermBag]:
    """Yield a term bag for each text.

    The last term is the wildcard, which holds the word count. If it is the only term, its count has
    no effect and is set to 1.
    """
    for texts in iter_text_slices(batch):
        term_counts = count_terms(plain_words(texts), terms)
        offsets = np.searchsorted(term_counts.texts, np.arange(len(texts) + 1)).tolist()
        term_ids = term_counts.terms.tolist()
        counts = term_counts.counts.tolist()
        for start, end, word_count in zip(
            offsets, offsets[1:], term_counts.words.tolist()
        ):
            bag = (*term_ids[start:end], len(terms)), (
                *counts[start:end],
                word_count if end > start else 1,
            )
            yield bag if word_count else ((), ())


def tf_idf(bag: TermBag, idf: np.ndarray) -> SparseVector:
    """Convert a term bag to an L2-normalized TF-IDF vector, using square-root term frequencies."""
    term_ids = np.array(bag[0], np.int64)
    weights = np.sqrt(bag[1]) * idf[term_ids]
    return term_ids, weights / (np.linalg.norm(weights) or 1)


def _compute_term_weights(
    examples: DataFrame, config: ToxicityConfig
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms in the toxic examples and the probability that each is a marker, highest first.

    Each occurrence in a toxic example scales a term's odds up, and each in a clean one scales them down.
    Word counts are dampened by a square root within each example, and a stem sums over all its forms.
    """

    def aggregate_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, label in (
            (batch, label) for batch in batches for label in (True, False)
        ):
            for words in map(
                plain_words,
                iter_text_slices(batch["text"].filter(pc.equal(batch["toxic"], label))),
            ):
                sqrt_tf = sum_sqrt_term_frequencies(words)
                for form in [
                    *get_term_forms(words.vocabulary),
                    pa.repeat(_WILDCARD_TERM, len(sqrt_tf)),
                ]:
                    tf_table = pa.table(
                        {
                            "term": form,
                            "toxic": sqrt_tf * label,
                            "clean": sqrt_tf * (not label),
                        }
                    ).drop_null()
                    sums = tf_table.group_by("term", use_threads=False).aggregate(
                        [("toxic", "sum"), ("clean", "sum")]
                    )
                    yield from sums.rename_columns(tf_table.column_names).to_batches()

    partial_sums = examples.select("text", "toxic").mapInArrow(
        aggregate_frequencies, "term string, toxic double, clean double"
    )
    totals = partial_sums.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    totals = materialize(totals.filter(F.col("toxic") > 0))
    _, total_toxic, total_clean = totals.filter(
        F.col("term") == _WILDCARD_TERM
    ).first() or (None, 0, 0)

    toxic = F.col("toxic")
    clean = F.col("clean")
    lift = config.marker_lift
    mean_lift = 1 + (lift - 1) * total_toxic / max(total_toxic + total_clean, 1)
    log_odds = (
        math.log(config.marker_odds)
        + toxic * math.log(lift)
        - (toxic + clean) * math.log(mean_lift)
    )
    candidate_terms = totals.filter(
        (F.col("term") != _WILDCARD_TERM) & (log_odds > math.log(_NEGLIGIBLE_WEIGHT))
    )
    scored_terms = candidate_terms.select("term", log_odds.alias("log_odds")).toArrow()
    scored_terms = scored_terms.sort_by(
        [("log_odds", "descending"), ("term", "ascending")]
    )[: config.max_terms]
    return scored_terms["term"].combine_chunks(), _sigmoid(
        scored_terms["log_odds"].to_numpy()
    )


def _to_term_bag(text_col: str, terms: pa.Array) -> Column:
    @F.arrow_udf("terms array<int>, counts array<int>")
    def build_bags(batch: pa.Array) -> pa.Array:
        return pa.array(
            iter_term_bags(batch, terms),
            pa.struct(dict.fromkeys(["terms", "counts"], pa.list_(pa.int32()))),
        )

    return build_bags(text_col)


def _compute_idf(corpus: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute smoothed IDF over all documents that contain words, i.e. those with the wildcard term."""
    doc_frequencies = np.zeros(len(terms) + 1)
    doc_counts = (
        corpus.select(F.explode(_to_term_bag("text", terms)["terms"]))
        .groupBy("col")
        .count()
        .toArrow()
    )
    doc_frequencies[doc_counts["col"].to_numpy()] = doc_counts["count"].to_numpy()
    return 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies))


def _entries(
    examples: DataFrame, terms: pa.Array, max_postings: int | None
) -> pa.Table:
    """Deduplicate examples by term bag into index entries, each with a digest used as a sort tiebreaker."""
    bags = examples.select("doc_id", "toxic", _to_term_bag("text", terms).alias("bag"))
    entries = bags.groupBy("bag.terms", "bag.counts").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("examples"),
        F.count_if("toxic").alias("toxic"),
    )
    if max_postings is not None:
        postings = F.sum(F.size("terms")).over(
            Window.orderBy(F.desc("examples"), F.xxhash64("doc_id"))
        )
        entries = (
            entries.withColumn("postings", postings)
            .filter(F.col("postings") <= max_postings)
            .drop("postings")
        )
    return entries.withColumn("digest", F.xxhash64("terms", "counts")).toArrow()


def _calibrate(model: ToxicityModel, entries: DataFrame) -> ToxicityModel:
    """Calibrate the model with Platt scaling on the examples' leave-one-out votes."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [
                (
                    model.ballot(
                        (row["terms"], row["counts"]), without=(row["entry"], label)
                    )[0],
                    label,
                    n,
                )
                for row in batch.to_pylist()
                for label, n in enumerate(
                    [row["examples"] - row["toxic"], row["toxic"]]
                )
                if n
            ]
            yield pa.record_batch(list(zip(*votes)), ["vote", "label", "n"])

    votes = ensure_parallelism(entries).mapInArrow(
        score_leave_one_out, "vote double, label long, n long"
    )
    vote_counts = (
        votes.groupBy(F.round("vote", _VOTE_DIGITS), "label").sum("n").collect()
    )
    # Pseudo-counts that agree with a unanimous vote 90% of the time keep the fit finite and increasing.
    pseudo_counts = [(0, 0, 0.9), (0, 1, 0.1), (1, 0, 0.1), (1, 1, 0.9)]
    vote, label, weight = np.array([*vote_counts, *pseudo_counts], float).T
    design_matrix = np.column_stack([np.ones_like(vote), vote])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = _sigmoid(design_matrix @ coefficients)
        hessian = (design_matrix.T * weight * fitted * (1 - fitted)) @ design_matrix
        coefficients += np.clip(
            np.linalg.solve(hessian, design_matrix.T @ (weight * (label - fitted))),
            -1,
            1,
        )
    return replace(
        model, intercept=float(coefficients[0]), slope=float(max(coefficients[1], 0))
    )


def _sigmoid(value: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-value))
