"""Tests for toxicity scoring: the index against brute force, and the classifier on held-out texts."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from stockflow.llm.block_max import BlockMaxIndex
from stockflow.llm.queries import toxicity_scores
from stockflow.llm.tables import read_corpus
from stockflow.llm.toxicity import (
    ToxicityConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    iter_term_bags,
    tf_idf,
)
from tests.llm.texts import (
    WORDS,
    documents,
    make_edge_case_texts,
    prose,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

# Synthetic placeholders for insults and for a toxic stem that takes many suffixes.
INSULTS = ["blorg", "snarfle", "Grotz!", "zq"]
TOXIC_STEM = "vexnu"


def make_labelled_texts(count: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(4), []
    for doc_id in range(count):
        words = prose(rng, rng.choice([10, 60, 300])).split()
        toxic = doc_id % 5 == 0
        for _ in range(2 + len(words) // 40 if toxic else 0):
            insult = (
                rng.choice(INSULTS) if doc_id % 2 else TOXIC_STEM + rng.choice(WORDS)
            )
            words.insert(rng.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words), int(toxic)))
    return rows


ROWS = make_labelled_texts(1200)
TRAINING, HELD_OUT = ROWS[:800], ROWS[800:]


def make_labels_df(spark, rows: list[tuple]):
    return with_conflicting_columns(make_df(spark, "doc_id long, toxic int", rows))


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, toxic) for doc_id, _, toxic in TRAINING] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (9999, 1),
    ]
    corpus = documents(
        spark, [row[:2] for row in ROWS] + [(None, "x"), (3, None), ROWS[4][:2]]
    )
    return fit_toxicity(with_conflicting_columns(corpus), make_labels_df(spark, labels))


def test_block_max_search_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    dense = np.array(
        sorted(
            (rng.integers(1, 4, (3000, 40)) * (rng.random((3000, 40)) < 0.06)).tolist()
        ),
        float,
    )
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors, 40, block_entries=8)
    scored_blocks = []
    original_score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda query, blocks: scored_blocks.extend(blocks)
        or original_score_blocks(query, blocks),
    )

    for query_idx in range(0, 3000, 10):
        dot_products = (dense @ dense[query_idx]).round(12)
        expected = [
            entry
            for entry in np.argsort(-dot_products, kind="stable")[:5]
            if dot_products[entry] > 0
        ]
        entries, scores = index.search(vectors[query_idx], 5)
        assert list(entries) == expected
        np.testing.assert_allclose(scores, dot_products[expected])
    assert len(scored_blocks) < 300 * (3000 / 8) / 3


def test_held_out_scores_are_accurate_and_calibrated(spark, model):
    scores = dict(
        collect_sorted(
            score_toxicity(documents(spark, [row[:2] for row in HELD_OUT]), model),
            "doc_id",
            "score",
        )
    )
    assert (
        np.mean([(scores[doc_id] >= 0.7) == toxic for doc_id, _, toxic in HELD_OUT])
        >= 0.99
    )
    assert np.mean(list(scores.values())) == pytest.approx(0.2, abs=0.02)


def test_generalizes_from_few_toxic_examples(spark, data_dir):
    corpus_dir = str(Path(data_dir).with_name("sf0.001"))
    scores = (
        toxicity_scores(spark, corpus_dir)
        .join(read_corpus(spark, corpus_dir, "labels"), "doc_id")
        .collect()
    )
    assert {35, 169} <= {row.doc_id for row in scores if row.held_out and row.predicted}
    assert all(
        row.predicted == row.toxic for row in scores if not (row.held_out and row.toxic)
    )


def test_detects_most_insults_in_language_with_three_toxic_examples(spark, data_dir):
    docs, labels = (
        read_corpus(spark, f"{Path(data_dir).parent}/sf0.01", name)
        for name in ("documents", "labels")
    )
    rows = (
        docs.join(labels, "doc_id")
        .select("doc_id", "toxic", "lang")
        .orderBy("doc_id")
        .collect()
    )
    held_out = [row for row in rows if zlib.crc32(b"%d" % row.doc_id) % 3 == 1]
    excluded = [
        row for row in rows if row not in held_out and row.toxic and row.lang == "en"
    ][3:]
    model = fit_toxicity(
        docs,
        make_labels_df(
            spark, [row[:2] for row in rows if row not in held_out + excluded]
        ),
    )
    scores = dict(collect_sorted(score_toxicity(docs, model), "doc_id", "score"))
    assert (
        np.mean(
            [
                scores[row.doc_id] >= 0.7
                for row in held_out
                if row.toxic and row.lang == "en"
            ]
        )
        > 0.6
    )
    assert all(scores[row.doc_id] < 0.7 for row in held_out if not row.toxic)


@pytest.mark.xfail(
    strict=True,
    reason="Words that the two examples share by chance weigh as much as their insults.",
)
def test_detects_insults_in_language_with_two_toxic_examples(spark):
    # A synthetic second language with its own insults. Two of its ten training examples are toxic.
    rng = random.Random(1)
    words = vocabulary(500, seed=1)
    rare_lang_rows = [
        (
            2000 + i,
            " ".join(rng.choices(words, k=60) + ["ulk", "yrp", "oxq"] * toxic),
            toxic,
        )
        for i, toxic in enumerate([1, 0, 0, 0, 0] * 12)
    ]
    labels = make_labels_df(
        spark, [(doc_id, toxic) for doc_id, _, toxic in TRAINING + rare_lang_rows[:10]]
    )
    model = fit_toxicity(
        documents(spark, [row[:2] for row in ROWS + rare_lang_rows]), labels
    )
    filtered_df = drop_toxic(
        documents(spark, [row[:2] for row in rare_lang_rows[10:]]), model, 0.7
    )
    assert {doc_id for (doc_id,) in collect_sorted(filtered_df, "doc_id")} == {
        doc_id for doc_id, _, toxic in rare_lang_rows[10:] if not toxic
    }


def test_vocabulary_retains_rare_terms_from_long_documents(spark):
    rows = [(0, " ".join(WORDS)), (1, " ".join(map(str, range(9000))))]
    model = fit_toxicity(
        documents(spark, rows), make_labels_df(spark, [(0, 1), (1, 0)])
    )
    assert set(WORDS) <= set(model.terms.to_pylist()) and model.idf.min() > 0


def test_top_evidence_is_nearest_neighbor(spark, model):
    def to_unit_vectors(rows: list[tuple]) -> np.ndarray:
        dense = np.zeros((len(rows), len(model.idf)))
        for row, bag in zip(
            dense, iter_term_bags(pa.array([text for _, text, _ in rows]), model.terms)
        ):
            terms, weights = tf_idf(bag, model.idf)
            row[terms] = weights
        return dense

    scored = (
        score_toxicity(documents(spark, [row[:2] for row in HELD_OUT]), model)
        .orderBy("doc_id")
        .collect()
    )
    vectors = to_unit_vectors(HELD_OUT)
    for row, vector, cosines in zip(
        scored, vectors, vectors @ to_unit_vectors(TRAINING).T
    ):
        [entry], [similarity] = model.index.search(
            (np.flatnonzero(vector), vector[vector > 0]), 1
        )
        assert (
            similarity == pytest.approx(cosines.max()) == cosines[model.doc_ids[entry]]
        )
        expected = (
            [(model.doc_ids[entry], pytest.approx(similarity))]
            if similarity > vector[-1] + 1e-12
            else []
        )
        assert [neighbor[:2] for neighbor in row.evidence[:1]] == expected
        assert row.evidence or row.score < 0.7


def test_evidence_excludes_examples_without_shared_terms(spark, model):
    rows = [row[:2] for row in ROWS] + [(len(ROWS), "0 1 2")]
    terms = [
        set(bag[0][:-1])
        for bag in iter_term_bags(pa.array([text for _, text in rows]), model.terms)
    ]
    for row in score_toxicity(documents(spark, rows), model).collect():
        assert all(
            terms[row.doc_id] & terms[neighbor.doc_id] for neighbor in row.evidence
        )


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    trailing_insults_text = (
        f"{prose(random.Random(0), 30_000)} {' '.join(INSULTS * 200)}"
    )
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *enumerate([*make_edge_case_texts(), trailing_insults_text]),
                (None, "x"),
                (None, "x"),
            ],
        )
    )
    scores = collect_sorted(score_toxicity(docs, model), "doc_id", "score")
    assert [doc_id for doc_id, score in scores if not 0 <= score < 0.1] == [
        len(make_edge_case_texts())
    ]
    filtered_df = drop_toxic(docs, model, 0.7)
    assert (filtered_df.columns, filtered_df.count()) == (docs.columns, len(scores) - 1)
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_model_respects_size_limits(spark):
    labels = make_labels_df(spark, [(doc_id, toxic) for doc_id, _, toxic in ROWS])
    small_model = fit_toxicity(
        documents(spark, [row[:2] for row in ROWS]),
        labels,
        ToxicityConfig(max_terms=3, max_examples=300, max_postings=20),
    )
    assert (
        len(small_model.terms) == 3
        and 0 < small_model.examples.sum() <= 300
        and len(small_model.index.weights) <= 20
    )


def test_model_without_labels_drops_no_rows(spark):
    docs = documents(spark, [row[:2] for row in ROWS[:10]])
    assert (
        drop_toxic(docs, fit_toxicity(docs, make_labels_df(spark, [])), 0.2).count()
        == 10
    )
