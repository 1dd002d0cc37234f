"""End-to-end tests for the corpus queries and pipeline on populated and empty tables."""

import html
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from stockflow.llm import definitions, queries
from stockflow.llm.tables import SCHEMAS, read_corpus
from stockflow.llm.tokens import load_tokenizer
from stockflow.session import materialize
from stockflow.sources.tables import table_path
from tests.llm.texts import (
    apply_random_edits,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, assert_rows_equal, collect_sorted

QUERIES_WITH_SQL = {
    queries.archived_pages: definitions.ARCHIVED_PAGES_SQL,
    queries.near_copies: definitions.NEAR_DUPLICATES_SQL,
    queries.exact_copies: definitions.EXACT_DUPLICATES_SQL,
    queries.nearest_embeddings: definitions.NEAREST_EMBEDDINGS_SQL,
    queries.url_verdicts: definitions.URL_VERDICTS_SQL,
}
OTHER_QUERIES = [
    queries.packed_sequences,
    queries.page_texts,
    queries.source_mix,
    queries.toxicity_scores,
]
ALL_QUERIES = [
    corpus_pipeline.run,
    *QUERIES_WITH_SQL,
    *OTHER_QUERIES,
    queries.chat_perspectives,
]


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(StructType.fromDDL(schema), tables.get(name, [])),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def database(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory) -> Iterator[dict[tuple, Future]]:
    """Run the queries concurrently, since a single small query leaves most cores idle."""
    dataset_dirs = {
        "ordinary": data_dir,
        "empty": write_corpus(tmp_path_factory.mktemp("empty")),
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            (query, dataset): pool.submit(
                lambda query_fn, path: query_fn(spark, path).toArrow(),
                query,
                dataset_dir,
            )
            for query in ALL_QUERIES
            for dataset, dataset_dir in dataset_dirs.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, database, query):
    assert_rows_equal(
        results[query, "ordinary"].result(),
        database.sql(QUERIES_WITH_SQL[query]).to_arrow_table(),
    )


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_input_returns_no_rows(results, query):
    empty, populated = (
        results[query, dataset].result() for dataset in ("empty", "ordinary")
    )
    assert (empty.num_rows, empty.column_names) == (
        0,
        populated.column_names,
    ) and populated.num_rows


def test_packing_preserves_all_tokens_and_is_near_optimal(results, database):
    tokenizer = load_tokenizer(queries.TOKENIZER_FILE)
    expected = []
    for doc_id, text in database.sql("SELECT doc_id, text FROM documents").fetchall():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = enumerate(np.split(ids, range(4096, len(ids), 4096)))
        expected += [
            {"doc_id": doc_id, "piece": idx, "ids_crc32": zlib.crc32(piece)}
            for idx, piece in pieces
        ]
    packed = results[queries.packed_sequences, "ordinary"].result()
    assert_rows_equal(packed.select(list(expected[0])), expected)
    sequence_lengths = packed.to_pandas().groupby("sequence_id")["length"].sum()
    assert (
        sequence_lengths.max() <= 4096
        and len(sequence_lengths) < 1.001 * sequence_lengths.sum() / 4096 + 2
    )


def test_extracted_text_matches_article_element(results, database):
    expected = []
    for page_id, page in database.sql("SELECT page_id, html FROM pages").fetchall():
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected.append({"page_id": page_id, "text": "\n".join(filter(None, lines))})
    assert_rows_equal(
        results[queries.page_texts, "ordinary"].result().select(["page_id", "text"]),
        expected,
    )


def test_source_mix_upsamples_corpus_by_50_percent(results):
    usage = results[queries.source_mix, "ordinary"].result().to_pandas()
    sources = usage.groupby("source").agg({"target": "max", "taken": "sum"})
    assert (sources["target"] - sources["taken"]).abs().max() <= 0.5
    assert sources["target"].sum() == pytest.approx(1.5 * usage["size"].sum())


def test_held_out_toxicity_has_high_recall_and_low_false_positive_rate(
    results, database
):
    scores = results[queries.toxicity_scores, "ordinary"].result().to_pandas()
    assert list(scores["held_out"]) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores["doc_id"]
    ]
    labels = database.sql("FROM labels").to_arrow_table().to_pandas()
    positive_rate_by_label = (
        scores[scores["held_out"]].merge(labels).groupby("toxic")["predicted"].mean()
    )
    assert positive_rate_by_label[0] < 0.01 and positive_rate_by_label[1] > 0.8


def test_each_stage_transforms_input_and_handles_edge_cases(spark, tmp_path):
    rng = random.Random(0)
    # Synthetic nonsense words stand in for insults.
    texts = [prose(rng, 80) + " blorg snarfle blorg" * (i % 5 == 0) for i in range(150)]
    texts += [
        texts[1].replace(" ", "  "),
        apply_random_edits(rng, texts[2], 1),
        *make_edge_case_texts(),
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "source": [None, "a"][doc_id % 2]}
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id % 5 == 0)} for doc_id in range(120)
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=[*rows, rows[3], {"text": "no id"}], labels=labels
    )

    docs, stage_input_ids = (
        with_conflicting_columns(read_corpus(spark, corpus_dir, "documents")),
        [],
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage_input_ids.append(
            Counter(doc_id for (doc_id,) in collect_sorted(docs, "doc_id"))
        )
        docs = materialize(stage(spark, docs, corpus_dir))
        assert name == "packing" or docs.columns == columns

    raw, non_toxic, exact_deduped, near_deduped, mixed = stage_input_ids
    assert set(raw - non_toxic) == set(range(0, 150, 5))
    assert set(non_toxic - exact_deduped) == {1, 3, 152, 153, 161}
    assert set(exact_deduped - near_deduped) == {151, 156, 162}
    assert mixed.keys() <= near_deduped.keys() and max(mixed.values()) == 2
    assert (
        Counter(
            doc_id for (doc_id,) in collect_sorted(docs.filter("piece = 0"), "doc_id")
        )
        == mixed
    )
