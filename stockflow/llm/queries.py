"""Queries that run each corpus operator on its table in a data directory, using production settings."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import (
    chat,
    exact_duplicates,
    html_text,
    mixing,
    near_duplicates,
    nearest,
    packing,
    tokens,
    toxicity,
    url_filter,
    warc,
)
from stockflow.llm.tables import read_corpus
from stockflow.llm.url_filter import ALLOW, BLOCK
from stockflow.session import materialize, create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2

TOXIC_SCORE = 0.7

EMBEDDING_SCALE = 1024
QUERY_STRIDE = 100

URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, returning each piece's sequence position and a checksum of its token ids."""
    tokenizer = tokens.tokenizer_json(TOKENIZER_FILE)
    pieces = tokens.tokenize_documents(
        docs, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def mix_documents(docs: DataFrame) -> mixing.Mix:
    """Build the weighted training mix from the documents' sources."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    train_labels_df = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(
        read_corpus(spark, data_dir, "documents"), train_labels_df
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's position."""
    return pack_documents(read_corpus(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts_df = html_text.extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to deduplicated WARC archives, read them back and resolve revisit records."""
    archive_dir = f"{create_scratch_folder(spark, 'warc')}/archives"
    warc.write_archives(
        read_corpus(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records_df = warc.read_archives(spark, archive_dir).withColumns(payload_cols)
    headers_df = materialize(
        records_df.select(
            "page_id",
            "record_type",
            "record_id",
            "digest",
            "refers_to_id",
            *payload_cols,
        )
    )
    return warc.resolve_revisits(headers_df, ["page_id", *payload_cols]).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to near-duplicate clusters using a Jaccard threshold of 0.8 on word bigrams."""
    similarity = near_duplicates.SimilarityConfig(shingle_words=2)
    return near_duplicates.find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), similarity
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return mix_documents(read_corpus(spark, data_dir, "documents")).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples that support it."""
    scored_df = toxicity.score_toxicity(
        read_corpus(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    groups_df = exact_duplicates.find_exact_duplicates(
        read_corpus(spark, data_dir, "documents")
    )
    return groups_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by fixed-point inner product, excluding self-matches."""

    def to_fixed_point(value: Column) -> Column:
        return F.when(F.abs(value) < float("inf"), F.floor(value * EMBEDDING_SCALE))

    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", F.transform("embedding", to_fixed_point).alias("vector")
    )
    return nearest.find_top_inner_products(
        vectors_df.filter(F.col("vec_id") % QUERY_STRIDE == 0),
        vectors_df,
        skip_own=True,
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training text per speaker, with loss masks."""
    return chat.render_per_speaker(read_corpus(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    return url_filter.apply_url_rules(
        read_corpus(spark, data_dir, "pages"),
        url_filter.create_rule_table(spark, URL_RULES),
    )
