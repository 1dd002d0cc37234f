"""Pipeline that turns raw documents into packed training sequences.

Toxic documents are removed first, followed by exact and near duplicates. The remaining documents are
resampled to the target source weights and packed. Each stage takes ``(spark, docs, sf_dir)``, where
``sf_dir`` is the data directory, and all but the last return the columns of ``docs``. See each stage's
operator for how it handles null, empty, long and duplicate rows, empty tables and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession

from stockflow.llm.exact_duplicates import drop_exact_duplicates
from stockflow.llm.near_duplicates import drop_near_duplicates
from stockflow.llm.queries import (
    TOXIC_SCORE,
    mix_documents,
    pack_documents,
    train_toxicity_model,
)
from stockflow.llm.tables import read_corpus
from stockflow.llm.toxicity import drop_toxic
from stockflow.session import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled examples in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXIC_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows whose texts differ only in whitespace. Null and blank texts form one duplicate group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (0.8 similarity on five-word shingles). Blank texts are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match its source's target weight. Blank texts are dropped."""
    return mix_documents(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every chunk of every row into a sequence, so a document sampled twice is packed twice."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to the shared scratch space and read back. Its intermediate tables
    are deleted as soon as the output has been written.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    output_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
