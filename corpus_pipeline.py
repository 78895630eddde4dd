"""Pipeline that converts raw documents to token IDs for language model training.

Each stage consumes the output of the previous one. Filter stages drop rows without modifying them, and
read their training and reference data from the data directory: ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.chunk_reuse import encode_documents
from tablewash.llm.decontamination import drop_contaminated
from tablewash.llm.jaccard import drop_near_duplicates
from tablewash.llm.language import fit_language_model, filter_by_language_score
from tablewash.llm.toxicity import drop_toxic, fit_toxicity_model
from tablewash.sources.scratch import frees_scratch, materialize
from tablewash.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose probability for a known language exceeds 0.5.

    Documents with null text or no letters are dropped. If no document has a language label, all are dropped.
    """
    return filter_by_language_score(
        docs, fit_language_model(read_table(spark, sf_dir, "documents"))
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Nothing is dropped without both toxic and clean training examples."""
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per cluster. Rows with no ID or no words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``ids``, ``n_tokens`` and ``decoded``. Null text yields no tokens."""
    encoded_df = encode_documents(docs, with_decoded=True)
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "decoded"
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", identify_language),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("bpe_encoding", encode),
]


@frees_scratch
def _run_and_materialize(
    name: str, stage: Stage, spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return materialize(stage(spark, docs, sf_dir), name)


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _run_and_materialize(name, stage, spark, docs, sf_dir)
    return docs
