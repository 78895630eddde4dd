"""Queries that run each operator with its default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.chunk_reuse import encode_documents
from tablewash.llm.decontamination import contamination_report
from tablewash.llm.jaccard import near_duplicate_classes
from tablewash.llm.language import fit_language_model
from tablewash.llm.licenses import BASE_NOTICES, scan_licenses
from tablewash.llm.pseudo_likelihood import fit_masked_word_model, score_documents
from tablewash.llm.quality import fit_quality_model
from tablewash.llm.tasks import add_scores
from tablewash.llm.top_k import quantize, top_inner_products
from tablewash.llm.toxicity import fit_toxicity_model
from tablewash.llm.vocabulary import count_words
from tablewash.sources.tables import read_table

# Embedding quantization scale, query sampling interval (one row in N), and neighbours returned per query.
EMBEDDING_SCALE = 256
QUERY_ONE_IN = 50
NEIGHBOURS = 5


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has too few partitions to use all cores."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism, "doc_id")
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def _predicted_label() -> Column:
    return (F.col("score") >= 0.5).cast("int").alias("predicted")


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked word model on all documents, and score how typical of the corpus each one is."""
    docs = _read_documents(spark, data_dir)
    word_counts = count_words(docs)
    return score_documents(
        docs, fit_masked_word_model(docs, counts=word_counts), word_counts
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the top five other embeddings by quantized inner product."""
    vector = quantize(F.col("embedding"), EMBEDDING_SCALE)
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_ONE_IN == 0), vectors, NEIGHBOURS
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for licences and report base phrase positions, all labels and the openness score."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES)
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_notices["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return encode_documents(_read_documents(spark, data_dir), with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_reused",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels of two thirds of the documents, and score all documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(3, 1)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return add_scores(docs, model).select(
        "doc_id", held_out, "score", _predicted_label(), "n_passages", "key_passage"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels of four fifths of the documents, and score all documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(5, 0)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return add_scores(docs, model).select(
        "doc_id", held_out, "score", _predicted_label(), "n_toxic_sentences"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return near_duplicate_classes(_read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents, and predict every document's language."""
    docs = _read_documents(spark, data_dir, "lang")
    held_out = _is_held_out(4, 2)
    model = fit_language_model(docs.filter(~held_out))
    return add_scores(docs, model).select("doc_id", held_out, "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains an exact or edited copy of a benchmark item, and which item matched."""
    return contamination_report(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
