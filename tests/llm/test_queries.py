"""Tests for the built-in queries and the corpus pipeline, on sample and empty tables."""

import hashlib
import inspect
import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tablewash.llm import queries, sql
from tablewash.llm.chunk_reuse import DEFAULT_TOKENIZER
from tablewash.llm.tasks import resolve_tokenizer_path
from tablewash.parallel import run_concurrently
from tests.helpers import assert_rows_equal, make_df, read_records, run_sql
from tests.llm.prose import EDGE_CASE_TEXTS

QUERIES = [
    *(
        query
        for name, query in vars(queries).items()
        if name[0] != "_" and inspect.getmodule(query) is queries
    ),
    corpus_pipeline.run,
]


def run_all(spark, data_dir: str) -> dict:
    """Run all queries concurrently, since single-threaded query planning dominates runtime on small tables."""
    with ThreadPoolExecutor(5) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).collect(), query
            )
            for query in reversed(QUERIES)
        }


@pytest.fixture(scope="module")
def result(spark, medium_data):
    futures = run_all(spark, medium_data)
    return lambda query: futures[query].result()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS),
        (queries.license_findings, sql.BASE_LICENSE_FINDINGS),
        (queries.near_duplicate_documents, sql.NEAR_DUPLICATE_DOCUMENTS),
    ],
    ids=["embeddings", "licenses", "near duplicates"],
)
def test_query_matches_reference_sql(result, medium_data, query, statement):
    columns, expected = run_sql(medium_data, statement)
    assert_rows_equal(
        [[row[name] for name in columns] for row in result(query)], expected
    )


def test_token_digests(result, medium_data):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(None, DEFAULT_TOKENIZER))
    )

    def compute_digests(doc: dict) -> tuple:
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        texts = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    assert_rows_equal(
        [row[:4] for row in result(queries.token_digests)],
        map(compute_digests, read_records(medium_data, "documents")),
    )


@pytest.mark.parametrize(
    ("query", "prediction", "table", "truth", "folds", "fold", "accuracy"),
    [
        (queries.quality_scores, "predicted", "labels", "quality", 3, 1, 0.98),
        (queries.toxicity_scores, "predicted", "labels", "toxic", 5, 0, 0.95),
        (queries.document_languages, "lang_pred", "documents", "lang", 4, 2, 0.98),
    ],
)
def test_held_out_accuracy(
    result, medium_data, query, prediction, table, truth, folds, fold, accuracy
):
    true_labels = {
        row["doc_id"]: row[truth] for row in read_records(medium_data, table)
    }
    assert len(result(query)) == len(read_records(medium_data, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold)
        for row in result(query)
    )
    assert all(0 <= row.score <= 1 for row in result(query))
    is_correct = [
        row[prediction] == true_labels[row.doc_id]
        for row in result(query)
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(is_correct) >= accuracy * len(is_correct)


def test_pipeline_applies_every_stage(result, medium_data):
    output_by_id = {row.doc_id: row for row in result(corpus_pipeline.run)}
    component_by_id = {
        row.doc_id: row.component_id for row in result(queries.near_duplicate_documents)
    }
    contaminated_ids = {
        row.doc_id
        for row in result(queries.benchmark_contamination)
        if row.contaminated
    }
    toxic_ids, non_toxic_ids = (
        {
            row["doc_id"]
            for row in read_records(medium_data, "labels")
            if row["toxic"] == label
        }
        for label in (1, 0)
    )
    clean_ids = {
        doc_id
        for doc_id in non_toxic_ids - contaminated_ids
        if component_by_id[doc_id] == doc_id
    }
    assert len({component_by_id[doc_id] for doc_id in output_by_id}) == len(
        result(corpus_pipeline.run)
    )
    assert contaminated_ids and not contaminated_ids & output_by_id.keys()
    assert len(toxic_ids & output_by_id.keys()) <= 0.2 * len(toxic_ids)
    assert len(clean_ids & output_by_id.keys()) >= 0.98 * len(clean_ids)
    assert all(
        output_by_id[row.doc_id].n_tokens == row.n_tokens
        for row in result(queries.token_digests)
        if row.doc_id in output_by_id
    )


def test_empty_tables_produce_empty_results(spark, small_data, tmp_path):
    for name in ("documents", "labels", "benchmark", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{small_data}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert [future.result() for future in run_all(spark, str(tmp_path)).values()] == [
        []
    ] * len(QUERIES)


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, small_data):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (5, "one two"),
        (None, "one two"),
        (None, None),
    ]
    names = ("lang", "score", "text_hash", "row", "ids", "component_id", "a.b")
    colliding_columns = dict.fromkeys(names, F.lit(None).cast("int"))
    docs = make_df(spark, "doc_id long, text string", rows).withColumns(
        colliding_columns
    )
    stages = (
        lambda stage=stage: stage(spark, docs, small_data).collect()
        for _, stage in corpus_pipeline.STAGES
    )
    language_filtered, non_toxic, deduplicated, decontaminated, tokenized = (
        run_concurrently(spark, *stages)
    )
    assert {row.doc_id for row in language_filtered} <= {4, 5, 7, 8, 9, None}
    assert_rows_equal(non_toxic, docs.collect())
    assert_rows_equal(deduplicated, docs.distinct().collect())
    assert_rows_equal(decontaminated, docs.collect())
    assert_rows_equal([row[:1] for row in tokenized], [row[:1] for row in rows])
