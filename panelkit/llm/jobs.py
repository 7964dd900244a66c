"""Corpus jobs. Each applies one operator to full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.capture_index import build_capture_index
from panelkit.llm.decontamination import (
    contamination_report,
    find_leaks,
    index_benchmark,
)
from panelkit.llm.impact_search import to_fixed_point, top_inner_products
from panelkit.llm.language import identify_languages, train_language_model
from panelkit.llm.line_dedup import LineMinHash, dedup_lines
from panelkit.llm.mixing import plan_mix, assign_cyclic_weights
from panelkit.llm.near_duplicates import near_duplicate_groups
from panelkit.llm.toxicity import score_toxicity, train_toxicity_model
from panelkit.llm.warc import read_archives, write_archives
from panelkit.storage import new_checkpoint_path, spool

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_ID_STEP = 100


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    predictions = identify_languages(
        documents, train_language_model(documents.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times to sample each document for a mix 1.5 times the size of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top 10 inner-product neighbors of each vector whose id is a multiple of 100."""
    vectors = spool(to_fixed_point(read_corpus_table(spark, data_dir, "embeddings")))
    return top_inner_products(
        vectors, vectors.where(F.col("vec_id") % QUERY_ID_STEP == 0)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the documents and their labels from training."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = in_fold(0, 5)
    scores = score_toxicity(
        documents,
        train_toxicity_model(documents.where(~is_held_out), labels.where(~is_held_out)),
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, read them back, and index the captures by URL and timestamp."""
    manifest = write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        out_dir or new_checkpoint_path(spark, "warc"),
    )
    return build_capture_index(read_archives(manifest)).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "timestamp", "position", "capture_no", "n_captures"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(
        documents, find_leaks(documents, index_benchmark(benchmark))
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, minhash: LineMinHash = LineMinHash()
) -> DataFrame:
    """Return every document with exact and near-duplicates of earlier lines in the corpus removed."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"), minhash)
