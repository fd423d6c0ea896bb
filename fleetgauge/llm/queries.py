"""Queries that apply the corpus operators to a folder of tables using default settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    substring_index,
)

from fleetgauge.llm import warc
from fleetgauge.llm.line_dedup import remove_duplicate_lines
from fleetgauge.llm.main_text import extract_main_text
from fleetgauge.llm.packing import chunk_documents, pack_sequences
from fleetgauge.llm.simhash import find_near_duplicate_groups
from fleetgauge.llm.suffix_tree import fit_suffix_tree
from fleetgauge.llm.token_files import read_token_files, write_token_files
from fleetgauge.llm.tokens import default_tokenizer_file
from fleetgauge.llm.top_k import quantise, top_k_inner_products
from fleetgauge.llm.toxicity import ToxicityModel, fit_toxicity
from fleetgauge.llm.winnowing import benchmark_overlap
from fleetgauge.sources.tables import table_path
from fleetgauge.storage import literal
from fleetgauge.workspace import new_scratch_folder

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3
LINE_SIMILARITY = 0.8
TOXICITY_THRESHOLD = 0.3
WINDOW_WORDS = 10
SEQUENCE_TOKENS = 2048


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test whether CRC-32 of doc_id as a string, mod `num_folds`, is `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    """Fit a toxicity model on the labels, holding out a quarter of the ids for testing."""
    return fit_toxicity(
        docs, read_corpus_table(spark, folder, "labels").filter(~_in_fold(2, 4))
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest doc_id in its near-duplicate group."""
    docs = read_corpus_table(spark, folder, "documents")
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)
    return groups.select("doc_id", fingerprint_hex, "component_id")


def archived_pages(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC archives, read them back and return each page's record metadata."""
    out_dir = out_dir or new_scratch_folder(spark).path
    warc.write_archives(read_corpus_table(spark, folder, "pages"), out_dir)
    records = warc.scan_archives(spark, literal(out_dir))
    return warc.resolve_revisits(
        records, payload_bytes=length("payload").cast("long")
    ).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def stored_token_ids(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write Simple-8b token files, read them back and return a summary of each document's ids."""
    out_dir = out_dir or new_scratch_folder(spark).path
    docs = read_corpus_table(spark, folder, "documents")
    write_token_files(docs, out_dir, default_tokenizer_file())
    return (
        read_token_files(spark, out_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with duplicate lines removed, along with counts of the removed lines."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return remove_duplicate_lines(docs, LINE_SIMILARITY, with_counts=True)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, prediction, contributing terms and holdout flag."""
    docs = read_corpus_table(spark, folder, "documents")
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = train_toxicity_model(spark, docs, folder).score(docs)
    return scores.select(
        "doc_id", _in_fold(2, 4).alias("held_out"), "score", predicted, "terms"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other vectors by inner product for every fiftieth vector.

    Embeddings are quantised in steps of 1/256.
    """
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    return top_k_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log10 probability under a suffix tree trained on 90% of the documents."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _in_fold(0, 10)
    model = fit_suffix_tree(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize matching items."""
    docs, benchmark_items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return benchmark_overlap(docs, benchmark_items, WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each web page, with markup and boilerplate removed."""
    return extract_main_text(read_corpus_table(spark, folder, "pages"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    docs = read_corpus_table(spark, folder, "documents")
    chunks = chunk_documents(docs, default_tokenizer_file(), SEQUENCE_TOKENS)
    return pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
