"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the output of the previous one. `sf_dir` is the data directory containing the
`documents` table, plus the `labels` and `benchmark` tables required by two of the stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from fleetgauge.llm import queries
from fleetgauge.llm.line_dedup import remove_duplicate_lines
from fleetgauge.llm.packing import chunk_documents, pack_sequences
from fleetgauge.llm.simhash import drop_near_duplicates
from fleetgauge.llm.tokens import default_tokenizer_file
from fleetgauge.llm.winnowing import drop_contaminated
from fleetgauge.sinks.datasets import write_dataset
from fleetgauge.workspace import new_scratch_folder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are treated as non-toxic."""
    return queries.train_toxicity_model(spark, docs, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute n_chars.

    No rows are dropped. A text with all its lines removed becomes empty; null text stays null.
    """
    deduplicated = remove_duplicate_lines(docs, queries.LINE_SIMILARITY)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Null and empty texts form one group, and identical rows are deduplicated.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, queries.WINDOW_WORDS)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a training sequence.

    Null or empty text yields only the EOS token. `packing.assemble_sequences` concatenates the chunks.
    """
    chunks = chunk_documents(docs, default_tokenizer_file(), queries.SEQUENCE_TOKENS)
    return pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, writing each result as Parquet for the next to read.

    Results remain in the shared directory until the application ends. Empty input gives empty output.
    """
    scratch_dir = new_scratch_folder(spark).path
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_dataset(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
