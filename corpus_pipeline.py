"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages
except the last preserve their input columns. See each stage's operator in `lastleg.llm` for how it
handles nulls, empty texts, duplicate rows and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.llm.corpus import read_corpus
from lastleg.llm.decontamination import drop_contaminated
from lastleg.llm.identifiers import build_labelled_samples
from lastleg.llm.jaccard import drop_near_duplicates
from lastleg.llm.packing import pack_documents
from lastleg.llm.rules import drop_low_quality
from lastleg.llm.secrets import fit_randomness_model, masked
from lastleg.operators.lineage import written


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or outside their language's perplexity range."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Duplicate rows are
    kept once. Texts without words are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a `benchmark` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars` (null for null text). No rows are dropped."""
    model = fit_randomness_model(build_labelled_samples(docs))
    masked_docs = docs.withColumn("text", masked(F.col("text"), model))
    return masked_docs.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into sequences. Null and empty texts contribute no tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
