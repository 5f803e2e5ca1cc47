"""Jobs that apply each corpus operator to a full input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.llm.articles import extract_articles
from lastleg.llm.convnet import fit_quality_model, score_quality
from lastleg.llm.corpus import is_held_out, read_corpus
from lastleg.llm.decontamination import find_contamination
from lastleg.llm.identifiers import build_labelled_samples
from lastleg.llm.jaccard import SimilarityConfig, find_duplicate_groups
from lastleg.llm.languages import fit_language_model, identify_languages
from lastleg.llm.packing import pack_documents
from lastleg.llm.privacy import ENTITY_DETECTORS, sanitise
from lastleg.llm.rules import evaluate_quality
from lastleg.llm.secrets import SECRET_DETECTORS, fit_randomness_model, scan_secrets
from lastleg.llm.spans import span_summary
from lastleg.llm.urls import apply_url_rules
from lastleg.operators.joins import lookup
from lastleg.operators.small import create_literal_df

# Default URL rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def url_filter(
    spark: SparkSession, data_dir: str, rules: str | None = None
) -> DataFrame:
    """Mark each page's URL as allowed or blocked and report the matching rule.

    `rules` is the path to a Parquet table of `host`, `path` and `verdict` that replaces the default
    rules. URLs that match no rule are allowed.
    """
    default_rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    active_rules = spark.read.parquet(rules) if rules else default_rules
    return apply_url_rules(read_corpus(spark, data_dir, "pages"), active_rules)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text, removing menus, adverts, comments and markup."""
    return extract_articles(read_corpus(spark, data_dir, "pages"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mixture from its text alone.

    A quarter of the documents are `held_out` from training to evaluate accuracy.
    """
    docs = read_corpus(spark, data_dir, "documents")
    held_out = is_held_out(folds=4, fold=2)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each document is long and varied enough, and typical of its language."""
    return evaluate_quality(read_corpus(spark, data_dir, "documents"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict each document's probability of good quality.

    A third of the documents are `held_out` from training to evaluate accuracy.
    """
    docs = read_corpus(spark, data_dir, "documents")
    held_out = is_held_out(folds=3, fold=1)
    labels = read_corpus(spark, data_dir, "labels").where(~held_out)
    model = fit_quality_model(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def jaccard_join(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, min_percent: int = 85
) -> DataFrame:
    """Group exact and near-duplicate documents, identifying each group by its smallest id."""
    docs = read_corpus(spark, data_dir, "documents")
    return find_duplicate_groups(docs, SimilarityConfig(shingle_words, min_percent))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, which would inflate a model's benchmark scores."""
    docs = read_corpus(spark, data_dir, "documents")
    matches = find_contamination(docs, read_corpus(spark, data_dir, "benchmark"))
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("min_edits"),
    )
    return lookup(docs.select("doc_id"), matches_by_doc, ["doc_id"]).select(
        "doc_id",
        F.col("min_edits").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "min_edits",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate passwords, keys and other random-looking tokens in each document.

    The result has only counts and positions, so it is safe to share with whoever revokes them.
    """
    docs = read_corpus(spark, data_dir, "documents")
    detections = scan_secrets(docs, fit_randomness_model(build_labelled_samples(docs)))
    return detections.select("doc_id", *span_summary(F.col("spans"), SECRET_DETECTORS))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate personal data (PII), and terms from which it could be inferred, in each document."""
    detections = sanitise(read_corpus(spark, data_dir, "documents"))
    return detections.select("doc_id", *span_summary(F.col("spans"), ENTITY_DETECTORS))


def sequence_packing(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Assign each document a position in training sequences of 512 to 8,192 tokens.

    Padding overhead is low, and documents that fit in a sequence are never split. `vocabulary` is
    the path to a tiktoken rank file and defaults to the one in `$TOKENIZER_DIR`.
    """
    return pack_documents(
        read_corpus(spark, data_dir, "documents"), vocabulary_path=vocabulary
    )
