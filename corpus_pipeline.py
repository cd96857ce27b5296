"""Five-stage pipeline that converts raw documents to token IDs. Each stage consumes the previous stage's output.

A stage takes the session, the documents and the input table directory. All but the last preserve their input
columns, including any extra ones, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planloom.llm.decontamination import drop_contaminated
from planloom.llm.documents import apply_preserving_columns
from planloom.llm.jobs import PIECE_MODEL, fit_quality_model
from planloom.llm.line_dedup import drop_repeated_lines
from planloom.llm.pieces import encode_documents
from planloom.llm.quality_classifier import score_quality
from planloom.llm.simhash import drop_near_duplicates
from planloom.llm.tables import read_table
from planloom.storage.scratch import Scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality classifier score of at least 0.5. Null and blank texts are dropped."""
    model = fit_quality_model(spark, docs, sf_dir)
    return apply_preserving_columns(
        docs, lambda df: score_quality(df, model).filter("predicted = 1")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars``. Keeps all rows; null text becomes empty."""
    cleaned = apply_preserving_columns(
        docs, lambda df: drop_repeated_lines(df).withColumn("text", F.col("kept_text"))
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece IDs and flag whether it round-trips. Null or empty text yields no tokens."""
    return encode_documents(docs, PIECE_MODEL).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "round_trip"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = scratch.replace(stage(spark, docs, sf_dir))
    return docs
