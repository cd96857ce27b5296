"""Jobs that run each corpus operator on its full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planloom.llm.chat import format_chats
from planloom.llm.decontamination import find_contamination
from planloom.llm.line_dedup import drop_repeated_lines
from planloom.llm.pieces import encode_documents
from planloom.llm.pii import detect_pii
from planloom.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from planloom.llm.quality_rules import apply_quality_rules
from planloom.llm.simhash import find_near_duplicate_groups
from planloom.llm.substring_dedup import remove_repeated_passages
from planloom.llm.tables import read_table
from planloom.llm.token_counts import count_tokens

# Files in TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

TOKEN_LIMIT = 512
# Selects the one third of documents whose labels are held out to evaluate the classifier.
HELD_OUT = "crc32(string(doc_id)) % 3 = 1"


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's emails, IP addresses, card numbers and phone numbers, and list all PII spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detect_pii(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def sentencepiece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document and check whether it round-trips losslessly."""
    encoded = encode_documents(read_table(spark, sf_dir, "documents"), PIECE_MODEL)
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def chat_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each logged conversation that is not a prefix of another, along with its training spans."""
    return format_chats(read_table(spark, sf_dir, "conversations"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the maximum sequence length."""
    counts = count_tokens(read_table(spark, sf_dir, "documents"), BYTE_TOKENIZER)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each document to the benchmark items for which it contains at least 80% of the 5-word shingles."""
    return find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> QualityModel:
    """Train the quality classifier on ``docs`` and their labels, excluding the held-out set."""
    return train_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(f"NOT {HELD_OUT}")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality and flag those held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_quality(docs, fit_quality_model(spark, docs, sf_dir))
    return scored.selectExpr("doc_id", f"{HELD_OUT} AS held_out", "score", "predicted")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in duplicate 35-word windows and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that are short, repetitive or mostly boilerplate from their source."""
    evaluated = apply_quality_rules(
        read_table(spark, sf_dir, "documents"), host="source"
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "depleted",
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents, count those dropped and hash the remaining text."""
    cleaned = drop_repeated_lines(
        read_table(spark, sf_dir, "documents"), min_chars=20, min_documents=3
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
