"""Queries that run each corpus operator with its standard settings over a full table in a data directory."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.llm.main_text import extract_main_text
from aulario.llm.minhash import MinHash
from aulario.llm.mixing import plan_mix
from aulario.llm.near_duplicates import find_near_duplicate_groups
from aulario.llm.neighbours import GraphIndex
from aulario.llm.pieces import encode_texts, load_piece_model
from aulario.llm.pseudonyms import pseudonymize
from aulario.llm.quality_rules import apply_quality_rules, fit_quality_forest
from aulario.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble, score_quality
from aulario.llm.substrings import remove_repeated_passages
from aulario.llm.text_statistics import COUNT_COLUMNS
from aulario.sources.landed import read_table

MIN_QUALITY_SCORE = 0.3
STANDARD_MIX = {"weights": (3, 1, 2), "budget_share": 1.5, "max_epochs": 2}
PSEUDONYM_KEY_OPTION = "spark.aulario.pseudonyms.secret"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, falling back to a publicly known key suitable only for testing."""
    key = spark.conf.get(PSEUDONYM_KEY_OPTION, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_OPTION} is unset, so anyone can undo the pseudonyms",
            stacklevel=2,
        )
    return key or "public key for trials"


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training; false for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def quality_classifier(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit a rule ensemble on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return fit_rule_ensemble(read_table(spark, data_dir, "documents"), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix of 150% of the corpus, with at most two epochs per source."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), **STANDARD_MIX)
    n_sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and its predicted label."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_classifier(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the fixed thresholds and the boosted-tree classifier."""
    documents = read_table(spark, data_dir, "documents")
    forest = fit_quality_forest(
        documents, read_table(spark, data_dir, "labels").where(~held_out())
    )
    return apply_quality_rules(documents, forest).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "probability"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 80% of their word bigrams."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document, returning word counts and the remaining text's hash."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose ID is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.where(F.col("vec_id") % 20 == 0), k=20
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode to the original text."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"), load_piece_model())
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trips")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize card, phone and other numbers, dates, email and IP addresses, and secrets in the documents."""
    return pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
