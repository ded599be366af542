"""Convert raw documents to token ids: filter, deduplicate, pseudonymize, mix and tokenize.

    spark-submit --conf spark.checkpoint.dir=... --conf spark.aulario.pseudonyms.secret=... \\
        corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario import start_session
from aulario.llm.minhash import MinHash
from aulario.llm.mixing import mix_sources
from aulario.llm.near_duplicates import drop_near_duplicates
from aulario.llm.pieces import encode_texts, load_piece_model
from aulario.llm.pseudonyms import pseudonymize
from aulario.llm.queries import (
    MIN_QUALITY_SCORE,
    STANDARD_MIX,
    get_pseudonym_key,
    quality_classifier,
)
from aulario.llm.rule_ensemble import drop_low_quality
from aulario.sources.landed import read_table
from aulario.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the documents and labels in ``sf_dir``."""
    return drop_low_quality(docs, quality_classifier(spark, sf_dir), MIN_QUALITY_SCORE)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize the text and recompute ``n_chars``. Rows with null text keep their original count."""
    pseudonymized_df = pseudonymize(docs, get_pseudonym_key(spark))
    return pseudonymized_df.withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target."""
    return mix_sources(docs, **STANDARD_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its token ids."""
    return encode_texts(docs, load_piece_model()).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("pseudonyms", replace_personal_data),
    ("source_mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the result")
    arguments = parser.parse_args()
    run(start_session(), arguments.data_dir).write.parquet(arguments.output_dir)
