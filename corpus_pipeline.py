"""Preprocess raw documents into token ids for model training.

Each stage consumes the full output of the previous one. Stage output is written to Parquet and
read back, so losing an executor recomputes at most one stage. The data directory also contains the
``labels`` used to learn quality rules, and the ``benchmark`` that must not leak into training.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from driptide.llm import bpe, credentials, decontamination, jaccard, quality
from driptide.llm.documents import read
from driptide.session import get_session
from driptide.workspace import settle, temporary_scratch

TOKENIZER = "word_bpe_49k.json"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules."""
    rules = quality.learn_rules(
        docs, read(spark, sf_dir, "labels", "doc_id", "quality")
    )
    return quality.drop_low_quality(docs, rules)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    benchmark = read(spark, sf_dir, "benchmark", "item_id", "text")
    return decontamination.drop_contaminated(docs, benchmark)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` if present."""
    redacted = credentials.redact_credentials(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``token_ids`` and ``n_tokens``."""
    return bpe.encode(docs, TOKENIZER)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_redaction", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = settle(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with one <table>.parquet per input table"
    )
    parser.add_argument("output", help="a new Parquet folder")
    options = parser.parse_args()
    spark = get_session()
    with temporary_scratch(spark):
        run(spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
