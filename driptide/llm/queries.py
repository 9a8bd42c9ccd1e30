"""Queries that run each text operator on a data directory and report digests instead of full text."""

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from driptide.llm import (
    bpe,
    chat,
    credentials,
    decontamination,
    jaccard,
    quality,
    sharding,
    substrings,
    token_counts,
    warc,
)
from driptide.llm.documents import read
from driptide.llm.tasks import Columns, repartition_for_parallelism, map_column_batches
from driptide.workspace import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
_N_SHARDS = 16
_CONTEXT_LENGTH = 1024


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Merge conversations into prefix trees, read them back, and report lengths and digests."""
    trees = chat.build_prefix_trees(turns, BYTE_TOKENIZER)
    transcript = (
        r"concat_ws('', transform(turns, t -> concat(t.role, '\n', t.text, '\n')))"
    )
    return chat.read_conversations(trees, BYTE_TOKENIZER).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({transcript}, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in an earlier document, and report word counts and a text digest."""
    normalized_text = r"trim(regexp_replace(coalesce(text, ''), r'[\x20\x09-\x0D]{2,}|[\x09-\x0D]', ' '))"
    return substrings.remove_repeated_spans(
        _read_texts(spark, data_dir), width=13
    ).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def credential_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans and its match count for each strong detector.

    An assignment's span runs from its name to the end of its value.
    """
    detectors = [
        d._replace(whole_match=d.kind == "assign") for d in credentials.DETECTORS
    ]
    strong_kinds = [detector.kind for detector in credentials.STRONG_DETECTORS]

    def filter_findings(*kinds: str):
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings):
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return credentials.find_credentials(_read_texts(spark, data_dir), detectors).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_findings(*strong_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot with 16 shards, and its shard after scaling to 17."""
    sizes = _read_texts(spark, data_dir).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    shard_after_resize = sharding.shard_for_key(col("doc_id"), _N_SHARDS + 1)
    return sharding.assign_shards(sizes, _N_SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.9."""
    components = jaccard.similarity_components(
        _read_texts(spark, data_dir), width=3, threshold=0.9
    )
    return components.drop("text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report digests of each document's token ids and of the text decoded from them."""
    decoder = bpe.broadcast_decoder(spark, WORD_TOKENIZER)

    def compute_digests(
        doc_ids: pa.Array, token_ids: pa.ListArray, n_tokens: pa.Array
    ) -> Iterator[Columns]:
        token_digests = [
            sha256(row.values.to_numpy().astype("<u4")).hexdigest() for row in token_ids
        ]
        text_digests = [
            sha256(text.as_buffer()).hexdigest() for text in decoder().decode(token_ids)
        ]
        yield doc_ids, n_tokens, token_digests, text_digests

    encoded = bpe.encode(
        repartition_for_parallelism(_read_texts(spark, data_dir)),
        WORD_TOKENIZER,
        keep_text=False,
    )
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_column_batches(encoded, compute_digests, schema)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by word 10-grams from benchmark items."""
    benchmark = read(spark, data_dir, "benchmark", "item_id", "text")
    return decontamination.mark_contamination(
        _read_texts(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a 1024-token context."""
    texts = repartition_for_parallelism(_read_texts(spark, data_dir))
    with_byte_counts = texts.selectExpr(
        "*", "coalesce(octet_length(text), 0L) AS n_bytes"
    )
    with_token_counts = token_counts.count_tokens(
        with_byte_counts, BYTE_TOKENIZER, keep_text=False
    )
    return with_token_counts.withColumn("over_limit", col("n_tokens") > _CONTEXT_LENGTH)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to new WARC files and read their records back through the merged index."""
    archive_dir = scratch_folder(spark, "warc")
    warc.write_archives(
        read(spark, data_dir, "pages", "page_id", "url", "html"), archive_dir
    )
    records = warc.read_records(warc.read_index(spark, archive_dir), archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and the results of the fixed and learned quality rules."""
    texts = _read_texts(spark, data_dir)
    rules = quality.learn_rules(
        texts, read(spark, data_dir, "labels", "doc_id", "quality")
    )
    return quality.apply_quality_rules(
        quality.text_statistics(texts, keep_text=False), rules
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents", "doc_id", "text")
