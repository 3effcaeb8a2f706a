"""Predefined corpus queries, each taking a SparkSession and a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from cardloom.llm.bpe import BytePairCodec
from cardloom.llm.frames import sanitize_text
from cardloom.llm.html_text import extract_text
from cardloom.llm.jaccard_join import jaccard_join
from cardloom.llm.line_dedup import dedup_lines
from cardloom.llm.mixing import plan_mix, assign_cyclic_weights
from cardloom.llm.pieces import SentencePieceCodec
from cardloom.llm.quality import assess_quality, fit_line_model
from cardloom.llm.secret_scan import BASE_RULES, find_secrets
from cardloom.llm.tables import read_documents, read_labels, read_pages
from cardloom.llm.token_counts import TokenCounter
from cardloom.llm.toxicity import fit_toxicity
from cardloom.llm.vocabularies import resolve_tokenizer_path

SOURCE_WEIGHTS = (1, 2, 3)
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PIECE_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
FOLDS = 5


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 1, 2, 3."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    deduplicated = dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest of base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those that exceed the context length."""
    counter = TokenCounter(resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    sizes = read_documents(spark, data_dir).select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        counter.count("text").alias("n_tokens"),
    )
    return sizes.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's BPE token ids and decoded text."""
    codec = BytePairCodec(resolve_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir))
    encoded = read_documents(spark, data_dir).withColumn(
        "coded", codec.round_trip("text")
    )
    return encoded.select("doc_id", *round_trip_digests(col("coded")))


def round_trip_digests(round_trip: Column) -> list[Column]:
    """Return columns for the token count and the checksums of the token ids and decoded text."""
    return [
        size(round_trip.ids).cast("long").alias("n_tokens"),
        sha2(array_join(round_trip.ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(round_trip.decoded, 256).alias("decoded_sha256"),
    ]


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids (with BOS and EOS) and decoded text."""
    codec = SentencePieceCodec(resolve_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir))
    round_trip = codec.round_trip("text", framed=True)
    return (
        read_documents(spark, data_dir)
        .withColumn("coded", round_trip)
        .selectExpr(
            "doc_id",
            "octet_length(coded.packed_ids) div 4 AS n_tokens",
            "sha2(coded.packed_ids, 256) AS ids_sha256",
            "sha2(coded.decoded, 256) AS decoded_sha256",
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    pages = read_pages(spark, data_dir).withColumn("page", extract_text("html"))
    return pages.select("page_id", "url", "page.title", "page.text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, content share, and whether it passes the quality filter."""
    docs = read_documents(spark, data_dir)
    model = fit_line_model(docs, read_labels(spark, data_dir))
    assessments = docs.select("doc_id", assess_quality("text", model).alias("verdict"))
    return assessments.select("doc_id", "verdict.*").drop("is_content")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links (Jaccard 0.8 on word 5-grams)."""
    return jaccard_join(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out one of five folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    model = fit_toxicity(docs, read_labels(spark, data_dir).where(~held_out))
    return docs.withColumn("toxicity", model.score("text")).select(
        "doc_id",
        held_out.alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "toxicity.evidence",
    )
