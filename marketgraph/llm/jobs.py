"""Predefined corpus jobs, each taking a Spark session and a directory of input tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.llm import (
    documents,
    hamming_search,
    licences,
    near_duplicates,
    packing,
    pii,
    quality,
    sentence_pieces,
    substrings,
    vectors,
    warc,
)
from marketgraph.llm.permutation_index import PermutationIndex
from marketgraph.sources.scratch import allocate_scratch_dir
from marketgraph.sources.tables import get_table_path

END_OF_DOCUMENT = 2


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids of documents that are labelled high quality and not labelled toxic."""
    is_trusted = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    return read(spark, data_dir, "labels").filter(is_trusted).select("doc_id")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return near_duplicates.duplicate_classes(read(spark, data_dir, "documents")).drop(
        "doc_key"
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, read them back, and return payload metadata with revisits resolved."""
    archive_dir = archive_dir or allocate_scratch_dir(spark, "archive").path
    warc.write_archive(read(spark, data_dir, "pages"), archive_dir)
    size = F.length("payload").cast("bigint").alias("size")
    records = (
        warc.read_archive(spark, archive_dir)
        .select("*", size)
        .drop("payload", "url", "file")
    )
    archive_index = documents.Workspace(spark, "archive-index").save(records)
    return warc.resolve_revisits(archive_index, "page_id", "size").select(
        "page_id",
        F.coalesce("size", "original.size").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "segments",
        "problem",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces = packing.pack(
        read(spark, data_dir, "documents"), tokenizer_path, END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 20th embedding by sign-bit Hamming distance."""
    codes = vectors.sign_codes(read(spark, data_dir, "embeddings"))
    return hamming_search.nearest_codes(codes, codes.filter(F.col("vec_id") % 20 == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and pass flag, using a model trained on trusted documents."""
    docs = read(spark, data_dir, "documents")
    return quality.classify(docs, load_trusted_ids(spark, data_dir)).drop("doc_key")


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text, and the byte length spanned."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    encoded = sentence_pieces.encode(_texts(spark, data_dir), model_path, decoded=True)
    spanned_bytes = F.try_element_at("byte_ends", F.lit(-2)) - F.get("byte_starts", 0)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.zeroifnull(spanned_bytes).cast("bigint").alias("spanned_bytes"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and their most restrictive terms."""
    return licences.scan_licences(read(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: pattern match counts and digest, and all pattern and tagger spans."""
    docs = _texts(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return pii.detect_pii(docs, pii.train_tagger(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*pii.PATTERNS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 5 approximate nearest neighbours of every 50th embedding by cosine similarity."""
    embeddings = read(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 50 == 0)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 35-word passages and return each document's word counts and remaining-text digest."""
    cleaned = substrings.remove_duplicate_substrings(_texts(spark, data_dir))
    single_spaced = F.trim(
        F.regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    digest = F.sha2(single_spaced, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")
