"""Preprocess raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns and keep ``n_chars`` in sync with the text.
The first stage drops null and empty texts, and the second drops duplicate rows. Empty input
produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.llm import (
    documents,
    jobs,
    near_duplicates,
    packing,
    pii,
    quality,
    substrings,
)
from marketgraph.session import session_builder
from marketgraph.sources.folders import Location
from marketgraph.sources.scratch import temporary_work
from marketgraph.sources.tables import get_table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a language model trained on the trusted documents."""
    return quality.drop_low_quality(docs, jobs.load_trusted_ids(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact or near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 35 words or more, and drop documents with no words left."""
    return _transform_text(
        docs,
        lambda df: substrings.remove_duplicate_substrings(df).filter(
            "n_words > n_removed"
        ),
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII (addresses, numbers and secrets) with placeholders such as ``[EMAIL]``."""
    return _transform_text(docs, lambda df: pii.mask_pii(df, pii.train_tagger(df)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the chunks with their token IDs."""
    chunks = packing.pack(
        docs, jobs.resolve_tokenizer_path("word_bpe_49k.json"), jobs.END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory."""
    workspace = documents.Workspace(spark, "pipeline")
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_work():
            docs = workspace.finish(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the pipeline like :func:`run`, checkpointing each stage to ``output/<stage name>``.

    Checkpoints are committed atomically, so an interrupted run resumes at the first missing one.
    A checkpoint built from an input with a different path or size raises ``ValueError`` and is
    never overwritten.
    """
    output_dir = Location(spark, output)
    source = Location(spark, get_table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        target = output_dir / name
        fingerprint = f"{source.qualified()} ({source.size()} bytes)"
        if not target.exists():
            staging_dir = output_dir.fresh("_draft")
            with temporary_work():
                stage(spark, spark.read.parquet(source.path), sf_dir).write.parquet(
                    staging_dir.path
                )
            (staging_dir / "_origin").write_text(fingerprint)
            staging_dir.move_to(target)
        elif (
            not (target / "_origin").exists()
            or (target / "_origin").read_text() != fingerprint
        ):
            raise ValueError(
                f"{target.path} was not made from {fingerprint}; choose another output"
            )
        source = target
    return spark.read.parquet(source.path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder with the tables documents and labels")
    parser.add_argument(
        "output", help="folder for the table of each stage; reuse it to resume"
    )
    arguments = parser.parse_args(argv)
    run_with_checkpoints(
        session_builder("corpus-pipeline").getOrCreate(),
        arguments.tables,
        arguments.output,
    )


def _transform_text(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transform, nesting the other columns in a struct to avoid name collisions."""
    passthrough_columns = [docs[f"`{name}`"] for name in docs.columns if name != "text"]
    transformed = transform(
        docs.select("doc_id", "text", F.struct(*passthrough_columns).alias("others"))
    )
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.length("text").cast("bigint"),
    }
    columns = [
        updated_columns.get(name, F.col("others")[name]).alias(name)
        for name in docs.columns
    ]
    return transformed.select(*columns)


if __name__ == "__main__":
    main()
