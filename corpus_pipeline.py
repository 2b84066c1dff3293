"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the tables directory. Its result
is written to Parquet and read back, so a downstream failure does not recompute it. All stages but
the last return exactly the columns of the `documents` table. Empty input produces empty output at
every stage, and texts are never truncated to a maximum length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from logcellar.frames import materialize
from logcellar.llm import jobs
from logcellar.llm.columns import WORD
from logcellar.llm.mixing import MixTarget, mix_sources
from logcellar.llm.near_dedup import MinHashDeduplicator
from logcellar.llm.packing import pack_documents
from logcellar.llm.substring_dedup import remove_repeated_passages
from logcellar.llm.tables import read_table
from logcellar.llm.workspace import workspace

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

MIX_TARGET = MixTarget(budget=0.8, entropy=1.0, max_epochs=1.0)
"""Sample 80% of the tokens, balancing sources as far as possible without repeating documents."""


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`.

    Rows are scored independently and on text only, so nulls and duplicates pass through.
    """
    return jobs.build_toxicity_model(spark, sf_dir).drop_toxic(
        docs.select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents sharing 80% of their five-word shingles.

    Duplicate rows are kept once. Rows with a null id or no words are kept without being clustered.
    """
    return MinHashDeduplicator().keep_one_of_each(docs.select(DOCUMENT_COLUMNS))


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages, and drop documents that lose all their words.

    `n_chars` is recomputed for modified texts. Null and empty texts are kept, and duplicate rows
    get the same edits.
    """
    is_modified = col("removed_bytes") > 0
    return (
        remove_repeated_passages(docs.select(DOCUMENT_COLUMNS))
        .filter(~is_modified | col("text").rlike(WORD))
        .withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def mix_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match `MIX_TARGET`, downsampling large sources the most.

    Null is treated as a separate source, and rows with the same id are sampled together.
    """
    return mix_sources(docs.select(DOCUMENT_COLUMNS), MIX_TARGET).select(
        DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, treating null text as empty, and return the packed token id segments."""
    segments_df = pack_documents(docs, jobs.tokenizer_path(), jobs.EOS_TOKEN_ID)
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("source_mixing", mix_to_target),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the materialized final result."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with workspace(spark) as work:
        for _, stage in cleaning_stages:
            docs = work.store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
