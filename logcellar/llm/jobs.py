"""Jobs that run the corpus operators on a directory of tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from logcellar.llm.embedding_dedup import EmbeddingDeduplicator
from logcellar.llm.fingerprints import BottomKSketcher
from logcellar.llm.main_text import extract_main_text
from logcellar.llm.mixing import MixTarget, mix_sources
from logcellar.llm.near_dedup import MinHashDeduplicator
from logcellar.llm.packing import pack_documents
from logcellar.llm.pitman_yor import PitmanYor
from logcellar.llm.substring_dedup import remove_repeated_passages
from logcellar.llm.tables import read_table
from logcellar.llm.toxicity import ToxicityModel, train_toxicity
from logcellar.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

TRAINING_MIX = MixTarget(budget=1.25, entropy=0.999, max_epochs=2.0)

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def tokenizer_path(directory: str | None = None) -> str:
    """Return the tokenizer file's path in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def build_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a three-grade toxicity model (harmless, mild, severe) on the labelled documents."""
    labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return train_toxicity(
        read_table(spark, sf_dir, "documents"), labels, split_top_grade=True
    )


def temperature_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a training mix that balances the sources, with at most two epochs per source."""
    mix = mix_sources(read_table(spark, sf_dir, "documents"), TRAINING_MIX)
    return mix.select(
        "doc_id", "source", "n_tokens", "epoch", "block_order", "weight", "exponent"
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the chunks with checksums."""
    docs = read_table(spark, sf_dir, "documents")
    chunks = pack_documents(docs, tokenizer_path(), EOS_TOKEN_ID)
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def pitman_yor_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a language model trained on 6/7 of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    return PitmanYor().score(read_table(spark, sf_dir, "documents"), is_held_out)


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected severity, from 0 (harmless) to 2 (severe)."""
    scored = build_toxicity_model(spark, sf_dir).rate(
        read_table(spark, sf_dir, "documents")
    )
    return scored.select("doc_id", "expected_severity", "grade", "toxic")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL using the rules or models trained on rule-matched URLs."""
    return filter_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a bottom-k sketch of each document for estimating pairwise overlap."""
    sketches = BottomKSketcher().fingerprint(read_table(spark, sf_dir, "documents"))
    return sketches.select("doc_id", "sketch", "n_shingles")


def chunk_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every document, removing passages that already occur in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def minhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return MinHashDeduplicator(width=2).components(
        read_table(spark, sf_dir, "documents")
    )


def html_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return EmbeddingDeduplicator().components(read_table(spark, sf_dir, "embeddings"))


JOBS = (
    html_main_text,
    url_verdicts,
    toxicity_severity,
    pitman_yor_scores,
    document_fingerprints,
    minhash_components,
    embedding_components,
    chunk_dedup,
    temperature_mix,
    best_fit_packing,
)
