"""The operators applied to the tables of a folder, one result row per document or piece.

Every job takes ``(spark, folder)``, reads whole tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskmill.llm import (
    chat, decontaminate, exact_dedup, near_dedup, packing, page_text, prefix_trie, pseudonyms, quality, resampling, secret_scan,
    token_store, toxicity,
)
from taskmill.llm.labels import held_out
from taskmill.session import fresh_dir

WORD_TOKENIZER, WORD_END = "word_bpe_49k.json", 2
BYTE_TOKENIZER, BYTE_END = "byte_bpe_50k.json", 0
BASE_SECRETS = ("assign", "access", "hex")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = "replace-with-a-secret-key") -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced, and their number."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, key)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as one example per reply and summarise what the examples hold."""
    return chat.conversation_digests(chat.reply_examples(turns))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document also stands in the benchmark, and in which items."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are linked by a similarity of 0.85 or more."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), threshold=85)


def _scored(scored: DataFrame, score: str, threshold: float) -> DataFrame:
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         F.col(score).alias("score"), (F.col(score) >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is; 0.7 and more counts as toxic."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return _scored(toxicity.score_toxicity(docs.select("doc_id", "text"), labels), "toxicity_score", 0.7)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well every document is written; 0.5 and more counts as good."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return _scored(quality.score_quality(docs.select("doc_id", "text"), labels), "quality_score", 0.5)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id shards and report every document as read back."""
    target = fresh_dir(spark, "tokens")
    token_store.write_shards(_table(spark, folder, "documents"), target, tokenizer_path(WORD_TOKENIZER), WORD_END)
    return token_store.read_documents(spark, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def _told(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """The places of passwords, keys and tokens in every document."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_SECRETS))
    return found.select("doc_id", *[count(k) for k in BASE_SECRETS], F.sha2(_told(base), 256).alias("base_sha256"),
                        _told(F.col("spans")).alias("spans"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence and place of every piece when all documents are packed into sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER), BYTE_END, capacity=2048)


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """Every shared beginning of ``conversations`` (``conv_id``, ``turns``), with the totals of its subtree."""
    paths = prefix_trie.prefix_paths(conversations)
    nodes = prefix_trie.trie_nodes(paths).join(prefix_trie.end_digests(paths), "node", "left")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def resampling_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles the benchmark, and the 5% drawn by that resemblance."""
    ranked = resampling.importance_ranks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=5, seed=42)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = page_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
