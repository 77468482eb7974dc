"""Jobs that apply the text operators to the tables of a folder.

Each takes (spark, data_dir) and returns a row for each document, or for each
piece or neighbour, with short digests in place of texts.  Tokenizer files are
looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.llm import (
    conversation_tree, license_scan, line_dedup, lm_scoring, mixing, packing, periodic_runs, personal_data, quality_rules,
    sharding, simhash, token_counts, vector_search,
)
from dailypanel.llm.common import read_table, stored

#: Documents over this many tokens need more than one context.
CONTEXT_TOKENS = 512
#: Sources are repeated this often at most: more epochs of the same text teach a model little.
MOST_REPEATS = 4.0


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, distance=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return license_scan.scan_licences(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document, plain or disguised."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mixture, a row for each time one is read."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, MOST_REPEATS).select("doc_id", "source", "epoch", "place")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document, by rules learned from the labelled ones."""
    judged = quality_rules.judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many an earlier document has, and a hash of the text that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_in_batches(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, along a curve through source, language and length."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), 16, ["source", "lang", "n_chars"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to a model learned from six sevenths of them; the others show how well it does."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2).withColumn("learn", ~F.col("held_out"))
    scored = lm_scoring.score_texts(docs.select("doc_id", "held_out", "learn", "text"), "learn")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.col("learned_tokens").alias("train_tokens"),
        F.col("word_score").alias("base_score"), "score",
    )


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """Runs of repeated phrases in each document of ``docs``, the strongest one, and digests of all runs and of the text without them.

    The strongest run repeats most often; of equal ones the earliest counts.
    """
    found = periodic_runs.with_runs(docs.select("doc_id", "text"))
    stronger = lambda run, best: best["length"].isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    best = F.aggregate(
        "runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"),
        lambda best, run: F.when(stronger(run, best), run).otherwise(best),
    )
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every different beginning of the conversations in ``turns``, and a digest of the ids of those that end there.

    ``conversations`` may name further ones, which have no turns.
    """
    sequences = stored(conversation_tree.turn_sequences(turns, conversations), "turn-sequences")
    nodes = conversation_tree.conversation_tree(sequences).join(conversation_tree.end_digests(sequences), "end_conv", "left")
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
