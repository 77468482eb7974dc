"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written before the next stage reads it: a stopped run can go on from there, and
a lost executor never costs more than one stage.  All stages but the last keep
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.llm import line_dedup, mixing, packing, quality_rules, simhash
from dailypanel.llm.common import read_table, stored
from dailypanel.llm.queries import tokenizer_file

#: How often documents of small sources may be repeated.
MOST_REPEATS = 2.0


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines that an earlier document has; the character counts follow."""
    cleaned = line_dedup.dedup_in_batches(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs, shingle=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents of small sources, so that large ones don't dominate."""
    return mixing.mix_sources(docs, MOST_REPEATS).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every document in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
