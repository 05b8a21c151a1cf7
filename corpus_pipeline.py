"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns what the next one reads. All
but the last return documents with the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.inputs import read_table
from sheetlake.llm import mixing, packing, personal_data, quality_rules, simhash
from sheetlake.llm.queries import SOURCE_WEIGHTS, tokenizer_file
from sheetlake.session import scratch_dir, stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are probably bad."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_each(docs, words_each=4, radius=4)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    redacted = personal_data.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else redacted


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target shares."""
    return mixing.repeat_rows(docs, mixing.cyclic_weights(docs, "source", SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents, cut and placed into training sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    written = scratch_dir(spark, "corpus")
    for number, (_, step) in enumerate(STAGES):
        docs = stage(step(spark, docs, folder), f"{written}/{number}")
    return docs
