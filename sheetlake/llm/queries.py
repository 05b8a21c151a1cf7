"""The operators applied to whole tables of a folder.

Each function takes (spark, folder) and returns its result as a DataFrame. The
folder of the tokenizer files is the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.inputs import read_table
from sheetlake.llm import (
    collocations, mixing, neighbours, packing, personal_data, quality_classifier, quality_rules, repeated_text, simhash, token_files,
    url_filters, warc,
)
from sheetlake.llm.url_filters import UrlRule
from sheetlake.session import scratch_dir, stage

SOURCE_WEIGHTS = [5, 2, 1]
URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document, the probability that it is good, and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    measured = stage(
        docs.select("doc_id", quality_rules.measures(F.col("text")).alias("measures")), scratch_dir(spark, "quality")
    )
    model = quality_rules.fit_quality(measured)
    m = F.col("measures")
    failed = quality_rules.base_failed(m)
    good = model.probability(quality_rules.rule_votes(m))
    columns = [m[name].alias(name) for name in quality_rules.MEASURES[:5]]
    return measured.select(
        "doc_id", *columns, failed.alias("base_failed"), (~failed & (good >= 0.5)).alias("kept"), good.alias("quality")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    docs = read_table(spark, folder, "documents")
    mixed = mixing.mix(docs, mixing.cyclic_weights(docs, "source", SOURCE_WEIGHTS))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repetitions")).alias("taken"), "repetitions", "source"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_file())
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives, read back and assembled into captures."""
    archives = scratch_dir(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), archives, "2026-01-01T00:00:00Z")
    # Assembling reads the records several times, so they are parsed once.
    captures = warc.assemble_captures(stage(warc.read_records(spark, archives), scratch_dir(spark, "records")))
    stated = F.decode(F.element_at("metadata", 1)["payload"], "utf-8")
    page_id = F.regexp_extract(stated, r"page-id: (-?[0-9]+)", 1).try_cast("bigint")
    pages = stage(
        captures.select(
            page_id.alias("page_id"), "payload_bytes", "payload_digest", F.col("warc_type").alias("record_type"), "capture_id",
            F.col("refers_to").alias("original"),
        ),
        scratch_dir(spark, "captures"),
    )
    originals = pages.where("record_type = 'response'").groupBy(F.col("capture_id").alias("original")).agg(F.max("page_id").alias("refers_to"))
    return pages.join(originals, "original", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _span_text(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat(F.lit(f"{kind}:"), s["start"].cast("string"), F.lit(":"), s["end"].cast("string")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, by form and by learned context."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    patterns = personal_data.learn_patterns(docs)
    found = personal_data.find_personal_data(F.col("text"), patterns)
    located = docs.select(
        "doc_id", *[spans.alias(kind) for kind, (spans, _) in found.items()],
        *[more.alias(f"more_{kind}") for kind, (_, more) in found.items() if kind in patterns],
    )
    formed = F.concat(*found)
    every = {
        kind: F.array_sort(F.concat(kind, personal_data.outside(F.col(f"more_{kind}"), formed))) if kind in patterns else F.col(kind)
        for kind in found
    }
    base = F.concat(*[_span_text(kind, F.col(kind)) for kind in found])
    return located.select(
        "doc_id", *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in found],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*[_span_text(kind, spans) for kind, spans in every.items()]), ",").alias("spans"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of each document's ids in the token files."""
    files = scratch_dir(spark, "token-ids")
    token_files.write_token_files(read_table(spark, folder, "documents"), files, tokenizer_file())
    return token_files.read_token_files(spark, files).withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's learned quality score; a quarter of the labels is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = read_table(spark, folder, "labels").where(~held_out)
    weights = quality_classifier.train(docs, labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates it belongs to."""
    groups = simhash.group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to strings of 50 bytes that earlier documents have."""
    left = repeated_text.remove_repeated(read_table(spark, folder, "documents"))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than by chance."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def filtered_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by hand-written rules and those mined from them."""
    judged = url_filters.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "mined_rule")
