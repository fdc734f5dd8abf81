"""Queries that apply each operator to a full table, using the corpus build settings.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id,
url, html) and ``benchmark`` (item_id, text), each stored as ``<table>.parquet``.
"""

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.decontamination import flag_contamination
from cohortkit.llm.extraction import extract_main_text
from cohortkit.llm.frames import new_shared_path
from cohortkit.llm.language import fit_languages
from cohortkit.llm.licenses import scan_licenses
from cohortkit.llm.lines import apply_bitmaps, build_keep_bitmaps
from cohortkit.llm.packing import pack_pieces
from cohortkit.llm.quality import apply_quality_rules
from cohortkit.llm.similarity import similar_groups
from cohortkit.llm.tokens import tokenize_pieces
from cohortkit.llm.urls import SiteRule, classify_urls
from cohortkit.llm.warc import read_archives, write_archives
from cohortkit.sources.tables import load

SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their most restrictive terms and the notice positions."""
    return scan_licenses(load(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is ``held_out`` of training to measure accuracy."""
    docs = load(spark, data_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = fit_languages(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(load(spark, data_dir, "pages"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's training sequence, offset and token id checksum."""
    pieces = document_pieces(load(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("token_ids"), capacity=SEQUENCE_TOKENS)


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env var."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(
        docs, tokenizer_path, capacity=SEQUENCE_TOKENS, end_id=END_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and ``kept`` flag, using ``source`` as the host."""
    return apply_quality_rules(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "n_words_left",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.8."""
    return similar_groups(load(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or with different slot values."""
    return flag_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked by the site rules, falling back to the default blocklist."""
    return classify_urls(load(spark, data_dir, "pages"), SITE_RULES)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a digest of the remaining text."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def archived_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives to a new ``out_dir``, and list the records read back."""
    archive_dir = out_dir or new_shared_path(spark, "archives")
    write_archives(load(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def reference_sql(query_name: str) -> str:
    """Load the DuckDB SQL that defines a query's expected result independently of the operator."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
