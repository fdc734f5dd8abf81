"""From raw documents to packed training sequences, in five stages.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet and read
back, so executor loss recomputes only part of one stage and an interrupted run can resume.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.decontamination import find_benchmark_matches
from cohortkit.llm.frames import unpack_row, materialize, pack_row
from cohortkit.llm.lines import apply_bitmaps, build_keep_bitmaps
from cohortkit.llm.packing import pack_pieces
from cohortkit.llm.quality import apply_quality_rules
from cohortkit.llm.queries import SEQUENCE_TOKENS, document_pieces
from cohortkit.llm.similarity import similar_groups
from cohortkit.session import build_session
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import load


def keep_quality_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or boilerplate-heavy documents.

    Null and empty texts count as short.
    """
    evaluated_df = apply_quality_rules(
        docs.select("doc_id", "text", "source", pack_row(docs))
    )
    return _with_updated_text(evaluated_df.filter("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each frequent line in only one document, and drop documents left blank as a result.

    A null text becomes an empty string and is retained, since no lines were removed from it.
    """
    cleaned_df = apply_bitmaps(
        docs.select("doc_id", "text", pack_row(docs)), build_keep_bitmaps(docs)
    )
    return _with_updated_text(
        cleaned_df.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the smallest doc_id in each group of near-duplicates.

    Rows with no words or a null doc_id are never treated as duplicates. Ties on doc_id are
    broken by keeping the row whose text sorts first.
    """
    groups_df = (
        similar_groups(docs)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates_df = materialize(
        groups_df.filter("doc_id != component_id OR count > 1"), "surplus-documents"
    )
    packed_df = docs.select("doc_id", pack_row(docs))
    deduplicated_df = packed_df.join(duplicates_df, "doc_id", "anti")
    tied_ids_df = duplicates_df.filter("doc_id = component_id")
    if not tied_ids_df.isEmpty():
        first_row = F.min_by("row", F.coalesce("row.text", F.lit(""))).alias("row")
        deduplicated_df = deduplicated_df.union(
            packed_df.join(tied_ids_df, "doc_id", "semi")
            .groupBy("doc_id")
            .agg(first_row)
        )
    return unpack_row(deduplicated_df, {})


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop only the documents that contain an item from the benchmark table in ``sf_dir``."""
    contaminated_ids_df = find_benchmark_matches(
        docs, load(spark, sf_dir, "benchmark")
    ).select("doc_id")
    return unpack_row(
        docs.select("doc_id", pack_row(docs)).join(
            contaminated_ids_df, "doc_id", "anti"
        ),
        {},
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each piece with its token IDs and position in a sequence."""
    return pack_pieces(document_pieces(docs), capacity=SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_quality_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage's table is written to ``out_dir``, which defaults to a new folder under the shared
    directory. Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    output = OutputFolder.for_job(spark, out_dir, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (
            output.read(name)
            if output.current(name)
            else output.table(name, stage(spark, docs, sf_dir))
        )
    return docs


def _with_updated_text(rows: DataFrame) -> DataFrame:
    return unpack_row(
        rows, {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of the tables documents and benchmark"
    )
    parser.add_argument("out_dir", help="the folder for the stages' tables")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.out_dir)
