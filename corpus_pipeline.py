"""Build a training mix from raw documents: language ID, deduplication, decontamination and source mixing.

Each stage takes a Spark session, the previous stage's output, and the corpus table directory. Filter stages
preserve all input columns, regardless of name. Every stage processes texts without truncation, treats null
text as empty, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from starmill.llm.decontamination import Decontaminator
from starmill.llm.exact_dedup import drop_exact_duplicates
from starmill.llm.language import fit_language_model, filter_by_language_score
from starmill.llm.reports import read_table, standard_mix
from starmill.llm.simhash import SimHash
from starmill.llm.storage import write_table
from starmill.sources.scratch import create_scratch_folder, temporary_scratch


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or cannot be confidently assigned one of the corpus's language labels.

    Duplicate rows and rows with a null id or label are scored on their text like any other row.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by lowest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each SimHash cluster. Blank texts form one cluster."""
    return SimHash(shingle_words=4, max_distance=4).drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Rows with null or duplicate ids are each checked on their own text.
    """
    return Decontaminator(window_words=10).drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. The `epoch` column numbers a document's copies.

    A null source is treated as a separate source, and duplicate rows are sampled the same number of times.
    """
    return standard_mix().apply(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in `sf_dir`, materializing each stage's output as Parquet.

    After each write, the stage's intermediate tables and the previous stage's output are deleted. Scratch space
    therefore holds at most two versions of the corpus at a time, and only the mix once the run completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        with temporary_scratch():
            docs = write_table(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs
