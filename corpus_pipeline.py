"""Five-stage pipeline that turns a raw corpus into a training mix.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages but the last preserve
their input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.decontamination import drop_contaminated, index_benchmark
from panelkit.llm.jobs import SOURCE_WEIGHTS, read_corpus_table
from panelkit.llm.language import drop_unidentified, train_language_model
from panelkit.llm.line_dedup import drop_repeated_lines
from panelkit.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from panelkit.llm.near_duplicates import drop_near_duplicates
from panelkit.storage import ScratchSpace, spool


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labeled documents and drop any it cannot identify, such as null or empty texts."""
    return drop_unidentified(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents that become empty, and recompute `n_chars`."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Texts without words never match and are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the `benchmark` table. Null texts are kept."""
    return drop_contaminated(
        docs, index_benchmark(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, numbered by `epoch`. Texts without words are excluded."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.spool(stage(spark, docs, sf_dir))
        return spool(last_stage(spark, docs, sf_dir))
