"""From raw documents to token files: filter, deduplicate, decontaminate, mix, tokenize.

Every stage takes ``(spark, docs, base_dir)`` and works on all that the stage before kept. All
but the last return documents as they came; the last returns the index of the token files
that it wrote. ``run`` stores each stage's result before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.llm import decontaminate, mixing, quality_rules, simhash, token_files
from wharf.llm.words import table
from wharf.names import col
from wharf.session import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop what fails the quality rules of its host."""
    return quality_rules.drop_poor_documents(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.keep_first_of_each(docs, shingle=3, radius=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return decontaminate.drop_contaminated(docs, table(spark, base_dir, "benchmark").select("item_id", "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents so that large sources weigh less."""
    return mixing.mix(docs).select(*map(col, docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write token files and return where each document lies in them."""
    return token_files.tokenize_to_files(docs, token_files.word_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
