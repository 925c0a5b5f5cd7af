"""Turn a documents table into training data: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes every
stage's result to the shared folder and reads it back for the next.  All stages but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from promolens.llm.decontamination import without_benchmark_documents
from promolens.llm.language import in_known_language, train_network
from promolens.llm.mixing import take_mix
from promolens.llm.near_duplicates import keep_one_of_each
from promolens.llm.storage import saved, table
from promolens.llm.tokens import default_tokenizer, read_tokens, write_tokens
from promolens.session import run_dir

#: Below this probability no language is ahead of the others.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that fit no language."""
    return in_known_language(docs, train_network(docs), LEAST_LANGUAGE_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return keep_one_of_each(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return without_benchmark_documents(docs, table(spark, folder, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its share of the mix."""
    return take_mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and list their documents; ``path`` names their folder."""
    path = run_dir(spark, "training_tokens")
    write_tokens(docs, path, default_tokenizer(), words_apart=True)
    return read_tokens(spark, path, with_ids=False).withColumn("path", F.lit(path))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("mixing", mix_to_targets),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
