"""From raw documents to training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps, with the
columns of ``docs``; the last one returns the place of every document in the token
files.  Between stages the documents are written to the shared folder and read
again, so a stage never repeats the work of those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pdforge.llm.decontaminate import find_passages
from pdforge.llm.mixing import mix_sources
from pdforge.llm.simhash import drop_near_duplicates
from pdforge.llm.token_files import read_documents, write_token_files
from pdforge.llm.toxicity import fit_toxicity, score_toxicity
from pdforge.sources.panel import read_table
from pdforge.sources.sinks import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity below one half."""
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
    return scored.where("toxicity < 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("passages") == 0).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mixture takes them."""
    return mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2.0)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of all documents; returns each document's place in them."""
    return read_documents(write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, from the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
