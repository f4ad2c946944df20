"""Turn the document table into token ids for training.

``STAGES`` lists the steps in order.  Each is a function of the session, the
documents that the step before it kept, and the folder of the source tables; all
but the last return the columns of ``documents``.  ``run`` applies them, writing
each result to the shared folder before the next step reads it.

    spark-submit --py-files encore.zip corpus_pipeline.py <tables> <output>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from encore.llm.decontamination import drop_contaminated
from encore.llm.line_dedup import dedup_lines
from encore.llm.near_duplicates import keep_one_each
from encore.llm.tokenization import encode_documents, word_automaton
from encore.llm.toxicity import drop_toxic
from encore.session import fresh_location
from encore.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that resemble those labelled toxic."""
    return drop_toxic(docs, read_table(spark, source_dir, "labels").select("doc_id", "toxic"))


def remove_common_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take lines found in ten or more documents out of all texts."""
    return dedup_lines(docs).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_each(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark question."""
    return drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``doc_id, lang, source, tokens``: the token ids of every remaining text."""
    return encode_documents(docs, word_automaton()).select("doc_id", "lang", "source", "tokens")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        path = fresh_location(spark, f"corpus-{name}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
