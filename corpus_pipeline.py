"""A corpus pipeline: from raw documents to a mixed, tokenised training set.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitescout.llm import line_dedup, mixing, ngram_join, pieces, quality
from sitescout.session import run_folder

#: Near duplicates: a similarity of 0.8 or more on five-word shingles.
NEAR_DUPLICATES = ngram_join.Rule(words=5, percent=80)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    judged = quality.judge(docs, docs.columns, quality.language_references(docs))
    return judged.filter("result.kept").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep passages that repeat across documents once; documents left without text go."""
    cleaned = line_dedup.drop_repeated_chunks(docs)
    return cleaned.filter("removed_chunks = 0 OR text != ''").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return ngram_join.keep_first(docs, NEAR_DUPLICATES)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or sample documents until every source is near its target weight."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of every document of the mix."""
    return pieces.tokenize(docs, ["doc_id", "source"], pieces.read_model()).select("row.*", "result.*")


STAGES = [
    ("quality rules", drop_poor_texts),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("source mix", mix_sources),
    ("SentencePiece encoding", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stage's rows written before the next reads them."""
    folder = run_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
