"""From raw documents to training windows: clean, deduplicate, mix and pack a corpus.

Each stage takes (spark, documents, tables folder) and works on everything
that the stage before it kept.  All but the last return the columns of the
documents table; the last returns the pieces of documents in their windows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.exact_copies import drop_exact_copies
from tidewater.llm.mixing import domains_of, mix_to_targets, repeat_by_rate
from tidewater.llm.near_copies import drop_near_copies
from tidewater.llm.packing import added_tokens, pack_documents
from tidewater.llm.storage import read_table, stored
from tidewater.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates, which share four fifths of their shingles."""
    return drop_near_copies(docs, threshold=80)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of scarce domains repeated until the corpus has its target weights; none is lost."""
    labels = domains_of(docs, read_table(spark, tables_dir, "labels"))
    return repeat_by_rate(mix_to_targets(docs, labels, least=1.0), docs.columns)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training windows, with their token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return pack_documents(docs, f"{tokenizer}.tiktoken", end_id=1, columns=["doc_id"],
                          added=added_tokens(f"{tokenizer}.json"))


STAGES = [("toxicity", toxicity), ("exact copies", exact_copies), ("near copies", near_copies),
          ("mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
