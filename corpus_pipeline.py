"""Turns a document collection into packed training sequences, stage by stage.

Toxic documents go, one document of each group of near copies stays, passages that
still repeat are removed, sources are mixed to their target weights in training
order, and the result is packed into windows of tokens. Each stage is written as
Parquet and read again by the next one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import stages
from marketlake.llm.storage import stored

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_copies", stages.drop_near_copies),
    ("repeated_passages", stages.drop_repeated_passages),
    ("source_mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
