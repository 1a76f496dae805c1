"""Stages of the corpus pipeline. Each takes (spark, docs, folder) and returns a DataFrame.

All but the last return the columns that docs has.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import mixing, packing, passages, simhash, storage, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a scorer trained on the folder's labels finds harmless."""
    scorer = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.without_toxic(docs, scorer, least=0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id."""
    return simhash.first_of_each(docs, length=3, bits=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 35 or more words that occur elsewhere too.

    A document that loses words gets the others joined by single spaces, which may be none. All others stay as they are.
    """
    return passages.cleaned(docs, 35)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in training order, each as often as its source's target asks for."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces (doc_id, start, length, doc_tokens, ids) with their sequence of at most 2048 tokens and offset in it.

    ids is little-endian unsigned 16-bit. Sequences follow the training order, which docs has in its files, in eight eras.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, tokenizer, 2048, 1, id_bytes=2, era=packing.eras_of(docs, 8))
    return packing.pack(storage.stored(pieces, compression="zstd"), 2048, era="era").drop("era")
