"""The operators applied to the tables of a folder. Each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import centroids, inner_products, languages, lines, mixing, packing, passages, phrases, simhash, storage, token_counts, token_files, toxicity, vector_copies
from marketlake.llm.vectors import whole_vectors

END_ID = 1


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    return token_counts.count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), _tokenizer("byte_bpe_50k.json"), limit=1024)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and reads them back, with a checksum of each document's ids."""
    path = storage.shared_folder(spark)
    token_files.write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, _tokenizer("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into pieces and packed into windows of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.token_pieces(spark.read.parquet(f"{folder}/documents.parquet"), _tokenizer("word_bpe_49k.json"), 2048, END_ID)
    digests = storage.stored(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
    return packing.pack(digests, 2048)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the default mix takes, in training order."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = storage.stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    plan = mixing.planned(sizes, size="size")
    return plan.select("doc.doc_id", "size", "source_size", "target", "taken", F.get("copies", F.lit(0))["position"].alias("position")).orderBy("position", "doc_id")


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word runs differ in at most three bits."""
    found = simhash.near_copies(spark.read.parquet(f"{folder}/documents.parquet"), length=3, bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_copies_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return vector_copies.near_copies(spark.read.parquet(f"{folder}/embeddings.parquet"), cosine=0.95)


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding, in steps of 1/1024 of a component."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    vectors = vectors.select("id", F.transform("v", lambda x: F.floor(1024 * x).cast("double")).alias("v"))
    return inner_products.top_products(vectors.where(F.col("id") % 100 == 0), vectors, k=10)


def _share(parts: int) -> Column:
    """A fixed part of the documents, for training without the others."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents with a machine that was trained without a third of the labels."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scorer = toxicity.train(docs, labels.where(_share(3) != 1))
    return toxicity.score_texts(docs, scorer).select("doc_id", (_share(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of all documents, learned without a quarter of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = languages.train(docs.where(_share(4) != 2))
    return languages.main_languages(docs, model).select("doc_id", (_share(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score", "languages")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 35 or more words that occur elsewhere too, with a checksum of what is kept."""
    kept = passages.without_repeats(spark.read.parquet(f"{folder}/documents.parquet"), 35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines of 10 or more characters that an earlier document holds, with a checksum of what is kept."""
    kept = lines.without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"), 10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def clusters_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the 64-dimensional embeddings after five rounds, in steps of 1/256 of a component."""
    vectors = centroids.whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), size=64, scale=256)
    return centroids.clusters(vectors, count=40, rounds=5, seed=2).withColumnRenamed("id", "vec_id")


def phrases_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language that occur ten times or more."""
    return phrases.phrases(spark.read.parquet(f"{folder}/documents.parquet"), least=10, most=2000, within=50)
