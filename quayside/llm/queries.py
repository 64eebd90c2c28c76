"""The corpus operators applied to the tables of a data folder.

Every function takes a session and the folder that holds the tables as
``<name>.parquet``, and returns its operator's full result on the whole table.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.llm import hard_negatives as mining
from quayside.llm import (decontamination, jaccard_join, language_id, license_scan, ngram_lm, packing, quality_rules,
                          sharding, substring_dedup, token_files, url_filter, vectors, whitening)
from quayside.session import work_dir

SHARDS = 24
SEQUENCE_TOKENS = 1024
TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
COMPONENTS = 32


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, start, end, edits."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every text under a bigram model of the corpus."""
    return ngram_lm.score_documents(_table(spark, folder, "documents"))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every text."""
    return license_scan.scan(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page's URL."""
    model = url_filter.train(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(_table(spark, folder, "pages"), model)


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every text; a quarter of the documents, by crc32(doc_id), teaches nothing."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    languages, table = language_id.train(documents.where(~held_out))
    return (language_id.identify(documents, languages, table)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more."""
    return sharding.assign_shards(_table(spark, folder, "documents"), SHARDS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 % or more."""
    return jaccard_join.similarity_components(_table(spark, folder, "documents"), words=3, percent=90)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into token sequences of power-of-two length."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_path(), SEQUENCE_TOKENS, with_ids=False)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every text and whether learned quality rules keep it."""
    return quality_rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of over 50 words that several documents hold, in every place."""
    return substring_dedup.repeated_passages(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 strongest components, each with variance 1; one row for each component."""
    known = vectors.usable(_table(spark, folder, "embeddings"))
    whole = known.select("vec_id", F.transform(vectors.scaled("embedding", 64), lambda x: x + 1_000_000).alias("vector"))
    model = whitening.fit(whole)
    if model is None:
        model = whitening.Model(0, np.empty(0), np.empty(0), np.empty((0, 0)), 0.0)
        return _components(whole.select("vec_id", F.lit(0).cast("bigint").alias("deviation"), F.array().cast("array<double>").alias("whitened")), model, 0.0)
    error = whitening.identity_error(whole, model, COMPONENTS)
    return _components(whitening.whiten(whole, model, COMPONENTS), model, error)


def _components(whitened: DataFrame, model: whitening.Model, error: float) -> DataFrame:
    shares = F.array(*[F.lit(float(e / model.variance)) for e in model.eigenvalues[:COMPONENTS]]).cast("array<double>")
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.rows).cast("bigint").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh row has its label moved on by one."""
    known = vectors.usable(_table(spark, folder, "embeddings").where("vec_id IS NOT NULL AND label IS NOT NULL"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = known.select(F.col("vec_id").alias("id"), label.alias("label"), vectors.scaled("embedding", 256).alias("vector"))
    return mining.mine(rows, rows.where(F.col("id") % 100 == 0))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token ids and read back: where each begins, its length and its checksum."""
    documents = _table(spark, folder, "documents")
    files = work_dir(spark, "token-files")
    token_files.write_ids(documents, tokenizer_path(WORD_TOKENIZER), files, end_id=2)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return token_files.read_ids(spark, files, kind).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
