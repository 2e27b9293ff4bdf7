"""Predefined corpus queries. Each takes a session and a directory of Parquet tables, and processes its full table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from ballast.execution import materialize, repartition_small_scan
from ballast.llm.bpe import ByteLevelBpe, encode
from ballast.llm.context_tree import ContextTree
from ballast.llm.decontamination import find_contamination
from ballast.llm.embedding_duplicates import cluster_embeddings
from ballast.llm.near_duplicates import cluster_near_duplicates
from ballast.llm.nearest_neighbours import PermutationIndex
from ballast.llm.prefix_trie import PrefixTrie
from ballast.llm.quality import fit_quality, score_quality
from ballast.llm.sharding import assign_shards, rendezvous_shard
from ballast.llm.tables import select_keyed_texts
from ballast.llm.token_alignment import TokenizerPair, align_tokens, describe_groups
from ballast.llm.token_counts import UnigramVocabulary, count_tokens
from ballast.llm.token_links import count_links, link_support
from ballast.llm.url_filter import UrlRule, filter_urls
from ballast.llm.word_baseline import WordBaseline
from ballast.operators.joins import lookup

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
MIN_QUALITY = 0.3
SHARDS = 16
QUERY_ID_MODULUS = 20
BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Pass tokenizer_dir or set TOKENIZER_DIR to the folder of the vocabulary files"
        )
    return Path(directory, name)


def in_fold(id_column: str, num_folds: int, fold: int) -> Column:
    """Test whether a document is in ``fold``, assigned deterministically by the CRC-32 of its id as a string."""
    return (crc32(col(id_column).cast("string")) % num_folds).eqNullSafe(fold)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality classifier's training labels, holding out one of five folds."""
    return read_table(spark, data_dir, "labels").where(~in_fold("doc_id", 5, 0))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).select("doc_id", "text")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and connected component, linking same-label vectors with a cosine of at least 0.93."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), label_column="label"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching rule, falling back to a model trained on rule-matched URLs."""
    classified = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "reject_probability"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good with a rule ensemble fitted to the training labels."""
    documents = _read_documents(spark, data_dir)
    scored = score_quality(
        documents, fit_quality(documents, training_labels(spark, data_dir))
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        in_fold("doc_id", 5, 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    doc_stats = _read_documents(spark, data_dir).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    scaled_out_shard = rendezvous_shard(col("doc_id"), shards + 1)
    return assign_shards(doc_stats, "doc_id", shards, order_by="doc_id").withColumn(
        "grown_shard", scaled_out_shard
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using the highest-scoring unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file(SENTENCEPIECE_FILE, tokenizer_dir)
    )
    return count_tokens(_read_documents(spark, data_dir), vocabulary)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a context tree and a word baseline, both fit on 6 of 7 folds."""
    texts = select_keyed_texts(_read_documents(spark, data_dir), "doc_id", "text")
    held_out = in_fold("doc_id.doc_id", 7, 2)
    baseline = WordBaseline.fit(texts.where(~held_out))
    tree = ContextTree.fit(
        texts.where(~held_out), fold_case=True, to_score=texts.where(held_out)
    )
    base_scores = (
        baseline.score(texts)
        .withColumnRenamed("log10_probability", "base_score")
        .dropDuplicates(["doc_id"])
    )
    return lookup(tree.score(texts), base_scores, "doc_id").select(
        "doc_id.doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(baseline.tokens).cast("long").alias("train_tokens"),
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    tokenizer = ByteLevelBpe.from_file(tokenizer_file(BYTE_PAIR_FILE, tokenizer_dir))
    return with_digests(
        encode(_read_documents(spark, data_dir), tokenizer, round_trip=True)
    ).drop("ids")


def with_digests(encoded: DataFrame) -> DataFrame:
    """Add the token count and SHA-256 digests to encoded documents, dropping the decoded text."""
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a weighted Jaccard similarity of at least 0.8."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.where(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its member count, subtree totals and code points saved."""
    return PrefixTrie.of(
        read_table(spark, data_dir, "conversations")
    ).with_end_digests()


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two vocabularies and report the corpus frequency of the aligned pairs."""
    files = (
        tokenizer_file(name, tokenizer_dir)
        for name in (BYTE_PAIR_FILE, SENTENCEPIECE_FILE)
    )
    aligned = align_tokens(
        _read_documents(spark, data_dir), TokenizerPair.from_files(*files)
    )
    with_row_ids = aligned.selectExpr(
        "struct(doc_id, monotonically_increasing_id() AS row) AS doc_id", "alignment"
    )
    alignments = materialize(with_row_ids, "alignments", compression="zstd")
    support = link_support(
        alignments, materialize(count_links(alignments), "link-counts")
    )
    summary = describe_groups(alignments).join(support, "doc_id")
    return summary.select(
        "doc_id.doc_id",
        *"n_a n_b n_groups n_links n_best count_sum groups_sha256".split(),
    )
