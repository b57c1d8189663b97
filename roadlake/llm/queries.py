"""The corpus operators over a folder of tables.

Each function takes (spark, tables_dir) and returns one row for each row of its
table, or for each finding. The tables are ``documents`` (doc_id, text, lang,
source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.lake import new_workspace
from roadlake.llm import decontamination, exact_dedup, language, mixing, simhash, token_counts, token_files, toxicity
from roadlake.llm.ranked_search import search
from roadlake.llm.repeated_passages import remove_repeats
from roadlake.llm.staging import staged
from roadlake.llm.url_rules import judge_urls
from roadlake.llm.whitening import whiten
from roadlake.plans.tables import load_table

#: The id that ends each document in the token files.
END_ID = 2


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents hold, with the passage's place and alignment score."""
    documents, benchmark = (load_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(documents, benchmark)


def encode_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) read back from the token files of ``docs``."""
    path = new_workspace(spark, "tokens")
    token_files.write_tokens(docs, tokenizer_file("byte_bpe_50k.json"), path, END_ID)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids stand in the token files, with their checksum."""
    return encode_documents(spark, load_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block or allow for each page's address, and the listed or mined rule behind it."""
    return judge_urls(load_table(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document."""
    held_out = language.in_fold(F.col("doc_id"), language.FOLDS, 0).alias("held_out")
    return language.identify_languages(load_table(spark, tables_dir, "documents")).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document, and its source's target."""
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.mix_sources(load_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", taken, "source"
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(load_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near duplicates."""
    return simhash.near_duplicates(load_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length."""
    return token_counts.count_tokens(load_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is toxic, and the decision at the default threshold."""
    documents, labels = (load_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return toxicity.score_toxicity(documents, labels).select(
        "doc_id",
        language.in_fold(F.col("doc_id"), toxicity.FOLDS, toxicity.HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, ranked by their shared terms."""
    documents, benchmark = (load_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return search(documents, benchmark)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a checksum of what remains without it."""
    return staged(remove_repeats(load_table(spark, tables_dir, "documents")).drop("kept"), "removed-repeats")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding in the four directions in which embeddings vary most, scaled to unit variance."""
    return whiten(load_table(spark, tables_dir, "embeddings"))
