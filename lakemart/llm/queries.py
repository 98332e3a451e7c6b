"""The text operators as queries ``(spark, folder) -> DataFrame`` over the
``documents``, ``pages``, ``benchmark`` and ``embeddings`` tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import (
    decontamination,
    html_text,
    language_id,
    line_dedup,
    mixing,
    near_duplicates,
    quality_rules,
    secret_scan,
    token_alignment,
    token_files,
    trie_bpe,
    vector_clusters,
    winnowing,
)
from lakemart.llm.frames import documents, pages
from lakemart.session import new_run_folder
from lakemart.sources.inputs import table_path

END_OF_DOCUMENT = 1
MIX_WEIGHTS = [3, 1, 2]
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    return near_duplicates.near_duplicate_groups(documents(spark, folder),
                                                 shingle_words=3, max_bits=2)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return trie_bpe.digests(trie_bpe.encode_and_decode(
        documents(spark, folder), trie_bpe.tokenizer_path(WORD_TOKENIZER)))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to ORC files and check them as read back."""
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), path,
                                  trie_bpe.tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.take_documents(documents(spark, folder), MIX_WEIGHTS).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def _hex_hashes(hashes: str) -> Column:
    """32-bit hashes as eight hex digits each."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")


def winnowed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and their likeness."""
    return winnowing.compare_with_edited(documents(spark, folder)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        _hex_hashes("hashes").alias("fingerprint"),
        _hex_hashes("edited_hashes").alias("edited_fingerprint"), "near_edited", "near_next")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in each document, plain ones counted by kind."""
    return secret_scan.find_secrets(documents(spark, folder)).select(
        "doc_id", *(secret_scan.count_of("plain", kind).alias(f"n_{kind}")
                    for kind in ("assign", "access", "hex")),
        F.sha2(secret_scan.span_text("plain"), 256).alias("base_sha256"),
        secret_scan.span_text("spans").alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document. A quarter of the documents, chosen by
    their ids, is held out from learning."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    model = language_id.learn(docs.where("NOT held_out"))
    return language_id.predict_languages(docs, model, ["doc_id", "held_out"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures and whether it is kept."""
    return quality_rules.judge_quality(documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length in code points."""
    return html_text.extract_text(pages(spark, folder)).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without lines that repeat earlier ones."""
    return line_dedup.dedup_lines(documents(spark, folder).select("doc_id", "text"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How far the tokens of two tokenizers agree in each document."""
    path = new_run_folder(spark, "token-alignment")
    token_alignment.write_alignments(documents(spark, folder), path,
                                     trie_bpe.tokenizer_path(BYTE_TOKENIZER),
                                     trie_bpe.tokenizer_path(PIECE_TOKENIZER))
    return token_alignment.score_documents(spark, path)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document comes from the items of a benchmark."""
    return decontamination.report_contamination(
        documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster and its distance to the centroid."""
    return vector_clusters.with_inertia(*vector_clusters.cluster_vectors(
        spark.read.parquet(table_path(folder, "embeddings"))))
