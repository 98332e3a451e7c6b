"""The training-corpus pipeline: raw documents to token ids.

Each stage takes the documents that the one before it kept, as a table of its
own, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import language_id, line_dedup, mixing, near_duplicates, trie_bpe
from lakemart.llm.frames import DOCUMENT_COLUMNS, documents
from lakemart.llm.queries import MIX_WEIGHTS, WORD_TOKENIZER
from lakemart.session import new_run_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language to the one predicted from its text; drop
    documents without one, such as null or empty texts. Repeated rows stay."""
    model = language_id.learn(docs)
    kept = [c for c in DOCUMENT_COLUMNS if c != "lang"]
    found = language_id.predict_languages(docs, model, kept)
    return (found.where(F.col("lang_pred") != language_id.UNDETERMINED)
            .withColumnRenamed("lang_pred", "lang").select(*DOCUMENT_COLUMNS))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat earlier ones. Every document stays, though its
    text may become empty. Null texts stay null, and repeated rows stay alike."""
    return _measured(line_dedup.dedup_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates. Null texts and those
    without a word form one group, and a repeated row stays once."""
    return near_duplicates.one_per_group(docs, shingle_words=3, max_bits=2).select(
        *DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some twice, so that sources reach their target sizes.
    Null texts have size 0, and a null source is a source."""
    return mixing.mixed_documents(docs, MIX_WEIGHTS).select(*DOCUMENT_COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document's text; none for a null or empty text."""
    return trie_bpe.encode_and_decode(docs, trie_bpe.tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id", "ids")


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding", encode_texts),
]


def _measured(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, with ``n_chars`` of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(*DOCUMENT_COLUMNS)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each result stored."""
    docs, root = documents(spark, sf_dir), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
