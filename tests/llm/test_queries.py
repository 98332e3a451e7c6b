"""The text queries over whole tables: columns, types and a row for each input
row; and the stages of the corpus pipeline on odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from lakemart.llm import queries
from lakemart.llm.frames import DOCUMENT_COLUMNS, documents, pages

COLUMNS = {
    "near_duplicate_documents": "doc_id bigint, fingerprint string, component_id bigint",
    "document_token_files": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "page_texts": "page_id bigint, url string, text string, n_chars bigint",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "winnowed_documents": "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                          "edited_fingerprint string, near_edited double, near_next double",
    "document_secrets": "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
                        "base_sha256 string, spans string",
    "encoded_documents": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_queries_return_a_row_for_each_input_row(spark, sf0001, name):
    found = getattr(queries, name)(spark, sf0001)
    expected = COLUMNS[name].split(", ")
    assert [" ".join(kind) for kind in found.dtypes][:len(expected)] == expected
    table, key = (pages, "page_id") if name == "page_texts" else (documents, "doc_id")
    rows = found.select(key).collect()
    assert sorted(rows) == sorted(table(spark, sf0001).select(key).collect())


def test_stages_keep_clean_documents_among_odd_rows(spark, sf0001):
    """Rows made up for the test: nulls, empty and repeated ones."""
    clean = "Every morning the old ferry crosses the river with its few passengers."
    docs = spark.createDataFrame(
        [(1, clean, "en", "web", len(clean)), (2, None, None, None, None), (3, "", "en", "web", 0),
         (4, "12 + 30", None, "web", 7), (5, clean, "en", "web", len(clean)),
         (5, clean, "en", "web", len(clean)),
         (6, "Jeden Morgen kommt der Zug zu spät in unserer kleinen Stadt an.", "de", "news", 63)],
        "doc_id long, text string, lang string, source string, n_chars long")
    kept = {"language ID": [1, 5, 5, 6], "line dedup": [1, 2, 3, 4, 5, 5, 6],
            "SimHash near-dedup": [1, 2, 4, 6]}
    for stage, function in corpus_pipeline.STAGES:
        found = function(spark, docs, sf0001)
        if stage != corpus_pipeline.STAGES[-1][0]:
            assert found.columns == DOCUMENT_COLUMNS
        if stage in kept:
            assert sorted(r.doc_id for r in found.select("doc_id").collect()) == kept[stage], stage
        assert function(spark, docs.limit(0), sf0001).count() == 0
