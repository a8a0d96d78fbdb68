"""Column names and types that users of the corpus jobs rely on."""

from __future__ import annotations

import pytest

from skirmish.llm import jobs

COLUMNS = {
    "benchmark_contamination": "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
                               "contaminated boolean",
    "repeated_strings": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "quality_verdicts": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                        "n_repeat_words bigint, base_failed boolean, kept boolean",
    "near_duplicates": "doc_id bigint, fingerprint string, component_id bigint",
    "encoded_documents": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "token_file_index": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "document_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
                       "grown_shard int",
    "repeated_passages": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "document_token_counts": "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean, "
                             "n_fitting bigint",
    "exact_copies": "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_columns(spark, small_dir, name):
    types = dict(getattr(jobs, name)(spark, small_dir).dtypes)
    for column in COLUMNS[name].split(", "):
        column, kind = column.split()
        assert types[column] == kind
