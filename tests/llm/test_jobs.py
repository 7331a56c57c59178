"""The corpus jobs over whole tables: a row for every document, their columns, and the rows held out from training."""

import os
import zlib

import pytest

from quire.llm import jobs

COLUMNS = {
    "document_toxicity": "doc_id held_out score predicted",
    "document_personal_data": "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    "document_quality": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    "repeated_passage_removal": "doc_id n_bytes n_removed n_spans kept_sha256",
    "training_mix": "doc_id size source_size target taken",
    "language_model_scores": "doc_id held_out n_tokens n_known train_tokens base_score score",
    "near_duplicate_documents": "doc_id class_id class_size",
}
HELD_OUT = {"document_toxicity": (5, 0), "language_model_scores": (7, 2)}


@pytest.mark.parametrize("job", COLUMNS)
def test_every_document_has_one_row(spark, data_dir, job):
    folder = os.path.join(data_dir, "odd")
    result = getattr(jobs, job)(spark, folder)
    assert result.columns[: len(COLUMNS[job].split())] == COLUMNS[job].split()
    rows = result.collect()
    ids = [r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()]
    assert sorted(r.doc_id for r in rows) == sorted(ids)
    if job in HELD_OUT:
        folds, own = HELD_OUT[job]
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == own) for r in rows)


def test_toxic_documents_that_were_held_out_score_higher(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scores = jobs.document_toxicity(spark, folder).filter("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic is not null").select("doc_id", "toxic")
    rows = scores.join(labels, "doc_id").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == label] for label in (1, 0))
    assert sum(toxic) >= 0.7 * len(toxic) and sum(clean) <= 0.06 * len(clean)
