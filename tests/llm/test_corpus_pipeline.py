"""The whole way from documents to token ids, over the smallest stored tables."""

import re

import corpus_pipeline
from plumage.sources.tables import read_table
from tests.conftest import data_root


def words(text):
    return " ".join(re.findall(r"\w+", (text or "").lower()))


def test_ids_lie_without_gaps_and_no_kept_document_holds_a_passage(spark):
    folder = str(data_root() / "sf0.001")
    texts = {r.doc_id: words(r.text) for r in read_table(spark, folder, "documents").collect()}
    passages = [words(r.text) for r in read_table(spark, folder, "benchmark").collect()]
    found = sorted(corpus_pipeline.run(spark, folder).collect(), key=lambda r: r.start)
    assert found and {r.doc_id for r in found} <= set(texts)
    at = 0
    for r in found:
        assert r.start == at and r.n_tokens > 0
        at += r.n_tokens
    leaking = {doc_id for doc_id, text in texts.items() if any(p and p in text for p in passages)}
    assert leaking and not leaking & {r.doc_id for r in found}
