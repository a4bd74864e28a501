"""The stages take effect one after another and keep clean documents."""

from __future__ import annotations

import os

import corpus_pipeline
from shopflow.llm.tables import table


def test_stages_chain(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = table(spark, folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        assert docs.where("n_chars <> length(text)").isEmpty()
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] == counts[4] > 0.7 * counts[0]
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == counts[-1]
