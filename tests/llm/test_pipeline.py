import os

import corpus_pipeline
from matchlake.llm import queries


def test_stages_keep_clean_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = queries.table(spark, folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    result = corpus_pipeline.run(spark, folder)
    assert result.count() == counts[-1]
    assert result.filter("not exact or n_tokens = 0").count() == 0


def test_a_document_landed_twice_stays_once(spark):
    rows = [(1, "one text"), (1, "one text"), (2, "one text"), (3, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_copies(spark, docs, "").collect()) == [1, 3]


def test_columns_of_any_name_stay(spark):
    rows = [(1, "one text", "a", "b", "c"), (2, "one text", "a", "b", "c"), (3, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, stays string, text_digest string, _ string")
    kept = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_copies(spark, docs, ""), "")
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]
