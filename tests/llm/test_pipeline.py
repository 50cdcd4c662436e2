import os

import corpus_pipeline


def test_stages_keep_the_documents_columns(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001).checkpoint()
        assert kept.schema.names == docs.schema.names
        docs = kept
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.filter("piece = 0").count() == sizes[-1]


def test_empty_and_odd_documents(spark, sf001, make):
    text = "The river ran past the mill, slowly."
    odd = make([(1, None), (1, None), (None, ""), (2, text, None), (2, text, None), (3, text, "a"), (4, f"{text}\r\n\r\nIt was late.", "b")])
    near = {name: stage for name, stage in corpus_pipeline.STAGES}["near_copies"](spark, odd, sf001)
    assert sorted((str(r.doc_id), r.text) for r in near.collect()) == [("1", None), ("2", text), ("4", f"{text}\r\n\r\nIt was late."), ("None", "")]
    for docs in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, sf001).checkpoint()
            assert docs.schema.names == odd.schema.names
        packed = corpus_pipeline.pack_sequences(spark, docs, sf001)
        assert packed.count() == docs.count()  # all are short


def test_run_keeps_only_the_last_stage(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    folder = os.path.dirname(os.path.dirname(packed.inputFiles()[0].removeprefix("file://")))
    assert packed.count() > 0 and os.listdir(folder) == ["packing"]
