"""Changes of a search index turn the old index into the new one.  The documents are made up."""

from spark_curate.operators.documents import changed_chunks, chunk_sentences

DOCS = "doc_id string, doc_order long, text string"


def test_changes_lead_from_the_old_chunks_to_the_new(spark):
    old = spark.createDataFrame([("a", 1, "One. Two. Three."), ("b", 2, "Same. Text."), ("c", 3, "Gone."), ("d", 4, "One. Two.")], DOCS)
    new = spark.createDataFrame([("a", 1, "One. Two. Four."), ("b", 9, "Same. Text."), ("d", 4, "One."), ("e", 5, "New.")], DOCS)
    changes = {r["chunk_id"]: (r["action"], r["text"]) for r in changed_chunks(old, new).collect()}
    assert changes == {"a_1": ("replace", "Two. Four."), "a_2": ("replace", "Four."), "c_0": ("delete", None),
                       "d_0": ("replace", "One."), "d_1": ("delete", None), "e_0": ("add", "New.")}
    index = {r["chunk_id"]: r["text"] for r in chunk_sentences(old).collect()}
    for chunk, (action, text) in changes.items():
        index.pop(chunk, None)
        if action != "delete":
            index[chunk] = text
    assert index == {r["chunk_id"]: r["text"] for r in chunk_sentences(new).collect()}


def test_refreshed_index_equals_one_built_anew(spark, odd):
    from spark_curate.operators import models
    from spark_curate.plans import search

    changes = search.refresh_search_index(spark, odd)
    stored = changes.inputFiles()[0].rsplit("/index_changes/", 1)[0]
    refreshed = spark.read.parquet(f"{stored}/refreshed_index")
    chunks = chunk_sentences(spark.read.parquet(f"{stored}/documents_after"))
    anew = chunks.join(models.embed_texts(chunks, spark.read.parquet(f"{odd}/encoder_weights.parquet"), ["chunk_id"]), "chunk_id")
    rounded = "transform(embedding, x -> round(x, 9) + 0.0) AS embedding"
    expected = anew.selectExpr("chunk_id", "text", rounded)
    found = refreshed.selectExpr("chunk_id", "text", rounded)
    assert changes.count() and expected.exceptAll(found).count() == found.exceptAll(expected).count() == 0
