"""The pipeline from raw documents to a training mix, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def stored(spark, folder, documents, labels, benchmark):
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    rng = random.Random(4)

    def prose(n):
        return " ".join(f"word{rng.randrange(3000)}" for _ in range(n))

    footer = "Read more on our front page"
    item = prose(30)
    clean = [(i, f"{prose(60)}\n{footer}") for i in range(60)]
    toxic = [(i, f"{prose(30)} blargface {prose(30)}") for i in range(100, 140)]
    copies = [(i + 200, text.replace("word", "Word", 1)) for i, text in clean[:5]]
    leaks = [(300, f"{prose(20)} {item} {prose(20)}")]
    labels = [(i, 1, int(i >= 100)) for i, _ in clean + toxic[:30]]
    folder = stored(spark, tmp_path, clean + toxic + copies + leaks + [(400, None)], labels, [(1, item)])
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(got) == list(range(60))
    assert all(r.text == clean[i][1].removesuffix(f"\n{footer}") and r.n_chars == len(r.text) and r.taken for i, r in got.items())


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored(spark, tmp_path, [], [], [])).count() == 0


def test_only_texts_that_may_go_are_shuffled(spark):
    """Copies made up for the test: of the ids 0 to 9, 5 repeats the text of 2."""
    texts = [f"text {i if i != 5 else 2} has words enough for a shingle" for i in range(10)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], DOCUMENTS)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 2, 3, 4, 6, 7, 8, 9]
    kept, _, joined = left._jdf.queryExecution().optimizedPlan().toString().partition("Join LeftAnti")
    assert "Union" in kept and "Join" not in kept and joined
