"""Toxicity, languages and source mixing on made-up texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import languages, mixing, toxicity

SYLLABLES = {"xa": ["ka", "lo", "mi", "ra", "to", "ne"], "xb": ["sch", "ung", "ber", "ein", "keit", "au"], "xc": ["eau", "oi", "que", "ent", "ille", "ai"]}
INSULTS = ("blorgface", "snivelrat", "dunkwort")  # made up for the tests


def sentence(random, name, n):
    return " ".join("".join(random.choice(SYLLABLES[name], random.integers(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    random = np.random.default_rng(5)
    rows = []
    for i in range(600):
        name = ("xa", "xb", "xc")[i % 3]
        text, toxic = sentence(random, name, 60), int(i % 5 == 0)
        if toxic:
            text += " " + random.choice(INSULTS) + ". " + sentence(random, name, 10)
        rows.append((i, text, name, toxic))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    return df.select("doc_id", "text", "lang"), df.select("doc_id", "toxic")


def test_toxicity_on_held_out_texts(spark, corpus, odd_docs):
    docs, labels = corpus
    scorer = toxicity.train(docs, labels.where("doc_id < 400"))
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, scorer).collect()}
    right = [(scores[r.doc_id] >= 0.7) == (r.toxic == 1) for r in labels.where("doc_id >= 400").collect()]
    assert np.mean(right) > 0.97
    hidden = spark.createDataFrame([(1, "ka blorg-face lo"), (2, "b l o r g f a c e"), (3, "blorgxface"), (4, "ka lo mi")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_texts(hidden, scorer).collect()}
    assert min(score[1], score[2]) >= 0.7 and score[3] > 10 * score[4]
    odd = toxicity.score_texts(odd_docs, scorer).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score < 0.7 for r in odd)
    kept = toxicity.without_toxic(docs, scorer)
    assert kept.columns == docs.columns and kept.count() == sum(s < 0.7 for s in scores.values())


def test_toxicity_without_labels(spark, corpus):
    docs, labels = corpus
    scorer = toxicity.train(docs, labels.limit(0))
    assert {r.score for r in toxicity.score_texts(docs.limit(3), scorer).collect()} == {0.5}


def test_language_samples_are_bounded(spark, corpus):
    docs, _ = corpus
    for options in ({"most": 20}, {"most": 1000, "most_bytes": 3000}):
        model = languages.train(docs.unionByName(docs.where("lang = 'xa'")), **options)
        found = {r.doc_id: r.language for r in languages.main_languages(docs, model).collect()}
        assert model.names == ["xa", "xb", "xc"] and np.mean([found[r.doc_id] == r.lang for r in docs.collect()]) > 0.95


def test_languages_of_held_out_and_mixed_texts(spark, corpus, odd_docs):
    docs, _ = corpus
    model = languages.train(docs.where("doc_id < 300"))
    found = {r.doc_id: r for r in languages.main_languages(docs, model).collect()}
    assert np.mean([found[r.doc_id].language == r.lang for r in docs.where("doc_id >= 300").collect()]) > 0.99
    random = np.random.default_rng(9)
    mixed = spark.createDataFrame([(1, sentence(random, "xa", 80) + " " + sentence(random, "xb", 40))], "doc_id long, text string")
    (r,) = languages.main_languages(mixed, model).collect()
    assert r.language == "xa" and r.languages == ["xa", "xb"] and 0.6 < r.score < 0.75
    odd = {r.doc_id: r for r in languages.main_languages(odd_docs, model).collect()}
    assert len(odd) == odd_docs.count()
    assert all(odd[i].language == "und" and odd[i].score == 0 for i in (0, 1, 2))
    untrained = languages.train(docs.limit(0))
    assert {r.language for r in languages.main_languages(docs.limit(3), untrained).collect()} == {"und"}


def filled(sizes, weights, share, most):
    """Targets by sharing what is cut off again and again."""
    targets, open_, left = {}, dict(zip(sizes, weights)), share * sum(sizes.values())
    while open_:
        over = [s for s, w in open_.items() if left * w / sum(open_.values()) > most * sizes[s] + 1e-9]
        if not over:
            return targets | {s: left * w / sum(open_.values()) for s, w in open_.items()}
        for s in over:
            targets[s] = most * sizes[s]
        left = share * sum(sizes.values()) - sum(targets.values())
        for s in over:
            del open_[s]
    return targets


def test_mixing_meets_targets(spark, odd_docs):
    random = np.random.default_rng(2)
    rows = [(100 + i, "w " * int(random.integers(0, 90)), source) for i, source in enumerate(random.choice(["a", "b", "c", "É", None], 400, p=[0.6, 0.1, 0.1, 0.1, 0.1]).tolist())]
    docs = odd_docs.select("doc_id", "text", "source", "size", "key").union(spark.createDataFrame([(*r, 0, "k") for r in rows], "doc_id long, text string, source string, size int, key string"))
    plan = mixing.planned(docs).select("doc.doc_id", "doc.source", "size", "source_size", "target", "taken").toPandas()
    texts = {r.doc_id: len((r.text or "").encode().split()) for r in docs.collect()}
    assert dict(zip(plan["doc_id"], plan["size"])) == texts
    totals = plan.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"), known=("source_size", "first"))
    order = sorted((s for s in totals.index if isinstance(s, str))) + [s for s in totals.index if not isinstance(s, str)]
    wanted = filled({s: int(n) for s, n in zip(order, totals["size"].reindex(order))}, [(3, 1, 2)[i % 3] for i in range(len(order))], 1.5, 2)
    for s in order:
        row = totals.loc[[s]].iloc[0]
        assert row["size"] == row["known"] and abs(row["target"] - wanted[s]) < 1e-6 and abs(row["taken"] - row["target"]) <= 1
    assert (plan["taken"] <= 2 * plan["size"]).all()
    used = mixing.mixed(docs)
    assert used.columns == docs.columns
    assert used.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == plan["taken"].sum()
    assert mixing.planned(docs.limit(0)).count() == 0


def test_curriculum_shifts_sources_over_time(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "ab"[i % 2]) for i in range(2000)], "doc_id long, text string, source string")
    uses = mixing.planned(docs, weights=(1, 1), slopes=(-1.0, 1.0), share=1.0).select("doc.source", F.explode("copies").alias("use"))
    early = {r.source: r.early for r in uses.groupBy("source").agg(F.avg((F.col("use.position") < 0.5).cast("int")).alias("early")).collect()}
    assert abs(early["a"] - 0.75) < 0.02 and abs(early["b"] - 0.25) < 0.02
