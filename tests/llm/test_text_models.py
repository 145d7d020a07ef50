"""Held-out behaviour of the language, quality and toxicity models on texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.llm import language_id, quality, toxicity
from cohortlens.llm.hashed import sampled

WORDS = {
    "en": "the house and with of tree river when they water there through", "de": "das haus und mit von baum fluss wenn sie wasser dort durch",
    "fr": "la maison et avec de arbre quand ils eau rivière là à travers",
}


def texts(language, count, seed):
    generator = random.Random(seed)
    return [" ".join(generator.choices(WORDS[language].split(), k=generator.randint(5, 60))) for _ in range(count)]


def test_languages_are_told_apart_and_letterless_texts_are_not_guessed(spark):
    known = [(t, language) for language in WORDS for t in texts(language, 40, 1)]
    docs = spark.createDataFrame([(i, t, language) for i, (t, language) in enumerate(known)] + [(900, None, "en"), (901, "x", None)],
                                 "doc_id int, text string, lang string")
    model = language_id.fit_language_model(docs)
    assert all(language_id.predict(model, t)[0] == language for language in WORDS for t in texts(language, 30, 2))
    assert language_id.predict(model, "12 !?")[0] == language_id.predict(model, None)[0] == "und"
    empty = language_id.fit_language_model(docs.limit(0))
    assert [r["lang_pred"] for r in language_id.identify_languages(docs.limit(1), empty).collect()] == ["und"]


def test_codewords_differ_in_several_bits():
    for n in (3, 4, 5, 9, 30):
        code = language_id.codewords(n)
        assert min((code[i] != code[j]).sum() for i in range(n) for j in range(i)) >= 2


def test_ordinal_grades_are_ordered():
    generator = np.random.default_rng(0)
    x = generator.normal(size=(600, 3)).astype(np.float32)
    position = x @ np.array([2.0, -1.0, 0.0])
    grade = np.digitize(position, [-1.0, 0.5, 2.0])
    weights, thresholds = quality.fit_ordinal(x, grade, 4)
    assert (np.diff(thresholds) > 0).all()
    assert (np.digitize(x @ weights, thresholds) == grade).mean() > 0.9


def test_quality_model_rejects_noise(spark):
    good, bad = texts("en", 60, 3), [t.upper().replace(" ", "!! ") for t in texts("en", 60, 4)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id int, text string")
    ratings = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3] + [(5000, 1), (1, None)], "doc_id int, quality int")
    model = quality.fit_quality_model(docs, ratings)
    kept = {r["doc_id"] for r in docs.where(quality.quality(docs, model)["tail"] >= 0.5).collect()}
    assert kept == set(range(60))
    assert quality.fit_quality_model(docs, ratings.limit(0)) is None


def test_automaton_accepts_misspellings_and_stems():
    automaton = toxicity.LexiconAutomaton(["grumble", "zorkish*", "worthless"])
    found = {w: automaton.errors(w) for w in ("grumble", "grumbel", "grumle", "gruumble", "zorkishly", "zorkshly", "wurthles", "tumble", "house")}
    assert found == {"grumble": 0, "grumbel": -1, "grumle": 1, "gruumble": 1, "zorkishly": 0, "zorkshly": 1, "wurthles": 2, "tumble": -1, "house": -1}


def test_abuse_scores_high_and_quotation_low(spark):
    generator = random.Random(8)
    clean = texts("en", 120, 5)
    abuse = [f"{t} you {generator.choice(['grumblehead', 'snotwort'])} {t}" for t in texts("en", 60, 6)]
    docs = spark.createDataFrame(list(enumerate(clean + abuse)), "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i >= 120)) for i in range(180) if i % 4], "doc_id int, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels)
    assert {"grumblehead", "snotwort"} <= set(model.terms)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(docs, model)).collect()}
    assert all((score >= 0.5) == (i >= 120) for i, score in scores.items())
    assert model.score("the house you grumblehad they") >= 0.5 > model.score("the house and the head they")
    assert model.score('they wrote "you grumblehead" and went') < 0.5 and model.score(None) < 0.5


def rows_dealt_by(plan, column):
    """Most rows that any shuffle by ``column`` alone has written, in a plan that has run."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return rows_dealt_by(plan.executedPlan(), column)
    if name.endswith("QueryStageExec"):
        return rows_dealt_by(plan.plan(), column)
    below = [rows_dealt_by(plan.children().apply(i), column) for i in range(plan.children().size())]
    if name == "ShuffleExchangeExec" and plan.outputPartitioning().toString().startswith(f"hashpartitioning({column}#"):
        if plan.outputPartitioning().expressions().size() == 1:
            below.append(plan.metrics().apply("shuffleRecordsWritten").value())
    return max(below, default=0)


def test_large_samples_do_not_gather_all_rows_of_a_value(spark):
    rows = spark.range(400_000).select("id", (F.col("id") % 100 == 0).cast("int").alias("label"))
    found = sampled(rows, "label", "id", 1500)
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    wanted = rows.withColumn("rank", F.row_number().over(order)).where("rank <= 1500").drop("rank")
    assert found.columns == ["id", "label"]
    assert sorted(found.collect()) == sorted(wanted.collect())
    assert 3000 <= rows_dealt_by(found._jdf.queryExecution().executedPlan(), "label") < 110_000


def edits(a, b):
    """Levenshtein distance, row by row."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_automaton_equals_edit_distances_to_every_term():
    generator = random.Random(3)

    def word(least, most):
        return "".join(generator.choices("abc", k=generator.randint(least, most)))

    terms = sorted({word(3, 10) for _ in range(12)} | {word(6, 8) + "*" for _ in range(3)})
    automaton = toxicity.LexiconAutomaton(terms)
    for _ in range(1500):
        typed = word(0, 12)
        near = []
        for term in terms:
            stem = term.rstrip("*")
            starts = range(len(typed) + 1) if term.endswith("*") else [len(typed)]
            near.append(min((e for n in starts if (e := edits(typed[:n], stem)) <= toxicity.allowed_errors(term)), default=99))
        assert automaton.errors(typed) == (min(near) if min(near) < 99 else -1), typed


def test_decoding_takes_the_codeword_of_least_loss(monkeypatch):
    generator = np.random.default_rng(4)
    code = language_id.codewords(6)
    weights = generator.normal(size=(language_id.WIDTH + 1, code.shape[1]))
    model = language_id.LanguageModel(list("abcdef"), code, weights, generator.uniform(0.1, 1, code.shape[1]))
    for text in texts("en", 20, 9) + texts("fr", 20, 9):
        x = np.append(language_id.features(text), 1)
        losses = [
            sum(trust * np.log1p(np.exp(-bit * (x @ weights[:, k]))) for k, (bit, trust) in enumerate(zip(word, model.trust)))
            for word in code
        ]
        found, score, ambiguous = language_id.predict(model, text)
        shares = sorted(np.exp(-np.array(losses)) / np.exp(-np.array(losses)).sum(), reverse=True)
        assert found == "abcdef"[int(np.argmin(losses))] and abs(score - shares[0]) < 1e-6
        assert ambiguous == (shares[0] < 2 * shares[1])


def test_ordinal_fit_has_the_least_loss_of_a_plain_search():
    generator = np.random.default_rng(1)
    x = generator.normal(size=(300, 1))
    grade = np.digitize(x[:, 0] + generator.normal(size=300), [-0.7, 0.8])
    weights, thresholds = quality.fit_ordinal(x, grade, 3, turns=3000)

    def loss(w, cuts):
        total = 0.0
        for value, own in zip(x[:, 0], grade):
            for k, cut in enumerate(cuts):
                sign = 1 if own > k else -1
                total += np.log1p(np.exp(-sign * (w * value - cut))) / (grade == own).sum() / 3
        return total

    least = loss(weights[0], thresholds)
    around = [(a, b, c) for a in (-0.05, 0, 0.05) for b in (-0.05, 0, 0.05) for c in (-0.05, 0, 0.05) if a or b or c]
    assert all(loss(weights[0] + a, thresholds + [b, c]) > least for a, b, c in around)


def test_small_samples_of_many_partitions_are_cut_in_buckets_first(spark):
    rows = spark.range(0, 40_000, 1, 200).select("id", F.lit("one").alias("label"))
    found = sampled(rows, "label", "id", 20)
    assert found.count() == 20 == len(found.collect())
    assert rows_dealt_by(found._jdf.queryExecution().executedPlan(), "label") <= 64 * 20
