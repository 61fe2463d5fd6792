"""Held-out accuracy on the test corpus, and texts that no language explains."""

import os
import random

from pyspark.sql import functions as F

from munistat.llm.languages import fit_languages, identify_languages
from munistat.llm.queries import language_report

from .made_up import empty_table, odd_table, table


def test_held_out_documents_are_recognised(spark, sf_medium):
    truth = spark.read.parquet(os.path.join(sf_medium, "documents.parquet")).select("doc_id", "lang", "text")
    rows = language_report(spark, sf_medium).join(truth, "doc_id").where("held_out AND lang IS NOT NULL AND lang_pred <> 'und'")
    right, count, least, most = rows.agg(F.avg(F.expr("int(lang = lang_pred)")), F.count("*"), F.min("score"), F.max("score")).first()
    assert count > 100 and right > 0.95 and 0 <= least <= most <= 1


def test_unlearned_language_and_random_letters_are_rejected(spark, sf_medium):
    docs = spark.read.parquet(os.path.join(sf_medium, "documents.parquet")).where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    model = fit_languages(docs.where("lang <> 'de' AND doc_id % 2 = 0"))
    found = identify_languages(docs.where("lang = 'de' OR doc_id % 2 = 1"), model)
    shares = {r[0]: r[1] for r in found.groupBy(F.col("lang") == "de").agg(F.avg(F.expr("int(rejected)"))).collect()}
    assert shares[True] > 0.95 and shares[False] < 0.02
    rng = random.Random(3)
    letters = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(n)) for n in (100, 300, 1000, 3000)]
    assert identify_languages(table(spark, letters), model).where("NOT rejected").count() == 0


def test_texts_without_letters_and_odd_rows(spark):
    df = odd_table(spark)
    found = identify_languages(df, fit_languages(df))
    assert found.count() == df.count() and set(df.columns) < set(found.columns)
    unknown = found.where("text IS NULL OR NOT text RLIKE '\\\\p{L}'")
    assert {tuple(r) for r in unknown.select("lang_pred", "score", "rejected").collect()} == {("und", 0.0, True)}
    assert {r[0] for r in found.where("doc_id = 9").select("lang_pred").collect()} == {"en"}


def test_nothing_to_learn_from(spark):
    model = fit_languages(empty_table(spark))
    assert model.languages == []
    assert {r.lang_pred for r in identify_languages(odd_table(spark), model).collect()} == {"und"}
    assert identify_languages(empty_table(spark), model).count() == 0
