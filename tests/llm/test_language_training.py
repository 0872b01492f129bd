"""Language identification: few and repeated texts, many families, and texts in no learned language."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import language, queries
from tests.conftest import data_dir

# The same sentence in some languages.
SENTENCES = {
    "en": "The weather is very nice today, so the children are playing in the park and will go home before dinner.",
    "de": "Heute ist das Wetter sehr schön, deshalb spielen die Kinder im Park und gehen vor dem Abendessen nach Hause.",
    "fr": "Il fait très beau aujourd'hui, alors les enfants jouent dans le parc et rentreront avant le dîner.",
    "es": "Hoy hace muy buen tiempo, así que los niños juegan en el parque y volverán a casa antes de cenar.",
    "tr": "Bugün hava çok güzel olduğu için çocuklar parkta oynuyor ve akşam yemeğinden önce eve dönecekler.",
    "fi": "Tänään on kaunis päivä, joten lapset leikkivät puistossa ja palaavat kotiin ennen iltaruokaa.",
    "ru": "Сегодня прекрасная погода, поэтому дети играют в парке и вернутся домой до ужина.",
}


def test_repeated_texts_train(spark):
    rows = [(text, name) for name, text in SENTENCES.items() for _ in range(7)] + [(None, "en"), ("no language", None), ("12", "de")]
    frame = spark.createDataFrame(rows, "text string, lang string")
    assert language.draw_distinct_texts(frame.where("text IS NOT NULL AND lang IS NOT NULL"), 500).count() == 8
    model = language.train_language_model(frame, iterations=4)
    # One machine for each of the five families, and one for each pair in the two that have two languages.
    assert len(model.pairs) == 5 + 2
    found = language.identify_languages(frame.withColumns({"readable": F.lit(1), "score": F.lit("clash")}), model)
    wrong = found.where("lang != lang_pred AND text RLIKE '[^0-9]'").count()
    assert wrong == 0 and found.count() == len(rows) and "readable" in found.columns


def test_one_language_is_enough(spark):
    frame = spark.createDataFrame([(SENTENCES["en"], "en")] * 3, "text string, lang string")
    found = language.identify_languages(frame, language.train_language_model(frame))
    assert {(r.lang_pred, r.foreign) for r in found.collect()} == {("en", False)}


def test_the_pipeline_drops_foreign_texts_and_keeps_clean_ones(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    foreign = [(10**9 + k, SENTENCES[name], name) for k, name in enumerate(("tr", "fi", "ru"))]
    foreign += [(10**9 + 5, SENTENCES["en"], "en"), (10**9 + 6, "123 456", "en"), (10**9 + 7, None, "en")]
    more = spark.createDataFrame(foreign, "doc_id long, text string, other string").withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("x"), "n_chars": F.lit(1).cast("long")})
    kept = corpus_pipeline.known_language(spark, docs.unionByName(more.drop("other")), folder)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert {i for i in ids if i >= 10**9} == {10**9 + 5}
    clean = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").join(docs, "doc_id").collect()}
    assert len(clean - ids) <= 0.005 * len(clean)


def test_languages_of_a_data_folder(spark):
    folder = data_dir("sf0.01")
    found = queries.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text"), "doc_id").collect()
    tested = [r for r in found if r.held_out and r.lang and any(map(str.isalpha, r.text or ""))]
    assert sum(r.lang == r.lang_pred for r in tested) >= 0.97 * len(tested)
    assert all(r.lang_pred == "und" for r in found if not any(map(str.isalpha, r.text or "")))
