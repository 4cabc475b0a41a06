"""The whole pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SOUNDS = {"en": ["ka", "to", "mi", "ra"], "de": ["sch", "ung", "er", "tz"]}


def _text(lang: str, seed: int, words: int = 40) -> str:
    r = random.Random(f"{lang}{seed}")
    return " ".join("".join(r.choices(SOUNDS[lang], k=r.randint(2, 4))) for _ in range(words))


def test_documents_become_clean_batches(spark, tmp_path):
    langs = ["en", "de"]
    rows = [(i, f"menu of the site\n{_text(langs[i % 2], i)}", langs[i % 2] if i % 5 else None, "s", None) for i in range(120)]
    # Invented personal data, a copy, another language and texts without words.
    rows += [(200, _text("en", 500) + " 123-45-6789", "en", "s", None), (201, rows[7][1], "de", "s", None),
             (202, "Привет как дела сегодня хорошая погода в нашем городе", None, "s", None), (203, None, "en", "s", None), (204, "", None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found.keys() == {*range(120), 200}
    for i in range(120):
        assert (found[i]["text"], found[i]["lang"], found[i]["n_tokens"]) == (_text(langs[i % 2], i), langs[i % 2], 40)
    start, number = found[200]["text"].rsplit(" ", 1)
    assert start == _text("en", 500) and number != "123-45-6789" and len(number) == 11
    assert all(r["n_tokens"] <= r["bucket_length"] for r in found.values())


def test_stages_pass_on_the_columns_of_documents(spark):
    docs = spark.createDataFrame([(1, _text("en", 1), None, None, None)], SCHEMA)
    assert [stage(spark, docs, "").columns == docs.columns for _, stage in corpus_pipeline.STAGES] == [True] * 4 + [False]
