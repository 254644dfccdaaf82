"""Languages with few labelled texts; all texts are made up for the tests."""

import os

import numpy as np

from gridledger.llm.language_id import identify_language, train_language_model

MODEL = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def test_rare_languages_are_learned(spark):
    random = np.random.default_rng(4)
    pools = {"en": "the and with house green water", "de": "der und mit haus grün wasser", "sv": "och med hus grön vatten är"}
    langs = ["en"] * 3000 + ["de"] * 4 + ["sv"] * 4
    rows = [(i, " ".join(random.choice(pools[lang].split(), 12)), lang) for i, lang in enumerate(langs)]
    table = spark.createDataFrame([*rows, (9999, "12 !", "none")], "doc_id long, text string, lang string")
    model = train_language_model(table, MODEL, max_rows=60)
    assert model.names == ["de", "en", "sv"]
    assert identify_language(table, model).join(table, "doc_id").where("lang <> lang_pred and lang <> 'none'").count() == 0
