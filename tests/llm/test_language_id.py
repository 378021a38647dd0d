import random

from franchise.llm.language_id import identify, train
from tests.llm.rows import ODD_TEXTS, documents

WORDS = {"aa": ["the", "thing", "with", "shall", "when"], "bb": ["über", "schön", "nicht", "zwei", "und"],
         "cc": ["être", "même", "août", "façon", "quoi"]}


def sentence(lang, seed):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=12)).title()


def test_held_out_accuracy_and_undetermined_texts(spark):
    rows = [(i, sentence(lang, i), lang) for i, lang in enumerate(sorted(WORDS) * 40)]
    rows += [(-1, None, "aa"), (-2, "12 !!", "bb"), (-3, "text", None)]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=30)
    assert model.predict(["½ ² ٣"])[0] == ["und"]
    fresh = [sentence(lang, 1000 + i) for i, lang in enumerate(sorted(WORDS) * 20)]
    got = identify(documents(spark, ODD_TEXTS + fresh), model).collect()
    names = {r.doc_id: r.lang_pred for r in got}
    assert all(0 <= r.score <= 1 for r in got)
    assert [names[len(ODD_TEXTS) + i] for i in range(len(fresh))] == sorted(WORDS) * 20
    assert [names[i] for i in (0, 1, 2, 4)] == ["und"] * 4 and names[3] != "und"


def test_without_labels_everything_is_undetermined(spark):
    docs = documents(spark, ODD_TEXTS)
    model = train(docs.limit(0))
    assert {r.lang_pred for r in identify(docs, model).collect()} == {"und"}
