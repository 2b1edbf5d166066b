"""Language identification: phrase counts by brute force, and accuracy on texts never learned."""

import random

from resalelens.llm.language import Automaton, identify_language, learn_languages

#: Made-up syllables for two invented languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ung", "eit", "pf", "zw"]}


def prose(lang, n, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)) + "."


def test_phrases_are_longest_matches():
    text = " banana bandana "
    automaton = Automaton(text)
    for word in (" ban ", "nab", "xanax", "", "andandana"):
        n, k = 0, 0
        while k < len(word):
            size = next((m for m in range(len(word) - k, 0, -1) if word[k:k + m] in text), 1)
            n, k = n + 1, k + size
        assert automaton.phrases([word, "", word]).tolist() == [n, 0, n], word


def test_held_out_accuracy_and_odd_rows(spark):
    train = [(i, prose(lang, 60, i), lang) for i in range(30) for lang in SYLLABLES]
    train += [(900, None, "aa"), (901, "ka lo", None)]
    model = learn_languages(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    assert list(model) == ["aa", "bb"]
    rows = [(i, prose(lang, 20, 1000 + i), lang) for i in range(40) for lang in SYLLABLES]
    odd = [(-1, None, "x"), (-2, "12 *** !", "x"), (-3, "", "x"), (-4, "½ ² Ⅷ", "x"), (None, prose("aa", 5000, 7), "aa")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang_pred string").withColumnRenamed("lang_pred", "score")
    got = identify_language(docs, model).collect()
    by_id = {r.doc_id: (r.lang_pred, r.score) for r in got if r.doc_id is None or r.doc_id < 0}
    assert by_id == {-1: ("und", 0.0), -2: ("und", 0.0), -3: ("und", 0.0), -4: ("und", 0.0), None: by_id[None]} and by_id[None][0] == "aa"
    right = identify_language(docs.withColumnRenamed("score", "lang"), model, keep=("lang",)).where("lang = lang_pred and doc_id >= 0").count()
    assert right == len(rows)


def test_long_texts_teach_by_their_start(spark):
    rows = [(1, prose("aa", 5000, 1), "aa"), (2, prose("bb", 50, 1), "bb")]
    assert list(learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), longest_doc=100)) == ["aa", "bb"]


def test_nothing_learned_is_unknown(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [tuple(r) for r in identify_language(docs, learn_languages(empty)).collect()] == [(1, "und", 0.0)]
