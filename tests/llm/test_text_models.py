"""Language, toxicity and benchmark passages on documents made for the test."""

from __future__ import annotations

import random
import re
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from llm_rows import frame, words
from roadlake.llm.decontamination import align, drop_contaminated, find_contamination
from roadlake.llm.language import identify_languages, in_fold, keep_identified, trigram_profile
from roadlake.llm.toxicity import Lexicon, fold, score_toxicity

SYLLABLES = {"en": "the ing and wh", "de": "sch ung ein über", "fr": "eau que oi é", "es": "ción ñ los ado"}


def text_in(lang, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(rng.randint(5, 60)))


def test_languages(spark, odd_rows, no_docs):
    rows = [(i, text_in(lang, i), lang, "s") for i, lang in enumerate(list(SYLLABLES) * 40, 100)]
    docs = frame(spark, rows + odd_rows)
    found = identify_languages(docs).withColumn("held_out", in_fold(docs.doc_id, 5, 0)).collect()
    held_out = [r for r in found if r.held_out and r.doc_id >= 100]
    assert np.mean([r.lang == r.lang_pred for r in held_out]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {1, 2, 3, 9}
    kept = keep_identified(docs)
    assert kept.columns == docs.columns and {r.score for r in kept.collect()} == {3.0}
    assert identify_languages(no_docs).count() == 0


def test_toxicity(spark, odd_rows, no_docs):
    # "grobian" and "schuft" stand for toxic words here.
    rng, rows, labels = random.Random(2), [], []
    for i in range(100, 700):
        said = words(i, rng.randint(20, 80)).split()
        toxic = i % 5 == 0
        for _ in range(3 * toxic):
            said.insert(rng.randrange(len(said)), rng.choice(["grobian", "Gr0bian", "schuft", "schufte"]))
        rows.append((i, " ".join(said), "de", "s"))
        labels.append((i, int(toxic)))
    labels = spark.createDataFrame([*labels, (1, None), (None, 1)], "doc_id long, toxic int")
    scored = score_toxicity(frame(spark, rows + odd_rows), labels).collect()
    held_out = {r.doc_id for r in scored if r.doc_id >= 100 and crc32(str(r.doc_id).encode()) % 3 == 1}
    toxic = {r.doc_id for r in scored if r.score >= 0.7}
    assert np.mean([(i in toxic) == (i % 5 == 0) for i in held_out]) > 0.98
    assert len(scored) == len(rows) + len(odd_rows)
    assert {r.score for r in score_toxicity(frame(spark, odd_rows), labels.limit(0)).collect()} == {0.0}
    assert score_toxicity(no_docs, labels).count() == 0
    assert fold("1D10T, іdіоt!\n") == " idiot idiot "


def test_short_toxic_words_and_clashing_columns(spark):
    # "zug" stands for a toxic word here.
    rows = [(i, words(i, 30) + (" zug" if i % 4 == 0 else ""), "de", "s") for i in range(100, 400)]
    docs = frame(spark, rows).withColumns({"toxic": F.lit(7), "share": F.lit(7)})
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100, 400)], "doc_id long, toxic int")
    scored = score_toxicity(docs, labels).collect()
    assert {r.doc_id for r in scored if r.score >= 0.7} == {i for i in range(100, 400) if i % 4 == 0}
    assert {r.toxic for r in scored} == {7}
    assert {r.lang_pred for r in identify_languages(docs).collect()} == {"de"}


def test_hits_within_exception_phrases_do_not_count():
    rng = random.Random(8)
    weights, exceptions = {" bad": 1.0, " worse ": 2.0}, ["not bad", "bad worse bad", "worse luck"]
    for _ in range(200):
        text = " ".join(rng.choices(["not", "bad", "worse", "luck", "badly"], k=rng.randint(1, 12)))
        folded, covered = f" {text} ", set()
        for phrase in exceptions:
            covered |= {m.start() + i for m in re.finditer(f"(?= {phrase} )", folded) for i in range(len(phrase) + 1)}
        expected = sum(w for e, w in weights.items() for m in re.finditer(f"(?={e})", folded) if m.start() not in covered)
        assert Lexicon(weights, exceptions).mass(text) == expected / (1 + folded.count(" ") / 1000)


def test_signs_that_are_no_letters_have_no_language():
    assert [trigram_profile(text) is None for text in ("²½①", "12 _", None, "x²", "é")] == [True, True, True, False, False]


def plain_alignment(a, b):
    best = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            best[i, j] = max(0, best[i - 1, j - 1] + (2 if x == y else -1), best[i - 1, j] - 1, best[i, j - 1] - 1)
    return best.max()


def test_alignment_scores():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = rng.integers(0, 4, rng.integers(0, 12)), rng.integers(0, 4, rng.integers(0, 15))
        assert align(a, b)[0] == plain_alignment(a, b)


def test_contamination(spark, odd_rows, odd_docs, no_docs):
    item = words(50, 40)
    edited = item.split()
    for i in range(3, 40, 8):
        edited[i] = "changed"
    rows = [
        (20, f"{words(51, 300)} {item} {words(52, 30)}", "en", "s"),
        (21, f"{words(53, 10)}, {' '.join(edited).upper()}!", "en", "s"),
        (22, f"{words(54, 90)} {' '.join(item.split()[:8])} {words(55, 90)}", "en", "s"),
        (23, words(56, 100), "en", "s"),
    ]
    benchmark = spark.createDataFrame(
        [(1, item), (1, item), (2, None), (3, ""), (4, "too short"), (5, words(57, 30))], "item_id long, text string"
    )
    docs = frame(spark, rows + odd_rows)
    found = {(r.doc_id, r.item_id): r for r in find_contamination(docs, benchmark).collect()}
    assert set(found) == {(20, 1), (21, 1)}
    assert tuple(found[20, 1])[2:] == (1.0, 300, 340)
    assert 0.5 < found[21, 1].score < 1
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert find_contamination(no_docs, benchmark).count() == 0
    assert find_contamination(odd_docs, benchmark.limit(0)).count() == 0


def test_edited_passage_in_many_documents(spark):
    item = words(60, 15)
    edited = item.split()
    edited[4] = edited[9] = "changed"
    rows = [(i, f"{' '.join(edited)} {words(i, 3) if i % 2 else 'end'}", "en", "s") for i in range(1001)]
    docs = frame(spark, [*rows, (5000, item, "en", "s")])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: r.score for r in find_contamination(docs, benchmark).collect()}
    assert found == {i: 0.8 for i in range(1001)} | {5000: 1.0}


def test_short_items_and_scripts_without_spaces(spark):
    chinese, thai = "下列哪一种动物会飞而且有羽毛", "สัตว์ชนิดใดต่อไปนี้บินได้"
    items = [(1, chinese), (2, thai), (3, "Who wrote Faust?"), (4, "Faust wrote this letter"), (5, "!?")]
    rows = [
        (1, f"今天天气很好。{chinese}？我不知道。", "zh", "s"),
        (2, f"สวัสดี{thai} ครับ", "th", "s"),
        (3, f"{words(1, 50)} who wrote faust {words(2, 50)}", "en", "s"),
        (4, "Faust: who wrote it? This letter.", "en", "s"),
        (5, chinese.replace("动物", "东西"), "zh", "s"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_contamination(frame(spark, rows), benchmark).collect()}
    assert set(found) == {(1, 1), (2, 2), (3, 3), (5, 1)}
    assert tuple(found[3, 3])[2:] == (1.0, 50, 53)
    assert found[1, 1].score == 1 and found[5, 1].score < 1


def test_contaminated_rows_without_id(spark):
    item = words(70, 20)
    texts = [(None, item), (None, item), (None, f"é {item}"), (None, "clean"), (1, item), (1, "clean too"), (None, None)]
    docs = frame(spark, [(*t, "en", "s") for t in texts])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(str(r.doc_id) for r in find_contamination(docs, benchmark).collect()) == ["1", "None", "None", "None"]
    kept = [(r.doc_id, r.text) for r in drop_contaminated(docs, benchmark).collect()]
    assert sorted(kept, key=str) == sorted([(None, "clean"), (1, "clean too"), (None, None)], key=str)
    unnamed = spark.createDataFrame([(None, item), (None, words(71, 9))], "item_id long, text string")
    assert sorted(map(tuple, drop_contaminated(docs, unnamed).select("doc_id", "text").collect()), key=str) == sorted(kept, key=str)
