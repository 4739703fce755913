import gc
import os
import random
import weakref

import sentencepiece
from brute_force import SCHEMA, made_up_texts, rows

from loadpanel.llm import decontaminate, language_id, license_scan, piece_tokens, toxicity
from loadpanel.llm.license_templates import NOTICES

TEXTS = made_up_texts() + [(900, "a  b   c \n\n d\n "), (901, "½ ½🎉  🎉"), (902, " " * 47 + "x"), (903, "<s> ▁ ▁x</s>")]


def test_pieces_equal_the_library(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], piece_tokens.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    coded = piece_tokens.encode_and_decode(spark, spark.createDataFrame(rows(TEXTS), SCHEMA), model).collect()
    texts = dict(TEXTS)
    assert len(coded) == len(texts)
    for r in coded:
        ids = library.encode(texts[r.doc_id] or "")
        assert (r.ids, r.decoded) == (ids, library.decode(ids))


def test_languages_of_unseen_texts(spark):
    # invented syllables stand for two languages
    rng = random.Random(1)
    text = lambda parts: " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(30))
    parts = {"aa": ["ka", "mo", "ti"], "bb": ["schr", "ung", "eu"]}
    known = spark.createDataFrame([(i, text(parts[k]), k) for i, k in enumerate(["aa", "bb"] * 30)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(known)
    fresh = [(i, text(parts[k])) for i, k in enumerate(["aa", "bb"] * 20)] + [(90, None), (91, ""), (92, "12 34!")]
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(spark.createDataFrame(rows(fresh), SCHEMA), model).collect()}
    assert [found[i][0] for i in range(40)] == ["aa", "bb"] * 20
    assert [found[i] for i in (90, 91, 92)] == [("und", 0.0)] * 3
    nothing = language_id.fit_languages(known.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(known, nothing).collect()} == {"und"}


def test_samples_keep_their_size_however_long_the_table():
    for rows in (20_000, 50_000_000_000, 10**15):
        share = (language_id.highest_hash(rows, 10_000) + 2**63) / 2**64
        assert abs(share * rows - 10_000) < 1
    assert language_id.highest_hash(9_999, 10_000) == language_id.highest_hash(0, 10_000) == 2**63 - 1


def test_rare_language_keeps_its_words(spark):
    # invented words stand for a common and a rare language that share one word
    common, rare = [f"ka{i}" for i in range(10, 40)], [f"mo{c}" for c in "abcdefgh"]
    texts = [(i, " ".join([*common, "shared"]), "aa") for i in range(50)] + [(50, " ".join([*rare, *rare, "shared"]), "bb")]
    model = language_id.fit_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"), max_terms=10)
    assert model.languages == ["aa", "bb"]
    found = language_id.identify_languages(spark.createDataFrame(rows([(1, "moa mob"), (2, "ka ka")]), SCHEMA), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "bb", 2: "aa"}
    at = language_id.find(model.terms[0].hashes, language_id.LETTERS.hash(["shared"]))
    assert at[0] < 0 or (model.terms[0].scores[at[0]] < language_id.UNSEEN).all()


def test_toxicity_of_unseen_texts(spark):
    # invented insults, each of which only some of the toxic texts use
    rng = random.Random(2)
    plain, rude = ["lorem", "ipsum", "dolor", "sitamet", "consec"], ["blargh", "snorfle", "grumpkin"]
    text = lambda bad: " ".join(rng.choices(plain, k=40) + (rng.sample(rude, 2) if bad else []))
    labelled = spark.createDataFrame([(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(200)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    fresh = [(i, text(i % 2)) for i in range(40)] + [(90, None), (92, "")]
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(rows(fresh), SCHEMA), model).collect()}
    assert all((score >= 0.5) == (i % 2 == 1) for i, score in found.items())
    assert 0 <= toxicity.score_toxicity(labelled, toxicity.fit_toxicity(labelled.limit(0))).first().score < 0.5


def test_licences(spark):
    texts = [(1, "Under the MIT License, or the\nGNU General Public License."), (2, "intro " + NOTICES["mit"].replace("sublicense", "rent")), (3, None), (4, "the above copyright notice")]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert [tuple(x) for x in found[1].names] == [(2, "mit"), (7, "gpl")]
    assert [(x.label, x.first_word) for x in found[2].notices] == [("mit", 1)] and not found[2].names
    assert not (found[3].names or found[3].notices or found[4].notices)


def test_quotations_within_the_edit_budget(spark):
    rng = random.Random(3)
    item = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(25))
    texts = [(1, "before " + item + " after"), (2, item[:60] + item[62:100] + "!" + item[100:].upper()), (3, item[:70]), (4, None), (5, item[::-1])]
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = decontaminate.find_quotations(spark.createDataFrame(rows(texts), SCHEMA), items).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 7, 0), (2, 7, 3)]
    assert decontaminate.find_quotations(spark.createDataFrame(rows(texts), SCHEMA), items.limit(0)).count() == 0


def test_quotations_in_part_and_of_short_items(spark):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdefghij klmnop", k=n))
    long, middle = text(394), text(150)
    quoted = {i: long[i : i + 100] for i in range(0, 295, 7)} | {1000 + i: middle[i : i + 100] for i in range(0, 51, 7)} | {2000: long[50:250]}
    texts = [(i, (text(30) + "|" if i % 2 else "") + part + ("|" + text(30) if i % 3 else "")) for i, part in quoted.items()]
    texts += [(3000, "So: what is two plus\ntwo? Four."), (3001, "what is two plus tvo?"), (3002, "Say 4 + 4 = 8."), (3003, "14 + 4 = 80"), (3004, long[:60])]
    items = spark.createDataFrame([(1, long), (2, middle), (3, "What is two plus two?\n"), (4, "4 + 4 = 8"), (5, " "), (6, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.find_quotations(spark.createDataFrame(rows(texts), SCHEMA).coalesce(1), items).collect()}
    assert set(found) == {(i, 2 if 1000 <= i < 2000 else 1) for i in quoted} | {(3000, 3), (3002, 4)}
    assert [(found[x].first_char, found[x].end_char, found[x].edits) for x in ((3000, 3), (3002, 4))] == [(4, 25, 0), (4, 13, 0)]


def test_a_worker_keeps_a_codec_only_while_its_vocabulary_is_in_use():
    class Held:
        value = piece_tokens.PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], piece_tokens.MODEL))

    vocabulary = Held()
    codec = weakref.ref(piece_tokens._codec(vocabulary))
    assert piece_tokens._codec(vocabulary) is codec()
    del vocabulary
    gc.collect()
    assert codec() is None
