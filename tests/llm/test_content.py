"""Personal data, benchmark items and the fitted models. All numbers and addresses are made up."""

import random
import re

from tarmac.llm import decontaminate, language_id, pii, quality, text, toxicity
from tests.llm.data import sentences

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def _plain_spans(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            right = [
                lambda: True,
                lambda m=m: all(int(p) <= 255 for p in m[0].split(".")),
                lambda d=digits: 12 <= len(d) <= 19 and pii.luhn(d),
                lambda d=digits: 9 <= len(d) <= 15,
            ][kind]
            if right():
                found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_base_spans_equal_plain_patterns():
    rnd = random.Random(2)
    parts = ["1", "25", "4111111111111111", " ", "-", ".", "@", "a", "b.c", "+", "(", ")", "\n", "é", "٣", "%"]
    for _ in range(20_000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 25)))
        assert pii.base_spans(text) == _plain_spans(text), text


def test_a_number_run_together_with_another_is_found_beside_the_base(spark):
    texts = [f"pay with 4111111111111111 or call +1 (202) 555-01{i:02d} from host 10.0.0.{i}" for i in range(60)]
    texts.append("pay with 4111111111111111 and also 5555555555554444 4111111111111111 now")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in pii.find(docs, pii.fit(docs)).collect()}
    last = [(texts[60][s["start"] : s["end"]], s["kind"], s["base"]) for s in found[60]]
    assert ("4111111111111111", "card", True) in last and ("4111111111111111", "card", False) in last


def test_templates_find_other_numbers_and_names_but_only_consistent_ones(spark):
    items = spark.createDataFrame([(1, "There Tom has 3 apples and gives 3 apples to him")], "item_id long, text string")
    texts = [
        "Once there Ann has 5 apples and gives 5 apples to him",
        "Once there Ann has 5 apples and gives 7 apples to him",
        "Nothing of this kind is asked for in this text at all",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(docs, items).collect()] == [(0, 1)]


def _found_in(spark, item, texts):
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted(r["doc_id"] for r in decontaminate.contaminated(docs, items).collect())


def test_verbatim_windows_count_beside_an_inconsistent_number(spark):
    item = "a train with 60 seats leaves the old station early in the morning and later another one with 60 seats comes back from the coast"
    assert _found_in(spark, item, [item.replace("60", "70", 1), "a train with 70 seats leaves"]) == [0]


def test_different_numbers_of_an_item_may_become_equal(spark):
    item = "on the table lie 3 apples for the children and beside them 5 pears for the old teacher"
    texts = [item.replace("3", "4").replace("5", "4"), item.replace("3", "5").replace("5 pears", "3 pears")]
    assert _found_in(spark, item, texts) == [0, 1]


def test_items_dense_in_numbers_are_found_word_for_word(spark):
    items = [
        "A car goes 3 km in 20 minutes and 5 km in 40 minutes",
        "What is 15% of 80?",
        "What is 12 + 35?",
        "Alice Bob Carol Dan Eve 3 km 20 minutes",
    ]
    texts = [f"Here is a task. {item} Nobody knew it." for item in items]
    texts += [items[0].replace("3", "4").replace("20", "25"), "What is 16% of 80?", "Tell what is 12 + 35 and more"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(docs, table).collect())
    assert found == [(0, 0), (1, 1), (2, 2), (3, 3)]


def test_equal_numbers_far_apart_may_become_different(spark):
    item = "A farmer plants 4 rows of beans and 4 rows of carrots in the wide garden behind the old house"
    assert _found_in(spark, item, [item.replace("4", "6", 1).replace("4", "7")]) == [0]


def test_scripts_without_spaces_and_items_of_a_word_or_two(spark):
    assert _found_in(spark, "今天天气怎么样？", ["他问：今天天气怎么样？没有人回答。", "今天天气很好。"]) == [0]
    assert _found_in(spark, "Who won?", ["It was late. Who won? Nobody knew.", "They asked who won the game"]) == [0]


def test_common_phrases_in_scripts_without_spaces_give_nothing_away(spark):
    item = "中华人民共和国宪法规定的公民基本权利包括哪些内容？"
    texts = [f"老师问：{item}没有人回答。", "中华人民共和国宪法于一九八二年通过。", "中华人民共和国宪法规定的公民基本权利很多。"]
    assert _found_in(spark, item, texts) == [0, 2]
    assert _found_in(spark, "中国的首都是哪里？", ["他问：中国的首都是哪里？", "他知道中国的首都是哪里的人都去过的城市。"]) == [0]
    assert _found_in(spark, "小明昨天在商店买了3个苹果？", ["小明昨天在商店买了5个苹果以后回家。", "小明昨天在商店买了苹果。"]) == [0]


def test_a_passage_of_many_questions_is_found_without_any_of_them(spark):
    passage = "The old mill by the river was built of grey stone and ground corn for nine villages until the great flood"
    asked = [" ".join(random.Random(i).sample("red blue green old new tall small round flat warm cold dry".split(), 10)) for i in range(9)]
    items = spark.createDataFrame([(i, f"{passage}. {t}") for i, t in enumerate(asked)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"He wrote: {passage}."), (2, "The old mill was built of wood")], "doc_id long, text string")
    (found,) = decontaminate.contaminated(docs, items).collect()
    assert (found["doc_id"], found["item_id"], found["n_windows"], found["telling"]) == (1, 0, 14, False)
    behind = decontaminate.items_sharing(items).where(decontaminate.F.col("template").isin(found["shared"]))
    assert {r["item_id"] for r in behind.collect()} == set(range(9))


def test_an_instruction_of_many_items_gives_none_away(spark):
    ask = "Read the following question with care and choose the one right answer"
    own = [" ".join(random.Random(i).sample("red blue green old new tall small round flat warm cold dry".split(), 10)) for i in range(20)]
    items = spark.createDataFrame([(i, f"{ask}: {t}") for i, t in enumerate(own)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{ask}, said the teacher"), (2, f"Here is {own[7]} again")], "doc_id long, text string")
    found = sorted((r["doc_id"], r["item_id"], r["telling"]) for r in decontaminate.contaminated(docs, items).collect())
    assert found == [(1, 0, False), (2, 7, True)]


def test_one_of_many_variants_stands_for_them(spark):
    made = lambda a, b: f"The baker sells {a} loaves before noon and {b} more after it, so how many are sold"
    items = spark.createDataFrame([(i, made(i + 2, 3 * i + 5)) for i in range(30)], "item_id long, text string")
    docs = spark.createDataFrame([(1, made(101, 202)), (2, "The baker sells bread before noon")], "doc_id long, text string")
    assert {r["doc_id"] for r in decontaminate.contaminated(docs, items).collect()} == {1}


def _problems(n, seed):
    """Made-up word problems as templates: text with places for two names, two numbers and a unit."""
    rnd = random.Random(seed)
    nouns, verbs = "apples tickets stones letters boxes candles ropes tiles".split(), "buys carries counts sells paints sorts".split()
    for i in range(n):
        a, b, c = rnd.sample(nouns, 3)
        yield f"On day {i} of the fair {{A}} {rnd.choice(verbs)} {{x}} {a} while {{B}} {rnd.choice(verbs)} {{y}} {b} and walks {{z}} {{u}} to fetch the {c}. How many {a} and {b} do they have now?"


def test_reparameterised_questions_are_found(spark):
    rnd = random.Random(4)
    names, units = "Ann Tom Lea Max Eva Ben Ida Leo".split(), "km miles yards feet".split()

    def filled(t):
        a, b = rnd.sample(names, 2)
        return t.format(A=a, B=b, x=rnd.randint(2, 99), y=rnd.randint(2, 99), z=rnd.randint(2, 9), u=rnd.choice(units))

    asked = list(_problems(60, 1))
    items = spark.createDataFrame([(i, filled(t)) for i, t in enumerate(asked)], "item_id long, text string")
    other = sentences(9, 60)
    texts = [f"{other[i]}. {filled(t)} {other[i]}" for i, t in enumerate(asked)] + other
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"] for r in decontaminate.contaminated(docs, items).collect()}
    assert len([i for i in found if i < 60]) >= 54 and not [i for i in found if i >= 60]


def test_each_distinct_word_is_looked_up_once():
    asked = []

    class Lengths(dict):
        def __getitem__(self, word):
            asked.append(word)
            return len(word)

    texts = ["", " to be\u2003or  not\x1cto be ", "\n", "to"] + ["be to"] * 50
    doc, value = text.looked_up(texts, Lengths())
    assert sorted(asked) == ["be", "not", "or", "to"]
    assert list(zip(doc.tolist(), value.tolist())) == [(i, len(w)) for i, t in enumerate(texts) for w in t.split()]
    assert [x.tolist() for x in text.looked_up([""], Lengths())] == [[], []]


def test_word_marks():
    """Words of letters alone take a shorter way to the same code."""
    marks = lambda word: text.word_code(word) >> text.HASH_BITS << text.HASH_BITS
    expected = {"word": 0, "A": 0, "ÉTÉ": text.CAPITALS, "WORD,": text.CAPITALS, "x²": text.DIGIT, "7": text.DIGIT | text.NO_LETTER, "中": 0, "$": text.SYMBOL | text.NO_LETTER, "_": text.NO_LETTER}
    assert {word: marks(word) for word in expected} == expected
    assert len({text.word_code(w) for w in ("Été", "été", "été,", "é_té")}) == 1


def test_grade_and_toxic_agree(spark):
    model = toxicity.SeverityModel(toxicity.np.zeros(toxicity.WORDS), toxicity.np.array([0.0, 0.1, 3.0]))
    model.weights[toxicity.word_code("awful") % toxicity.WORDS] = 0.05
    docs = spark.createDataFrame([(i, "awful " * i) for i in range(200)], "doc_id long, text string")
    rows = toxicity.grade(docs, model).collect()
    assert all(r["toxic"] == (r["grade"] > 0) for r in rows) and {r["grade"] for r in rows} >= {1, 2}


def test_models_hold_on_texts_they_have_not_seen(spark):
    words = [a + b for a in "lo mi ra te su ka ne po di fu".split() for b in "len mor tas vin gup".split()]
    clean = sentences(1, 300, words)
    rude = [f"{t} awful {t} nasty horrid" for t in sentences(2, 100, words)]
    junk = [" ".join(f"{w.upper()}###" for w in t.split()) for t in sentences(3, 100, words)]
    texts = [*clean, *rude, *junk]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame(
        [(i, int(i < 400), int(300 <= i < 400)) for i in range(len(texts)) if i % 3], "doc_id long, quality int, toxic int"
    )
    scores = {r["doc_id"]: r["predicted"] for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    assert all(scores[i] == (i < 400) for i in range(0, len(texts), 3))
    grades = {r["doc_id"]: r["toxic"] for r in toxicity.grade(docs, toxicity.fit(docs, labels)).collect()}
    assert all(grades[i] == (300 <= i < 400) for i in range(0, len(texts), 3))


def test_language_backs_off_from_words_to_parts_of_words(spark):
    rows = [(i, t, "greek") for i, t in enumerate(sentences(1, 50))]
    rows += [(100 + i, t, "latin") for i, t in enumerate(sentences(2, 50, "unus duo tres quattuor quinque septem".split()))]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "alphabeta thetagamma"), (2, "quinquaginta tresdecim"), (3, "12 + 3"), (4, None), (5, "½ 5²"), (6, "tres\u00a0quinque")]
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert got == {1: "greek", 2: "latin", 3: "und", 4: "und", 5: "und", 6: "latin"}


def test_language_is_read_from_the_whole_of_a_text_without_spaces(spark):
    start = "abcdefghij" * 25
    rows = [(i, start + t.replace(" ", ""), "greek") for i, t in enumerate(sentences(1, 20))]
    rows += [(100 + i, start + t.replace(" ", ""), "latin") for i, t in enumerate(sentences(2, 20, "unus duo tres quattuor quinque septem".split()))]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, start + "alphabetagammadelta" * 3), (2, start + "septemquattuortresduo" * 3)]
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert got == {1: "greek", 2: "latin"}
