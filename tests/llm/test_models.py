"""Operators that learn: held-out accuracy on small made-up tables, and defined results for odd rows."""

import random

import numpy as np
import pytest

from statlake.llm import language, mixing, neighbours, personal_data, toxicity

ODD = [None, "", " \n", "123 !?", "x", "word " * 30_000]


def sentence(rng, syllables, words):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)  # made-up languages
    kinds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ver"], "cc": ["ção", "lho", "ka"]}
    rows = [(sentence(rng, s, 40), k) for k, s in kinds.items() for _ in range(60)] + [(None, "aa"), ("x", None), ("", "bb")]
    filters = language.fit_language_filters(spark.createDataFrame(rows, "text string, label string"))
    tests = [(i, sentence(rng, s, 8), k, 5) for i, (k, s) in enumerate(list(kinds.items()) * 20)]
    found = language.identify_languages(spark.createDataFrame(tests, "doc_id int, text string, want string, score int"), filters).collect()
    assert np.mean([r.want == r.lang_pred for r in found]) > 0.95 and all(0 <= r.score <= 1 for r in found)
    assert [filters.predict(t)[0] == "und" for t in ODD] == [True] * 4 + [False] * 2


def test_numerals_are_no_letters(spark):
    filters = language.LanguageFilters(["en"], 0, np.zeros((1 << language.SLOT_BITS, 1), np.uint8))
    assert filters.predict("½ ² 12 _")[0] == "und" and filters.predict("½ a")[0] == "en"


def test_languages_without_labels(spark):
    filters = language.fit_language_filters(spark.createDataFrame([("a", None)], "text string, label string"))
    assert filters.predict("some text") == ("und", 0.0)


def test_toxic_spans_of_held_out_texts(spark):
    rng = random.Random(4)  # made-up toxic words: "zorg" and whatever begins with "blixt"
    def text(bad):
        words = sentence(rng, ["ka", "to", "mi", "ren", "sol"], 50).split()
        for _ in range(3 * bad):
            words[rng.randrange(50)] = rng.choice(["Zorg", "blixt" + rng.choice(["ka", "mi", "to"])])
        return " ".join(words)
    rows = [(text(k % 3 == 0), int(k % 3 == 0)) for k in range(300)] + [(None, 1), ("a", None), ("b", 7)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    tests = [(text(k % 2), k % 2, "x") for k in range(100)]
    found = toxicity.score_toxicity(spark.createDataFrame(tests, "text string, want int, spans string"), model).collect()
    assert np.mean([r.want == r.predicted for r in found]) > 0.95
    words = {r.text[s.start:s.end].lower().split()[0][:4] for r in found if r.want for s in r.spans}
    assert {"zorg", "blix"} <= words and len(words) < 6
    odd = toxicity.score_toxicity(spark.createDataFrame([(t,) for t in ODD], "text string"), model).collect()
    assert [r.predicted for r in odd] == [0] * len(ODD) and all(r.spans == [] for r in odd)


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    emission, transition = rng.normal(size=(1, 5)), rng.normal(size=(2, 2))
    weight = {}
    for tags in np.ndindex(*[2] * 4):  # the chain has four places
        weight[tags] = np.exp(sum(emission[0, t] * tag for t, tag in enumerate(tags)) + sum(transition[a, b] for a, b in zip(tags, tags[1:])))
    want = [sum(w for tags, w in weight.items() if tags[t]) / sum(weight.values()) for t in range(4)]
    assert np.allclose(toxicity.chain_marginals(emission, np.array([4]), transition)[0, :4], want)


def test_no_toxic_labels(spark):
    model = toxicity.fit_toxicity(spark.createDataFrame([], "text string, label int"))
    assert toxicity.score_toxicity(spark.createDataFrame([("a b",)], "text string"), model).first().predicted == 0


@pytest.mark.parametrize("text, want", [
    ("a@b.c@d.e", [("email", 0, 5)]), ("@a.b@c.d", [("email", 1, 8)]), ("x@y", []), ("1.2.3.4.5.6.7.8", [("ip", 0, 7), ("ip", 8, 15)]),
    ("256.1.1.1", []), ("4111 1111-1111 1111", [("card", 0, 19)]), ("4111111111111112", []), ("+1 (555) 010-9999.", [("phone", 0, 17)]), ("+12", []), ("", [])])
def test_exact_patterns(text, want):
    # Made-up addresses and numbers.
    assert [(personal_data.KINDS[k], a, b) for k, a, b in personal_data.pattern_spans(text)] == want


def test_field_adds_looser_notations(spark):
    rng = random.Random(6)  # made-up addresses and numbers
    def text():
        return (f"{sentence(rng, ['ka', 'to'], 9)} +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} {sentence(rng, ['mi', 'so'], 9)} "
                f"{rng.choice(['joe', 'ann'])}.{rng.randint(10, 99)}@mail{rng.randint(1, 9)}.example.com {sentence(rng, ['ka', 'to'], 9)} {rng.randint(10**11, 10**12)} ta")
    field = personal_data.fit_span_field(spark.createDataFrame([(text(),) for _ in range(150)] + [(None,)], "text string"))
    probe = "so we call (743) 555-3824 tomorrow or write to ann.17 (at) mail3.example.com today, order 123456789012"
    base, added = personal_data.find_spans(probe, field)
    assert base == [] and [probe[a:b] for _, a, b in added] == ["(743) 555-3824", "ann.17 (at) mail3.example.com"]
    rows = spark.createDataFrame([(t, 1) for t in ODD], "text string, base int")
    assert all(r.base == [] and r.added == [] for r in personal_data.find_personal_data(rows, field).collect())


def test_spans_of_long_and_odd_texts():
    # Made-up numbers; the weights know only two notations of phone numbers.
    unlikely, phone = np.full(4, -0.5), np.array([-0.5, -0.5, -0.5, 9.0])
    field = personal_data.SpanField({"any": unlikely, "shape d3_d3_d4": phone, "shape d3 d3 d4": phone})
    text = "call 212_555_0199 or 212 555 0143 " * 3000
    found = personal_data.find_spans(text, field)[1]
    assert [text[a:b] for _, a, b in found[:2]] == ["212_555_0199", "212 555 0143"] and len(found) >= 5999
    for _, spans in personal_data.candidates("7 " * 100_000):
        assert len(spans) <= personal_data.MOST_TOKENS
    grid = personal_data.lattice("_12_34__5 (at) x")
    assert len(grid.features) == len(grid.first) > 0


def test_field_sees_capitals_and_inner_blanks(spark):
    rng = random.Random(6)  # made-up addresses
    def text():
        return (f"{sentence(rng, ['ka', 'to'], 20)} {rng.choice(['joe', 'ann'])}.{rng.randint(10, 99)}@mail{rng.randint(1, 9)}.example.com {sentence(rng, ['mi', 'so'], 20)} "
                f"{'.'.join(str(rng.randint(0, 255)) for _ in range(4))} {sentence(rng, ['ka', 'to'], 20)}")
    field = personal_data.fit_span_field(spark.createDataFrame([(text(),) for _ in range(200)], "text string"))
    for span in ("ann.17 (AT) mail3.example.com", "joe.23 ( at ) mail4.example.com", "10 . 0 . 0 . 1"):
        probe = f"so we see {span} today"
        assert [probe[a:b] for _, a, b in personal_data.find_spans(probe, field)[1]] == [span]


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 3000)] + 0.5 * rng.normal(size=(3000, 16))
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5001, [0.0] * 16, 1), (5002, [None] + [1.0] * 15, 1), (5003, [float("nan")] * 16, 1), (None, [1.0] * 16, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    found = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=10, sample_rows=1000).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        score = (vectors * vectors[query]).sum(1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(3000), -score))[:10]
        hits += len(set(best) & set(part["vec_id"]))
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 11)) and np.array_equal(part["score"], score[part["vec_id"]])
    assert found["query_id"].nunique() == 150 and hits / 1500 > 0.9


def test_neighbours_of_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in neighbours.nearest_neighbours(df, df).orderBy("query_id").collect()] == [(0, 1, 1, 0.5), (1, 1, 0, 0.5)]
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_expected_tokens_meet_targets(spark, least):
    rng = random.Random(9)
    kinds = {"a": ["ka", "to"], "b": ["sch", "ung"]}
    docs = [(i, sentence(rng, kinds["b" if i % 5 else "a"], rng.randint(5, 80)), "b" if i % 5 else "a") for i in range(500)]
    df = spark.createDataFrame(docs + [(None, None, None), (900, "", None)], "doc_id long, text string, label string")
    mixed = mixing.mix_to_targets(df, df.select("text", "label"), {"a": 0.4, "b": 0.6}, least=least).toPandas()
    shares, weight = np.stack(mixed["shares"]), (mixed["tokens"] * mixed["rate"]).to_numpy()
    assert np.allclose(weight @ shares / weight.sum(), [0.4, 0.6], atol=0.01)
    assert mixed["rate"].min() >= least and len(mixed) == 502 and (mixed["copies"] - mixed["rate"]).abs().max() < 1


def test_missed_targets_are_told(spark):
    rows = spark.createDataFrame([(10, [1.0, 0.0]), (20, [1.0, 0.0])], "tokens long, shares array<double>")
    with pytest.warns(UserWarning, match="were missed"):
        mixing.fit_steps(rows, np.array([0.5, 0.5]), 0.0)
    even = spark.createDataFrame([(10, [1.0, 0.0]), (30, [0.0, 1.0])], "tokens long, shares array<double>")
    with pytest.warns(UserWarning, match="after 0 steps"):
        mixing.fit_steps(even, np.array([0.5, 0.5]), 0.0, most=0)


def test_queries_visit_parts_until_they_hold_enough_rows():
    router = neighbours.PartRouter(np.array([[3.0, 2.0, 1.0, 0.0], [0.0, 0.0, 0.0, 0.0]]), 1)
    ask = np.array([[1.0], [-1.0]])
    assert [parts.tolist() for parts in router.visited(ask, {0: 5, 1: 1, 3: 9}, 6)] == [[0, 1], [3]]
    assert [len(parts) for parts in router.visited(ask, {0: 5, 1: 1, 3: 9}, 99)] == [4, 4]


def test_mixing_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string, label string")
    assert mixing.mix_to_targets(df, df, {"a": 1.0}).count() == 0


def test_very_long_texts_are_tagged_like_short_ones():
    model = toxicity.ToxicityModel({"bad$": 4.0}, -2.0, np.array([[0.5, -1.0], [-0.3, 1.0]]))
    chain = "good bad " * (toxicity.CHAIN // 2)
    repeats = 2 * toxicity.CHAINS_AT_ONCE + 1
    short, long = model.tag([chain, chain * repeats])
    assert np.array_equal(long, np.tile(short, repeats))
