"""Corpus operators against brute force, on small made-up rows with nulls, repeats and empty texts."""

import dataclasses
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierline.llm import host_quality, jaccard_join, line_dedup, mixture, ngram_lm, packing, personal_data, shards, toxicity, vector_search
from tierline.llm.words import hashed_words

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, score string, n_tokens string"


def _texts():
    """Made-up texts: near copies, a short one, an empty one, a null, a very long one."""
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("abcdeé"), rng.integers(1, 6)))
    long = [word() for _ in range(30_000)]
    base = [word() for _ in range(120)]
    near = [*base[:60], "changed", *base[61:]]
    return [" ".join(base), " ".join(near), "".join(c.upper() if c.isascii() else c for c in " ".join(base)), "a b", "a  b", "", None, " ".join(long), "x\n\ny\tz", " ".join(base[:50] + long[:70])]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with a repeated row, a null id, and columns named like results."""
    rows = [(k, t, f"s{k % 3}" if k != 4 else None, "clash", "clash") for k, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[0], (None, "lone text without an id here", "s1", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_groups(docs, none):
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs).collect()}
    assert {x[0]: x[2] for x in found} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, None: None}
    assert {x[0]: x[1] for x in found}[3] == 1 and {x[0]: x[1] for x in found}[6] == 0
    kept = [r.doc_id for r in jaccard_join.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == [0, 3, 5, 6, 7, 8, 9, None]
    assert jaccard_join.similar_groups(none).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    # Made-up texts: three without an id, two that share one, and a copy of the first.
    rows = [(None, "one text about the weather in spring"), (None, "another that tells of ships and harbours"), (1, "a third with a list of garden tools"),
            (1, "a fourth on how bread is baked at home"), (2, "one text about the weather in spring"), (None, "a fifth that counts the stars of winter")]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(rows[0][1], 2), *((t, k) for k, t in rows[1:4] + rows[5:])], key=lambda x: x[0])


def test_a_null_id_is_no_null_text(spark):
    rows = [(5, None), (None, "5")]  # made up
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows, key=str)


def test_a_tile_links_what_brute_force_links():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 400).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[: 400 - cut], rng.integers(0, 2**63, cut).astype(np.uint64)])) for cut in rng.integers(0, 200, 60)]
    size = np.array([len(s) for s in sets])
    maps, _ = jaccard_join.parity_maps(np.concatenate(sets), np.concatenate([[0], np.cumsum(size)]), np.full(60, 512))

    def groups(pairs):
        of = list(range(60))
        for a, b in pairs:
            of = [of[a] if x == of[b] else x for x in of]
        return sorted(tuple(i for i in range(60) if of[i] == g) for g in set(of))

    alike = [(a, b) for a in range(60) for b in range(a) if 4 * (o := len(np.intersect1d(sets[a], sets[b]))) >= 3 * (size[a] + size[b] - o)]
    assert groups(jaccard_join.group_members(size, maps.view(np.uint64).reshape(60, -1), sets)) == groups(alike)


@pytest.mark.parametrize("order", [2, 3])
def test_probabilities_add_up_to_one(spark, scratch, order):
    texts = ["the cat sat", "the cat ran", "A cat sat on the mat", None, "the the the"]
    model = ngram_lm.train(spark.createDataFrame([(t,) for t in texts], "text string"), f"{scratch}/lm", order)
    counts = Counter(w for t in texts for w in [*WORDS.findall((t or "").lower()), None])
    assert (model.tokens, model.vocabulary) == (sum(counts.values()), len(counts))
    vocabulary = [w for w in counts if w] + ["unseen"]
    asked = spark.createDataFrame([(w, f"the cat {w}") for w in vocabulary] + [("", "the cat"), ("start", "the")], "word string, text string")
    rows = {r.word: r for r in ngram_lm.score(asked, model).collect()}
    first = rows["cat"].n_tokens
    assert first == 4 and rows["unseen"].n_known == 3
    base = sum(math.log10((counts[w] + 1) / (model.tokens + model.vocabulary + 1)) for w in ("the", "cat", "sat", None))
    assert rows["sat"].base_score == pytest.approx(base)
    hashes = lambda text: hashed_words(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))[0]
    words, before = hashes("\n".join(vocabulary)), hashes("the cat")
    last = np.append(words, ngram_lm.END)
    grams = [np.full(len(last), w) for w in before][-(order - 1) :] + [last]
    assert (10 ** model.token_scores(grams)[0]).sum() == pytest.approx(1.0)


def test_untrained_model_scores_every_row(docs, none, scratch):
    model = ngram_lm.train(none, f"{scratch}/lm")
    rows = ngram_lm.score(docs, model).collect()
    assert len(rows) == 12 and {r.n_known for r in rows} == {0}


def test_toxicity_generalises(spark, docs, none):
    rng = np.random.default_rng(3)
    filler = [f"word{k}" for k in range(200)]
    # Made-up insults stand for what makes a text toxic.
    rows = [(" ".join([*rng.choice(filler, 30), *(["Nasty!"] if k % 4 == 0 else [])]), int(k % 4 == 0)) for k in range(600)]
    labelled = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id int, text string, label int")
    model = toxicity.train(labelled.drop("label"), labelled.drop("text"))
    asked = spark.createDataFrame([("new words with nasty things",), ("new words with nice things",), ("",), (None,)], "text string")
    bad, good, empty, null = (r.score for r in toxicity.score(asked, model, keep_text=True).collect())
    assert bad > 0.7 > 0.3 > good and empty == null < 0.7
    untrained = toxicity.train(none, none.selectExpr("doc_id", "0 AS label"))
    assert {r.score for r in toxicity.score(docs, untrained).collect()} == {0.5}


def test_toxicity_sample(spark):
    """Copies count once, missing labels don't count, and the sample keeps to its bounds; the longest texts go first."""
    rows = [*((f"text {k}", k % 2) for k in range(3000)), *[("a copy", 0)] * 2000, ("a copy", 1), ("long " * 50, 1), (None, 1), ("unlabelled", None)]
    frame = spark.createDataFrame([(k, *row) for k, row in enumerate([*rows, rows[0]])], "doc_id int, text string, label int")
    docs, labels = frame.drop("label"), frame.drop("text").union(frame.drop("text").limit(5))
    sample = lambda size, chars: toxicity.labelled_sample(docs.union(docs), labels, "doc_id", "text", "label", size, chars)
    everything = sorted([*((f"text {k}", k % 2) for k in range(3000)), ("a copy", 1), ("long " * 50, 1)])
    assert sorted((r.text, r.label) for r in sample(5000, 1_000_000).collect()) == everything
    without = [x for x in everything if len(x[0]) < 100]
    assert sorted((r.text, r.label) for r in sample(5000, sum(len(t) for t, _ in without)).collect()) == without
    assert sample(1000, 1_000_000).count() == 1000


def test_boilerplate_lines(spark):
    rows = [(k, f"menu\nown line {k}\n\n menu ", "site") for k in range(20)] + [(20, "menu\nother", "small"), (21, None, "site"), (22, "menu", None)]
    out = {r.doc_id: (r.text, r.dropped_lines) for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert out[3] == ("own line 3\n", 2) and out[20] == ("menu\nother", 0) and out[21] == (None, 0) and out[22] == ("menu", 0)
    # One page crawled many times is one page.
    same = spark.createDataFrame([(k, "all alike", "site") for k in range(50)], "doc_id int, text string, source string")
    assert {r.text for r in line_dedup.drop_boilerplate(same).collect()} == {"all alike"}


def test_quality_measures_and_hosts(spark, docs, none):
    for r in host_quality.text_measures(docs.select("doc_id", "text")).collect():
        text = _texts()[r.doc_id] if r.doc_id is not None else "lone text without an id here"
        words = WORDS.findall(text or "")
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
    good = " ".join(f"w{k}" for k in range(20))
    rows = [(h, "short" if (h == "bad" and k < 90) or k == 0 else good) for h in ("bad", "fine", "good") for k in range(100)] + [("tiny", "short"), ("tiny", good)]
    kept = Counter((r.source, r.kept) for r in host_quality.judge(spark.createDataFrame(rows, "source string, text string")).collect())
    assert kept["bad", True] == 0 and kept["good", True] == 99
    assert host_quality.judge(none).count() == 0


def test_personal_data(spark):
    # Made-up addresses and numbers; the card and account numbers are published test values.
    texts = [
        "écrire à a.b@mail.example.com_x@y.zz, tel 555-123-4567", "card 4111 1111 1111 1111 not 4111 1111 1111 1112", "at 10.0.0.256 or 10.0.0.25",
        "DE89370400440532013000 is fine, DE89370400440532013001 is not", "+49 (30) 1234-5678 and +1", "1 " * 5000, "9" * 50_000, None, "",
    ]
    rows = personal_data.find_spans(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).orderBy("id").collect()
    found = [[(s["kind"], (r.text or "")[s["start"] : s["end"]]) for s in r.spans or []] for r in rows]
    assert found[0] == [("email", "a.b@mail.example.com"), ("email", "_x@y.zz"), ("local_phone", "555-123-4567")]
    assert found[1:5] == [[("card", "4111 1111 1111 1111")], [("ip", "10.0.0.25")], [("iban", "DE89370400440532013000")], [("phone", "+49 (30) 1234-5678")]]
    assert found[5:] == [[]] * 4


def test_account_numbers_in_groups(spark):
    # Made-up sentences around published example numbers.
    texts = [
        "DE89 3704 0044 0532 0130 00", "pay BE68 5390 0754 7034 BIC GEBABEBB or GB82 WEST 1234 5698 7654 32.", "BE68 5390 0754 7034 GB82WEST12345698765432",
        "DE89 3704 0044 0532 0130 01", "DE89  3704 0044 0532 0130 00",
    ]
    rows = personal_data.find_spans(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).orderBy("id").collect()
    found = [[r.text[s["start"] : s["end"]] for s in r.spans if s["kind"] == "iban"] for r in rows]
    assert found == [
        ["DE89 3704 0044 0532 0130 00"], ["BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32"], ["BE68 5390 0754 7034", "GB82WEST12345698765432"], [], [],
    ]


def test_context_words_on_both_sides(spark):
    # Made-up numbers.
    texts = ["123-45-6789 (SSN)", "555-123-4567 (mobile)", "SSN 123-45-6789", "123-45-6789", "555-123-4567" + " " * 40 + "mobile"]
    rows = personal_data.find_spans(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).orderBy("id").collect()
    assert [[s["kind"] for s in r.spans] for r in rows] == [["social_security"], ["local_phone"], ["social_security"], [], []]


def test_scores_equal_a_plain_model(spark, scratch):
    """Interpolated Kneser-Ney bigrams by the book, in plain Python."""
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.choice(["a", "b", "c", "d", "E", "fé"], size, p=[0.4, 0.2, 0.2, 0.1, 0.05, 0.05])) for size in rng.integers(0, 30, 60)]
    grams = Counter(pair for t in texts for pair in zip(["<", *WORDS.findall(t.lower())], [*WORDS.findall(t.lower()), ">"]))
    before = Counter(w for _, w in grams)  # distinct words before each word
    cuts = lambda counts: [0, *ngram_lm._discounts(*(list(counts.values()).count(k) for k in (1, 2, 3, 4)))]
    one, two = cuts(before), cuts(grams)
    spare = sum(one[min(n, 3)] for n in before.values()) / len(grams)

    def p(u, w):
        low = (before[w] - one[min(before[w], 3)]) / len(grams) + spare / (len(before) + 1)
        after = [n for (a, _), n in grams.items() if a == u]
        return (grams[u, w] - two[min(grams[u, w], 3)] + sum(two[min(n, 3)] for n in after) * low) / sum(after) if after else low

    model = ngram_lm.train(spark.createDataFrame([(t,) for t in texts], "text string"), f"{scratch}/plain")
    asked = [*texts[:20], "", "new words a", "d d d fé"]
    found = ngram_lm.score(spark.createDataFrame(list(enumerate(asked)), "id int, text string"), model).collect()
    for r in found:
        words = WORDS.findall(asked[r.id].lower())
        assert r.score == pytest.approx(sum(math.log10(p(u, w)) for u, w in zip(["<", *words], [*words, ">"])))


def test_a_missing_model_file_is_an_error(spark, scratch):
    model = ngram_lm.train(spark.createDataFrame([("a b c",)], "text string"), f"{scratch}/whole")
    moved = dataclasses.replace(model, folder=f"{scratch}/elsewhere")
    with pytest.raises(Exception, match="No such file"):
        ngram_lm.score(spark.createDataFrame([("a b",)], "text string"), moved).collect()


def test_many_spans_in_one_text(spark):
    # Made-up addresses; only those near the word "mail" get its score, also where that is in another piece of the text.
    words = [f"é {'mail' if k % 10 == 0 else 'text'} me{k}@x{k}.org;" + " " * 45 for k in range(3000)]
    text = "".join(words)
    found = personal_data.find_spans(spark.createDataFrame([(text,)], "text string")).first().spans
    assert [(s.start, s.end, s.score > 1) for s in found] == [(*m.span(), text[m.start() - 5 : m.start() - 1] == "mail") for m in re.finditer(r"me\d+@x\d+\.org", text)]


def test_running_totals(spark):
    sizes = [[], [3], [1, 2, 3, 4, 5], list(range(1000))]
    rows = spark.createDataFrame([(x,) for x in sizes], "sizes array<int>").select(personal_data.running_totals(F.col("sizes")).alias("t")).collect()
    assert [r.t for r in rows] == [np.cumsum(x).tolist() for x in sizes]


def test_equal_groups_are_spread_evenly(spark):
    copies = spark.range(9 * 400).selectExpr("id AS doc_id", "repeat(CAST(id % 9 AS STRING), 50) AS text")
    sizes = Counter()
    for r in shards.assign_shards(copies, 8).collect():
        sizes[r.shard] += r["size"]
    assert len(sizes) == 8 and max(sizes.values()) < 1.05 * min(sizes.values())


def test_shards_are_even_and_numbered(docs, none, spark):
    many = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'hot copy', repeat('x', CAST(id % 97 AS INT))) AS text")
    rows = shards.assign_shards(many.union(many.limit(5)), 4).collect()
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(rows) == 3005 and max(size.values()) < 1.05 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.assign_shards(docs, 3).count() == 12 and shards.assign_shards(none, 3).count() == 0


def _budgets(spark, tokens, *plan):
    names = [f"level{k}" for k in range(len(next(iter(tokens))))]
    leaves = spark.createDataFrame([(*leaf, n) for leaf, n in tokens.items()], ", ".join(f"{n} string" for n in names) + ", tokens bigint")
    return {tuple(r[n] for n in names): r.budget for r in mixture.leaf_budgets(leaves, names, *plan).collect()}


def test_budgets_go_to_siblings_first(spark):
    tokens = {("a", "x"): 100, ("a", "y"): 1000, ("b", "z"): 1000}
    budget = _budgets(spark, tokens, {("a",): 1, ("b",): 1, ("a", "x"): 1, ("a", "y"): 1}, 1.0, 1000, 1)
    assert budget == pytest.approx({("a", "x"): 100, ("a", "y"): 400, ("b", "z"): 500})
    assert sum(_budgets(spark, tokens, {}, 0.5, 10_000, 2).values()) == pytest.approx(4200)
    # What no sibling can use goes to the other branch; nodes without weight come last.
    assert _budgets(spark, tokens, {("a",): 3, ("b",): 1}, 1.0, 1600, 1) == pytest.approx({("a", "x"): 100, ("a", "y"): 1000, ("b", "z"): 500})
    assert _budgets(spark, tokens, {("a",): 0}, 1.0, 1050, 1) == pytest.approx({("a", "x"): 50 / 11, ("a", "y"): 500 / 11, ("b", "z"): 1000})


def test_budgets_equal_a_search_for_the_rate(spark):
    """A node's rate is found by halving; nulls are nodes of their own."""
    rng = np.random.default_rng(3)
    tokens = {(str(rng.integers(4)), None if k % 7 == 0 else str(k % 5), str(k)): int(rng.integers(1, 10) ** rng.integers(1, 7)) for k in range(60)}

    def expected(budget, path, leaves):
        if len(path) == 3:
            return {path: budget}
        below = defaultdict(dict)
        for leaf, n in leaves.items():
            below[leaf[: len(path) + 1]][leaf] = n
        size = {node: sum(own.values()) for node, own in below.items()}
        low, high = 0.0, 1e12
        for _ in range(200):
            rate = (low + high) / 2
            low, high = (rate, high) if sum(min(3 * n, rate * n**0.6) for n in size.values()) < budget else (low, rate)
        return {leaf: b for node, own in below.items() for leaf, b in expected(min(3 * size[node], high * size[node] ** 0.6), node, own).items()}

    for part in (0.01, 0.4, 1.5, 2.9):
        total = part * sum(tokens.values())
        assert _budgets(spark, tokens, {}, 0.6, total, 3) == pytest.approx(expected(total, (), tokens), rel=1e-6)


def test_mixture_of_many_sources(spark):
    many = spark.range(250_000).selectExpr("id AS doc_id", "CAST(id AS STRING) AS source", "'one two' AS text", "'x' AS lang")
    assert mixture.mix_sources(many, ["lang", "source"]).selectExpr("sum(doc_id)", "max(epoch)").first()[:] == (249_999 * 125_000, 0)


def test_mixture_reaches_its_targets(spark, docs, none):
    many = spark.range(4000).selectExpr("id", "IF(id < 3000, 'big', 'small') AS source", "'one two three four five' AS text")
    out = mixture.mix_sources(many, ["source"], {("big",): 1, ("small",): 1}, total_tokens=16_000)
    took = {(r.source, r.epoch): r["count"] for r in out.groupBy("source", "epoch").count().collect()}
    assert took == {("big", 0): 1600, ("small", 0): 1000, ("small", 1): 600}
    assert {r.doc_id for r in mixture.mix_sources(docs, ["source"]).collect()} == {*range(10), None}
    assert mixture.mix_sources(none, ["source"]).count() == 0


def test_packing_is_an_exact_round_trip(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path) as file:
        vocabulary = file.read()
    pieces = packing.pack_documents(docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), vocabulary, 2, capacity=512).collect()
    whole, room = defaultdict(dict), defaultdict(list)
    for p in pieces:
        whole[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        room[p.sequence_id].append((p.offset, p.length))
    reference = Tokenizer.from_str(vocabulary)
    for k, text in enumerate(_texts()):
        assert sum((ids for _, ids in sorted(whole[k].items())), []) == [*reference.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in room.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    assert packing.pack_documents(none, vocabulary, 2).count() == 0


def test_odd_words_get_the_tokenizers_ids():
    from tierline.llm.token_ids import PieceEncoder

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        own = PieceEncoder(file.read())
    texts = ["Don't 'tis we'LL''s", "x<|endoftext|>y <|ENDOFTEXT|>", "don—t. “So” 12a3%%b", "é   ǅ ΑΣ\x1cq\x00", "", " 日本語 text"]
    data = [t.encode() for t in texts]
    ids, first = own.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), 2)
    for k, text in enumerate(texts):
        assert ids[first[k] : first[k + 1]].tolist() == [*own.tokenizer.encode(text, add_special_tokens=False).ids, 2], text


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (300, 8)).astype(float)
    vectors[10] = vectors[11]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(300, None), (301, [float("nan")] * 8), (302, [None] * 8), (None, [1.0] * 8), (0, vectors[0].tolist())]
    got = {tuple(r) for r in vector_search.nearest(spark.createDataFrame(rows, "id bigint, vector array<double>"), "id % 20 = 0", 5).collect()}
    score = vectors @ vectors.T
    want = {(q, n + 1, int(c), score[q, c]) for q in range(0, 300, 20) for n, c in enumerate([c for c in np.lexsort((range(300), -score[q])) if c != q][:5])}
    assert got == want
