"""Each corpus operator against a brute-force version, a round trip or held-out rows."""

import json
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockflow.llm.columns import WorkTables
from stockflow.llm import contamination, divergence, language, neardup, packing, passages, perplexity, pieces, privacy, quality

WORDS = "the of and stone river light garden window quiet market seven letter bridge morning".split()
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing", "er"]) for _ in range(n))


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["tha", "ing", "ou", "wh"], "bb": ["sch", "ei", "ung", "zu"]}
    rows = [(i, "".join(rng.choice(parts[k]) + rng.choice(["", " "]) for _ in range(60)), k) for i in range(200) for k in parts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 150"))
    found = language.identify(docs.where("doc_id >= 150"), model)
    assert found.where("lang = lang_pred and score between 0.5 and 1").count() == 100


def test_language_of_odd_rows(spark, odd_docs):
    model = language.train(odd_docs)
    found = language.identify(odd_docs, model)
    assert found.count() == odd_docs.count()
    assert found.where("text is null or text in ('', '1 2 3')").select("lang_pred", "score").distinct().collect() == [("und", 0.0)]
    assert language.identify(odd_docs.limit(0), language.train(odd_docs.limit(0))).count() == 0


def brute_links(texts, n, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set()))
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, n, percent):
    rng = random.Random(n)
    texts = ["", None, "one", "one", "one two", " ONE  two "]
    for _ in range(12):
        base = sentence(rng, rng.choice([8, 40, 120])).split()
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    found = neardup.near_duplicates(docs_of(spark, texts), n=n, percent=percent)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == brute_links(texts, n, percent)


def test_only_equal_texts_under_one_id_are_merged(spark):
    rng = random.Random(6)
    one, two, three, four = (" ".join(f"w{rng.randrange(10_000)}" for _ in range(40)) for _ in range(4))
    docs = spark.createDataFrame([(None, one), (None, two), (1, three), (1, three), (1, four)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(r["text"] for r in kept) == sorted([one, two, three, four])


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert neardup.components(links, WorkTables(spark, "chain")).agg(F.count("*"), F.max("component")).first() == (41, 0)


def test_repeated_passages_equal_a_window_count(spark):
    rng = random.Random(2)
    shared = sentence(rng, 50)
    texts = [sentence(rng, 30) + " " + shared + "\n" + sentence(rng, 9), shared, sentence(rng, 80), "of the " * 60, None, "short", "short"]
    counts, split = Counter(), [(t or "").split() for t in texts]
    for words in split:
        counts.update(tuple(words[i:i + 35]) for i in range(len(words) - 34))
    expected = {}
    for key, words in enumerate(split):
        gone = {j for i in range(len(words) - 34) if counts[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected[key] = " ".join(w for i, w in enumerate(words) if i not in gone)
    docs = docs_of(spark, texts).withColumn("row", -F.col("doc_id")).withColumn("at", F.lit("x")).withColumn("hash", F.lit(1))
    found = passages.remove_repeated(docs).collect()
    assert {r["doc_id"]: r["kept_text"] for r in found} == expected
    assert all((r["row"], r["at"], r["hash"]) == (-r["doc_id"], "x", 1) for r in found)


def test_language_model_prefers_text_like_its_training(spark):
    rng = random.Random(3)
    texts = [" ".join(f"{a} {a}ly" for a in rng.choices(WORDS, k=40)) for _ in range(300)] + ["", "never seen words"]
    docs = docs_of(spark, texts).select(F.col("doc_id").alias("id"), (F.col("doc_id") % 10).cast("int").alias("fold"), "text")
    known = perplexity.learn(docs)
    found = perplexity.score(docs, known)
    assert found.count() == len(texts)
    held_out = found.where("fold = 0 and id < 300").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > 0.7 * held_out[1]  # every other word follows from the one before
    assert found.where("id = 300").select("n_tokens", "n_known").first() == (1, 1)
    assert np.allclose(known.weights.sum(1), 1)


def test_language_model_counts_every_word_and_pair(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.4)) % 5_000}" for _ in range(rng.randrange(30))) for _ in range(400)]
    rows = [(i, i % 10, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id long, fold int, text string")
    known = perplexity.learn(docs)
    chains = [["", *text.split(), ""] for text in texts]
    words = Counter(w for i, c in enumerate(chains) if i % 10 for w in c[1:])
    pairs = Counter(p for i, c in enumerate(chains) if i % 10 for p in zip(c, c[1:]))
    assert (known.total, known.distinct) == (sum(words.values()), len(words))

    def expected(chain):
        total = 0.0
        for before, now in zip(chain, chain[1:]):
            weight = known.weights[min(int(np.log2(words[before] + 1)), len(known.weights) - 1)]
            total += np.log10(weight @ [pairs[before, now] / max(words[before], 1), words[now] / known.total, 1 / (len(words) + 1)])
        return total

    found = {r["id"]: r["score"] for r in perplexity.score(docs, known).collect()}
    assert found == pytest.approx({i: expected(c) for i, c in enumerate(chains)})


def test_language_model_knows_a_pair_seen_once_in_a_tuning_text(spark):
    rows = [(i, 2 + i % 8, "stone river light") for i in range(40)] + [(40, 1, "garden window"), (41, 0, "garden window"), (42, 0, "window garden")]
    docs = spark.createDataFrame(rows, "id long, fold int, text string")
    found = {r["id"]: r["score"] for r in perplexity.score(docs, perplexity.learn(docs)).collect()}
    assert found[41] > found[42] + 0.1


def test_piece_counts_equal_greedy_matching():
    vocabulary = [b" ab", b" abcde", b"bc", b"cd", b"cdef", b"e", b"fg", b" "]
    known = {*vocabulary, *(bytes([b]) for b in range(256))}
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefg", k=rng.randrange(1, 12))).encode() for _ in range(400)]

    def greedy(word):
        left, n = b" " + word, 0
        while left:
            left, n = left[max(i for i in range(1, len(left) + 1) if left[:i] in known):], n + 1
        return n

    ends = np.cumsum([len(w) for w in words])
    counts = pieces.PieceAutomaton.build(vocabulary).count(np.frombuffer(b"".join(words), np.uint8), np.concatenate([[0], ends[:-1]]), ends)
    assert counts.tolist() == [greedy(w) for w in words]


def test_numbers_names_and_units_may_change_in_a_question(spark):
    question = "A train leaves at noon and Anna asked whether Anna could ride 40 km with it and then walk another 12 km home alone"
    texts = [question.replace("40", "75").replace("Anna", "Clara").replace("km", "miles"), question.replace("whether Anna", "whether Dora"),
             "A train leaves at dawn but nobody rides along with it today or any other day of the week", None, ""]
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id long, text string")
    found = contamination.find_contamination(docs_of(spark, texts), benchmark, least_share=0.0)
    shares = {r["doc_id"]: r["share"] for r in found.collect()}
    assert shares[0] == 1.0
    assert shares[1] < 1.0  # one name where the question has it twice
    assert set(shares) == {0, 1}


def test_questions_of_little_but_numbers_are_found(spark):
    texts = ["They ask: What is 17 times 23? Nobody knows.", "so 12 + 7 * 3 - 4 / 2 = ? is asked", "so 15 + 8 * 6 - 9 / 3 = ? is asked", "What is 18 times 23?"]
    benchmark = spark.createDataFrame([(1, "What is 17 times 23?"), (2, "12 + 7 * 3 - 4 / 2 = ?")], "item_id long, text string")
    found = contamination.find_contamination(docs_of(spark, texts), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 1), (1, 2), (2, 2)}


def test_a_name_may_open_a_sentence(spark):
    # Made-up word problems.
    question = "Peter buys 12 red apples at the market. Peter gives 5 of them to his sister. How many apples does he have left?"
    texts = ["so " + question.replace("Peter", "Laura").replace("12", "30").replace("5", "7"), "Peter likes the market and his sister likes red apples more than he does"]
    benchmark = spark.createDataFrame([(1, question), (2, "Who won?")], "item_id long, text string")
    found = contamination.find_contamination(docs_of(spark, [*texts, "they asked who won? nobody"]), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 1), (2, 2)}


def test_packing_leaves_no_gap_and_decodes(spark, odd_docs):
    tokenizers = pytest.importorskip("tokenizers")
    coder = tokenizers.Tokenizer.from_file(VOCABULARY)
    known = pieces.read_vocabulary(VOCABULARY)
    encoder = packing.Encoder(known, pieces.read_special(VOCABULARY))
    texts = [r["text"] for r in odd_docs.collect()] + ["it's  two\n\n lines  here \t", "a <|endoftext|> b  <|endoftext|><|endoftext|>\n<|endoftext", "<|endoftext|>"]
    for row, ids in encoder.encode(pa.array(texts, pa.string())):
        assert ids.tolist() == coder.encode(texts[row] or "", add_special_tokens=False).ids
    rows = packing.pack_documents(odd_docs, VOCABULARY).collect()
    taken = {}
    for r in rows:
        taken.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in taken.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= packing.CAPACITY


def test_best_two_fit_uses_every_piece_once():
    counts = np.random.default_rng(5).integers(0, 30, packing.CAPACITY + 1)
    counts[0] = 0
    used, sequences = np.zeros_like(counts), 0
    for pattern, repeats in packing.best_two_fit(counts):
        assert sum(pattern) <= packing.CAPACITY
        np.add.at(used, pattern, repeats)
        sequences += repeats
    assert (used == counts).all()
    assert sequences <= 1.01 * (counts * np.arange(len(counts))).sum() / packing.CAPACITY + 1


def test_quality_rules_count_and_judge(spark, odd_docs):
    rng = random.Random(6)
    good = [sentence(rng, 200) for _ in range(30)]
    marked = " ".join(w + "$$$" for w in sentence(rng, 200).split())
    docs = docs_of(spark, [*good, marked, "the cat\nthe cat\n\n"]).withColumn("lang", F.lit("en"))
    measured = divergence.measure(docs)
    found = {r["doc_id"]: r for r in divergence.judge(measured, divergence.references(measured)).collect()}
    assert [found[i]["base_failed"] or found[i]["kept"] for i in range(30)] == [True] * 30
    assert not found[30]["kept"]
    assert (found[31]["n_words"], found[31]["word_chars"], found[31]["n_dup_lines"]) == (4, 12, 1)
    measured = divergence.measure(odd_docs)
    assert divergence.judge(measured, divergence.references(measured)).count() == odd_docs.count()


def test_trees_learn_an_interaction():
    x = np.random.default_rng(7).random((4000, 3)).astype(np.float32)
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    assert ((quality.fit(x[:3000], y[:3000]).score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_training_takes_the_smallest_hashes(spark, monkeypatch):
    measured = spark.range(2000).withColumnRenamed("id", "doc_id").select("doc_id", *[(F.col("doc_id") + i).cast("float").alias(c) for i, c in enumerate(quality.STATISTICS)])
    labels = measured.select("doc_id", F.when(F.col("doc_id") % 5 > 0, F.col("doc_id") % 2).alias("quality"))
    sampled = []
    monkeypatch.setattr(quality, "fit", lambda x, y: sampled.append(x[:, 0]))
    quality.train(measured, labels, most_rows=300)
    known = labels.where("quality is not null").orderBy(F.xxhash64("doc_id")).limit(300).collect()
    assert sorted(sampled[0]) == sorted(r["doc_id"] for r in known)
    quality.train(measured.limit(0), labels, most_rows=300)
    assert len(sampled[1]) == 0


def test_statistics_of_odd_rows(odd_docs):
    found = quality.measure(odd_docs).toPandas()[quality.STATISTICS]
    assert np.isfinite(found.to_numpy()).all()
    assert quality.fit(np.zeros((0, 3), np.float32), np.zeros(0)).score(np.zeros((2, 3), np.float32)).tolist() == [0.5, 0.5]


def test_personal_data_and_revealing_terms(spark, odd_docs):
    # Made-up addresses and numbers.
    rows = [f"word{i} Zorblax{'' if i % 2 else ','} mail ann@x.example.com end{i}" for i in range(6)] + ["we met zorro and Zorblax there", "card 4111 1111 1111 1111, 10.0.0.300, +1 (202) 555-0100"]
    found = {r["doc_id"]: r["text"] for r in privacy.redact(privacy.sanitise(docs_of(spark, rows))).collect()}
    assert found[7] == "card [CARD], 10.0.0.300, [PHONE]"
    assert "Zorblax" not in found[6]
    assert "[EMAIL]" in found[0]
    assert privacy.redact(privacy.sanitise(odd_docs)).count() == odd_docs.count()


def test_copied_pages_do_not_hide_a_revealing_term(spark):
    # Made-up names and addresses.
    pages = [f"page{i} has Zorblax ann@x.example.com end{i}" for i in range(3)]
    copies = ["only Quibbon bob@x.example.com here"] * 20
    found = [r["text"] for r in privacy.redact(privacy.sanitise(docs_of(spark, pages * 20 + copies))).collect()]
    assert not any("Zorblax" in text for text in found)
    assert sum("Quibbon" in text for text in found) == 20  # copies of one neighbourhood are no support


def test_a_term_may_reveal_several_values_at_once(spark):
    # Made-up names, addresses and numbers.
    rows = [f"page{i} Zorblax ann@x.example.com 10.1.2.3 +12025550100 end{i}" for i in range(10)] + ["we met Zorblax there"]
    found = {r["doc_id"]: r["text"] for r in privacy.redact(privacy.sanitise(docs_of(spark, rows))).collect()}
    assert "Zorblax" not in found[10]


def test_long_neighbours_and_null_keys_do_not_hide_a_term(spark):
    # Made-up names and addresses.
    long = "x" * 300
    rows = [(None if i == 0 else i, f"page{i} Zorblax {long} ann@x.example.com end{i}") for i in range(6)]
    found = privacy.redact(privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    assert len(found) == 6 and not any("Zorblax" in r["text"] for r in found)


def test_vocabulary_is_read_as_bytes():
    with open(VOCABULARY, encoding="utf-8") as file:
        size = len(json.load(file)["model"]["vocab"])
    known = pieces.read_vocabulary(VOCABULARY)
    assert size - 1 <= len(known) <= size
    assert known[b" the"]
