"""Text operators against brute force, public tokenizers and labels, on small made-up rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from labprep.llm import byte_language, shingle_join
from labprep.llm.byte_language import fit_languages, predict_language, text_sums
from labprep.llm.fertility import apply_quality_rules
from labprep.llm.neighbour_quality import fit_neighbours, score_quality
from labprep.llm.personal_data import STATES, WINDOW, crf_gradients, find_personal_data, fit_tagger, log_sum, mask_personal_data, rule_spans, windows
from labprep.llm.secret_ledger import Rule, findings_by_path, scan_new
from labprep.llm.sequence_packing import WordTokens, pack_documents
from labprep.llm.shingle_join import link_documents
from labprep.llm.template_decontamination import find_benchmark_items
from labprep.llm.text import WordTable
from labprep.llm.token_counts import count_tokens
from labprep.llm.weak_toxicity import fit_toxicity, score_toxicity

WORDS = "river stone light under morning garden window paper silver quiet market letter winter bridge".split()
SCHEMA = "doc_id bigint, text string, score double, window string, node string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null ids and texts, empty and very long texts, repeated rows, and columns with clashing names."""
    long = prose(1, 60_000)
    texts = [(1, None), (2, ""), (3, " \n\t"), (None, prose(2, 40)), (4, prose(2, 40)), (4, prose(2, 40)), (5, long),
             (6, "é" * 500), (7, "#" * 9000), (8, "1.2.3.4 a@b.co"), (9, "\x00 ok")]
    return spark.createDataFrame([(i, t, 0.5, "w", "n") for i, t in texts], SCHEMA)


def labelled(spark, rows):
    return spark.createDataFrame(rows, "text string, label int")


def operators(spark):
    good = [(prose(i, 50), 1) for i in range(30)] + [("!! ".join(prose(i, 50).upper().split()), 0) for i in range(30)]
    quality = fit_neighbours(labelled(spark, good))
    toxic = fit_toxicity(labelled(spark, [(prose(i, 30) + " grumbled" * (i % 2), i % 2) for i in range(60)]))
    items = spark.createDataFrame([(1, prose(2, 20))], "item_id int, text string")
    return {
        "tokens": count_tokens, "rules": apply_quality_rules, "packing": pack_documents, "links": link_documents,
        "secrets": lambda d: findings_by_path(d, scan_new(d)),
        "quality": lambda d: score_quality(d, quality), "toxicity": lambda d: score_toxicity(d, toxic),
        "personal": lambda d: find_personal_data(d, None), "language": lambda d: predict_language(d, None),
        "benchmark": lambda d: find_benchmark_items(d, items),
    }


def test_odd_rows_and_empty_tables(spark, odd_docs):
    for name, run in operators(spark).items():
        rows = run(odd_docs).collect()
        if name == "benchmark":
            assert {r["doc_id"] for r in rows} == {4}
        else:
            assert {r["doc_id"] for r in rows} == {None, *range(1, 10)}, name
            assert name == "packing" or len(rows) == 11, name
        assert run(odd_docs.limit(0)).collect() == [], name


def test_components_match_brute_force(spark):
    rng, texts = random.Random(3), [prose(i, 60) for i in range(12)]
    for base in texts[:8]:
        for _ in range(8):
            words = base.split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(60)] = rng.choice(WORDS)
            texts.append(" ".join(words))
    sets = [{tuple(w[k : k + 3]) for k in range(len(w) - 2)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["component_id"] for r in link_documents(docs, 3, 90).collect()}
    assert found == dict(enumerate(group))


def test_copies_that_link_only_through_their_original(spark):
    rng, original = random.Random(11), [f"word{i}" for i in range(500)]
    texts = [" ".join(original)]
    for copy in range(400):
        words = list(original)
        for place in rng.sample(range(5, 495), 9):
            words[place] = f"edit{copy}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r["component_id"] for r in link_documents(docs).collect()} == {0}


def test_blocks_join_all_linked_components(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_NODES", 30)
    test_copies_that_link_only_through_their_original(spark)


def test_rules_reject_symbols_between_and_on_words(spark):
    clean = [
        "The old house at the edge of the village stood by the river, and every morning the fishermen came to drink tea and tell its owner what they had seen on the water at night.",
        "Το παλιό σπίτι στην άκρη του χωριού είχε έναν μεγάλο κήπο με ελιές και λεμονιές, όπου τα παιδιά έπαιζαν κάθε απόγευμα μέχρι να δύσει ο ήλιος πίσω από τα βουνά.",
        "Старый дом на краю деревни стоял у самой реки, и каждое утро рыбаки приходили к нему, чтобы выпить чаю и рассказать хозяину о том, что они видели ночью на воде.",
        "गाँव के किनारे पर पुराना घर नदी के पास था, और हर सुबह मछुआरे वहाँ चाय पीने और घर के मालिक को रात की बातें बताने आते थे।",
        "村 の はずれ に ある 古い 家 は 川 の そば に 建って いて、 毎朝 漁師 たち が お茶 を 飲み に 来て、 夜 の 水 の 上 で 見た こと を 話した。",
    ]
    # Deliberately spoiled copies, made up for this test.
    spoiled = [" ".join(w + mark for w in clean[0].split()) for mark in ("$$$", "%%%", "***", " |")]
    rows = apply_quality_rules(spark.createDataFrame(list(enumerate(clean + spoiled)), "doc_id int, text string")).collect()
    assert {r["doc_id"] for r in rows if r["kept"]} == set(range(len(clean)))


def test_rules_agree_with_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    rows = apply_quality_rules(docs).where("not base_failed").join(labels.where("quality is not null"), "doc_id").collect()
    assert np.mean([not r["kept"] for r in rows if r["quality"] == 0]) > 0.95
    assert np.mean([r["kept"] for r in rows if r["quality"] == 1]) > 0.99


def test_token_counts_match_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["", " ", "two  spaces", "naïve café 12,5 %", "<s> </s>", "日本語 text", "a\nb\tc", prose(1, 200)]
    rows = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {i: len(library.encode(t)) for i, t in enumerate(texts)}


def test_sequences_are_gapless_and_never_too_long(spark):
    docs = spark.createDataFrame([(i, prose(i, 30 + 97 * i)) for i in range(60)], "doc_id int, text string")
    fill: dict[int, int] = {}
    for r in pack_documents(docs).orderBy("sequence_id", "offset").collect():
        assert r["offset"] == fill.get(r["sequence_id"], 0)
        fill[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(fill.values()) <= 2048
    assert len(fill) <= 1.05 * sum(fill.values()) / 2048 + 1


def test_new_words_of_a_text_are_tokenized_in_one_call():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, "rb") as f:
        tokens = WordTokens(f.read())
    library, calls = Tokenizer.from_file(file), []
    encode = tokens.encode
    tokens.encode = lambda texts: calls.append(len(texts)) or encode(texts)
    # Made-up texts: zero characters, a combining mark by itself, wide spaces and special tokens.
    for text in (prose(3, 300), "a\0b \0 c", "e \u0301x \u3000y\u2003z", "<|endoftext|> A<|startoftext|>b", "It's 12.5%, ok."):
        assert np.frombuffer(tokens.ids(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids
    assert calls[0] == 1


def test_reworded_benchmark_item_is_found_and_mixed_values_are_not(spark):
    item = "A train leaves with 12 cars and after one stop it has 12 cars again while 30 people wait for the late bus"
    docs = [(1, item.replace("12", "17").replace("30", "41")), (2, item.replace("12", "17", 1)), (3, prose(1, 50)), (4, "So " + item)]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id int, text string"),
                                 spark.createDataFrame([(9, item)], "item_id int, text string"))
    assert {(r["doc_id"], r["reworded"]) for r in found.collect()} == {(1, True), (4, False)}


def test_partly_quoted_benchmark_item_is_found(spark):
    item = ("A baker sells 12 loaves before noon and then 30 rolls to people who wait at the door of the shop "
            "until none are left on the shelf so how many more than 12 loaves did the baker make")
    words = item.split()
    docs = [(1, " ".join(words[:28]) + " 7 9 " + prose(1, 40)), (2, " ".join([*words[:12], "all", *words[12:]])),
            (3, " ".join(words[:12] + words[13:])), (4, " ".join(words[6:])), (5, item.replace("12", "15", 1)),
            (6, f"{item} {prose(2, 9)} {item.replace('12', '15', 1)}"), (7, " ".join(words[:14]) + " " + prose(3, 40))]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id int, text string"),
                                 spark.createDataFrame([(9, item)], "item_id int, text string"))
    assert sorted((r["doc_id"], r["reworded"]) for r in found.collect()) == [(1, False), (2, False), (3, False), (4, False), (6, False)]


def test_email_rule_matches_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choices("ab.@_- 1", k=rng.randint(1, 30)))
        assert [(s, e) for s, k, e in rule_spans(text) if k == 0] == [m.span() for m in plain.finditer(text)]


def test_windows_cover_every_digit():
    for text in ("1", "a" * 5 + "9" * 300, "x" * 100 + "7" + "y" * 31 + "@"):
        starts = windows(text)
        assert min(starts) >= 0
        assert all(any(s <= i < s + WINDOW for s in starts) for i, c in enumerate(text) if c in "179@")


def test_crf_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    z, moves, y = rng.normal(size=(2, 5, STATES)), rng.normal(size=(STATES, STATES)), rng.integers(0, STATES, (2, 5))

    def loss(z, moves):
        total = 0.0
        for e, states in zip(z, y, strict=True):
            ahead = e[0]
            for t in range(1, 5):
                ahead = e[t] + log_sum(ahead[:, None] + moves, 0)
            total += log_sum(ahead, 0) - e[range(5), states].sum() - moves[states[:-1], states[1:]].sum()
        return total / 2

    dz, d_moves = crf_gradients(z, moves, y)
    step = np.zeros_like(moves)
    step[2, 3] = 1e-5
    assert d_moves[2, 3] == pytest.approx((loss(z, moves + step) - loss(z, moves - step)) / 2e-5, abs=1e-5)
    step = np.zeros_like(z)
    step[1, 2, 4] = 1e-5
    assert dz[1, 2, 4] == pytest.approx((loss(z + step, moves) - loss(z - step, moves)) / 2e-5, abs=1e-5)


def test_tagger_learns_the_rules_spans(spark):
    # Made-up addresses for this test.
    docs = spark.createDataFrame([(i, f"{prose(i, 6)} user{i}.{i % 90 + 10}@mail{i % 9}.example.com {prose(i + 1, 6)}")
                                  for i in range(300)], "doc_id int, text string")
    tagger = fit_tagger(docs, steps=150)
    text = f"{prose(900, 5)} someone.55@mail3.example.com {prose(901, 5)}"
    start, _, end = rule_spans(text)[0]
    assert any(s < end and e > start and kind == 0 for s, kind, e in tagger.spans(text))


def test_texts_are_masked_in_one_python_step(spark):
    # Made-up addresses for this test.
    docs = spark.createDataFrame([(1, "write to ann@mail.example.com or 10.0.0.1 now"), (2, None), (3, "nothing")], "doc_id int, text string")
    masked = mask_personal_data(docs, None)
    assert {r["doc_id"]: r["text"] for r in masked.collect()} == {1: "write to <email> or <ip> now", 2: None, 3: "nothing"}
    assert masked._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null")
    network = fit_languages(docs.where("doc_id % 5 != 0"), steps=300)
    held_out = predict_language(docs.where("doc_id % 5 = 0"), network).join(docs, "doc_id").select("lang", "lang_pred").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in held_out]) > 0.95


def test_new_words_of_several_texts_are_measured_in_one_call(monkeypatch):
    calls = []

    def measure(words):
        calls.append(words)
        return np.array([[len(w), 1] for w in words], np.float32)

    texts = [None, "", "a bb", " \n", "bb ccc bb", "a", None]
    expected = [sum(map(len, (t or "").split())) for t in texts]
    assert [t[0] for t in text_sums(texts, WordTable(measure))] == expected
    assert calls == [[b"a", b"bb", b"ccc"]]
    monkeypatch.setattr(byte_language, "GROUP_WORDS", 2)
    assert [t[0] for t in text_sums(texts, WordTable(measure))] == expected
    assert [t[-1] for t in text_sums([None, ""], WordTable(measure))] == [0, 0]


def test_training_rows_may_lack_text(spark):
    rows = [(prose(i, 30) + " grumbled" * (i % 2), i % 2) for i in range(40)] + [(None, 1), ("", 0), ("12 #", 0)]
    model = fit_toxicity(labelled(spark, rows))
    assert model.voters[0] == "grum"
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else "fr") for i, (t, _) in enumerate(rows)], "doc_id int, text string, lang string")
    assert fit_languages(docs, steps=2).languages == ["en", "fr"]
    assert fit_neighbours(labelled(spark, rows)).labels.sum() == 21


def test_toxic_words_that_clean_texts_hold_now_and_then(spark):
    """Texts made up for the test: a word is toxic where it is frequent, and every third clean text holds it once."""
    def text(i: int, toxic: int) -> str:
        words = prose(i, 300).split()
        for k in range(8 if toxic else int(i % 3 == 0)):
            words[30 * k + i % 30] = "snarl"
        return " ".join(words)

    rows = [(text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(240)]
    model = fit_toxicity(labelled(spark, rows[:160]))
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows) if i >= 160], "doc_id int, text string")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert min(s for i, s in scores.items() if rows[i][1]) > max(s for i, s in scores.items() if not rows[i][1])


def test_new_rule_version_replaces_its_findings(spark):
    """Two scans with one ledger; the keys are made up for the test."""
    texts = ["key-1234 and pin-77", "key-12", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    old = (Rule("key", "key-[0-9]+"), Rule("pin", "pin-[0-9]+"))
    new = (Rule("key", "key-[0-9]{4}", version=2), old[1])
    ledger = scan_new(docs, rules=old)
    more = scan_new(docs, ledger, new)
    assert {tuple(r.rules) for r in more.collect()} == {("key@2",)}  # the other rule is not run again
    both = ledger.union(more)

    def found(rules):
        return {r.doc_id: [(x.kind, x.start, x.end) for x in r.findings] for r in findings_by_path(docs, both, rules=rules).collect()}

    assert found(new) == {0: [("key", 0, 8), ("pin", 13, 19)], 1: [], 2: []}
    assert found(old) == {0: [("key", 0, 8), ("pin", 13, 19)], 1: [("key", 0, 6)], 2: []}
    assert scan_new(docs, both, new).count() == 0


def test_links_through_repeated_and_missing_ids(spark):
    """Rows made up for the test: one id with two texts, and two texts that link only through one without an id."""
    words = [f"word{i}" for i in range(200)]

    def edited(start: int, n: int) -> str:
        return " ".join(words[:start] + [f"edit{start}x{k}" for k in range(n)] + words[start + n :])

    other = prose(40, 200)
    rows = [(1, edited(20, 16)), (None, " ".join(words)), (2, edited(120, 16)), (7, other), (7, prose(41, 200)), (9, other + " end"), (8, prose(41, 200) + " end")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted((r["doc_id"] or 0, r["component_id"]) for r in link_documents(docs, 5, 80).collect())
    assert found == [(0, 1), (1, 1), (2, 1), (7, 7), (7, 7), (8, 7), (9, 7)]


def test_overlaps_are_counted_for_a_part_of_the_pairs_at_a_time(spark, monkeypatch):
    parts = []
    monkeypatch.setattr(shingle_join, "materialize", lambda df: parts.append(df.count()) or df)
    sets = spark.range(200).select(F.col("id").alias("node"), F.lit(np.arange(9, dtype=np.uint64).tobytes()).alias("shingles"))
    pairs = spark.range(199).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = shingle_join.verify(pairs, sets, 90)
    assert sorted(map(tuple, found.collect())) == [(i, i + 1) for i in range(199)]
    assert sum(parts) == 199 and max(parts) < 100


def test_pairs_that_share_only_a_passage_are_ruled_out_by_signatures(spark):
    rng, rows, pairs, linked = np.random.default_rng(5), [], [], set()
    for k, (size, changed) in enumerate((n, c) for n in (1, 2, 5, 12, 40, 300, 2000) for c in (0, 0.02, 0.04, 0.05, 0.06, 0.5, 0.8)):
        a = np.unique(rng.integers(0, 2**64, size, np.uint64))
        b = np.unique(np.concatenate([a[rng.permutation(size)[int(changed * size):]], rng.integers(0, 2**64, int(changed * size), np.uint64)]))
        for node, s in ((2 * k, a), (2 * k + 1, b)):
            found, least = shingle_join.signatures(s, 90)
            rows.append((node, found.tolist(), least))
        pairs.append((2 * k, 2 * k + 1))
        if 100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b)):
            linked.add(pairs[-1])
    held = spark.createDataFrame(rows, "node bigint, signatures array<bigint>, least bigint")
    kept = set(map(tuple, shingle_join.plausible(spark.createDataFrame(pairs, "a bigint, b bigint"), held).collect()))
    assert linked <= kept
    assert not kept & {pairs[k] for k in range(len(pairs)) if k >= 35 and k % 7 >= 5}  # large sets that share half or less


def test_signatures_are_moved_a_part_at_a_time(spark):
    nodes = {node: [7919 * k for k in range(node, node + 3)] for node in range(-100, 100)}
    measured = spark.createDataFrame([*nodes.items(), (5, nodes[5]), (None, [])], "node bigint, signatures array<bigint>")
    found = shingle_join.shared_signatures(measured)
    holders = {s: [node for node in nodes if s in nodes[node]] for s in sum(nodes.values(), [])}
    assert sorted(map(tuple, found.select("signature", "node", "first", "last").collect())) == sorted(
        (s, node, min(held), max(held)) for s, held in holders.items() if len(held) > 1 for node in held)
    parts = [r["count"] for r in found.groupBy(F.regexp_extract(F.input_file_name(), "part=[0-9]+", 0)).count().collect()]
    assert max(parts) < sum(parts)
