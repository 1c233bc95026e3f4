"""Encoders, searches, rules and models on texts made up for the test, and held-out accuracy."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm import (
    decontamination, gated_model, language_model, license_scan, pieces, quality_model, quality_rules, token_file,
    toxicity,
)

SCHEMA = "doc_id bigint, text string, n int, shingle int"
TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = ["", "  ", " a", "a  b", "a \n b\n\nc", "x\0 \0y", "a\t\r\n b ", "dé 漢字 😀", "Ġ Ċ", "ab " * 500]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_unpack_from_any_place(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1000).astype("<u4")
    packed = token_file.pack(ids, bits)
    assert len(packed) == (1000 * bits + 7) // 8
    for start, stop in ((0, 1000), (3, 17), (999, 1000), (5, 5)):
        assert token_file.unpack(packed, bits, start, stop).tolist() == ids[start:stop].tolist()


def test_remembered_parts_equal_direct_encoding():
    encoder = token_file.Encoder(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    rng, signs = random.Random(3), [" ", " ", "\n", "\t", "\r", "a", "B", "é", "1", "'s", "漢", "\0", ".", " w", "\x1c"]
    texts = ODD + ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(5000)]
    for at in range(0, len(texts), 700):
        part = texts[at : at + 700]
        want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in part]
        assert [ids.tolist() for ids in encoder.encode(part)] == want


def test_token_table_equals_direct_encoding(spark, tmp_path):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    token_file.write_tokens(frame(spark, [*ODD, None]), str(tmp_path / "t"), path, 2)
    tokenizer, start, want = token_file.Encoder(path).tokenizer, 0, []
    for i, text in enumerate([*ODD, ""]):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_file.read_tokens(spark, str(tmp_path / "t")).collect())) == want


def test_pieces_equal_the_library_also_in_chunks_and_decode(spark):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    r = random.Random(1)
    texts = ["".join(r.choice(["the ", "a", " ", "tion", "Z", "\n", "x" * 20]) for _ in range(n)) for n in (1, 300, 900)]
    texts += [*ODD, None, "abc" * 200]
    texts += ["information about 😀 common words " * 9, "aaaa  bb   " * 30]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_documents(frame(spark, texts), path, chunk=50)
    for row in pieces.decode_documents(encoded, path).collect():
        text = texts[row.doc_id] or ""
        assert row.text == text
        assert row.ids == library.encode(text)


def test_benchmark_items_are_found_inside_long_documents(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    filler = " ".join(f"w{i}" for i in range(5000))
    docs = frame(spark, [f"{filler} {item.upper()}! {filler}", filler, "one two three four five six", None, ""])
    benchmark = spark.createDataFrame([(5, item), (6, "not there"), (7, None)], "item_id int, text string")
    assert [tuple(r) for r in decontamination.find_leaks(docs, benchmark).collect()] == [(0, 5, 1.0)]
    assert {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()} == {1, 2, 3, 4}


def test_leaks_equal_brute_force_for_items_of_any_length(spark):
    r = random.Random(9)
    items = [[r.choice("abcdefgh") + str(r.randrange(4)) for _ in range(n)] for n in (1, 2, 3, 4, 4, 5, 6, 9, 30, 80) * 3]
    texts = []
    for _ in range(60):
        words = [r.choice("abcdefgh") + str(r.randrange(4)) for _ in range(r.randrange(0, 60))]
        for item in r.sample(items, 2):
            part = [w if r.random() > 0.02 else "other" for w in item]
            words[r.randrange(len(words) + 1) : 0] = part
        texts.append(words)

    def pieces(words, n):
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    want = set()
    for i, words in enumerate(texts):
        for j, item in enumerate(items):
            asked = pieces(item, min(5, len(item)))
            if len(asked & pieces(words, min(5, len(item)))) >= 0.8 * len(asked):
                want.add((i, j))
    docs = frame(spark, [", ".join(words) for words in texts])
    benchmark = spark.createDataFrame([(j, " ".join(item).upper()) for j, item in enumerate(items)], "item_id int, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == want and len(found) == len(want)
    telling = {i for i, j in want if len(items[j]) >= 3}
    assert {row.doc_id for row in decontamination.drop_leaks(docs, benchmark).collect()} == set(range(60)) - telling


def test_notices_are_found_wherever_they_stand(spark):
    texts = [f"{'w ' * k}Released under the MIT License. more" for k in range(9)] + ["no notice in this text", None]
    found = license_scan.scan_notices(frame(spark, texts)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(k, "MIT") for k in range(9)}


def test_short_phrases_headers_and_whole_texts_are_found_under_their_own_license(spark):
    known = license_scan.known_templates()
    texts = [f"Some words before it. {text} And some after it." for _, text in known]
    texts += [license_scan.NOTICES["GPL-2.0"] + " x y z " + license_scan.NOTICES["GPL-3.0"], "small rights reserved"]
    found = {}
    for row in license_scan.scan_notices(frame(spark, texts)).collect():
        found.setdefault(row.doc_id, set()).add(row.license)
    assert found == {i: {name} for i, (name, _) in enumerate(known)} | {len(known): {"GPL-2.0", "GPL-3.0"}}


def test_rule_ledger_policies_and_ablations(spark):
    good = " ".join(f"word{i}" for i in range(30))
    docs = frame(spark, [good, "few words", None, "a b c d e " * 4, good + " ###" * 9])
    ledger = quality_rules.rule_ledger(docs)
    rows = {r.doc_id: r for r in ledger.collect()}
    assert rows[3].n_repeat_words == 20 and rows[4].n_symbols == 27 and rows[2].n_words == 0
    assert {r.doc_id for r in ledger.where(quality_rules.passes("base/1")).collect()} == {0}
    lone = {r.rule: (r.n_failed, r.n_only_this) for r in quality_rules.ablations(ledger, "base/1").collect()}
    assert lone == {"too_short": (2, 2), "repeated_windows": (2, 2)}
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [0]


def test_toxic_documents_of_every_language_are_found(spark):
    folder = data_dir("sf0.1")
    labels, docs = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("labels", "documents"))
    held = docs.join(labels, "doc_id").where("doc_id % 5 = 0")
    weights = toxicity.learn(docs, labels.where("doc_id % 5 != 0"))
    judged = quality_rules.rule_ledger(held, toxic=weights).join(held, "doc_id").groupBy("lang", "toxic")
    rates = {(r.lang, r.toxic): r.rate for r in judged.agg(F.avg(F.expr("int(toxicity > 0)")).alias("rate")).collect()}
    assert {lang for lang, _ in rates} == {"de", "en", "es", "fr"}
    assert all(rate >= 0.6 if toxic else rate <= 0.05 for (_, toxic), rate in rates.items())


def test_toxicity_is_learned_with_any_kind_of_language_column(spark):
    rows = [(i, f"vile{i % 2}word some text" if i % 3 == 0 else "some text", i % 4 or None) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang int")
    weights = toxicity.learn(docs, docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic"))
    assert weights.log_odds(rows[0][1]) > 0 > weights.log_odds("some text")


def test_quality_model_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [r for r in quality_model.quality_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in held) >= 0.9 * len(held) > 0


def test_word_scores_equal_direct_counts_and_network_learns(spark):
    r = random.Random(3)
    texts = [" ".join(f"a{k % 9} b{k % 9}" for k in (r.randrange(99) for _ in range(60))) for _ in range(80)]
    texts += ["A1 unseen", "", None]
    docs = frame(spark, texts)
    counts = Counter(w for t in texts[:80] for w in [*t.split(), None])
    total, mass = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    rows = {x.doc_id: x for x in language_model.score_documents(docs, docs.where("doc_id < 80")).collect()}
    for i, text in enumerate(texts):
        words = [*(text or "").lower().split(), None]
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / mass) for w in words))
        assert (rows[i].n_known, rows[i].train_tokens) == (sum(counts[w] > 0 for w in words), total)
    assert sum(rows[i].score for i in range(80)) > sum(rows[i].base_score for i in range(80))


def test_network_gives_a_probability_distribution():
    n = 36
    model = gated_model.new_model(np.arange(n, dtype=float))
    model["classes"] += np.linspace(-1, 1, model["classes"].size).reshape(model["classes"].shape)
    pairs = np.array([[5, w] for w in range(n)]).ravel()
    logs = gated_model.run(model, pairs, np.arange(2, 2 * n + 1, 2))
    assert np.exp(logs[1::2]).sum() == pytest.approx(1, abs=1e-3)
    assert np.ptp(logs[::2]) < 1e-5


def test_network_gradients_equal_small_differences():
    rng = np.random.default_rng(2)
    model = {name: rng.standard_normal(value.shape) * 0.3 for name, value in gated_model.new_model(np.ones(9)).items()}
    before, words = rng.integers(0, 9, (6, 4)), rng.integers(0, 9, (6, 4))
    words[4:, 3] = -1
    start = rng.standard_normal((4, gated_model.STATE)).astype(np.float32)

    def mean_loss():
        logs, _, _ = gated_model._window(model, before, words, start, False)
        return -logs[words >= 0].astype(np.float64).mean()

    grads = gated_model._window(model, before, words, start, True)[2]
    for name, value in model.items():
        for at in rng.integers(0, value.size, 5):
            place, step = np.unravel_index(at, value.shape), 1e-2
            value[place] += step
            above = mean_loss()
            value[place] -= 2 * step
            below = mean_loss()
            value[place] += step
            assert grads[name][place] == pytest.approx((above - below) / (2 * step), abs=2e-4), name


def test_a_text_has_the_same_score_alone_and_beside_others():
    rng = np.random.default_rng(3)
    model = gated_model.new_model(np.ones(25))
    texts = [rng.integers(2, 25, n) for n in (1, 5000, 3, 40, 700)]
    together = gated_model.run(model, np.concatenate(texts), np.cumsum([len(t) for t in texts]))
    alone = [gated_model.run(model, text, np.array([len(text)])) for text in texts]
    assert together == pytest.approx(np.concatenate(alone), abs=1e-3)


def test_network_beats_word_counts_on_held_out_documents(spark):
    held_out = language_model.text_scores(spark, data_dir("sf0.01")).where("held_out")
    base, score = held_out.selectExpr("sum(base_score)", "sum(score)").first()
    assert base < score < 0


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id int, text string")
    for result in (
        quality_rules.rule_ledger(docs), decontamination.find_leaks(docs, benchmark), license_scan.scan_notices(docs),
        language_model.score_documents(docs, docs),
        pieces.encode_documents(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model")),
        quality_model.score(docs, quality_model.learn(docs, docs.selectExpr("doc_id", "n AS label"))),
    ):
        assert result.count() == 0
