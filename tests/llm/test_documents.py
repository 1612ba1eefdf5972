"""Document operators against plain versions of the same rules."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from churnwatch.llm.links import components
from churnwatch.llm.near_duplicates import near_duplicates, sketch
from churnwatch.llm.packing import packed, packing_plan
from churnwatch.llm.repeated_passages import COVER, PERIOD, without_repeated_passages
from churnwatch.llm.source_mix import fit_budget, mixed, shares
from churnwatch.llm.tokens import token_ids, tokenizer_file
from churnwatch.llm.words import mix, word_hashes
from tests.llm.rows import documents, odd_texts, words

EMPTY = "doc_id long, text string, lang string, source string, n_chars long"


def reachable(ids, linked):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_words_are_split_at_ascii_white_space():
    for text in ["", "  ", "a", " a\vb\n", "x" * 200_000 + " y ", "é à " * 40_000]:
        assert len(word_hashes(text.encode())) == len(text.encode().split())
    assert len(set(word_hashes(("ab cd " * 40_000).encode()).tolist())) == 2
    assert (word_hashes(b"AB cd", lower=True) == word_hashes(b"ab CD", lower=True)).all()


def test_difference_cover_meets_every_distance():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_sketches_fill_and_estimate_similarity():
    items = mix(np.arange(1500, dtype=np.uint64))
    for n in (1, 2, 30, 1000):
        assert (sketch(items[:n], 192) < np.uint64(2**64 - 1)).all()
    agree = np.mean(sketch(items[:1000], 4096) == sketch(items[500:], 4096))
    assert abs(agree - 1 / 3) < 0.04


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (100, 95), (7, 7)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(41), 0) | {90: 90, 95: 90, 100: 90}


def test_near_duplicates_match_all_pairs(spark):
    texts = odd_texts()
    base = words(9, 120)
    texts |= {i: " ".join([*base[:i], f"new{i}", *base[i + 1:]]) for i in range(20, 120, 9)}  # copies of a copy, loosely alike

    def shingles(text):
        own = (text or "").lower().encode().split()
        return {tuple(own[i:i + 4]) for i in range(max(1, len(own) - 3))} if own else set()

    sets = {i: shingles(t) for i, t in texts.items() if i is not None}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = reachable(sets, linked)
    rows = near_duplicates(documents(spark, texts), words=4).collect()
    assert len(rows) == len(texts)
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in rows if r["id"] is not None} == {
        i: (len(sets[i]), expected[i]) for i in sets}
    assert all(r["kept"] == (r["id"] is None or r["id"] == r["component_id"]) for r in rows)


def test_repeated_passages_match_plain_windows(spark):
    texts = odd_texts()
    first, expected = {}, {}
    for i in sorted(i for i in texts if i is not None):
        own = (texts[i] or "").encode().split()
        stay = [True] * len(own)
        for p in range(len(own) - 49):
            if first.setdefault(tuple(own[p:p + 50]), i) < i:
                stay[p:p + 50] = [False] * 50
        expected[i] = b" ".join(w for w, s in zip(own, stay, strict=True) if s).decode()
    rows = {r["id"]: r for r in without_repeated_passages(documents(spark, texts)).collect()}
    assert {i: rows[i]["text"] for i in expected} == expected
    assert rows[None]["n_removed"] == 0 and rows[10]["n_removed"] == rows[10]["n_words"] == 300


def test_token_ids_equal_the_tokenizer():
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for text in ["It's 12%, DÉJÀ-vu!", "A\x1cb <|endoftext|>x É́ ́a", "ΑΣ ß İ ½ µ  x‍", " ".join(words(1, 500)), ""]:
        assert np.frombuffer(token_ids(text, path), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_places_every_piece_once(spark):
    texts = odd_texts()
    rows = packed(documents(spark, texts)).collect()
    path = tokenizer_file("word_bpe_49k.json")
    by_sequence, by_document = defaultdict(list), defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
        by_document[r["id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    for i, text in texts.items():
        ids = token_ids(text, path) + bytes(4)
        assert sorted(by_document[i]) == [
            (k, at // 4, len(ids[at:at + 8192]) // 4, zlib.crc32(ids[at:at + 8192])) for k, at in enumerate(range(0, len(ids), 8192))]
    assert packed(spark.createDataFrame([], EMPTY)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 60, 100_000])
def test_packing_plan_is_close_to_the_least(n):
    rng = np.random.default_rng(n)
    lengths = np.where(rng.random(n) < 0.4, 2048, rng.integers(1, 2049, n))
    histogram = np.bincount(lengths, minlength=2049)
    plan = packing_plan(histogram, 2048)
    assert all(sum(r[2] for r in plan if r[0] == length) == histogram[length] for length in range(2049))
    assert max((r[3] + r[2] for r in plan), default=0) <= 1.03 * lengths.sum() / 2048 + 2


def test_shares_stop_at_their_limit():
    found = shares({"a": 10, "b": 1000, None: 90, "": 0}, (5, 2, 1), 3)
    assert found[""] == 0 and found["a"] == 30
    assert found["b"] == pytest.approx((1100 - 30) / 6) and found[None] == 270 or sum(found.values()) == pytest.approx(1100)
    assert all(found[s] <= 3 * n for s, n in {"a": 10, "b": 1000, None: 90, "": 0}.items())


def test_budgets_are_met_exactly_where_documents_allow():
    rng = np.random.default_rng(3)
    sizes = np.unique(rng.integers(1, 5000, 300))
    counts = rng.integers(1, 9, len(sizes))
    for budget in (0, 7919, int(sizes @ counts) // 2, int(sizes @ counts)):
        taken = fit_budget(sizes, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all() and int(sizes @ taken) == budget
    assert fit_budget(np.array([1, 100]), np.array([3, 1]), 80).tolist() == [3, 1]


def test_mix_is_repeatable_and_bounded(spark):
    odd = odd_texts()
    odd.pop(13)  # longer than its source's target
    docs = documents(spark, odd | {i: " ".join(words(i, i % 37 + 1)) for i in range(100, 400)})
    first = {(r["id"], r["size"]): r for r in mixed(docs).collect()}
    assert len(first) == docs.count() and all(0 <= r["times"] <= 3 for r in first.values())
    assert {k: r["times"] for k, r in first.items()} == {(r["id"], r["size"]): r["times"] for r in mixed(docs.repartition(5)).collect()}
    taken, target = defaultdict(int), {}
    for r in first.values():
        taken[r["source"]] += r["times"] * r["size"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)


def test_pipeline_stages_keep_columns_on_odd_rows(spark, tmp_path):
    labels = [(i, 0, i % 2) for i in range(100, 200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    # insults in invented text, so that odd ids count as toxic
    texts = odd_texts() | {i: " ".join([*words(i, 40), *["you idiot"] * (i % 2)]) for i in range(100, 200)}
    docs = documents(spark, texts).withColumns({name: F.lit(name) for name in ("_text", "_times", "_copy", "times", "row")})
    for at, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        before, docs = docs, corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == before.columns
        if at == 0:
            left = {r["doc_id"] for r in docs.collect()}
            assert left == {i for i in texts if i is None or i < 100 or i % 2 == 0}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() > 0


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], EMPTY)
    assert near_duplicates(none).count() == without_repeated_passages(none).count() == mixed(none).count() == 0
