"""Encoding, rearranging and aligning texts, against the tokenizer libraries and plain versions."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from churnwatch.llm import token_alignment
from churnwatch.llm.fill_in_middle import CharacterIndex, fill_in_middle, restored
from churnwatch.llm.piece_encoding import PieceEncoder, PieceModel, with_piece_ids, with_piece_text
from churnwatch.llm.queries import piece_round_trip, rearranged_documents, tokenizer_alignment
from churnwatch.llm.token_alignment import AlignedParts, Aligner, aligned_tokens, with_link_counts
from churnwatch.llm.tokens import byte_signs, tokenizer_file
from tests.llm.rows import documents, odd_texts, words

PARTS = ["the", " ", "  ", "\n", "\r", "a", "ing", "'s", "'", "é", "龘", "😀", "́", "1", "23", ".", ",", "%%", "<|endoftext|>",
         "</s>", "<0x0A>", "　", "\xa0", "\x1c", "\x00", "_", "ß", "²", " Word", "ж"]


def random_texts(seed, n, parts=PARTS):
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_split_equals_merging_whatever_the_scores():
    rng = random.Random(1)
    for _ in range(400):
        pieces = {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(12)}
        encoder = PieceEncoder({piece: float(-rng.randint(0, 8)) for piece in pieces})  # with ties
        for _ in range(8):
            text = "".join(rng.choices("abcd", k=rng.randint(1, 14)))
            assert encoder.split(text) == encoder.merged(text)


def test_piece_ids_equal_the_library(library, tmp_path):
    model = PieceModel(tokenizer_file("piece_bpe_32k.model"))
    for text in [*random_texts(2, 5000, [*PARTS, "▁"]), "a" * 50_000, "".join(random.Random(3).choices("abdefiorst", k=50_000))]:
        assert np.frombuffer(model.ids(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)
    other = ModelProto.FromString(library.serialized_model_proto())
    other.trainer_spec.model_type = other.trainer_spec.UNIGRAM
    (tmp_path / "unigram.model").write_bytes(other.SerializeToString())
    with pytest.raises(ValueError, match="byte-pair"):
        PieceModel(str(tmp_path / "unigram.model"))


def test_piece_round_trip_on_odd_rows(spark, library):
    texts = odd_texts() | {20: "a▁b", 21: "</s>"}
    rows = with_piece_text(with_piece_ids(documents(spark, texts))).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {i: (t or "").replace("▁", " ") for i, t in texts.items()}
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (1, 2)} == {2}
    assert with_piece_ids(documents(spark, texts).limit(0)).count() == 0
    ids = spark.createDataFrame([(None,), (b"",), (np.array([200, 70_00], "<u4").tobytes(),)], "ids binary")
    assert [r["text"] for r in with_piece_text(ids).collect()] == [None, "", library.decode([200, 7000])]


def test_piece_round_trip_of_all_documents(spark, small_dir, library):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = piece_round_trip(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r["doc_id"]], add_bos=True, add_eos=True)
        assert r[1:] == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids)))


def test_character_index_converts_both_ways():
    for text in random_texts(4, 300):
        index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
        for i in range(len(text) + 1):
            assert index.bytes(i) == len(text[:i].encode()) and index.characters(len(text[:i].encode())) == i


def plain_rearranged(key, text):
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest, n = sha(f"42:{key}"), len(tokens)
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", text, None, None
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(tokens[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, form, output, len(prefix), len(middle)


def test_rearranged_texts_equal_a_plain_version(spark):
    texts = odd_texts() | dict(enumerate(random_texts(5, 2000, [*PARTS, "<", "S", ">", "<P>"]), 100))
    del texts[None]
    rows = fill_in_middle(documents(spark, texts)).withColumn("restored", restored()).collect()
    assert len(rows) == len(texts) and {r["form"] for r in rows} == {"plain", "spm", "psm"}
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r[1:6] == plain_rearranged(r["doc_id"], text) and r["restored"] == text


def test_rearranging_by_character_and_odd_rows(spark):
    rows = [(None, "é龘x"), (None, "é龘x"), (1, None), *((i, "é龘😀x ") for i in range(2, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = fill_in_middle(docs, rate=100, by_character=True).withColumn("restored", restored()).collect()
    assert sorted(r["restored"] for r in found) == sorted(t or "" for _, t in rows)
    assert {r["prefix_chars"] for r in found if r["n"] == 5} == set(range(6)) and len({r for r in found if r["doc_id"] is None}) == 1
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_rearranged_documents_digest_their_texts(spark, small_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = rearranged_documents(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, form, output, prefix, middle = plain_rearranged(r["doc_id"], texts[r["doc_id"]])
        assert r[1:] == (n, form, prefix, middle, sha(output), sha(texts[r["doc_id"]]))


def plain_alignment(texts, b):
    """Compares all tokens of a text with each other."""
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    byte_of = {sign: byte for byte, sign in enumerate(byte_signs())}
    found, counts, best = {}, Counter(), Counter()
    for key, text in texts.items():
        ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
        tokens = ([bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids[0]],
                  [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
        if not text or any(b"".join(t) != f" {text}".encode() for t in tokens):
            ids = tokens = [], []
        ends = [np.cumsum([0, *map(len, t)]).tolist() for t in tokens]
        links = [(x, y) for i, x in enumerate(ids[0]) for j, y in enumerate(ids[1])
                 if ends[0][i] < ends[1][j + 1] and ends[1][j] < ends[0][i + 1]]
        common = sorted({*ends[0]} & {*ends[1]})
        groups = ["|".join(",".join(str(i) for i, e in zip(ids[k], ends[k][1:], strict=True) if start < e <= end) for k in (0, 1))
                  for start, end in zip(common, common[1:], strict=False)]
        found[key] = len(ids[0]), len(ids[1]), ";".join(groups), links
        counts.update(links)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return {key: (na, nb, len(groups.split(";")) if groups else 0, len(links), sum(counts[x] == best[x[1]] for x in links),
                  sum(counts[x] for x in links), groups) for key, (na, nb, groups, links) in found.items()}


COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def test_alignment_equals_comparing_all_tokens(spark, library):
    texts = dict(enumerate([None, "", "▁", "a▁b", *random_texts(6, 2000)]))
    rows = with_link_counts(aligned_tokens(documents(spark, texts))).collect()
    assert {r["doc_id"]: (*(r[c] for c in COLUMNS), r["groups"]) for r in rows} == plain_alignment(texts, library)


@pytest.fixture
def aligner():
    return Aligner(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def test_parts_align_as_in_their_whole_text(aligner, monkeypatch):
    texts = [None, "", *random_texts(7, 3000), *random_texts(8, 3000, ["\n", "\r", "\t", " ", "The", " a", ".", "'", "s", "1", "▁"])]
    by_parts = AlignedParts(aligner).align(texts)
    monkeypatch.setattr(aligner, "parts", lambda text: [f" {text}"] if text else [])
    assert by_parts == AlignedParts(aligner).align(texts)


def test_common_parts_are_aligned_once(aligner, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 100)
    met, aligned = Counter(), aligner.aligned
    monkeypatch.setattr(aligner, "aligned", lambda parts: met.update(parts) or aligned(parts))
    known = AlignedParts(aligner)
    for i in range(40):
        known.align([" ".join(words(i, 60)) + i % 2 * 5 * ".\nCommon common"])
    assert met[" common"] == met["Common"] == 1 and sum(met.values()) > 1500


def test_alignment_of_odd_rows(spark):
    docs = documents(spark, odd_texts())
    rows = with_link_counts(aligned_tokens(docs.union(docs))).collect()
    assert len(rows) == 2 * len(odd_texts()) and all(r["n_links"] == 0 == r["count_sum"] for r in rows if r["doc_id"] in (1, 2))
    assert next(r for r in rows if r["doc_id"] == 13)["n_a"] > 30_000
    assert with_link_counts(aligned_tokens(docs.limit(0))).count() == 0


def test_tokenizer_alignment_of_documents(spark, tmp_path, small_dir, library):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where(F.length("text") < 600)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = plain_alignment({r["doc_id"]: r["text"] for r in docs.collect()}, library)
    rows = tokenizer_alignment(spark, str(tmp_path)).collect()
    assert len(rows) == len(want) > 20
    for r in rows:
        *counts, groups = want[r["doc_id"]]
        assert [r[c] for c in COLUMNS] == counts and r["groups_sha256"] == (sha(groups) if groups else "")
