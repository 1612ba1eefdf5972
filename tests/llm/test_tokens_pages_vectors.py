"""Token, page, vector and toxicity operators against plain versions and round trips."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.fs import FileSystem, S3FileSystem
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from churnwatch.llm.embedding_duplicates import embedding_duplicates
from churnwatch.llm.main_text import main_text, with_main_text
from churnwatch.llm.metric_search import MetricTree, best_matches
from churnwatch.llm.token_counts import LongestMatch, token_counts
from churnwatch.llm.token_shards import END_OF_TEXT, _store, permuted, token_shards
from churnwatch.llm.tokens import token_ids, tokenizer_file
from churnwatch.llm.toxicity import fit_toxicity, held_out
from tests.llm.rows import documents, odd_texts, words


def greedy(word, pieces):
    at = count = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return None
        at, count = end, count + 1
    return count


def test_automaton_counts_as_greedy_matching_does():
    rng = random.Random(1)
    for _ in range(500):
        pieces = {tuple(rng.choices(range(3), k=rng.randint(1, 5))) for _ in range(rng.randint(1, 12))}
        automaton = LongestMatch(pieces)
        for _ in range(5):
            word = tuple(rng.choices(range(3), k=rng.randint(0, 12)))
            assert automaton.count(word) == greedy(word, pieces)


def test_token_counts_on_odd_rows(spark):
    rows = {r["doc_id"]: r for r in token_counts(documents(spark, odd_texts())).collect()}
    assert len(rows) == len(odd_texts())
    assert all(rows[i]["n_words"] == rows[i]["n_tokens"] == 0 for i in (1, 2, 3))
    assert rows[13]["n_words"] == 30_000 and rows[13]["n_tokens"] >= 30_000 and rows[12]["n_tokens"] == 400


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 10, 1000, 65_537):
        assert sorted(permuted(np.arange(n), n, 5)) == list(range(n))
    assert (permuted(np.arange(1000), 1000, 5) != permuted(np.arange(1000), 1000, 6)).any()


def test_shards_hold_all_tokens_at_their_slots(spark):
    texts, length, per_shard = odd_texts(), 64, 16
    shards = token_shards(documents(spark, texts).coalesce(1), length=length, per_shard=per_shard).collect()
    shards.sort(key=lambda r: r["shard"])
    total = sum(r["n_sequences"] for r in shards)
    slots = []
    for r in shards:
        assert r["first_slot"] == r["shard"] * per_shard and len(r["ids"]) == r["n_sequences"] * 2 * length
        slots += np.frombuffer(r["ids"], "<u2").reshape(-1, length).tolist()
    stream = [i for at in permuted(np.arange(total), total, 0) for i in slots[at]]
    path = tokenizer_file("word_bpe_49k.json")
    expected = [i for t in texts.values() for i in [*np.frombuffer(token_ids(t, path), "<u4").tolist(), END_OF_TEXT]]
    assert stream[:len(expected)] == expected and set(stream[len(expected):]) <= {END_OF_TEXT}
    assert token_shards(documents(spark, texts).limit(0)).count() == 0


def test_shards_refuse_large_ids_and_unknown_stores(spark, tmp_path):
    large = Tokenizer(WordLevel({"a": 65_536}, unk_token="a"))
    large.save(str(tmp_path / "large.json"))
    with pytest.raises(Exception, match="does not fit 16 bits"):
        token_shards(documents(spark, {1: "a"}), tokenizer=str(tmp_path / "large.json")).count()
    assert isinstance(_store("s3a://bucket/folder?region=eu-west-1")[0], S3FileSystem)
    with pytest.raises(pa.ArrowInvalid):
        _store("nowhere://bucket/folder")


def test_shard_files_are_read_from_any_slot(spark):
    length, per_shard = 64, 16
    shards = {r["shard"]: r for r in token_shards(documents(spark, odd_texts()), length=length, per_shard=per_shard).collect()}
    assert len(shards) > 2 and len({r["path"] for r in shards.values()}) == len(shards)
    for slot in (0, per_shard - 1, per_shard, 2 * per_shard + 5):
        row, at = shards[slot // per_shard], slot % per_shard * 2 * length
        files, path = FileSystem.from_uri(row["path"])
        with files.open_input_file(path) as file:
            assert file.size() == len(row["ids"])
            file.seek(at)
            assert file.read(2 * length) == row["ids"][at:at + 2 * length]


def vectors(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=16)
    rows = [(i, (centre + 0.12 * rng.normal(size=16)).tolist(), 1) for i in range(700)]  # more than one block
    rows += [(i, rng.normal(size=16).tolist(), i % 3) for i in range(700, 800)]
    rows += [(i, [1.0] * 16, 2) for i in range(800, 830)] + [(830, [2.0] * 16, 2), (831, [1.0] * 16, None), (832, [1.0] * 16, 1)]
    rows += [(840, None, 1), (841, [], 1), (842, [0.0] * 16, 1), (843, [float("nan")] * 16, 1), (844, [None] * 16, 1), (845, [1e300] * 16, 2)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_embedding_links_match_all_pairs(spark):
    rows, table = vectors(spark)
    found = {r["id"]: r for r in embedding_duplicates(table).collect()}
    good = [r for r in rows if r[2] is not None and r[0] < 840 or r[0] == 845]
    x = np.array([r[1] for r in good])
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    near = (x @ x.T >= 0.98) & (label[:, None] == label[None, :]) & ~np.eye(len(x), dtype=bool)
    ids = np.array([r[0] for r in good])
    reach = ids.copy()
    for _ in range(len(ids)):
        reach = np.minimum(reach, np.where(near, reach[None, :], reach[:, None]).min(axis=1))
    links = np.array([found[i]["n_links"] for i in ids])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.999 * near.sum()
    assert [found[i]["component_id"] for i in ids] == reach.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (831, 840, 841, 842, 843, 844))
    assert embedding_duplicates(table.limit(0)).count() == 0


def test_vectors_just_similar_enough_are_found(spark):
    rng = np.random.default_rng(7)
    x, y = rng.normal(size=(2, 2000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    near = 0.9801 * x + (1 - 0.9801**2) ** 0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)
    rows = [(i, v, 1) for i, v in enumerate(np.concatenate((x, near)).tolist())]
    found = embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sum(r["component_id"] == r["id"] - 2000 for r in found) >= 1996


def test_best_matches_equal_a_full_search(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate((rng.integers(-90, 90, (9000, 8)), np.tile([50] * 8, (400, 1))))  # two blocks, many ties
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    table = spark.createDataFrame([*rows, (99_999, None), (None, [1] * 8)], "id long, vector array<long>")
    found = {}
    for r in best_matches(table, table.where("id % 500 = 0")).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["id"], r["score"])
    assert len(found) == len(range(0, len(x), 500))
    for query, ranks in found.items():
        scores = x @ x[query]
        best = [i for i in np.lexsort((np.arange(len(x)), -scores)).tolist() if i != query][:5]
        assert [ranks[k] for k in range(1, 6)] == [(i, int(scores[i])) for i in best]
    few = table.where("id < 3")
    assert best_matches(few, few).count() == 6 and best_matches(few.limit(0), few).count() == 0


@pytest.mark.parametrize("largest", [90, 2 ** 29])
def test_tree_takes_many_queries_at_once(largest):
    rng = np.random.default_rng(3)
    x, ids = rng.integers(-largest, largest, (6000, 24)), rng.permutation(6000)
    began = time.process_time()
    found = MetricTree(x, ids).search(x[:1500], ids[:1500], 3)
    assert time.process_time() - began < 8  # one at a time, they take several times as long
    scores = x[:1500] @ x.T
    scores[np.arange(1500), np.arange(1500)] = -np.iinfo(np.int64).max
    for row, got_scores, got_ids in zip(scores, found.scores, found.ids, strict=True):
        best = np.lexsort((ids, -row))[:3]
        assert got_scores.tolist() == row[best].tolist() and got_ids.tolist() == ids[best].tolist()


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href=x>Menu, menu. menu<li>b</ul></nav><div class="ad">Buy. now, this, long, text, with marks.</div>
<article><header><h1>One &amp; two</h1></header><p><b>Some <br>text<p>three&nbsp;<i>fo</i>ur.</p><form><p>Your, name?</form>
<section id="comments"><p>A reader, says. a lot, of. things.</p></section><p>End</p></article><footer>&copy; x</footer></body></html>"""


def test_main_text_keeps_the_article_alone():
    assert main_text(PAGE) == "One & two\nSome text\nthree four.\nEnd"
    assert main_text('<div id=header>Site</div><div class="content"><h2>Title</h2><p>Long text, here. And more.<p>Second, part.</div>'
                     '<div class=sidebar><p>Other, stuff. here, and there.</div>') == "Title\nLong text, here. And more.\nSecond, part."
    assert main_text(None) == main_text("") == main_text("<nav>a</nav>") == main_text("<!-- open") == main_text("<script>x") == ""
    assert main_text("plain < text") == "plain < text"


def test_main_text_keeps_articles_with_ordinary_class_names():
    text, side = "<p>Long text, here. And more.<p>Second, part.", "<div class=sidebar><p>Other, stuff. here.</div>"
    whole = "Title\nLong text, here. And more.\nSecond, part."
    for page in (
        f"<div class='content has-sidebar'><h1>Title</h1>{text}</div>{side}",
        f"<article class='post category-social-media'><h1>Title</h1>{text}</article>{side}",
        f"<article><header class='entry-header'><h1>Title</h1></header>{text}</article>{side}",
        f"<div class=post><div class='post-header'><h1>Title</h1></div>{text}</div>{side}",
        f"<div class='sidebar-layout'><h1 id=related>Title</h1>{text}{side}</div>",
        f"<form id=page><h1>Title</h1>{text}</form>{side}",
        "<div class=widget><h1>Title</h1></div><div class=widget><p>Long text, here. And more.</div><div class=widget><p>Second, part.</div>" + side,
    ):
        assert main_text(f"<html><body class='no-sidebar'>{page}</body></html>") == whole, page


def test_main_text_keeps_title_and_short_section_beside_the_text():
    links = "<div class=top><a href=a>Home page</a> <a href=b>All posts.</a></div>"
    text = "Long text, here. And more, of it. " * 20
    for title in ("<h1>Title</h1>", "<div class=head><h1><a href=x>Title</a></h1></div>"):
        page = f"""<html><body>{links}<div>Log in</div><div class=post>{title}<div class=entry><p>{text}</p></div>
            <div class=more><h2>Sources</h2><p>A short section.</p></div></div></body></html>"""
        assert main_text(page) == f"Title\n{text.strip()}\nSources\nA short section."


def test_main_text_drops_long_comments_and_menus():
    comments = "<div id=comments>" + "<article class=comment><p>A reader, says. a lot, of things.</p></article>" * 4 + "</div>"
    menu = "<div class=menu>" + "<a href=x>Some other page, of this site.</a> " * 9 + "</div>"
    article = "<h1>Title</h1><p>Short text, here. And no more.</p>"
    for page in (f"{menu}<article>{article}{comments}</article>", f"{menu}<div class=post>{article}{comments}</div>"):
        assert main_text(page) == "Title\nShort text, here. And no more."
    assert main_text("<div class=ad>Buy, now.</div><article></article>") == ""


def test_main_text_lets_scores_decide_on_labelled_blocks():
    notes = "".join(f"<p class={name}>{'Long text, of it. ' * 30}</p>" for name in ("social", "promo", "notice"))
    for text, kept in (("Hi", True), ("A long text, here. " * 30, False)):
        assert ("Long text, of it." in main_text(f"<article><h1>T</h1><p>{text}</p>{notes}</article>")) == kept


def test_main_text_keeps_lines_whole_around_elements_in_them():
    for element, text in (
        ("<svg/>", ""), ("<svg><g><path d='x'/><text>no</text></g></svg>", ""), ("<script>var x = '<p>';</script>", ""),
        ("<button><div>no</div></button>", ""), ("<select><option>no<option>no</select>", ""), ("<style>p{}</style>", ""),
        ("<picture><source srcset=x><img src=y></picture>", ""), ("<ruby>kan<rt>ji</rt></ruby>", "kanji "),
        ("<math><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation>no</annotation></math>", "x=1 "),
    ):
        page = f"<article><h1>Title</h1><p>Press {element} to go on, now.</p><p>Next one.</p></article>"
        assert main_text(page) == f"Title\nPress {text}to go on, now.\nNext one.", element


def test_main_text_keeps_rows_and_columns(spark):
    rows = [(1, "u", PAGE, "old"), (1, "u", PAGE, "old"), (None, None, None, None), (2, "v", "<p>" + "word " * 100_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = with_main_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    assert sorted(len(r["text"]) for r in found.collect()) == [0, 35, 35, 499_999]


def test_toxicity_finds_held_out_insults(spark):
    # invented text; "zorgle" stands for an insult that only the labels reveal
    texts = {i: " ".join([*words(i, 60), *([["You", "idiot!"], ["zorgle" + "abcd"[i % 4]]][i % 2] if i % 5 == 0 else ["fine"])])
             for i in range(600)}
    docs = documents(spark, texts | {1000: None, 1001: ""})
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in texts] + [(None, 1), (2000, None)], "doc_id long, toxic int")
    scores = fit_toxicity(docs, labels.where(~held_out("doc_id"))).score(docs).withColumn("held_out", held_out("doc_id")).collect()
    assert len(scores) == 602 and all(0 <= r["score"] <= 1 for r in scores)
    judged = [r for r in scores if r["held_out"] and r["doc_id"] < 1000]
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in judged)
    assert all(r["score"] < 0.5 for r in scores if r["doc_id"] >= 1000)
    assert {r["score"] for r in fit_toxicity(docs, labels.limit(0)).score(docs).collect()} == {0.0}
