"""Training-data operators against brute force, exact round trips and held-out labels.

All rows are made up for the tests, personal data included.
"""

import hashlib
import itertools
import os
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from audiencelab.llm import bpe, decontaminate, html_text, jobs, line_chunks, ngram_join, pii, quality_forest, shards, token_files
from audiencelab.llm.preferences import format_preferences
from audiencelab.llm.shingles import shingle_set

PROSE = " ".join(f"word{i}" for i in range(60))
ODD_TEXTS = [None, "", " \n\t ", "one", "Ünï <|endoftext|> code  twice\n\n", "a" * 5000, PROSE, PROSE, PROSE + " more", "x y " * 3000]


def frame(spark, texts):
    """Texts with ids from 1, a NULL id, a repeated row and columns that clash with results."""
    rows = [(i + 1, t, "a", 1, "b") for i, t in enumerate(texts)]
    rows += [(None, "without id", "a", 1, "b"), rows[-1]]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n_lines int, component_id string")


@pytest.mark.parametrize("block_shingles", [ngram_join.BLOCK_SHINGLES, 1500])
def test_similarity_groups_match_all_pairs(spark, sf0001, monkeypatch, block_shingles):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block_shingles)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(frame(spark, ODD_TEXTS).where("doc_id is not null").distinct().select(F.col("doc_id") + 10**6, "text").toDF("doc_id", "text"))
    sets = {r.doc_id: shingle_set(r.text) for r in docs.collect()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        shared = len(np.intersect1d(x, y, assume_unique=True)) if len(x) and len(y) else 0
        if shared and 100 * shared >= 80 * (len(x) + len(y) - shared) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similarity_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    # Made-up copies with a few words replaced: some are similar only by way of others.
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 700)
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(f"new{i}" if start <= i < start + width else w for i, w in enumerate(words)) for start in range(0, 90, 6) for width in (0, 2, 9, 14)]
    texts = [f"{t} {k}" for k, t in enumerate(texts)]
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(group[:], 2):
        shared = len(np.intersect1d(sets[a], sets[b]))
        if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(texts) / 2
    found = ngram_join.similarity_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_signatures_with_equal_low_halves_do_not_meet(monkeypatch):
    class Alike:
        def __init__(self, percent, common):
            pass

        def signatures(self, shingles):
            return np.array([len(shingles) << 40 | 5], np.uint64)

    monkeypatch.setattr(ngram_join, "PartEnum", Alike)
    met = []
    for texts in (["a b c d e", "a b c d e f"], ["a b c d e", "f g h i j"]):
        batch = pa.RecordBatch.from_pydict({"id": [1, 2], "text": texts})
        signed = []
        for text in range(2):
            signed += ngram_join._sign(SimpleNamespace(value=None), 80, 5, 4)(iter([batch.slice(text, 1)]))
        table = pa.Table.from_batches(signed)
        met.append(ngram_join._meet(table.filter(pc.greater_equal(table["bucket"], 0))).num_rows)
    assert met == [0, 1]


def test_sets_that_only_share_a_passage_are_ruled_out_by_their_profiles():
    rng = np.random.default_rng(5)
    passage, *rest = (np.sort(rng.integers(0, 2**63, n, np.uint64) * np.uint64(2)) for n in (90, 210, 210, 40))
    sets = [np.sort(np.concatenate([passage, r])) for r in rest[:2]]
    sets.append(np.sort(np.concatenate([sets[0][:-5], rest[2]])))
    table = pa.table(
        {
            "root": [7, 7, 7, 8, 8],
            "low": [0] * 5,
            "high": [0] * 5,
            "node": [0, 1, 2, 0, 1],
            "n": [len(sets[k]) for k in (0, 1, 2, 0, 1)],
            "profile": [ngram_join._profile(sets[k]) for k in (0, 1, 2, 0, 1)],
        }
    )
    found = ngram_join._compare_profiles(80)(table).to_pylist()
    assert [{e["a"], e["b"]} for e in found] == [{0, 2}]


def test_common_shingles_are_counted_over_all_documents(spark):
    # A made-up line in 40 of 2000 texts.
    texts = [f"t{i} u{i} v{i} w{i} x{i}" + " this line stands here again" * (i % 50 == 0) for i in range(2000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    members = rows.mapInArrow(ngram_join._measure(5), "id long, node long, n_shingles long, profile binary, often map<long,long>")
    assert list(ngram_join._common_shingles(members)) == list(shingle_set("this line stands here again"))


def test_shingles_are_the_distinct_word_windows():
    text = "A b\tc D e f\x0bg a b c d e " * 40 + "é É"
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text))
    assert len(shingle_set(text)) == len({tuple(words[i : i + 5]) for i in range(len(words) - 4)})
    assert len(shingle_set("one two")) == 1 and len(shingle_set(" \n")) == 0 == len(shingle_set(None))
    assert list(shingle_set("Same Words here")) == list(shingle_set(" same words\nHERE"))


def test_operators_take_odd_rows_and_empty_tables(spark, sf0001, tmp_path):
    labels = spark.createDataFrame([(7, 1), (5, 0), (None, None)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(1, PROSE), (1, PROSE), (None, "one"), (2, None), (3, "")], "item_id long, text string")
    tokenizer = jobs.tokenizer_path()
    for number, texts in enumerate((ODD_TEXTS, [])):
        docs = frame(spark, texts) if texts else frame(spark, ["x"]).limit(0)
        count = docs.count()
        written = str(tmp_path / str(number))
        token_files.write_token_files(docs, f"{written}/ids", tokenizer)
        model = quality_forest.fit_quality(docs, labels)
        for out in (
            line_chunks.drop_repeated_chunks(docs),
            ngram_join.similarity_groups(docs),
            bpe.encode_documents(docs, tokenizer),
            quality_forest.judge_quality(docs, model, out="row"),
            pii.find_personal_data(docs, pii.fit_spans(docs), out="row"),
            shards.assign_shards(docs, f"{written}/map", 4),
            decontaminate.find_leaks(docs, benchmark, out="row"),
            html_text.extract_main_text(docs, "text", out="row"),
            token_files.read_token_files(spark, f"{written}/ids"),
        ):
            assert len(out.collect()) == count


def test_repeated_passages_go_and_short_lines_stay(spark):
    poem = "\n".join(f"line {k} of a poem with some words" for k in range(6))
    texts = [f"alpha\n{PROSE}\nshort tail\nomega", f"beta\n\n{PROSE}\nshort tail\nend", PROSE, f"x\n{poem}\ny", f"z\n{poem}", "All rights reserved.\nhi", "All rights reserved.\nho"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert found == {0: texts[0], 1: "beta\n\nend", 2: "", 3: texts[3], 4: "z", 5: texts[5], 6: texts[6]}


def test_repeated_passages_of_very_short_lines_go(spark):
    items = "\n".join(f"{k}" for k in range(100, 190))
    texts = [f"first\n{items}\nend", f"second\n{items}\n\nlast", "one\n" + items[:155], "x\n" * 400 + "y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert found == {0: texts[0], 1: "second\n\nlast", 2: texts[2], 3: "x\ny"}


def test_token_ids_equal_the_library_and_decode_to_the_text(spark):
    texts = [*filter(None, ODD_TEXTS), "it's  we'll x \x1c\x85 1a2 日本 👍\r\n ", " lead", "trail "]
    library = Tokenizer.from_file(jobs.tokenizer_path())
    codec = bpe.Codec(spark, jobs.tokenizer_path())
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("ids", codec.encode("text"))
    for row in docs.select("text", bpe.unpack_ids("ids").alias("ids"), codec.decode("ids").alias("back")).collect():
        assert row.ids == library.encode(row.text, add_special_tokens=False).ids
        assert row.back == row.text


def test_token_files_hold_all_ids_in_order(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    token_files.write_token_files(docs, str(tmp_path / "ids"), jobs.tokenizer_path())
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(jobs.tokenizer_path()), 0
    for row, doc in zip(rows, docs.orderBy("doc_id").collect(), strict=True):
        assert (row.doc_id, row.start) == (doc.doc_id, start)
        assert row.token_ids == [*library.encode(doc.text or "", add_special_tokens=False).ids, 0]
        start += row.n_tokens
    plan = token_files.read_token_files(spark, str(tmp_path / "ids")).select("doc_id", "start")._jdf.queryExecution().toString()
    assert "token_ids" not in plan.split("Physical Plan")[1]


def test_quality_counts_and_held_out_labels(spark, sf001):
    counts, _ = quality_forest.describe("a b c\nx\n\na b c\nx # <é>")
    assert counts == [10, 12, 3, 1, 8]
    docs = spark.read.parquet(f"{os.path.dirname(sf001)}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{os.path.dirname(sf001)}/sf0.1/labels.parquet")
    model = quality_forest.fit_quality(docs, labels.where("doc_id % 2 = 0"))
    judged = quality_forest.judge_quality(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not verdict.base_failed")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("verdict.kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.98 and share[0] < 0.1


def test_shards_are_even_and_rebalancing_moves_few_slots(spark, tmp_path):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("repeat('x', 100 + cast(id % 900 as int))").alias("text"))
    rows = shards.assign_shards(docs, str(tmp_path), 8, slots=1024).collect()
    loads = [sum(r["size"] for r in rows if r.shard == s) for s in range(8)]
    assert max(loads) < 1.01 * min(loads)
    for shard in range(8):
        places = sorted(r.slot for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    sizes = {s: n for s, (n, _) in shards.slot_totals(docs, slots=1024).items()}
    before = shards.SlotMap.load(spark, str(tmp_path), 1)
    after = before.rebalanced(sizes, 9)
    moved = [s for s in range(1024) if before.shard_of[s] != after.shard_of[s]]
    assert all(after.shard_of[s] == 8 for s in moved)
    assert sum(sizes.get(s, 0) for s in moved) == pytest.approx(sum(sizes.values()) / 9, rel=0.1)


def test_personal_data_rules():
    text = "a@b@mail.example.com 1.2.3.400 10.0.0.1.5 or 4111 1111-11111111 or 4111111111111112 or +1 (202) 555-0100, +12"
    found = [(kind, text[start:end]) for start, end, kind in pii.rule_spans(text)]
    assert found == [("email", "b@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111-11111111"), ("phone", "+1 (202) 555-0100")]
    assert pii.rule_spans("9" * 200_000 + "x" * 200_000) == []


def test_votes_decide_on_loose_spans(spark):
    texts = [f"please call me at (202) 555-01{i:02d} today" for i in range(40)] + [f"order no 12/34/56/78/9{i}" for i in range(40)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = pii.find_personal_data(docs, pii.fit_spans(docs)).collect()
    assert all(bool(r.spans) == r.text.startswith("please") for r in rows)


def test_main_text_leaves_out_other_parts():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=x>Home</a></nav>
      <div class="cookie-notice"><p>We and the others use cookies on this site for the good of all that is in it.</p></div>
      <main><h1>Head &amp;  line</h1><p>Short.<p>Two<br>lines &lt;b&gt;<aside>Side</aside><form>Name <input></form>
      <section id="comments"><p>This is what a reader of the page has to say on it and it is long.</p></section></main>
      <footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "Head & line\nShort.\nTwo lines <b>"
    assert html_text.main_text(None) == html_text.main_text("<p") == html_text.main_text("<div '>") == ""


def test_wrappers_do_not_hide_the_article():
    prose = "This is the text of the page, and it is long enough to be told from a menu."
    comments = f'<div id="comments"><article class="comment"><p>{prose}</p></article></div>'
    for start, end in (("<form>", "</form>"), ('<div class="page has-sidebar">', "</div>"), ('<div class="header">', "</div>")):
        assert html_text.main_text(f"{start}<nav>Menu</nav><article><h1>Head</h1><p>{prose}</p></article>{comments}{end}") == f"Head\n{prose}"
        assert html_text.main_text(f"{start}<nav>Menu</nav><h1>Head</h1><p>{prose}</p>{end}") == f"Head\n{prose}"
    assert html_text.main_text(f'<article><div class="entry-header"><h1>Head</h1></div><p>{prose}</p></article>') == f"Head\n{prose}"
    assert html_text.main_text(f'<main><h1>Head</h1><p>Short.</p>{comments}</main>') == "Head\nShort."


def test_faulty_markup_loses_no_text():
    inside = lambda markup: html_text.main_text(f"<nav>Menu</nav><article>{markup}</article><footer>Foot</footer>")
    assert inside('<p class="a"">First text.</p><p class="b">Second text.</p>') == "First text.\nSecond text."
    assert inside('<p title="a"b">First text.</p><p>Mid</p><p class="c">Last</p>') == "First text.\nMid\nLast"
    assert inside('<p title="a > b">One</p>') == "One"
    for tag in ("button", "select", "object", "svg", "noscript"):
        assert inside(f"<div><p>One <{tag}>x</p><p>Two</p></div><p>Three <{tag}>y</{tag}> four</p>") == "One\nTwo\nThree four", tag
    assert inside("<p>One <svg><svg><text>a</text></svg><text>b</text></svg>two</p>") == "One two"
    assert inside("<div><button><div>Buy</div><div>now</div></button>One</div>") == "One"


def test_class_names_do_not_hide_lines_of_an_article():
    code = '<pre><span class="hljs-comment"># sum</span> a + b</pre>'
    page = f'<article><h2 class="related">Related work</h2><p class="share">A share of it.</p>{code}<p class="advert">Buy!</p><div class="share">Post</div></article>'
    assert html_text.main_text(page) == "Related work\nA share of it.\n# sum a + b"
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation>x=1</annotation></semantics></math>"
    assert html_text.main_text(f"<article><p>If {formula} holds.</p></article>") == "If x=1 holds."


def test_text_after_a_self_closed_icon_stays():
    page = '<article><p>One <svg class="icon"/>two <math/>three</p><p>Four <svg><text>no</text></svg>five</p></article>'
    assert html_text.main_text(page) == "One two three\nFour five"


def test_links_in_articles_and_other_languages_stay():
    links = '<p><a href="x">A linked sentence.</a></p><ul><li><a href="y">A source</a></li></ul>'
    assert html_text.main_text(f"<article><p>Text.</p>{links}</article>") == "Text.\nA linked sentence.\nA source"
    polish = "Wczoraj wieczorem mieszkańcy miasta spotkali się nad rzeką, żeby wspólnie obejrzeć pokaz sztucznych ogni."
    russian = "Вчера вечером жители города собрались у реки, чтобы вместе посмотреть большой праздничный салют над водой."
    chinese = "昨天晚上,城里的居民聚集在河边,一起观看盛大的烟花表演,然后慢慢走回家。"
    for text in (polish, russian, chinese):
        page = f'<div><a href="x">Menu</a></div><h1>Title</h1><p>{text}</p><p>{text}</p><div><a href="y">More</a></div>'
        assert html_text.main_text(page) == f"Title\n{text}\n{text}"


def test_window_search_equals_brute_force():
    rng = np.random.default_rng(1)
    say = lambda n: " ".join(rng.choice(list("abcd"), n))
    for _ in range(200):
        items = [(str(i), say(rng.integers(0, 9))) for i in range(4)]
        text = say(60)
        words, hit, owners = decontaminate.words_of(text), set(), set()
        for item, content in items:
            own = decontaminate.words_of(content)
            size = min(4, len(own))
            for a, b in itertools.product(range(len(own) - size + 1 if own else 0), range(len(words) - size + 1)):
                if own[a : a + size] == words[b : b + size]:
                    hit.update(range(b, b + size))
                    owners.add(item)
        count, starts, ends, found = decontaminate.WindowSearch(items, 4).find(text)
        assert (count, {i for a, b in zip(starts, ends) for i in range(a, b)}, found) == (60, hit, sorted(owners))


def test_several_passes_find_what_one_finds(spark, monkeypatch, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    once = sorted(decontaminate.find_leaks(docs, benchmark).select("doc_id", "leaks").collect())
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 3000)
    assert sorted(decontaminate.find_leaks(docs, benchmark).select("doc_id", "leaks").collect()) == once


def test_preferences_share_the_prompt_and_mask_the_rest(spark):
    turns = "array<struct<role:string,text:string>>"
    ask, good, bad, more = ("user", "Hi"), ("assistant", "Hello"), ("assistant", "No"), ("user", "Ok")
    rows = [([ask, good, more], [ask, bad]), ([ask], [ask]), ([ask, good], [ask]), (None, [bad]), ([("user", None)], [(None, "x")])]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"id int, chosen {turns}, rejected {turns}")
    out = sorted(format_preferences(docs).collect(), key=lambda r: r.id)
    assert [r.n_shared for r in out] == [1, 1, 1, 0, 0]
    assert out[0].prompt == "<|user|>\nHi\n" and out[1].chosen_text == out[1].rejected_text == out[2].rejected_text == ""
    learned = lambda text, spans: [text[s.start : s.end] for s in spans]
    assert learned(out[0].chosen_text, out[0].chosen_trained) == ["Hello\n"]
    assert learned(out[0].rejected_text, out[0].rejected_trained) == learned(out[3].rejected_text, out[3].rejected_trained) == ["No\n"]


def test_page_texts_are_the_articles(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for row in jobs.page_texts(spark, sf001).collect():
        inside = re.search("<article>(.*)</article>", pages[row.page_id], re.S)[1]
        assert len(row.text.split()) == len(re.sub("<[^>]*>", " ", inside).split())
        assert row.n_chars == len(row.text)


def test_digests_equal_those_of_the_library(spark, sf0001):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    library = Tokenizer.from_file(jobs.tokenizer_path())
    ids = {doc: library.encode(text, add_special_tokens=False).ids for doc, text in docs.items()}
    packed = {doc: np.array(found, "<u4").tobytes() for doc, found in ids.items()}
    for row in jobs.token_round_trip(spark, sf0001).collect():
        assert (row.n_tokens, row.ids_sha256) == (len(ids[row.doc_id]), hashlib.sha256(packed[row.doc_id]).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(docs[row.doc_id].encode()).hexdigest()
    start = 0
    for row in jobs.tokenized_files(spark, sf0001).orderBy("doc_id").collect():
        assert (row.start, row.n_tokens) == (start, len(ids[row.doc_id]) + 1)
        assert row.ids_crc32 == zlib.crc32(packed[row.doc_id] + bytes(4))
        start += row.n_tokens


def test_workers_remember_a_bounded_amount(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 300_000)
    cache = bpe.Remembered(lambda text: text.encode())
    for k in range(5000):
        assert cache[f"{k}"] == b"%d" % k
        assert len(cache) < 300_000 / bpe.ENTRY_BYTES
    assert cache["x" * 1000] == b"x" * 1000 and "x" * 1000 not in cache


def test_words_with_a_mark_take_no_memory_of_their_own():
    cache = bpe.WordCache(lambda word: f"[{word}]".encode())
    assert cache.encode_text("so, word, word. word 3rd.") == b"[so][,][ word][,][ word][.][ word][ 3][rd][.]"
    assert set(cache) == {"word", "3rd."} and " word" not in cache.words


def test_words_with_several_marks_or_a_line_end_take_no_memory_of_their_own():
    cache = bpe.WordCache(lambda word: f"[{word}]".encode())
    assert cache.encode_text("a word.\nNext word%%% of.\nOther") == b"[a][ word][.][\n][Next][ word][%%%][ of][.][\n][Other]"
    assert set(cache) == {"word", "of"} and not {" word", " of"} & set(cache.words)
    assert cache.encode_text("a 3rd word") == b"[a][ 3][rd][ word]"


def test_words_beside_any_white_space_and_marks_equal_the_library(spark, tmp_path):
    texts = ["a b.\nC d", "a b.\n\nC", "a b\n c", "a b\nc\n d", "a \tb\nc", "a b\t\nc", "a it's\n's 'll''", "a é..\nÜ3_ ²,", "a b\n"]
    texts += ["", " ", " a", "a ", "a  b c", "a   b\n    c d", "a\n <|endoftext|> b", "a<|endoftext|>b c", "\na b", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    token_files.write_token_files(rows, str(tmp_path / "ids"), jobs.tokenizer_path())
    library = Tokenizer.from_file(jobs.tokenizer_path())
    for row in token_files.read_token_files(spark, str(tmp_path / "ids")).collect():
        assert row.token_ids == [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
