"""The text operators against brute force, other libraries and exact round trips.

All texts are made up for the tests: copies, near copies, empty, missing and very
long ones, odd characters, and insults that stand for toxic text.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import (bit_filter, byte_bpe, components, exact_copies, language_model, main_text, near_copies,
                           packing, spot_signatures, token_file, toxicity, warc)
from clicklens.llm.tokenize import tokenizer_path

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "te", "sha") for b in ("r", "st", "vel", "nd", "x", "é")]


def text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def with_edit(words: str, at: int) -> str:
    parts = words.split()
    parts[at] = f"edit{at}"
    return " ".join(parts)


BASE = text(1, 200)
TEXTS = [BASE, BASE.replace(" ", "\n"), with_edit(BASE, 20), with_edit(BASE, 90), None, "", "one", "one", " \t ",
         text(2, 5000), "a  b\n\n c  d\x1c", "漢字 and 😀😀", text(3, 60), text(3, 60) + " ", "<|endoftext|> it's"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "source", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, chars long")


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def tokenizer(name):
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(tokenizer_path(name))
    t.encode_special_tokens = True
    return lambda s: t.encode(s or "", add_special_tokens=False).ids


def test_token_file_returns_every_id(docs):
    encode, start = tokenizer("byte_bpe_50k.json"), 0
    found = token_file.token_file_digest(docs, tokenizer_path("byte_bpe_50k.json")).orderBy("doc_id").collect()
    for row, t in zip(found, TEXTS, strict=True):
        ids = [*encode(t), 0]
        assert tuple(row)[1:] == (start, len(ids), crc(ids))
        start += len(ids)


@pytest.mark.parametrize("n", [1, 2, 3, 700, 50_000])
def test_code_lengths_fill_the_code_and_stay_limited(n):
    lengths = token_file.code_lengths(np.arange(1, n + 1) ** 3)
    assert lengths.max() <= token_file.LONGEST
    assert n == 1 or (0.5 ** lengths).sum() == pytest.approx(1)


def test_packing_places_each_piece_without_gaps(docs):
    encode = tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), longest=256).collect()
    for i, t in enumerate(TEXTS):
        ids = [*encode(t), 1]
        mine = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert mine == [(k, len(ids[k: k + 256]), crc(ids[k: k + 256])) for k in range(0, len(ids), 256)]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256


def test_plan_of_many_pieces_is_nearly_full():
    lengths = np.random.default_rng(5).lognormal(6, 1, 100_000).astype(int).clip(1, 4096)
    runs = packing.plan_sequences(np.bincount(lengths, minlength=4097), 4096)
    assert (runs[:, 3] + runs[:, 2]).max() <= lengths.sum() / 4096 * 1.001 + 1


def test_byte_pairs_equal_tiktoken():
    import tiktoken
    with open(tokenizer_path("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        bpe = byte_bpe.BytePairEncoding(f.read())
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    rng = random.Random(3)
    joined = ["".join(rng.choice("aeinrstü") for _ in range(n)) for n in (49, 97, 400, 3000)]
    for t in [t or "" for t in TEXTS] + joined + ["a" * 5000]:
        ids = np.frombuffer(bpe.encode(t), "<u4").tolist()
        assert ids == other.encode_ordinary(t)
        assert bpe.decode(ids) == t.encode()


def test_long_words_are_joined_from_halves(monkeypatch):
    with open(tokenizer_path("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        bpe = byte_bpe.BytePairEncoding(f.read())
    merged = []
    merge = bpe.merge
    monkeypatch.setattr(bpe, "merge", lambda data: merged.append(len(data)) or merge(data))
    rng = random.Random(4)
    for n in (20, 40, 2000):
        word = "".join(rng.choice("aeinrst") for _ in range(n)).encode()
        whole = merge(word)
        merged.clear()
        assert bpe.tree(word) == whole
        assert len(merged) >= 3 and max(merged) < min(n, 100)  # no step sees the whole word


def test_exact_copies_keep_the_longest_then_first(docs):
    groups: dict = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    found = {r.doc_id: r for r in exact_copies.copy_digest(docs).collect()}
    for bare, members in groups.items():
        for _, i in members:
            keep = min(members)[1]
            assert tuple(found[i]) == (i, keep, len(members), i == keep, hashlib.sha256(bare.encode()).hexdigest())
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_near_copies_are_linked_and_others_are_not(docs):
    found = {r.doc_id: r for r in near_copies.near_copy_digest(docs, words=2).collect()}
    assert [found[i].component_id for i in range(len(TEXTS))] == [0, 0, 0, 0, 4, 5, 6, 6, 8, 9, 10, 11, 12, 12, 14]
    assert found[4].n_shingles == 0 and found[6].n_shingles == 1


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    roots = {r.node: r.root for r in components.components(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_rows_without_an_id_are_not_dropped(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "doc_id long, text string")
    dropped = rows.where("doc_id = 2").select("doc_id", bit_filter.row_key().alias("row"), F.lit(False).alias("stays"))
    assert bit_filter.without_rows(rows, dropped).count() == 2


@pytest.mark.parametrize("drop", [exact_copies.drop_copies, near_copies.drop_near_copies])
def test_one_row_of_each_group_stays_if_ids_repeat(spark, drop):
    a, b, c, d = (text(50 + k, 40) for k in range(4))
    rows = [(3, a), (5, a), (5, b), (7, c), (7, c), (None, d), (None, d), (None, text(60, 40)), (8, text(61, 40))]
    kept = drop(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter({r: 1 for r in rows if r != (5, a)})


def test_near_copies_are_linked_if_one_has_no_id(spark):
    rows = [(None, BASE), (4, BASE), (2, BASE + " "), (9, with_edit(BASE, 50)), (1, text(70, 50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.component_id, r.kept) for r in near_copies.near_copy_digest(docs).collect()}
    assert found == {None: (2, False), 4: (2, False), 2: (2, True), 9: (2, False), 1: (1, True)}
    assert {r.doc_id for r in near_copies.drop_near_copies(docs).collect()} == {1, 2}


def test_every_page_has_a_record_if_ids_repeat(spark):
    a, b = "<p>a</p>" * 50, "<p>b</p>" * 50
    pages = spark.createDataFrame([(3, "u", a), (5, "v", a), (5, "w", b), (5, "v", a)], "page_id long, url string, html string")
    found = Counter((r.page_id, r.record_type, r.payload_digest) for r in warc.archive_digest(pages).collect())
    digest = {t: hashlib.sha256(t.encode()).hexdigest() for t in (a, b)}
    assert found == {(3, "response", digest[a]): 1, (5, "revisit", digest[a]): 2, (5, "response", digest[b]): 1}


def test_toxicity_is_learned_from_documents_and_located(spark):
    def made(i):
        return text(i, 30) + ". " + (f"you {('scoundrel', 'scoundrels')[i % 2]} there. " if i % 4 == 0 else "") + text(5000 + i, 20)
    model = toxicity.fit([toxicity.example(made(i)) for i in range(600)], [i % 4 == 0 for i in range(600)])
    new = spark.createDataFrame([(i, made(i), "x") for i in range(600, 700)] + [(0, None, None)],
                                "doc_id long, text string, toxicity string")
    for r in toxicity.score_documents(new, model).collect():
        assert (r.toxicity >= toxicity.THRESHOLD) == (r.doc_id % 4 == 0 and r.text is not None)
        assert all("scoundrel" in s for s in r.offending)


def test_toxicity_learns_from_twelve_thousand_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: (len(texts), len(toxic)))
    docs = spark.range(12_500).selectExpr("id as doc_id", "'made up' as text", "cast(id % 2 as int) as toxic")
    assert toxicity.train(docs.drop("toxic"), docs.drop("text")) == (12_000, 12_000)


def test_archives_refer_to_repeated_payloads(spark):
    page = "<p>é</p>" * 30
    pages = spark.createDataFrame([(3, "u", page), (1, "v", page), (2, None, "short"), (4, "w\r\nx", "short"), (5, "", None)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archive_digest(pages).collect()}
    assert [(found[i].record_type, found[i].refers_to) for i in (1, 3, 2, 4, 5)] == [
        ("response", None), ("revisit", 1), ("response", None), ("response", None), ("response", None)]
    assert found[3].payload_bytes == len(page.encode())
    assert found[3].payload_digest == hashlib.sha256(page.encode()).hexdigest()


def test_main_text_is_the_article():
    html = ("<html><head><title>T</title></head><body><nav><a>Home</a></nav><article><header><h1>Head &amp; tail</h1>"
            "</header><p>A  long\n paragraph of <b>text</b> that goes on for a while.<p>Yes.</p>"
            "<div class='comment-list comments'><p>First!</p></div></article><aside>More</aside>"
            "<footer>Imprint</footer><script>var a='<p>';</script></body></html>")
    assert main_text.main_text(html) == "Head & tail\n\nA long paragraph of text that goes on for a while.\n\nYes."
    assert main_text.main_text(None) == main_text.main_text("") == ""


LONG = "A long paragraph of an article that was made up for this test and goes on for quite a while. " * 4


def test_sections_and_tables_of_an_article_stay():
    cells = "".join(f"<tr><td>{k}</td><td>{k * k}</td></tr>" for k in range(5))
    html = (f"<body><article><h1>Title</h1><p>{LONG}<section><h2>Short</h2><p>Yes.</section><p>{LONG}"
            f"<table>{cells}</table><section><p>No.</section></article><section><p>Else</section>")
    found = main_text.main_text(html).split("\n\n")
    assert found == ["Title", LONG.strip(), "Short", "Yes.", LONG.strip(),
                     *(str(x) for k in range(5) for x in (k, k * k)), "No."]


def test_names_of_an_articles_own_parts_do_not_drop_them():
    html = (f"<article><div class='entry-header'><h1>Title</h1></div><p>{LONG}</p><h2 id='side-effects' class='search'>Effects"
            f"</h2><section id='related-work'><p>Work</p></section><div class='x sidebar'>Other</div></article>")
    assert main_text.main_text(html).split("\n\n") == ["Title", LONG.strip(), "Effects", "Work"]


@pytest.mark.parametrize("html", [
    "<table><tr><td class='sidebar'>Other<td>{}</table>",
    "<table><tr class='menu'><td>Other<tr><td>{}</table>",
    "<ul><li class='menu-item'>Other</ul><article>{}</article>",
    "<ul><li class='menu-item'>Other<ul><li>Inner</ul><li>{}</ul>",
    "<dl><dt class='ads'>Other<dd>{}</dl>",
    "<div><p class='share'>Other <button>Go</button> more</div><article>{}</article>",
    "<head><title>Other</title><body><article>{}</article>",
    "<article><table><tr><td></div>{}</table></article>"])
def test_elements_without_end_tags_end_where_html_ends_them(html):
    assert main_text.main_text(html.format(LONG)) == LONG.strip()


def test_fingerprints_find_what_is_alike(spark):
    long = " the ".join(text(i, 3) for i in range(80))
    assert spot_signatures.fingerprint(long) == spot_signatures.fingerprint(long)
    changed = long[: len(long) * 3 // 4] + text(999, 60)
    prints = [spot_signatures.fingerprint(t) for t in (long, changed, " the ".join(text(1000 + i, 3) for i in range(80)), "")]
    assert spot_signatures.likeness(prints[0], prints[1]) > 0.5 > spot_signatures.likeness(prints[0], prints[2])
    df = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint string")
    found = {(r.query_id, r.doc_id) for r in spot_signatures.find_alike(df, df.where("doc_id = 0")).collect()}
    assert found == {(0, 0), (0, 1)}


@pytest.mark.parametrize("n", [2, 10, 39, 40, 41, 80, 300, 2000])
@pytest.mark.parametrize("every", [2, 4, 1000])
def test_fingerprints_of_near_copies_are_alike_at_any_length(n, every):
    words = [f"{w}{k % 97}" if k % every else "the" for k, w in enumerate(text(n, n).split())]
    shorter = spot_signatures.fingerprint(" ".join(words[:-1]))
    assert spot_signatures.likeness(spot_signatures.fingerprint(" ".join(words)), shorter) >= min(0.8, 1 - 1 / n)


def score_by_the_other_texts(texts, i, order):
    """The score of text ``i``, by counting the runs of all others one by one."""
    def runs(t):
        words = ["<s>", *t.lower().split()]
        return [tuple(words[a:b]) for b in range(1, len(words) + 1) for a in range(max(0, b - order), b)]
    others = Counter(r for k, t in enumerate(texts) if k != i for r in runs(t) if t.split())
    n_others = sum(len(t.split()) for k, t in enumerate(texts) if k != i)

    def share(run):
        if len(run) == 1:
            return max(others[run], 0.5) / n_others
        return others[run] / others[run[:-1]] if others[run] else 0.4 * share(run[1:])
    words = ["<s>", *texts[i].lower().split()]
    return sum(np.log(share(tuple(words[max(0, b - order):b]))) for b in range(2, len(words) + 1))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model_backs_off_to_what_other_texts_have(spark, order):
    rng = random.Random(7)
    texts = [" ".join(rng.choice("abcdE") for _ in range(rng.randrange(1, 30))) for _ in range(12)]
    texts += ["only here only here only here", texts[0], "", "a"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "a b")], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_documents(docs, order).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        assert found[i].n_words == len(t.split())
        assert found[i].log_score == pytest.approx(score_by_the_other_texts(texts, i, order))
    assert (found[14].log_score, found[14].per_word) == (0.0, None)


@pytest.mark.parametrize("operator", [
    exact_copies.copy_digest, near_copies.near_copy_digest, language_model.score_documents,
    lambda d: packing.pack_documents(d, tokenizer_path("word_bpe_49k.json")),
    lambda d: token_file.token_file_digest(d, tokenizer_path("byte_bpe_50k.json"))])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0
