"""The corpus operators on small documents and pages, all made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import uuid
from collections import Counter

import pyarrow as pa
import pytest

from trendlake.llm import (fingerprints, language, main_content, masked_lm, mixing, near_duplicates, packing,
                           quality_model, quality_rules, web_archive)
from trendlake.llm.text_bytes import text_blocks

SYLLABLES = {"en": "the and ing er on ation th ed re ly".split(), "es": "cion que ado ez mente ar los ía ñu ll".split()}
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)) + "."


def frame(spark, texts, start: int = 0):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts, start)], DOCS)


ODD = [None, "", " \n\t ", "one", "two words", prose(1, 30_000), "same same same same same", prose(2, 80), prose(2, 80), "é" * 70]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_line_measures_equal_a_plain_count(spark):
    texts = [*ODD[:5], *ODD[6:], "a b c d\na b c d\nx a b c", "HOME | NEWS | CONTACT\n" + prose(3, 60), "the&&& of### " * 40]
    for row in quality_rules.judge_documents(frame(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words, lines = words_of(text), [x for x in text.split("\n") if words_of(x)]
        windows = list(zip(words, words[1:], words[2:]))
        uses = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if uses[w] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
    kept = {r.doc_id: r.text for r in quality_rules.clean_documents(frame(spark, texts)).collect()}
    assert kept[len(texts) - 2] == prose(3, 60) and len(texts) - 1 not in kept


@pytest.mark.parametrize("menu", ["Home\nAbout us\nSports news", "Startseite\nÜber uns\nKontakt", "Accueil\nÀ propos\nNous écrire", "Inicio\nNoticias\nQuiénes somos"])
def test_menus_with_one_entry_a_line_are_removed(spark, menu):
    """Menus made up for the test. A title or a few short answers are no menu."""
    story = f"{prose(1, 40)}\nA title\nYes.\nNo.\nMaybe!\n{prose(2, 40)}"
    found = quality_rules.clean_documents(frame(spark, [f"{menu}\n{story}\n{menu}", "\n".join([menu] * 30)])).collect()
    assert [r.text for r in found] == [story]


def test_cleaning_keeps_columns_with_any_name(spark):
    row = {"doc_id": 1, "text": prose(1, 80), "kept": "x", "n_words": 111, "_text": "t", "_words": "w", "_lines": "l", "row": 5}
    assert quality_rules.clean_documents(spark.createDataFrame([row])).first().asDict() == row
    assert quality_rules.clean_documents(spark.createDataFrame([(row["text"],)], "text string")).count() == 1


def test_clean_text_keeps_paragraph_breaks(spark):
    text = f"{prose(1, 40)}\n\nHOME | NEWS | CONTACT\n{prose(2, 40)}\n \n{prose(3, 40)}\n"
    row = quality_rules.judge_documents(frame(spark, [text])).first()
    assert row.kept and row.clean_text == text.replace("HOME | NEWS | CONTACT\n", "") and row.n_dup_lines == 0


def test_main_text_leaves_boilerplate_and_keeps_short_paragraphs():
    page = ('<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href="/x">Home</a></nav>'
            '<div class="cookie-notice">We use cookies.</div><article><h1>Head &amp; line</h1><p>First  part<br>second.'
            '<p>Ok.</p><aside>Related</aside><p>Last &copy.</p></article><div id="comments"><p>I agree with this.</p></div>'
            '<form><p>Your mail</p></form><footer>Legal</footer>')
    assert main_content.main_text(page) == "Head & line First part second. Ok. Last ©."
    assert main_content.main_text("") == "" and main_content.main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("markup", [
    '<svg class="i" viewBox="0 0 1 1"/>', '<svg aria-label="a > b" />', "<math/>", "<video-js id=v></video-js>", '<a href="x""></a>',
    "<a title=it's></a>", '<svg data-path="/>"><text>no</text></svg>', '<script src="a.js"/>var a = "<p>";</script>'])
def test_main_text_goes_on_after_odd_markup(markup):
    page = f'<article><p>First part.</p>{markup}<p>Second part.</p><p><a href="y">Third</a> part is \'here\'.</p></article>'
    assert main_content.main_text(page) == "First part. Second part. Third part is 'here'."


@pytest.mark.parametrize("comments", [
    '<article class="comment"><p>{}</p></article>', '<article id="c-1" class="comment-body"><p>{}</p></article>',
    '<section id="comments"><h2>Comments</h2><article><p>{}</p></article><article class="entry"><p>{}</p></article></section>',
    '<aside><article><p>{}</p></article></aside>'])
def test_main_text_leaves_articles_that_are_comments_or_teasers(comments):
    said = "I read this with great interest and agree with every word of it."  # made up for the test
    story = '<article class="post with-sidebar"><p>The story of the day is told here.</p>{}</article>{}'
    for inside, after in ((comments, ""), ("", comments)):
        page = story.format(inside.replace("{}", said), after.replace("{}", said))
        assert main_content.main_text(page) == "The story of the day is told here."


def test_main_text_of_null_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<article>x</article>")], "page_id long, text string, html string")
    assert {r.page_id: r.text for r in main_content.extract_main_text(pages).collect()} == {1: "", 2: "x"}
    assert main_content.extract_main_text(pages.limit(0)).count() == 0


def test_packing_holds_every_token_once(spark):
    from tokenizers import Tokenizer

    texts = [*ODD, "a  b   c \n d", "it's <|endoftext|> now", *(prose(i, 10 * i + 1) for i in range(60))]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(frame(spark, texts)).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert b"".join(bytes(p.token_ids) for p in own) == b"".join(n.to_bytes(4, "little") for n in ids)
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 1024


def test_best_fill_equals_trying_everything():
    rng = random.Random(4)
    for _ in range(50):
        lengths = [rng.randint(1, 40) for _ in range(8)]
        sums = {sum(x for k, x in enumerate(lengths) if mask >> k & 1) for mask in range(256)}
        total, chosen = packing.best_fill(Counter(lengths), 90)
        assert total == max(s for s in sums if s <= 90) == sum(n * k for n, k in chosen.items())
        assert not chosen - Counter(lengths)


def test_archive_round_trip(spark, scratch):
    html = [None, "", "x", "x", "WARC/1.1\r\nWARC-Type: response\r\n\r\n", "ü\r\n\r\n" * 400, "y" * 1500]
    pages = spark.createDataFrame([(i, "http://a/b c\r\n" if i % 2 else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    path = f"{scratch}/{uuid.uuid4().hex}"
    web_archive.write_archive(pages, path, segment_chars=500)
    rows = {r.page_id: r for r in web_archive.read_archive(spark, path).collect()}
    assert len(rows) == len(html)
    for i, text in enumerate(html):
        raw = (text or "").encode()
        holder = max(k for k, h in enumerate(html) if (h or "") == (text or ""))
        assert rows[i].refers_to == (holder if holder != i else None)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert bytes(rows[i].payload) == (raw if holder == i else b"")


def test_groups_equal_a_brute_force_search(spark):
    rng, base = random.Random(9), prose(50, 150).split(" ")
    texts = list(ODD)
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 7)):
            copy[rng.randrange(len(copy))] = rng.choice(["new", "other", "word"])
        texts.append(" ".join(copy))
    texts += [prose(i, 40) for i in range(60, 90)] + [prose(60, 40).upper()]
    sets = []
    for text in texts:
        words = (text or "").lower().split() if (text or "").isascii() else words_of(text)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and common * 100 >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    text, other = prose(3, 60), prose(4, 60)
    docs = frame(spark, [text, text, other, "", None]).unionByName(frame(spark, [text, text], 0)).unionByName(
        frame(spark, [other], 2)).unionByName(frame(spark, ["", None], 3))
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in left.collect()) == [(0, text), (2, other), (3, ""), (3, ""), (4, ""), (4, "")]


def test_mix_meets_targets(spark):
    docs = frame(spark, [*ODD[:5], *(prose(i, 20 + i % 50) for i in range(600))])
    plan = mixing.plan_copies(docs).toPandas()
    by_source = plan.assign(taken=plan["copies"] * plan["size"]).groupby("source").agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by_source.target.sum() == pytest.approx(1.5 * by_source["size"].sum())
    assert by_source.target["s0"] == pytest.approx(2 * by_source["size"]["s0"])
    assert ((by_source.taken - by_source.target).abs() <= 70).all() and plan["copies"].max() <= 2
    assert mixing.mix_documents(docs).count() == plan["copies"].sum()


def test_mix_takes_rows_without_an_id_and_with_a_repeated_one(spark):
    docs = frame(spark, [prose(i, 20 + i % 50) for i in range(300)]).selectExpr(
        "if(doc_id % 3 = 0, null, doc_id % 10) as doc_id", "text", "lang", "source", "n_chars")
    plan = mixing.plan_copies(docs).toPandas()
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan["copies"].sum()
    assert mixed.where("doc_id is null").count() == plan[plan["doc_id"].isna()]["copies"].sum() > 0


def test_sketches_merge_and_estimate():
    left, right = prose(1, 3000), prose(2, 300)
    whole, a, b = fingerprints.sketches(pa.array([left + " " + right, left, right]))
    assert set(a.tolist()) | set(b.tolist()) <= set(whole.tolist())
    assert fingerprints.containment(b, whole) == 1.0 and fingerprints.likeness(a, b) < 0.2


def test_only_empty_texts_have_empty_sketches():
    texts = [hashlib.sha256(b"%d" % i).hexdigest()[:12 + i % 20] for i in range(200)]
    *made, same, empty, null = fingerprints.sketches(pa.array([*texts, texts[5], "", None]))
    assert all(len(s) for s in made) and not len(empty) and not len(null)
    assert len({fingerprints.as_text(s) for s in made}) == len(set(texts))
    assert fingerprints.likeness(made[5], same) == 1.0 == fingerprints.likeness(empty, null)
    assert all(fingerprints.likeness(s, empty) == 0.0 for s in made)


def test_next_text_follows_descending_ids(spark):
    docs = frame(spark, [f"t{i}" for i in range(40)], start=7)
    found = {r.doc_id: r.next_text for r in fingerprints.with_next_text(docs, ranges=6).collect()}
    assert found == {i + 7: f"t{(i - 1) % 40}" for i in range(40)}
    assert fingerprints.with_next_text(docs.limit(0)).count() == 0


def test_learned_models_on_documents_set_aside(spark):
    good, bad = [prose(i, 60) for i in range(150)], [prose(i, 60).replace(" ", "### ") for i in range(150)]
    texts = [t for pair in zip(good, bad) for t in pair]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    scored = quality_model.score_documents(docs, quality_model.fit_quality_model(docs, labels)).collect()
    assert sum((r.quality_score >= 0.5) == (r.doc_id % 2 == 0) for r in scored if r.doc_id >= 200) >= 95

    mixed = spark.createDataFrame([(i, prose(i, 40, "es" if i % 2 else "en"), "es" if i % 2 else "en") for i in range(200)]
                                  + [(900, None, "en"), (901, "12 - 7", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(mixed.where("doc_id < 100"))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(mixed, model).collect()}
    assert sum(found[i] == ("es" if i % 2 else "en") for i in range(100, 200)) >= 97
    assert found[900] == found[901] == "und"


def test_masked_model_prefers_text_like_the_corpus(spark):
    docs = frame(spark, [*(prose(i, 200) for i in range(60)), None])
    model = masked_lm.fit_masked_model(docs)
    new = frame(spark, [prose(999, 200), " ".join(f"q{i}z{i * 7}k" for i in range(200)), None])
    rows = {r.doc_id: r for r in masked_lm.score_documents(new, model).collect()}
    assert rows[0].log_likelihood > rows[1].log_likelihood and rows[2].log_likelihood == 0 and rows[2].perplexity is None


def test_rare_words_of_the_corpus_score_above_unknown_words_with_their_ending(spark):
    texts = [prose(i, 200) for i in range(20)]
    uses = Counter(w for t in texts for w in t.split())
    rare = sorted(w for w, n in uses.items() if n == 2)[:20]
    model = masked_lm.fit_masked_model(frame(spark, texts))
    new = frame(spark, [" ".join(rare), " ".join("zqx" + w for w in rare)])
    known, unknown = (r.log_likelihood for r in masked_lm.score_documents(new, model).orderBy("doc_id").collect())
    assert len(rare) == 20 and known - unknown > 20 * math.log(3)


def test_masked_model_learns_from_every_word(spark):
    # Eight-word documents that differ in one place only: each place has to teach its own word.
    same = "a b c d e f g h".split()
    texts = [" ".join(w if i == k else "x" for i, w in enumerate(same)) for k in range(8)] * 150
    network = masked_lm.fit_masked_model(frame(spark, texts)).network
    block = next(text_blocks(pa.array([" ".join(same)])))
    # A class that never was the word to predict only loses weight.
    assert (network.bias[network.classes(block)[0]] > 0).all()
