"""Text operators without Spark: exact round trips, libraries and brute force as the measure."""

import gc
import os
import weakref

import numpy as np
import pytest
import sentencepiece
import tokenizers

from terrastat.llm import language_id, main_text, mixing, near_duplicates, toxicity, vector_search
from terrastat.llm.piece_tokenizer import PieceModel, piece_encoder
from terrastat.llm.token_counts import token_counter

# Made-up texts with odd characters, spaces, repetitions and special strings.
TEXTS = ["", " ", "Hello, world!  It's 2024…", "a<|endoftext|>b <|endoftext|>", "naïve Äpfel 東京 \U0001f600\U0001f680",
         "\n\n\ttabs and\x1cseparators \x00", "aaaa" * 300, "   " * 40 + "x", "é  1½²", "</s><unk> <0x0A> ▁▁x"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("text", TEXTS)
def test_counts_equal_the_library(text):
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = token_counter(file.read())
    library = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("text", TEXTS)
def test_pieces_equal_the_library(text):
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        encoder = piece_encoder(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    assert encoder.encode(text) == library.encode(text, add_eos=True)


def test_encoder_goes_with_its_model():
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        model = PieceModel(file.read())
    encoder = weakref.ref(model.encoder)
    assert encoder() is model.encoder
    del model
    gc.collect()
    assert encoder() is None


def test_main_text_without_menus_adverts_and_comments():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><li><a>Menu</a></nav>
        <div class="ad">Buy now</div><article><h1>Head &amp; line</h1><p>First <b>bold</b>
        words here.<p>Second&nbsp;part.</article><section id="comments"><p>nice one</p></section><footer>me"""
    assert main_text.main_text(page, {}) == "Head & line\nFirst bold words here.\nSecond part."
    assert [main_text.main_text(p, {}) for p in (None, "", "<p></p>", "<nav>x</nav>")] == [""] * 4


@pytest.mark.parametrize("start", [
    '<body class="has-sidebar"><article>', '<body><div class="no-sidebar"><main>', '<body><div class="no-sidebar"><div>',
    '<body><article class="post comments-open">', '<body><div class="share"><main>', '<html class="no-cookie has-header"><body id="nav-open"><div>'])
@pytest.mark.parametrize("headline", ["h1", "h2"])
def test_names_of_the_page_do_not_hide_its_article(start, headline):
    """Made-up pages whose class names tell which parts the page has."""
    page = (f"{start}<{headline}>What the page tells</{headline}><p>The first part has some words.</p><div class='ad'>Buy</div>"
            "<p>The second part has more words.</p></article></main></div></div>"
            "<div class='comment-list'><article class='comment'><p>nice one</p></article></div>")
    assert main_text.main_text(page, {}) == "What the page tells\nThe first part has some words.\nThe second part has more words."


#: Made-up weights as plain pages give them, which have headlines and paragraphs only.
PLAIN = {("tag", "body"): -4.0, ("tag", "(aside)"): -4.0, ("word", "(aside)"): -4.0, ("tag", "article"): -4.0,
         ("word", "h1"): 4.0, ("word", "p"): 4.0, ("tag", "p"): 0.0, ("tag", "h1"): 0.0}


@pytest.mark.parametrize("outer", ["article", "main", "div"])
def test_articles_stay_whole_with_lists_tables_and_sections(outer):
    page = f"""<body><nav><ul><li>Home</li></ul></nav><{outer}><h1>Title</h1><p>Some first words.</p><ul><li>One</li><li>Two</li></ul>
        <section><h2>Part</h2><table><tr><td>a<td>b</table></section><blockquote>Said <span class="ad">Buy <span>it</span> now</span> so</blockquote>
        <dl><dt>End</dl></{outer}><div class="comments"><p>Nice one, so very nice</p></div><footer>me</footer>"""
    assert main_text.main_text(page, PLAIN).split("\n") == [
        "Title", "Some first words.", "One", "Two", "Part", "a", "b", "Said so", "End"]


def test_best_run_equals_all_runs():
    random = np.random.default_rng(5)
    for n in [0, 1, *random.integers(2, 30, 200)]:
        scores = random.integers(-5, 5, n).astype(float).tolist()
        start, end = main_text.best_run(scores)
        assert sum(scores[start:end]) == max([0.0, *(sum(scores[i:j]) for i in range(n) for j in range(i + 1, n + 1))])


def test_text_in_another_script_is_unfamiliar():
    counts = np.ones((1, language_id.BUCKETS))
    for buckets in language_id.gram_buckets("the words of this text are the words of all of these texts " * 20):
        counts[0] += np.bincount(buckets, minlength=language_id.BUCKETS) * 100
    model = language_id.LanguageModel(["en"], np.log(counts / counts.sum()).astype(np.float32))
    assert model.predict("these are the words of the text")[2] > 0.8 > 0.2 > model.predict("слова этого текста")[2]


def test_unlettered_texts_have_no_language():
    model = language_id.LanguageModel(["de", "en"], np.log(np.full((2, language_id.BUCKETS), 0.5)))
    assert [model.predict(t)[0] for t in (None, "", "12 !?", "abc")] == ["und", "und", "und", "de"]


def test_later_category_learns_from_earlier_probability():
    # Feature 7 marks the first category; the second equals the first and has no feature of its own.
    target = np.tile([0.0, 1.0], 200)
    docs, features = np.arange(400), np.where(target == 1, 7, 8)
    first = toxicity.fit_linear(docs, features, np.zeros((400, 0)), target, np.ones(400, dtype=bool))
    assert first.weights[7] > 1 > -1 > first.weights[8]
    later = toxicity.fit_linear(docs, features * 0, target[:, None], target, np.ones(400, dtype=bool))
    assert later.chain[0] > 1


def test_rounding_keeps_words_and_settles_everything():
    import pandas as pd
    rows = pd.DataFrame({"doc_id": range(3000), "mass": np.arange(3000) % 97 + 0.0, "part": 0.37, "place": 0, "block": 0, "blocks": 1})
    done = mixing.settle(rows, seed=1)
    assert set(done["part"]) <= {0.0, 1.0}
    assert abs((done["part"] * done["mass"]).sum() - (rows["part"] * rows["mass"]).sum()) <= 97 / 2
    assert 0.3 < done["part"].mean() < 0.44
    once_more = mixing.settle(rows, seed=1)
    assert done.equals(once_more)


def test_samples_agree_as_often_as_sets_are_similar():
    random = np.random.default_rng(3)
    agree = []
    for _ in range(300):
        own = np.sort(random.integers(1 << 63, size=110, dtype=np.uint64))
        a, b = (near_duplicates.bands(s, np.ones(len(s))) for s in (own[:100], own[10:]))
        agree.append((a == b).mean())
    similarity = 90 / 110
    assert abs(np.mean(agree) - similarity ** near_duplicates.BAND_SAMPLES) < 0.05


def test_search_finds_what_brute_force_finds():
    random = np.random.default_rng(4)
    vectors = np.repeat(random.standard_normal((60, 16)), 30, axis=0) + random.standard_normal((1800, 16)) / 4
    vectors[5] = vectors[6] = vectors[7]  # ties
    ids = np.arange(1800)
    found = vector_search.search(vectors, ids, vectors[:40], ids[:40], 10, np.sqrt((vectors ** 2).sum(axis=1)).max(), 0.98, 1)
    hits = 0
    for q, own in found.groupby("query_id"):
        products = np.round(vectors @ vectors[q], 12)
        products[q] = -np.inf
        hits += len(set(np.lexsort((ids, -products))[:10]) & set(own["vec_id"]))
    assert hits >= 0.95 * 400
