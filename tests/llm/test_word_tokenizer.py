"""Word tokenizer against the library of its vocabulary, and the lookahead that makes it a stream."""

import hashlib
import json
import os
import random

import pytest
import tokenizers

from terrastat.llm import word_tokenizer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def odd_texts():
    """Made-up texts: odd signs and spaces, added tokens, and words far longer than the window."""
    rnd = random.Random(4)
    out = ["", "  \n", "Hello  World's it'S 123 foo_bar!!", "ΑΣ ΑΣΑ ς İ ß é ́x", "a\x00b\x1cc\x85d　e​f", "漢字 😀😀",
           "<|endoftext|>x<|startoftext|> <|endoftext|><|endoftext"]
    for letters in ("ab", "aaab", "etaoinshr", "ha", "the", "!?.", "éàü", "abcdefghijklmnopqrstuvwxyz"):
        out += ["".join(rnd.choices(letters, k=k)) for k in (7, 1200, 9000)]
    return out + [" ".join(out) * 3]


def test_equals_the_library(spark):
    texts = odd_texts()
    library = tokenizers.Tokenizer.from_file(VOCABULARY)
    rows = spark.createDataFrame([*enumerate(texts), (-1, None), (0, texts[0])], "doc_id bigint, text string").withColumnRenamed(
        "doc_id", "ids")
    found = word_tokenizer.encode_words(rows.selectExpr("ids AS doc_id", "text", "1 AS n_tokens"), VOCABULARY).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == sha(" ".join(map(str, ids)))
        assert row.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))


def test_ids_become_readable_text(spark):
    rows = spark.createDataFrame([("L'Été 2 fois, 漢字 😀!",), (None,), ("",)], "text string")
    decoded = word_tokenizer.decode_words(word_tokenizer.encode_words(rows, VOCABULARY), VOCABULARY).collect()
    assert [r.decoded for r in decoded] == ["l ' été 2 fois , 漢字 😀! ".replace("😀!", "😀!"), "", ""]
    cut = spark.createDataFrame([([162],), (None,)], "ids array<int>")  # the first byte of a character alone
    assert [r.decoded for r in word_tokenizer.decode_words(cut, VOCABULARY).collect()] == ["�", None]


@pytest.mark.parametrize("seed", range(6))
def test_streamed_tokens_equal_those_of_the_whole_word(seed):
    """Made-up merge lists over few letters, where merges far to the right matter most."""
    rnd = random.Random(seed)
    tokens, merges = list("abc"), []
    while len(merges) < 25:
        pair = rnd.choice(tokens), rnd.choice(tokens)
        if len("".join(pair)) <= 6 and "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    transducer = word_tokenizer.Transducer(merges)
    for _ in range(200):
        word = "".join(rnd.choices("abc", weights=rnd.choice([(1, 1, 1), (9, 1, 0), (5, 5, 1)]), k=rnd.randint(1, 6 * transducer.window)))
        assert list(transducer.tokens(word)) == transducer.merged(word)


def test_other_vocabularies_are_refused():
    specification = json.load(open(VOCABULARY))
    specification["normalizer"] = None
    with pytest.raises(ValueError):
        word_tokenizer.WordVocabulary(json.dumps(specification))
