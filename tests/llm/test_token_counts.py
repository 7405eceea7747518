"""Token counts against the tokenizer run over whole texts."""

from __future__ import annotations

import os

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyspark.llm.token_counts import batch_lengths, count_pieces, cuts_at_blanks, token_counts
from tests.llm.corpora import documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DEFINITION = open(FILE, "rb").read()
WHOLE = tokenizers.Tokenizer.from_file(FILE)
LENGTHS = batch_lengths(DEFINITION, ".json")


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(list("ab'sé  \n\t.9<|>中 \x1c")) | st.characters(exclude_categories=["Cs"]), max_size=60))
def test_pieces_add_up_to_the_whole_text(text):
    want = len(WHOLE.encode(text, add_special_tokens=False).ids)
    assert count_pieces([text], LENGTHS, {"": 0}, 64) == [want]


def test_long_pieces_are_counted_but_not_remembered():
    texts = ["文" * 5000, "a" * 9000 + " word", "文" * 5000, "b" * 64 + " word"]
    known = {"": 0}
    assert count_pieces(texts, LENGTHS, known, 1000) == [len(WHOLE.encode(t, add_special_tokens=False).ids) for t in texts]
    assert set(known) == {"", " word", "b" * 64}


def test_odd_rows(spark):
    texts = [None, "", " ", "a <|endoftext|> b", "word " * 3000, "x" * 5000, "two words", "two words"]
    found = {r.doc_id: r for r in token_counts(documents(spark, texts), FILE).collect()}
    for i, text in enumerate(texts):
        ids = WHOLE.encode(text or "", add_special_tokens=False).ids
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (len(ids), len((text or "").encode()), len(ids) > 512)
    assert token_counts(documents(spark, texts).limit(0), FILE).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers_get_whole_texts(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ["Hello  World's end", "", "a b"]
    lengths = batch_lengths(open(path, "rb").read(), os.path.splitext(name)[1])
    assert name.endswith(".model") or not cuts_at_blanks(open(path, "rb").read())
    found = {r.doc_id: r.n_tokens for r in token_counts(documents(spark, texts), path).collect()}
    assert found == dict(enumerate(lengths(texts)))
