"""Encoding by prefixes against the tokenizer library."""

import hashlib
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scoreline.llm.prefix_encoding import PrefixEncoder, decode_ids, document_encodings, encode_texts
from scoreline.session import shared_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoder():
    return PrefixEncoder(FILE), Tokenizer.from_file(FILE)


@given(st.lists(st.one_of(st.text(alphabet="aeinorst'hE0 é", max_size=40), st.text(max_size=20)), max_size=5))
@settings(max_examples=300, deadline=None)
def test_any_text_has_the_ids_of_the_library(encoder, texts):
    own, library = encoder
    ids, counts = own.encode(texts)
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(e) for e in expected] and ids.tolist() == sum(expected, [])


def test_a_token_is_its_own_encoding_and_long_words_are_exact(encoder):
    own, library = encoder
    rng = random.Random(2)
    for word in ["aa" * 3000, "".join(rng.choices("abenrst", k=20_000)), "ha" * 501 + "h", "ß" * 77]:
        assert own.encode([word])[0].tolist() == library.encode(word, add_special_tokens=False).ids
    assert all(own.stay_apart(*own.parts[t]) is False for t in range(own.single, len(own.ids_of), 97))


def test_documents_read_back(spark):
    shared_dir(spark)
    # made-up texts, some with the names of special tokens or zero characters inside
    texts = ["It's 1999, élan!", None, "", "  ", "a<|endoftext|>b <|startoftext|>", "x\0!\0y z", "\n\tTab", "It's 1999, élan!", "é é"]
    frame = spark.createDataFrame(list(enumerate(texts)) + [(None, "no id")], "doc_id long, text string").withColumn("ids", F.lit("clash"))
    library = Tokenizer.from_file(FILE)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in [*enumerate(texts), (None, "no id")]}
    assert {r["doc_id"]: r["ids"] for r in encode_texts(frame, FILE).collect()} == ids
    assert {r["doc_id"]: r["decoded"] for r in decode_ids(encode_texts(frame, FILE), FILE).collect()} == {
        i: library.decode(x, skip_special_tokens=False) for i, x in ids.items()
    }
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert {tuple(r) for r in document_encodings(frame).collect()} == {
        (i, len(x), digest(" ".join(map(str, x))), digest(library.decode(x, skip_special_tokens=False))) for i, x in ids.items()
    }
    assert document_encodings(frame.limit(0)).count() == 0
