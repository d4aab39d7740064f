import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm.words import TokenizedTexts, text_slices
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("aAbé字 \t\n\x0b\x00\x1c\u00a0", max_size=40),
    min_size=1,
    max_size=6,
)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, ngram_size):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    words_per_text = [split_words(text and text.replace("A", "a")) for text in texts]
    ngrams = [
        tuple(words[start : start + ngram_size])
        for words in words_per_text
        for start in range(len(words))
    ]
    hashes = tokenized.windows(tokenized.hashes(fold_case=True), ngram_size).tolist()
    assert tokenized.counts.tolist() == list(map(len, words_per_text))
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    texts = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert (
        len(np.unique(TokenizedTexts(pa.array(texts)).hashes(fold_case=False))) == 100
    )


def test_slices_cover_every_text_exactly_once():
    texts = pa.array(["abc", None, "", "x" * 50, "de", "fg", None])
    batches = [
        texts[text_slice].to_pylist() for text_slice in text_slices(texts, limit=4)
    ]
    assert sum(batches, []) == texts.to_pylist() and len(batches) == 3
