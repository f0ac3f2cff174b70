"""Word hashes of whole texts follow the words' own text."""

import numpy as np

from vitrina.llm.words import TextHashes, shingle_set


def test_words_are_told_apart_by_their_text_alone():
    text = b"  One two\tONE\x0btow\nowt tw o " + "Été été ".encode() + b"one"
    words = text.lower().split()
    hashes = TextHashes().of(text)
    assert len(hashes) == len(words)
    assert len(set(hashes.tolist())) == len(set(words))
    assert len(set(zip(words, hashes.tolist(), strict=True))) == len(set(words))


def test_long_texts_and_long_words_hash_like_short_ones():
    known, rng = TextHashes(), np.random.default_rng(3)
    words = [b"w%d" % n for n in rng.integers(0, 50_000, 200_000)] + [b"x" * 700_000, b"w1"]
    found = known.of(b" ".join(words))
    assert found.tolist() == np.concatenate([known.of(w) for w in words]).tolist()
    assert len(np.unique(found)) == len(set(words))


def test_empty_and_blank_texts_have_no_shingles():
    for text in (b"", b" \n\t "):
        assert len(shingle_set(TextHashes().of(text), 5)) == 0
