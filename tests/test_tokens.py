"""The fast encoder and the token file's packing against plain forms."""

import numpy as np

from ratelab.llm import token_store
from ratelab.llm.tokens import Encoder, default_tokenizer


def test_a_word_with_symbols_reuses_the_word():
    # The texts are made up for the test.
    code = Encoder(default_tokenizer())
    for text in ("one lumerin%%% two lumerin### \nlumerin.&& three", "lumerin's %%%lumerin $$", "a lumerin?!  b"):
        whole = code._whole.encode(text, add_special_tokens=False).ids
        assert code.encode(text) == np.array(whole, dtype="<u4").tobytes()
    assert "lumerin" in code._after_space


def test_packed_ids_come_back():
    rng = np.random.default_rng(1)
    for n in (0, 1, 59, 60, 61, 5000):
        for top in (2, 300, 50_000, 1 << 31):
            ids = rng.integers(0, top, n).astype("<u4")
            assert (token_store.unpack(token_store.pack(ids)) == ids).all()
