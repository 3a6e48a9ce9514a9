import random

import numpy as np
from tokenizers import Tokenizer

from harvestry.llm.bpe import Encoder, decode, default_tokenizer_file, encode, load_vocabulary


def odd_texts():
    rng = random.Random(2)
    signs = " \n\t\r\x1c\x85\xa0a'stllvé1²Ⅷ!漢🎉"
    blocks = ["".join(chr(c) for c in range(a, a + 500) if not 0xD800 <= c < 0xE000) for a in range(0, 0x20000, 500)]
    mixed = ["".join(rng.choice(signs) for _ in range(60)) for _ in range(500)]
    return blocks + mixed + ["", " ", "a <|endoftext|>b", "<|endoftext|><|endoftext|>", "<|endoftext", "a" * 5000, " " * 99 + "b"]


def test_tokens_equal_the_tokenizers_library():
    texts = odd_texts()
    found = Encoder(load_vocabulary(default_tokenizer_file())).encode(texts)
    wanted = Tokenizer.from_file(default_tokenizer_file()).encode_batch(texts, add_special_tokens=False)
    assert [list(f) for f in found] == [w.ids for w in wanted]


def test_round_trip_of_a_table(documents):
    texts = [None, *odd_texts()[::40]]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, None), (None, "no id")]
    encoded = encode(documents(rows), default_tokenizer_file())
    assert all(r.n_tokens == len(np.frombuffer(r.ids, "<u4")) for r in encoded.collect())
    found = decode(encoded, default_tokenizer_file()).collect()
    assert sorted((str(r.doc_id), r.decoded) for r in found) == sorted((str(i), t or "") for i, t in rows)
    assert encode(documents([]), default_tokenizer_file()).collect() == []
