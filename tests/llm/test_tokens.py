"""Ids of texts with more words than a task once remembered."""

import os

import pyarrow as pa

from umzug.llm import packing


def test_known_words_are_encoded_once_and_ids_equal_the_tokenizers(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encode = packing.WordEncoder(f.read())
    encoded, plain = [], packing.WordEncoder.word_ids
    monkeypatch.setattr(packing.WordEncoder, "word_ids", lambda self, word: encoded.append(word) or plain(self, word))
    # Made-up words.
    texts = [" ".join(f"w{i:x}" for i in range(lo, lo + 20_000)) for lo in range(0, 200_000, 20_000)]
    texts = [*texts, "It's Ünïcode,\nß 12a", None, *texts[:2]]
    ids = list(packing.token_ids(pa.array(texts), encode))
    assert len(encoded) == len(set(encoded)) > 200_000
    for text, found in [*zip(texts, ids)][-4:]:
        assert found.tolist() == [*encode.tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    monkeypatch.setattr(packing, "KNOWN_WORDS", 10)
    assert [i.tolist() for i in packing.token_ids(pa.array(texts[-5:]), encode)] == [i.tolist() for i in ids[-5:]]
