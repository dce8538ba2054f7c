import os
import random

import pytest
import sentencepiece

from matchlake.llm.sentencepiece_codec import Codec, encode_and_decode, read_vocabulary

ODD = ["", " ", "  ", " a", "a ", "a  b   c", "\n\n\t x", "日本語 テキスト", "𐍈\x00é́", "▁x ▁▁y", "<s> </s> <0x0A>", "The the THE!!",
       " " * 37 + "x" + " " * 70, "ab" * 300, "x" * 3000, " " * 5000, "über-größe, naïve; l'été", "a\x7f\x01b", "\xa0 w"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_same_pieces_as_the_library(model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyzéü  \n.,0123456789漢"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(400))) for _ in range(300)]
    syllables = ["tion", "ing", "the", "er", " ", " ", "re", "pre", "ment", "au", "sch", "ción"]
    texts += ["".join(rng.choice(syllables) for _ in range(rng.randrange(400))) for _ in range(300)]
    codec = Codec(read_vocabulary(model_file))
    for text, ids in zip(texts, codec.encode([t.encode() for t in texts])):
        assert ids == library.encode(text), text[:60]
        assert codec.decode(ids).decode() == text.replace("▁", " ")


def test_round_trip_of_a_table(spark, model_file):
    rows = [(i, t, "kept") for i, t in enumerate([None, *ODD])]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string").withColumnRenamed("token_ids", "exact")
    got = encode_and_decode(df, model_file).collect()
    assert [r.text for r in got] == [(t or "").replace("▁", " ") for _, t, _ in rows]
    assert [r.exact for r in got] == ["▁" not in (t or "") for _, t, _ in rows]
    assert encode_and_decode(df.limit(0), model_file).count() == 0
