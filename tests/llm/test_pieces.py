"""SentencePiece ids against the library's own. All texts here are made up for the tests."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from hirescope.llm import pieces


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts() -> list[str | None]:
    rng = random.Random(4)
    some = [None, "", " ", "   a", "a ", "\n", "\x00b\x00", "▁▁x y▁", "<s> </s> <0x41>", "it's 12½ «été» 中文 🙂", "́é", "x" * 3000,
            " " * 2000, "the  cat\t" * 20_000, "ab" * 5_000]
    for letters, length in (("ab cdé  \n\t012中🙂<>▁'", 60), ("thein ger", 300), ("abcdefghijklmnopqrstuvwxyz", 1500)):
        some += ["".join(rng.choice(letters) for _ in range(rng.randint(1, length))) for _ in range(300)]
    return some


def test_ids_and_texts_are_those_of_the_library(spark, model):
    known, rows = sentencepiece.SentencePieceProcessor(model_file=model), list(enumerate(texts()))
    rows += [(5, "a second row of this id"), (None, "no id")]
    table = spark.createDataFrame([(i, t, "clash", 3, "clash") for i, t in rows], "doc_id long, text string, ids string, n long, decoded string")
    vocabulary = pieces.read_model(model)
    got = sorted(((r.doc_id, r.ids, r.decoded) for r in pieces.decode(pieces.encode(table.repartition(2), vocabulary), vocabulary).collect()), key=repr)
    want = [(i, known.encode(t or "") + [known.eos_id()]) for i, t in rows]
    assert got == sorted(((i, ids, known.decode(ids)) for i, ids in want), key=repr)
    assert pieces.encode(table.limit(0), vocabulary).count() == 0


def test_forgetting_words_changes_nothing(model, monkeypatch):
    monkeypatch.setattr(pieces, "KEPT", 3)
    known, vocabulary, words = sentencepiece.SentencePieceProcessor(model_file=model), pieces.read_model(model), pieces.Words()
    for text in ("one two three", "two three four five", "one five"):
        raw = np.frombuffer(text.encode(), np.uint8)
        ids, bounds = pieces.ids_of(raw, np.array([0, len(raw)]), vocabulary, words)
        assert ids.tolist() == known.encode(text) + [known.eos_id()] and bounds.tolist() == [0, len(ids)]
        assert len(words.codes) <= 5


def test_other_kinds_of_models_are_refused(model, tmp_path):
    from sentencepiece import sentencepiece_model_pb2 as schema

    other = schema.ModelProto()
    with open(model, "rb") as file:
        other.ParseFromString(file.read())
    other.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(other.SerializeToString())
    with pytest.raises(ValueError):
        pieces.read_model(str(tmp_path / "other.model"))
