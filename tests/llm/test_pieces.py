import os

import pytest

from cohortlab.llm.pieces import NORMAL, Codec, decode_ids, encode_texts, load_vocabulary

TEXTS = ["Hello world", "  two  spaces ", "", None, "line\nbreak\ttab", "été naïve 日本語 𓀀", "x" * 30_000, "a b " * 5000, " ", "\n\n"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def best_score(word, known):
    """Highest piece sum of ``word``, trying every piece at every place."""
    best = [0.0] + [float("-inf")] * len(word)
    for end in range(1, len(word) + 1):
        for begin in range(max(0, end - 48), end):
            best[end] = max(best[end], best[begin] + known.get(word[begin:end], float("-inf")))
    return best[-1]


def test_documents_come_back(spark, data_dir, model_path):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    encoded = encode_texts(docs, load_vocabulary(model_path))
    assert all(r.restored and r.n_pieces == len(r.ids) for r in encoded.collect())
    assert sorted(decode_ids(encoded, load_vocabulary(model_path)).collect()) == sorted(docs.select("doc_id", "text").collect())


def test_no_segmentation_scores_higher(spark, data_dir, model_path):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    words = {w for r in docs.collect() for w in r.text.split()[:200]}
    vocabulary = load_vocabulary(model_path)
    codec = Codec(vocabulary)
    known = {p: s for p, s, k in zip(vocabulary.pieces, vocabulary.scores, vocabulary.kinds, strict=True) if k == NORMAL}
    for word in words:
        score, ids = codec.segment("▁" + word)
        assert "".join(vocabulary.pieces[i] for i in ids) == "▁" + word
        assert score == sum(vocabulary.scores[i] for i in ids) == best_score("▁" + word, known)


def test_odd_texts(spark, model_path):
    vocabulary = load_vocabulary(model_path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r.doc_id: r for r in encode_texts(docs.selectExpr("*", "1 as ids"), vocabulary).collect()}
    assert all(rows[i].restored for i in range(len(TEXTS)))
    assert rows[2].n_pieces == rows[3].n_pieces == 0
    assert [vocabulary.pieces[i] for i in rows[9].ids] == ["▁", "<0x0A>", "<0x0A>"]
    assert "<0xF0>" in {vocabulary.pieces[i] for i in rows[5].ids}
    assert encode_texts(docs.limit(0), vocabulary).count() == 0


def test_memory_of_words_does_not_change_ids(model_path, monkeypatch):
    vocabulary = load_vocabulary(model_path)
    text = " ".join(f"word{i % 70} other" for i in range(300))
    whole = Codec(vocabulary).encode(text)
    monkeypatch.setattr("cohortlab.llm.pieces.MEMO_WORDS", 5)
    assert Codec(vocabulary).encode(text) == whole
