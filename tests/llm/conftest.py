import os

import pytest

WORDS = "the cat sat on a mat and then it saw two small birds fly over wide green hills".split()


@pytest.fixture
def documents(spark):
    """Build documents from texts; the columns beside them clash with names that operators use."""
    def build(texts, ids=None, sources=None):
        ids = ids or list(range(len(texts)))
        sources = sources or ["s"] * len(texts)
        rows = [(i, t, s, 7, "x") for i, t, s in zip(ids, texts, sources, strict=True)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, source string, n_words int, kept string")
    return build


@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
