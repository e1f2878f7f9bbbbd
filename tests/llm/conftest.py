import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: NULLs, an empty, a blank and a very long text, copies, a repeated row and clashing column names."""
    prose = " ".join(f"w{i * 7919 % 613}" for i in range(120))
    long = "\n".join(" ".join(f"x{(i * j) % 997}" for j in range(1, 40)) for i in range(1, 1500))
    texts = [None, "", " \n\t ", prose, prose, prose + " end", long, "one", "one", "Émile CC BY.\nall rights reserved"]
    rows = [(i, t, f"id{i}", i, "x") for i, t in enumerate(texts)] + [(7, "one", "id7", 7, "x"), (None, prose, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, doc long, component_id string")
