import os
from pathlib import Path

import pytest

# Python workers import the library to run its functions.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_words int, start int, fp long"


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with odd rows; the last columns are extras named like the operators' own."""

    def make(texts, repeat=1):
        rows = [(i, t, "en", "s", 7, 7, 7) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows * repeat, SCHEMA)

    return make


#: Null, empty and blank texts, no words, one word, other scripts, one very long word, many short words.
ODD = [None, "", " \n\t\n", "...", "one", "é中文 ß", "x" * 200_000, "a b " * 30_000]
