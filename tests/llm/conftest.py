import os
import re
import random

import pytest

from tests.conftest import spark  # the shared session fixture

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, row int, words string, rank int, label int"


def words_of(text, pattern, fold=True):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if fold else text or ""
    return re.findall(pattern, text)


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts: null, empty, blank, short, very long, repeated, with copies and shared passages."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice(["an", "the", "is", "É", "to", "lo"]) for _ in range(rng.randint(1, 4))) for _ in range(3000)]

    def prose(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    base, passage = prose(300), prose(60)
    near = base.split()
    near[7] = near[150] = "changed"
    return [None, "", " \n\t ", "one", "One two THREE four", "one two three four", base, base, " ".join(near), base.upper(),
            passage + ".\n" + prose(80), prose(80) + "!\n" + passage, "ab " * 400, "x" * 5000, prose(30_000), "\x00a b \U0001F600 é",
            prose(120) + " " + passage + " " + passage]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as documents, with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else "src", i, "k", 1, "w", 2, 3) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
