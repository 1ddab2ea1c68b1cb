import os

import pytest

# Python workers import the library from this repository.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

WORDS = "the of and thatble onering tionwh stre ereathe inouly hathe ndre edshor anes whsh lyer tithe oneson".split()


def prose(seed: int, n: int) -> str:
    """Made-up words in a random but fixed order."""
    import random

    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ",", "."]) + (draw.choice("abcdefgh") if draw.random() < 0.4 else "") for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Texts with copies, near copies, a shared passage, and odd cases, made up for the tests."""
    passage = prose(99, 90)
    rows = [(k, prose(k, 20 + 7 * k)) for k in range(30)]
    rows += [(100, None), (101, ""), (102, " \n\t "), (103, "one two"), (104, "ONE  two"), (105, "x" * 30_000)]
    rows += [(110, rows[20][1]), (111, rows[20][1].replace(" ", "\n", 5)), (112, rows[25][1] + " end"), (113, "start " + rows[25][1])]
    rows += [(120 + k, prose(200 + k, 30) + " " + passage + " " + prose(300 + k, 10 * k)) for k in range(4)]
    rows += [(130, "De " * 900), (131, "naïve Ünï 中文 café don't  stop now 123abc\r\n  x y I'm"), (7, rows[7][1])]
    rows += [(132, "'self'"), (133, "'street\n'tis u'string' 123'self x\t'memory \"'super\" ''reader don't're")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table with further columns, one of them named like an internal one."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, -1, "x") for i, t in texts], "doc_id bigint, text string, source string, size int, cluster string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
