import pytest

#: Texts made up for these tests: odd ones first, then copies, near copies, shared lines, a licence and a very long one.
PROSE = " ".join(f"w{i * 7 % 101}x{i % 13}" for i in range(120))
LINE = "This line of more than forty characters is in many documents."
TEXTS = [
    None, "", " \n\t ", "one", "Ünï¢ödé ▁ text\x00with 二 odd 😀 characters", PROSE, PROSE, PROSE.replace("w7x1 ", "w7x2 ", 1),
    PROSE + "\n" + LINE, LINE + "\nother " + PROSE[::-1], "a\n " + LINE.upper() + " \nb", LINE, LINE + "\n" + LINE,
    "Released under the MIT License. cc BY-nc", "no space " * 30 + "x" * 5000, "$$$ word " * 60,
    " ".join(f"v{i * i % 9973}é" for i in range(60_000)),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with ids from 0 in the order of TEXTS, the last one twice, and columns whose names clash."""
    rows = [(i, t, ["a", "b", None][i % 3]) for i, t in enumerate(TEXTS)]
    rows.append(rows[-1])
    columns = ", ".join(f"'{name}' AS {name}" for name in (
        "key", "host", "m", "shard", "slot", "line", "doc", "spans", "start", "tokens", "place", "found", "row", "_key", "_row"))
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return frame.selectExpr("*", *columns.split(", ")).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def texts():
    return dict(enumerate(TEXTS))
