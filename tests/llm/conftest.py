import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        # Names that operators might use inside.
        T.StructField("key", T.StringType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
    ]
)


@pytest.fixture(scope="session")
def documents(spark):
    def build(texts, source="host"):
        rows = [(i, text, source, "x", 1, None) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def prose():
    """Texts made up of numbered words, with near copies, repeated passages and odd rows."""

    def words(seed, n):
        return [f"w{(seed * 7919 + i * i * 31 + i * 17) % 5003}" for i in range(n)]

    base = words(1, 300)
    near = base.copy()
    near[150] = "changed"
    passage = words(2, 60)
    return [
        " ".join(base),
        " ".join(near),
        " ".join(words(3, 80) + passage + words(4, 50)),
        "\n".join(words(5, 90) + passage),
        " ".join(words(6, 12)),
        " ".join(words(6, 12)[:11]),
        "two words",
        "Two  words ",
        "",
        None,
        "   \n",
        " ".join(words(7, 20000)),
        "ÀÉ 文字 \x1c😀 " * 30,
    ]
