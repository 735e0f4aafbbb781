import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="session")
def documents(spark, odd):
    """Documents with null texts, long ones and copies, and some made up for the tests."""
    return spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "source")


@pytest.fixture(scope="session")
def texts(documents):
    return {r.doc_id: r.text or "" for r in documents.collect()}


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, key string")


@pytest.fixture(scope="session")
def made_up(spark):
    """Texts made up for the tests, with columns whose names the operators use inside."""

    def make(*rows):
        frame = spark.createDataFrame([(k, t) for k, t in enumerate(rows)], "doc_id long, text string")
        return frame.selectExpr("*", "'x' as key", "1 as size", "2 as id", "'s' as source", "3 as name")

    return make
