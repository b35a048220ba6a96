import os

import pytest

from edgeloom.llm import frames
from tests.compare import connect


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def document_texts(tables_dir):
    return dict(
        connect(tables_dir).execute("SELECT doc_id, text FROM documents").fetchall()
    )


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Treat every table as too large to broadcast."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
