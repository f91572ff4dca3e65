import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import annotations
from tallyhouse.llm.queries import END_ID, WORD_VOCABULARY, load_training_encoder
from tallyhouse.llm.tokens import resolve_vocabulary_path


@pytest.fixture(scope="session")
def encoder(spark):
    return load_training_encoder(spark)


@pytest.fixture(scope="session")
def library_ids():
    """Provide a reference encoder that runs `tokenizers` on a whole text and appends END_ID."""
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(WORD_VOCABULARY)))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture(params=["broadcast", "shuffled"])
def any_join(request, spark, monkeypatch):
    """Run a test twice: with annotations broadcast, and with a shuffle join as if they were too large."""
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    if request.param == "shuffled":
        monkeypatch.setattr(annotations, "BROADCAST_BYTES", -1)
        spark.conf.set(threshold_key, "-1")
    yield
    spark.conf.unset(threshold_key)
