import os

import pytest

from weirline.llm.jobs import TOKENIZER_FILE
from weirline.llm.rows import ARROW_BATCH_SETTING, BLOCK_BYTES_SETTING
from weirline.llm.vocabulary import Vocabulary
from weirline.session import defaults


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return Vocabulary.read(TOKENIZER_FILE)


@pytest.fixture
def small_blocks(spark):
    """Split small test datasets into multiple blocks and buckets of several Arrow batches each."""
    spark.conf.unset(ARROW_BATCH_SETTING)
    with defaults(spark, {BLOCK_BYTES_SETTING: "20000", ARROW_BATCH_SETTING: "8000"}):
        yield
