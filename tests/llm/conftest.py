import pytest

from accordant.llm.decontamination import BLOCK_BYTES
from accordant.llm.language_model import NGRAMS_PER_SHARD
from accordant.llm.simhash import TILE_SIDE
from accordant.llm.vocabulary import MAX_FREQUENT_WORDS
from tests.conftest import FORCE_SPLIT_SETTINGS

TEXT_JOB_SPLIT_SETTINGS = {
    BLOCK_BYTES.setting: "400",
    NGRAMS_PER_SHARD.setting: "1500",
    TILE_SIDE.setting: "3",
    MAX_FREQUENT_WORDS.setting: "4",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session that forces the large-corpus query plans on small test inputs."""
    session = spark.newSession()
    for setting, value in (FORCE_SPLIT_SETTINGS | TEXT_JOB_SPLIT_SETTINGS).items():
        session.conf.set(setting, value)
    return session
