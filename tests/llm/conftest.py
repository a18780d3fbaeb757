import pytest

from shelfcast.llm.blocks import BLOCK_BYTES
from shelfcast.llm.components import EDGES_PER_TASK
from shelfcast.llm.kneser_ney import NGRAMS_PER_SHARD
from shelfcast.llm.pitman_yor import CELL_TOKENS, SHORT_CODES
from shelfcast.llm.skew import ROWS_PER_SALT
from shelfcast.llm.token_join import LANE_TOKENS
from tests.session_settings import LARGE_DATA_CONF, configured

_SMALL_PARTITION_CONF = LARGE_DATA_CONF | {
    BLOCK_BYTES.key: "20000",
    EDGES_PER_TASK.key: "20",
    NGRAMS_PER_SHARD.key: "8000",
    CELL_TOKENS.key: "6000",
    SHORT_CODES.key: "50",
    ROWS_PER_SALT.key: "3",
    LANE_TOKENS.key: "1500",
}


@pytest.fixture
def in_small_pieces(spark):
    """Force the large-data code paths on a small corpus: many blocks, shards, lanes and salts."""
    with configured(spark, _SMALL_PARTITION_CONF):
        yield
