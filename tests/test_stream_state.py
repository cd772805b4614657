"""Streaming state defaults: RocksDB unless the session already names a store."""

from scribeflow.streaming.common import (
    CHANGELOG_CHECKPOINTING,
    ROCKSDB_PROVIDER,
    STATE_PROVIDER,
    keyed_state_on_disk,
)


def _restore(spark, key, value):
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


def test_unset_provider_becomes_rocksdb(spark):
    saved = {k: spark.conf.get(k, None) for k in (STATE_PROVIDER, CHANGELOG_CHECKPOINTING)}
    try:
        spark.conf.unset(STATE_PROVIDER)
        spark.conf.unset(CHANGELOG_CHECKPOINTING)
        keyed_state_on_disk(spark)
        assert spark.conf.get(STATE_PROVIDER) == ROCKSDB_PROVIDER
        assert spark.conf.get(CHANGELOG_CHECKPOINTING) == "true"
    finally:
        for k, v in saved.items():
            _restore(spark, k, v)


def test_provider_named_by_session_is_kept(spark):
    chosen = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    saved = {k: spark.conf.get(k, None) for k in (STATE_PROVIDER, CHANGELOG_CHECKPOINTING)}
    try:
        spark.conf.set(STATE_PROVIDER, chosen)
        spark.conf.unset(CHANGELOG_CHECKPOINTING)
        keyed_state_on_disk(spark)
        assert spark.conf.get(STATE_PROVIDER) == chosen
        assert spark.conf.get(CHANGELOG_CHECKPOINTING, None) is None
    finally:
        for k, v in saved.items():
            _restore(spark, k, v)
