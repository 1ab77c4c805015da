"""A Python worker that falls silent fails its task instead of holding up the job."""

import time

import pytest

from claimspark.llm import bpe, sharing
from claimspark.llm.queries import TRAINING_VOCABULARY


def test_stalled_decoder_is_killed_after_idle_timeout(spark, monkeypatch):
    def stall(separator, batches):
        time.sleep(120)
        yield from ()

    monkeypatch.setattr(sharing, "_LONGEST_SILENCE", "2s")
    monkeypatch.setattr(bpe, "_lay_out_pieces", stall)
    encoded_df = spark.newSession().sql("SELECT array(1, 2, 3) AS token_ids")
    start_time = time.monotonic()
    with pytest.raises(Exception, match="Python worker"):
        bpe.decode(encoded_df, TRAINING_VOCABULARY).collect()
    assert time.monotonic() - start_time < 100


def test_existing_session_idle_timeout_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(sharing.IDLE_TIMEOUT_KEY, "0")
    sharing.enable_worker_idle_timeout(session)
    assert session.conf.get(sharing.IDLE_TIMEOUT_KEY) == "0"
    assert session.conf.get(sharing.KILL_ON_IDLE_TIMEOUT_KEY, None) is None
