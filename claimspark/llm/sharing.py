"""Getting data to Python workers: objects that each worker keeps, modest batches, and a way out of a stall."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

IDLE_TIMEOUT_KEY = "spark.sql.execution.pyspark.udf.idleTimeoutSeconds"
KILL_ON_IDLE_TIMEOUT_KEY = "spark.sql.execution.pyspark.udf.killOnIdleTimeout"

_WORKER_IDLE_TIMEOUT_KEY = "spark.python.worker.idleTimeoutSeconds"
_LONGEST_SILENCE = "90s"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 * 2**20


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` with its class definitions. A plain broadcast would need the package on every executor."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size from 64 MB to 8 MB unless already configured. Results are not affected.

    Each batch is copied several times off-heap. The limit is session-wide because Spark has no per-operation setting.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)


def enable_worker_idle_timeout(spark: SparkSession) -> None:
    """Have Spark end a Python worker that neither reads nor writes for 90 seconds, so that its task is run again.

    A step that streams texts both ways keeps the worker's socket full in both directions. If that connection jams,
    neither side gets an error and the task would wait for ever. The limit stays for the rest of the session. A session
    or cluster that has chosen an idle timeout of its own, even 0 for none, is left alone.
    """
    if all(
        spark.conf.get(key, None) is None
        for key in (IDLE_TIMEOUT_KEY, _WORKER_IDLE_TIMEOUT_KEY)
    ):
        spark.conf.set(IDLE_TIMEOUT_KEY, _LONGEST_SILENCE)
        spark.conf.set(KILL_ON_IDLE_TIMEOUT_KEY, True)
