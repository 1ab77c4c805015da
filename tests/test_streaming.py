"""Tests that streaming jobs match batch results across restarts, late data and duplicate deliveries.

All chat messages, personal data and the salt in this module are synthetic.
"""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from claimspark.models.store import save_model
from claimspark.schemas import (
    CHAT_MESSAGES,
    CLAIMANTS,
    CLAIMS,
    FEATURES,
    MEMORY_ENTRIES,
    METRIC_SAMPLES,
    REQUEST_LOG,
    SCORE_REQUESTS,
)
from claimspark.sources.merging import UpsertTable
from claimspark.streaming.assistant import run_assistant, read_exchanges
from claimspark.streaming.claims import (
    load_claims,
    pseudonymize_claimants,
    track_monthly_totals,
)
from claimspark.streaming.io import StreamConfig
from claimspark.streaming.monitoring import (
    METRIC_SERIES,
    monitor_service,
    track_model_status,
)
from claimspark.streaming.serving import serve_requests
from tests.helpers import (
    NAN,
    assert_rows_equal,
    timestamp_at,
    write_input_file,
    create_df,
    collect_sorted_tuples,
)
from tests.samples import (
    make_claim,
    make_event,
    make_message,
    make_request_body,
    make_tree_model,
)

SECONDS_PER_DAY = 86_400
FIRST_EVENTS = [
    make_event(1, 3 * SECONDS_PER_DAY),
    make_event(1, 3 * SECONDS_PER_DAY),
    make_event(2, 7, status="error"),
    make_event(3, 8, prediction="fraud"),
]
LATER_EVENTS = [
    make_event(3, 8, prediction="fraud"),
    make_event(4, 9, latency_ms=700.0),
    make_event(5, -400 * SECONDS_PER_DAY, status="error"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that adds an input file and runs a streaming job from its checkpoint until it catches up."""

    def write_input_and_run(job, rows, schema, **kwargs):
        write_input_file(
            tmp_path / "in" / f"{len(list(tmp_path.glob('in/*')))}.parquet",
            rows,
            schema,
        )
        output_param = "output" if job is run_assistant else "target"
        return job(
            spark,
            source=str(tmp_path / "in"),
            **{output_param: str(tmp_path / "out")},
            **kwargs,
        )

    return write_input_and_run


@pytest.mark.parametrize("series", METRIC_SERIES)
def test_streaming_metric_series_matches_batch_result(spark, run, series):
    run(monitor_service, FIRST_EVENTS, REQUEST_LOG, series=series)
    result_df = run(monitor_service, LATER_EVENTS, REQUEST_LOG, series=series)
    assert_rows_equal(
        result_df,
        collect_sorted_tuples(
            METRIC_SERIES[series].compute(
                create_df(spark, FIRST_EVENTS + LATER_EVENTS, REQUEST_LOG)
            )
        ),
    )


def test_batch_that_fails_after_writing_is_not_counted_twice(run, monkeypatch):
    original_merge = UpsertTable.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise OSError("stopped")

    run(monitor_service, [make_event(1)], REQUEST_LOG, series="requests")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "merge", merge_then_fail)
        run(monitor_service, [make_event(2)], REQUEST_LOG, series="requests")
    result_df = run(
        monitor_service,
        [make_event(3)],
        REQUEST_LOG,
        series="requests",
        pace=StreamConfig(files_per_batch=1),
    )
    assert collect_sorted_tuples(result_df) == [("/predict", "fp32", "success", 3)]


def test_running_stream_processes_new_files_until_stopped(spark, run, tmp_path):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run,
            track_monthly_totals,
            [make_claim()],
            CLAIMS,
            pace=StreamConfig(every="100 milliseconds"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            write_input_file(tmp_path / "next.parquet", [make_claim()], CLAIMS)
            (tmp_path / "next.parquet").rename(tmp_path / "in" / "next.parquet")
            time.sleep(0.5)
            query.processAllAvailable()
            query.stop()
    assert collect_sorted_tuples(future.result()) == [("2023-04", 2, 500.0)]


def test_late_events_are_dropped_only_beyond_watermark(run):
    run(
        monitor_service,
        [make_event(1, SECONDS_PER_DAY)],
        REQUEST_LOG,
        lateness="1 hour",
    )
    result_df = run(
        monitor_service,
        [
            make_event(1, SECONDS_PER_DAY),
            make_event(2, SECONDS_PER_DAY - 60),
            make_event(3, 0),
        ],
        REQUEST_LOG,
        lateness="1 hour",
    )
    assert collect_sorted_tuples(result_df.select("minute_start", "requests")) == [
        (timestamp_at(SECONDS_PER_DAY - 60), 1),
        (timestamp_at(SECONDS_PER_DAY), 1),
    ]


def test_older_metric_sample_does_not_overwrite_newer_sample(run):
    def make_sample(sample_id, seconds, value, worker="w1"):
        return (
            sample_id,
            timestamp_at(seconds),
            worker,
            "model_loaded",
            {"model_type": "fp32"},
            value,
        )

    run(
        track_model_status,
        [
            make_sample(1, 10, 1.0),
            make_sample(2, 10, 0.0),
            make_sample(3, 0, 1.0, "w2"),
        ],
        METRIC_SAMPLES,
    )
    result_df = run(
        track_model_status,
        [make_sample(4, 5, 1.0), make_sample(5, 20, NAN)],
        METRIC_SAMPLES,
    )
    assert collect_sorted_tuples(result_df) == [
        ("w1", "fp32", 0, timestamp_at(10)),
        ("w2", "fp32", 1, timestamp_at(0)),
    ]


@pytest.mark.parametrize("forget_after", [None, "1 day"])
def test_load_claims_deduplicates_redeliveries_but_keeps_new_versions(
    run, forget_after
):
    first_batch = [
        make_claim(1, region=""),
        make_claim(None),
        make_claim(None),
        make_claim(2, claim_amount=NAN),
    ]
    second_batch = [
        make_claim(1, region=None),
        make_claim(1, region=None, received_at=timestamp_at(1)),
        make_claim(None),
    ]
    for batch in (first_batch, second_batch):
        result_df = run(load_claims, batch, CLAIMS, forget_after=forget_after)
    assert collect_sorted_tuples(result_df.select("claim_id", "received_at")) == [
        (1, timestamp_at(0)),
        (1, timestamp_at(1)),
        (None, timestamp_at(0)),
    ]


def test_duplicate_is_reloaded_after_deduplication_state_expires(run):
    for claim_id in (1, 2, 1):
        result_df = run(
            load_claims, [make_claim(claim_id)], CLAIMS, forget_after="1 millisecond"
        )
    assert collect_sorted_tuples(result_df.select("claim_id")) == [(1,), (1,), (2,)]


def test_late_claim_updates_totals_for_its_claim_month(run):
    run(
        track_monthly_totals,
        [make_claim(claim_date="2019-01-31"), make_claim(claim_date="2024-06-01")],
        CLAIMS,
    )
    result_df = run(
        track_monthly_totals,
        [make_claim(claim_date="2019-01-01"), make_claim(claim_date="2019-01")],
        CLAIMS,
    )
    assert collect_sorted_tuples(result_df) == [
        ("2019-01", 2, 500.0),
        ("2024-06", 1, 250.0),
    ]


def test_pseudonyms_are_stable_across_restarts(run):
    for record_id in (1, 2):
        claimant = {
            "record_id": record_id,
            "customer_name": "Pat Example",
            "ip_address": "192.0.2.1",
        }
        result_df = run(pseudonymize_claimants, [claimant], CLAIMANTS, salt="sel")
    assert not {"customer_name", "email", "ip_address"} & set(result_df.columns)
    assert [
        count
        for _, count in collect_sorted_tuples(
            result_df.groupBy("ip_address_hash").count()
        )
    ] == [2]


def test_serving_deduplicates_requests_and_recovers_from_missing_model(
    spark, run, tmp_path
):
    model_path = str(tmp_path / "model")
    valid_body = make_request_body()
    first_batch = [
        (1, timestamp_at(0), "/predict", valid_body),
        (2, timestamp_at(0), "/predict-int8", "{}"),
        (3, timestamp_at(0), "/Predict", valid_body),
    ]
    run(serve_requests, first_batch, SCORE_REQUESTS, model_location=model_path)

    save_model(
        spark,
        make_tree_model(spark, [(0.8, 1), (0.1, 1)], features=FEATURES),
        model_path,
    )
    second_batch = [
        (4, timestamp_at(0), "/predict-fp32", valid_body),
        (5, timestamp_at(0), "/predict-int8", valid_body),
        (6, timestamp_at(0), "/predict", None),
    ]
    responses_df = run(
        serve_requests,
        [first_batch[0], *second_batch],
        SCORE_REQUESTS,
        model_location=model_path,
    )
    assert collect_sorted_tuples(responses_df.drop("model", "model_version")) == [
        (1, "fp32", "model_not_loaded", None, None, None, None),
        (2, "int8", "invalid_request", None, None, None, None),
        (3, None, "not_found", None, None, None, None),
        (4, "fp32", "success", 0, "LEGIT", 0.45, 0.55),
        (5, "int8", "success", 1, "FRAUD", 0.8, 0.8),
        (6, "fp32", "invalid_request", None, None, None, None),
    ]


@pytest.mark.parametrize("saved", ["fp32", "int8"])
def test_saved_variant_is_served_unchanged_when_other_variant_is_missing(
    spark, run, tmp_path, saved
):
    save_model(
        spark,
        make_tree_model(spark, [(0.8, 1), (0.1, 1)], features=FEATURES),
        str(tmp_path / "model" / saved),
    )
    requests = [
        (request_id, timestamp_at(0), f"/predict-{variant}", make_request_body())
        for request_id, variant in enumerate(["fp32", "int8"])
    ]
    model_path = str(tmp_path / "model")
    stream_config = StreamConfig(state_partitions=2)
    responses_df = run(
        serve_requests,
        requests,
        SCORE_REQUESTS,
        model_location=model_path,
        pace=stream_config,
    )
    expected = [(False, "model_not_loaded", None), (True, "success", 0.45)]
    assert (
        collect_sorted_tuples(
            responses_df.select(
                responses_df.model_type == saved, "status", "fraud_probability"
            )
        )
        == expected
    )
    assert len(list(tmp_path.glob("out.checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_assistant_retrieves_earlier_memories_and_pairs_messages_across_batches(
    spark, run, tmp_path
):
    entries = [
        (1, timestamp_at(15), "far", None, [9.0]),
        (2, timestamp_at(15), "near", None, [1.0]),
        (3, timestamp_at(30), "too new", None, [0.0]),
    ]
    memory_path = write_input_file(tmp_path / "memory.parquet", entries, MEMORY_ENTRIES)

    def make_question(message_id):
        return make_message(message_id, "user", f"q{message_id}", embedding=[0.0])

    def collect_exchanges():
        return collect_sorted_tuples(
            read_exchanges(spark, str(tmp_path / "out")).select(
                "message_id", "memory_text"
            )
        )

    run(
        run_assistant,
        [make_question(10), make_message(12, "assistant", "a12"), make_question(20)],
        CHAT_MESSAGES,
        memory=memory_path,
    )
    assert collect_exchanges() == [(10, "User: q10 | AI: a12")]

    second_batch = [
        make_message(11, "system"),
        make_message(21, "assistant", "a21"),
        make_question(30),
        make_message(40, "user"),
    ]
    assert collect_sorted_tuples(
        run(run_assistant, second_batch, CHAT_MESSAGES, memory=memory_path)
    ) == [
        (10, [], "Previous Context: \nUser Message: q10"),
        (20, [2, 1], "Previous Context: near\nfar\nUser Message: q20"),
        (30, [2, 1], "Previous Context: near\nfar\nUser Message: q30"),
    ]
    assert collect_exchanges() == [(20, "User: q20 | AI: a21")]
