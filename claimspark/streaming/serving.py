"""Streaming scoring service that reads requests and writes responses."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from claimspark.models.scoring import (
    FULL,
    REDUCED,
    build_response_fields,
    load_variants,
)
from claimspark.models.store import Model
from claimspark.operators.deliveries import drop_duplicate_deliveries
from claimspark.operators.score_requests import validate_requests
from claimspark.schemas import SCORE_REQUESTS
from claimspark.streaming.io import StreamConfig, append_stream, read_stream

# Maps each endpoint to the model type that serves it.
ROUTES = {"/predict": FULL, "/predict-fp32": FULL, "/predict-int8": REDUCED}

_log = logging.getLogger(__name__)


def score_stream(
    requests: DataFrame, models: Mapping[str, Model], version: int | None = None
) -> DataFrame:
    """Score streaming or batch requests, routing each to the model type for its endpoint.

    The status is not_found for an unknown endpoint, invalid_request for an invalid body, model_not_loaded if
    ``models`` lacks that type, and otherwise success. Only successful responses include a model name and prediction.
    """
    routes = map_from_arrays(lit(list(ROUTES)), lit(list(ROUTES.values())))
    model_type = col("model_type")
    status = (
        when(model_type.isNull(), "not_found")
        .when(~col("valid"), "invalid_request")
        .when(model_type.isin(*models), "success")
        .otherwise("model_not_loaded")
    )
    routed_df = validate_requests(requests).withColumn(
        "model_type", try_element_at(routes, "endpoint")
    )

    # Each model receives null features for requests routed elsewhere and skips those rows.
    probability = lit(None).cast("double")
    prediction = lit(None).cast("int")
    for variant, model in models.items():
        variant_probability, variant_prediction = model.predict(
            when(model_type == variant, array(model.space.names))
        )
        probability = coalesce(probability, variant_probability)
        prediction = coalesce(prediction, variant_prediction)
    model_names = [
        when(model_type == variant, model.name) for variant, model in models.items()
    ]
    fields = {
        "status": status,
        "model": when(
            status == "success", coalesce(*model_names, lit(None).cast("string"))
        ),
        "model_version": when(status == "success", lit(version).cast("int")),
        **build_response_fields(probability, prediction),
    }
    return routed_df.withColumns(fields).select("request_id", "model_type", *fields)


def serve_requests(
    spark: SparkSession,
    source: str,
    model_location: str,
    target: str,
    *,
    forget_after: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Deduplicate incoming requests by id, score them and append the responses to ``target``.

    Uses the current version at ``model_location``, loading each variant from its own artifact. A missing variant
    does not stop the service: valid requests for it get the status model_not_loaded.
    Deduplication state is retained indefinitely unless ``forget_after`` sets a duration, such as "1 day".
    """
    models, version = load_variants(spark, model_location)
    for model_type in sorted(set(ROUTES.values()) - set(models)):
        _log.warning(
            "Serving without the %s model, which %s does not hold",
            model_type,
            model_location,
        )
    requests = drop_duplicate_deliveries(
        read_stream(spark, source, SCORE_REQUESTS, pace), ["request_id"], forget_after
    )
    return append_stream(score_stream(requests, models, version), target, pace)
