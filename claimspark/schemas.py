"""Schemas and allowed categorical values for all tables that the library reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STATUSES = ("Approved", "Denied", "Pending", "Under Review", "Settled")
INSURANCE_TYPES = ("Auto", "Health", "Home", "Life", "Travel")
AMOUNT_BANDS = ("Low", "Medium", "High")

LABEL = "fraud_reported"
CATEGORY_COLUMNS = ("insurance_type", "region")

# Fraud model features, in training order. The "_encoded" suffix marks a label-encoded categorical column.
FEATURES = (
    "age",
    "claim_amount",
    "policy_annual_premium",
    "months_as_customer",
    "num_previous_claims",
    "police_report_filed",
    "witnesses",
    "injury_claim",
    "vehicle_claim",
    "total_claim_amount",
    "insurance_type_encoded",
    "region_encoded",
)

_INT = IntegerType()
_LONG_TYPE = LongType()
_DOUBLE_TYPE = DoubleType()
_STRING = StringType()
_TIMESTAMP = TimestampType()
_EMBEDDING = ArrayType(FloatType())


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


CLAIM_EXTRACT = _build_schema(
    claim_id=_LONG_TYPE,
    customer_id=_LONG_TYPE,
    policy_id=_LONG_TYPE,
    claim_date=_STRING,
    claim_amount=_DOUBLE_TYPE,
    insurance_type=_STRING,
    region=_STRING,
    status=_STRING,
)

CLAIMS = _build_schema(*CLAIM_EXTRACT, received_at=_TIMESTAMP)

WAREHOUSE_CLAIMS = _build_schema(
    claim_id=_LONG_TYPE,
    customer_id=_LONG_TYPE,
    policy_id=_LONG_TYPE,
    claim_date=DateType(),
    claim_amount=_DOUBLE_TYPE,
    insurance_type=_STRING,
    region=_STRING,
    status=_STRING,
    claim_year=_INT,
    claim_month=_INT,
    amount_category=_STRING,
)

RUN_SUMMARY = _build_schema(
    rows_extracted=_LONG_TYPE,
    rows_transformed=_LONG_TYPE,
    rows_loaded=_LONG_TYPE,
    completeness_pct=_DOUBLE_TYPE,
    null_pct=_DOUBLE_TYPE,
    invalid_pct=_DOUBLE_TYPE,
    rules_evaluated=_INT,
    rules_passed=_INT,
    validation_success=BooleanType(),
)

CLAIM_LINES = _build_schema(
    line_id=_LONG_TYPE, file_name=_STRING, line_no=_INT, line_text=_STRING
)

CLAIMANTS = _build_schema(
    record_id=_LONG_TYPE,
    customer_name=_STRING,
    email=_STRING,
    ip_address=_STRING,
    claim_amount=_DOUBLE_TYPE,
    insurance_type=_STRING,
    region=_STRING,
    fraud_reported=_INT,
)

FRAUD_CLAIMS = _build_schema(
    claim_id=_LONG_TYPE,
    age=_INT,
    months_as_customer=_INT,
    policy_annual_premium=_DOUBLE_TYPE,
    region=_STRING,
    insurance_type=_STRING,
    num_previous_claims=_INT,
    police_report_filed=_INT,
    witnesses=_INT,
    injury_claim=_DOUBLE_TYPE,
    vehicle_claim=_DOUBLE_TYPE,
    total_claim_amount=_DOUBLE_TYPE,
    claim_amount=_DOUBLE_TYPE,
    fraud_reported=_INT,
)

SCORED_CLAIMS = _build_schema(
    score_id=_LONG_TYPE,
    claim_id=_LONG_TYPE,
    model=_STRING,
    scored_at=_TIMESTAMP,
    region=_STRING,
    gender=_STRING,
    fraud_reported=_INT,
    prediction=_INT,
    fraud_probability=_DOUBLE_TYPE,
)

# The last two columns are optional in stored tables and default to false and 0, respectively.
MODEL_FEATURES = _build_schema(
    feature=_STRING,
    feature_no=_INT,
    source_column=_STRING,
    categories=ArrayType(_STRING),
    center=_DOUBLE_TYPE,
    spread=_DOUBLE_TYPE,
    spare_code=BooleanType(),
    tabled_categories=_INT,
)

MODEL_CODES = _build_schema(feature=_STRING, category=_STRING, code=_INT)

MODEL_NODES = _build_schema(
    node_id=_LONG_TYPE,
    model=_STRING,
    tree_no=_INT,
    node_depth=_INT,
    feature_no=_INT,
    threshold=_DOUBLE_TYPE,
    left_id=_LONG_TYPE,
    right_id=_LONG_TYPE,
    leaf_value=_DOUBLE_TYPE,
    cover=_DOUBLE_TYPE,
    impurity=_DOUBLE_TYPE,
)

MODEL_KERNEL = _build_schema(
    model=_STRING,
    landmarks=ArrayType(ArrayType(_DOUBLE_TYPE)),
    weights=ArrayType(_DOUBLE_TYPE),
    gamma=_DOUBLE_TYPE,
    intercept=_DOUBLE_TYPE,
    slope=_DOUBLE_TYPE,
    offset=_DOUBLE_TYPE,
)

SCORE_REQUESTS = _build_schema(
    request_id=_LONG_TYPE, ts=_TIMESTAMP, endpoint=_STRING, body=_STRING
)

REQUEST_LOG = _build_schema(
    event_id=_LONG_TYPE,
    ts=_TIMESTAMP,
    worker=_STRING,
    endpoint=_STRING,
    model_type=_STRING,
    status=_STRING,
    error_type=_STRING,
    latency_ms=_DOUBLE_TYPE,
    prediction=_STRING,
)

METRIC_SAMPLES = _build_schema(
    sample_id=_LONG_TYPE,
    ts=_TIMESTAMP,
    worker=_STRING,
    metric=_STRING,
    tags=_build_schema(endpoint=_STRING, model_type=_STRING, status=_STRING),
    reading=_DOUBLE_TYPE,
)

CHAT_MESSAGES = _build_schema(
    message_id=_LONG_TYPE,
    session_id=_LONG_TYPE,
    sent_at=_TIMESTAMP,
    speaker=_STRING,
    customer_id=_LONG_TYPE,
    message_text=_STRING,
    embedding=_EMBEDDING,
)

MEMORY_ENTRIES = _build_schema(
    memory_id=_LONG_TYPE,
    stored_at=_TIMESTAMP,
    memory_text=_STRING,
    metadata=_build_schema(channel=_STRING, lang=_STRING),
    embedding=_EMBEDDING,
)

CHAT_MEMORY = _build_schema(
    memory_id=_LONG_TYPE,
    stored_at=_TIMESTAMP,
    memory_text=_STRING,
    embedding=_EMBEDDING,
    metadata=MapType(_STRING, _STRING),
)

EXCHANGES = _build_schema(
    message_id=_LONG_TYPE,
    reply_id=_LONG_TYPE,
    session_id=_LONG_TYPE,
    memory_text=_STRING,
)

PROMPTS = _build_schema(
    message_id=_LONG_TYPE, memory_ids=ArrayType(_LONG_TYPE), prompt=_STRING
)

TABLES = {
    "claims": CLAIMS,
    "claim_lines": CLAIM_LINES,
    "claimants": CLAIMANTS,
    "fraud_claims": FRAUD_CLAIMS,
    "scored_claims": SCORED_CLAIMS,
    "model_features": MODEL_FEATURES,
    "model_codes": MODEL_CODES,
    "model_nodes": MODEL_NODES,
    "model_kernel": MODEL_KERNEL,
    "score_requests": SCORE_REQUESTS,
    "request_log": REQUEST_LOG,
    "metric_samples": METRIC_SAMPLES,
    "chat_messages": CHAT_MESSAGES,
    "memory_entries": MEMORY_ENTRIES,
}
