"""Input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The fields of a customer record, in the order of the source system's export.
RECORD_FIELDS = (
    "customerid",
    "gender",
    "seniorcitizen",
    "partner",
    "dependents",
    "tenure",
    "phoneservice",
    "multiplelines",
    "internetservice",
    "onlinesecurity",
    "onlinebackup",
    "deviceprotection",
    "techsupport",
    "streamingtv",
    "streamingmovies",
    "contract",
    "paperlessbilling",
    "paymentmethod",
    "monthlycharges",
    "totalcharges",
    "churn",
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_record_types(**overrides: DataType) -> dict[str, DataType]:
    overrides = {"tenure": IntegerType(), "monthlycharges": DoubleType(), **overrides}
    return {name: overrides.get(name, StringType()) for name in RECORD_FIELDS}


def columns_of_type(
    schema: StructType, data_type: type[DataType], excluded: tuple[str, ...] = ()
) -> tuple[str, ...]:
    """Return the names of the ``data_type`` columns in schema order, omitting ``excluded``."""
    return tuple(
        field.name
        for field in schema
        if isinstance(field.dataType, data_type) and field.name not in excluded
    )


BRONZE_SCHEMA = _build_schema(**_build_record_types(seniorcitizen=IntegerType()))
SILVER_SCHEMA = _build_schema(
    **_build_record_types(totalcharges=DoubleType(), churn=IntegerType())
)

TABLE_SCHEMAS = {
    "extract_files": _build_schema(
        file_id=LongType(),
        file_name=StringType(),
        fetched_at=TimestampNTZType(),
        http_status=IntegerType(),
        header_line=StringType(),
    ),
    "extract_lines": _build_schema(
        line_id=LongType(), file_id=LongType(), line_text=StringType()
    ),
    "subscriber_bronze": BRONZE_SCHEMA,
    "subscriber_silver": SILVER_SCHEMA,
    "subscriber_updates": _build_schema(
        update_id=LongType(),
        changed_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
        is_delete=BooleanType(),
        **_build_record_types(seniorcitizen=IntegerType()),
    ),
    "category_codes": _build_schema(
        field_name=StringType(), allowed_value=StringType()
    ),
    "model_runs": _build_schema(
        run_id=LongType(), model_name=StringType(), trained_at=TimestampNTZType()
    ),
    "risk_scores": _build_schema(
        score_id=LongType(),
        run_id=LongType(),
        customerid=StringType(),
        scored_at=TimestampNTZType(),
        score=DoubleType(),
        churn=IntegerType(),
    ),
    "retention_contacts": _build_schema(
        contact_id=LongType(),
        campaign=StringType(),
        customerid=StringType(),
        contacted_at=TimestampNTZType(),
        offer=StringType(),
        is_control=BooleanType(),
    ),
}

# Categorical and numeric columns of a cleaned customer record.
ATTRIBUTES = columns_of_type(SILVER_SCHEMA, StringType, excluded=("customerid",))
MEASURES = ("tenure", "monthlycharges", "totalcharges")

# Dimensions that the dashboard can filter and group by.
DASHBOARD_FILTERS = ("gender", "contract", "paymentmethod", "internetservice")
