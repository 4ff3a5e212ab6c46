"""Schemas for the source feeds and storage layers."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The 22 fields of a card transaction, as named in CSV exports and JSON events.
FIELDS = {
    "trans_date_trans_time": TEXT,
    "cc_num": BIGINT,
    "merchant": TEXT,
    "category": TEXT,
    "amt": DOUBLE,
    "first": TEXT,
    "last": TEXT,
    "gender": TEXT,
    "street": TEXT,
    "city": TEXT,
    "state": TEXT,
    "zip": INT,
    "lat": DOUBLE,
    "long": DOUBLE,
    "city_pop": INT,
    "job": TEXT,
    "dob": TEXT,
    "trans_num": TEXT,
    "unix_time": BIGINT,
    "merch_lat": DOUBLE,
    "merch_long": DOUBLE,
    "is_fraud": INT,
}


def fields_of_type(*data_types: DataType) -> list[str]:
    """Return the names of the transaction fields that have one of the given types."""
    return [name for name, data_type in FIELDS.items() if data_type in data_types]


TRANSACTION = schema(**FIELDS)

HISTORY = schema(row_id=BIGINT, **FIELDS)
CSV_LINES = schema(line_id=BIGINT, file_name=TEXT, line_text=TEXT)
MESSAGES = schema(message_id=BIGINT, body=BINARY, enqueued_time=TIMESTAMP)

SILVER = schema(
    **(FIELDS | {"dob": DATE}),
    trans_ts=TIMESTAMP,
    customer_age=BIGINT,
    trans_hour=INT,
    trans_date=DATE,
    full_name=TEXT,
)

STREAM_BRONZE = schema(arrival_id=BIGINT, **FIELDS, event_enqueued_ts=TIMESTAMP)
STREAM_SILVER = schema(
    arrival_id=BIGINT,
    **FIELDS,
    event_enqueued_ts=TIMESTAMP,
    trans_ts=TIMESTAMP,
    trans_hour=INT,
    trans_date=DATE,
    full_name=TEXT,
)

DIM_CUSTOMER = schema(
    cc_num=BIGINT,
    full_name=TEXT,
    gender=TEXT,
    dob=DATE,
    customer_age=BIGINT,
    job=TEXT,
    street=TEXT,
    city=TEXT,
    state=TEXT,
    zip=INT,
    customer_key=BIGINT,
)
DIM_MERCHANT = schema(merchant=TEXT, category=TEXT, merchant_key=BIGINT)
DIM_DATE = schema(
    trans_date=DATE, date_key=INT, year=INT, month=INT, day=INT, day_of_week=TEXT
)
FACT = schema(
    trans_num=TEXT,
    customer_key=BIGINT,
    merchant_key=BIGINT,
    date_key=INT,
    trans_ts=TIMESTAMP,
    trans_hour=INT,
    amt=DOUBLE,
    lat=DOUBLE,
    long=DOUBLE,
    merch_lat=DOUBLE,
    merch_long=DOUBLE,
    is_fraud=INT,
)
