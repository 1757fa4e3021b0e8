"""Topic sources: raw keyed records in, decoded and validated rows out.

A topic record is ``(seq, key, value, ts)``: ``seq`` is the arrival position
shared by both topics, ``value`` is JSON text, and ``ts`` the record time.
A repeated ``seq`` is a redelivered copy of the same record.

Decoding uses fixed schemas and runs as plain column expressions, so it is
part of the scan stage: no shuffle, no Python, and the parquet reader only
reads the four raw columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentflow.functions import datetimes as D
from rentflow.functions import jsontext as J

RAW_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

# JSON field names of a request value and the Spark columns they decode into.
REQUEST_FIELDS = {
    "carModel": "car_model",
    "dateTime": "date_time_text",
    "userName": "user_name",
    "requiredAction": "required_action",
}
# JSON field names of a catalogue value.
LISTING_FIELDS = {"carModel": "car_model", "isReserved": "is_reserved", "renterName": "renter_name"}

_REQUEST_JSON = "carModel STRING, dateTime STRING, userName STRING, requiredAction STRING, _corrupt STRING"
_LISTING_FALLBACK = "carModel STRING, isReserved BOOLEAN, renterName STRING"


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read stored topic records with the raw schema (only these four columns are scanned).

    Decoding JSON is the costly per-row step. When the files give fewer
    splits than the shuffle width (a small table in one row group), the rows
    are spread by a hash of ``seq`` first, which also brings copies together;
    large inputs already arrive in many splits and are left as they are.
    """
    df = spark.read.format(fmt).options(**options).load(path).select(*RAW_SCHEMA.fieldNames())
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if df.rdd.getNumPartitions() < width:
        df = df.repartition(width, "seq")
    return df


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, f"{data_dir}/car_requests.parquet")


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, f"{data_dir}/car_listings.parquet")


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per record: copies share ``seq`` and are identical, so keep one per ``seq``."""
    return raw.dropDuplicates(["seq"])


def _fence(df: DataFrame) -> DataFrame:
    """Stop filters on these columns from being pushed below the decoding projections.

    Catalyst pushes a filter through a projection by inlining the projected
    expressions into the predicate, so a filter on ``reason`` would parse each
    JSON document several more times. Filters on the output of a generator
    stay above it; a one-element ``inline`` keeps rows as they are.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def _parsed(raw: DataFrame) -> DataFrame:
    """Raw columns plus the parsed document, computed once per row.

    ``_doc`` is the VARIANT (null when not valid JSON), ``_single`` whether the
    text is exactly one JSON value, ``parsed`` whether that value is an object.
    """
    value = F.col("value")
    step = raw.select("key", "seq", "ts", "value", J.parse_document(value).alias("_doc"), J.is_object_text(value).alias("_obj"))
    return step.select("*", J.one_value(value).alias("_single")).select(
        "*", (F.col("_single") & F.coalesce(F.col("_obj"), F.lit(False))).alias("parsed")
    )


def _holds_scalar(name: str, text: Column) -> Callable[[Column], Column]:
    """Whether a field whose ``text`` opens with a bracket is a string, from the whole value."""

    def of(value: Column) -> Column:
        doc = J.parse_document(value)
        # A repeated key leaves no typed document; then text that is no JSON itself must have been a string.
        return F.when(doc.isNull(), J.parse_document(text).isNull()).otherwise(J.is_scalar_type(J.field_type(doc, name)))

    return of


def decode_requests(raw: DataFrame) -> DataFrame:
    """Decode request values into four text fields; invalid rows are kept with ``parsed`` false.

    Objects are read with one streaming ``from_json`` pass into text fields,
    with a corrupt-record column that flags malformed objects. The VARIANT
    parser is consulted only where that pass cannot tell: a field whose text
    opens with a bracket (an object or array, which decodes to null), and
    values that are not objects. Keeps the private columns ``_single`` and
    ``_fj`` used by validation.
    """
    value = F.col("value")
    step = raw.select(
        "key",
        "seq",
        "ts",
        "value",
        F.from_json(value, _REQUEST_JSON, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"} | J.STRICT).alias("_fj"),
        F.coalesce(J.is_object_text(value), F.lit(False)).alias("_obj"),
    )
    fj = F.col("_fj")
    object_ok = fj.isNotNull() & fj.getField("_corrupt").isNull() & J.is_flat_object(value)
    single = F.coalesce(F.when(F.col("_obj") & object_ok, F.lit(True)).otherwise(J.one_value(value)), F.lit(False))
    step = step.select("*", single.alias("_single")).select("*", (F.col("_single") & F.col("_obj")).alias("parsed"))
    cols = [F.col(c) for c in ("key", "seq", "ts", "value", "parsed", "_single", "_fj")]
    for name, out in REQUEST_FIELDS.items():
        text = fj.getField(name)
        container = text.startswith("{") | text.startswith("[")
        scalar = J.rarely(value, _holds_scalar(name, text))
        cols.append(F.when(F.col("parsed"), F.when(container, F.when(scalar, text)).otherwise(J.as_written(value, name, text))).alias(out))
    return step.select(*cols)


def decode_listings(raw: DataFrame) -> DataFrame:
    """Decode catalogue values; a SQL NULL value is a tombstone."""
    step = _parsed(raw)
    doc, value = F.col("_doc"), F.col("value")
    fallback = F.when(F.col("_doc").isNull() & F.col("parsed"), F.from_json(value, _LISTING_FALLBACK))
    parsed = F.col("parsed")
    return step.select(
        "key",
        "seq",
        "ts",
        "value",
        value.isNull().alias("is_tombstone"),
        "parsed",
        F.when(parsed, J.as_written(value, "carModel", J.field_text(doc, fallback, "carModel"))).alias("car_model"),
        F.when(parsed, J.field_boolean(doc, fallback, "isReserved")).alias("is_reserved"),
        F.when(parsed, J.as_written(value, "renterName", J.field_text(doc, fallback, "renterName"))).alias("renter_name"),
    )


def classify_requests(raw: DataFrame) -> DataFrame:
    """Decoded request rows with ``date_time`` and ``reason`` (null for valid rows).

    The reason is the first that applies: null key, null value, text that is
    not exactly one JSON value, no usable dateTime string, or a dateTime that
    is not a strict, real zone-less time.
    """
    decoded = decode_requests(raw)
    with_time = decoded.select("*", D.strict_local_datetime(F.col("date_time_text")).alias("date_time"))

    # Only rows whose dateTime failed need to know whether it was a JSON string.
    def is_string(value: Column) -> Column:
        doc = J.parse_document(value)
        typed = F.coalesce(J.field_type(doc, "dateTime") == F.lit("STRING"), F.lit(False))
        return F.when(doc.isNull(), J.parse_document(F.col("date_time_text")).isNull()).otherwise(typed)

    dt_is_string = J.rarely(F.col("value"), is_string)
    reason = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("_single"), F.lit("bad_json"))
        .when(~F.col("parsed"), F.lit("no_date_time"))
        .when(F.col("date_time").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("date_time_text").isNull() | ~dt_is_string, F.lit("no_date_time"))
        .otherwise(F.lit("bad_date_time"))
    )
    return _fence(with_time.select(*[c for c in with_time.columns if c != "_fj"], reason.alias("reason")))


def listing_reason() -> Column:
    """Why a catalogue record cannot be used; null when it is valid (an object or a tombstone)."""
    return F.when(F.col("key").isNull(), F.lit("null_key")).when(
        ~F.col("is_tombstone") & ~F.col("parsed"), F.lit("bad_json")
    )


def classify_listings(raw: DataFrame) -> DataFrame:
    return _fence(decode_listings(raw).withColumn("reason", listing_reason()))


def request_source(raw: DataFrame) -> DataFrame:
    """Every distinct request record with its decoded fields (invalid ones included)."""
    return distinct_records(decode_requests(raw)).select(
        "key", "seq", "ts", "parsed", "car_model", "date_time_text", "user_name", "required_action"
    )


def catalog_source(raw: DataFrame) -> DataFrame:
    """Every distinct catalogue record, tombstones marked and listing fields decoded."""
    return distinct_records(decode_listings(raw)).select(
        "key", "seq", "ts", "is_tombstone", "parsed", "car_model", "is_reserved", "renter_name"
    )


def valid_request_rows(raw: DataFrame) -> DataFrame:
    """Valid request rows, copies not yet removed (callers deduplicate where they shuffle)."""
    return valid_of(classify_requests(raw))


def valid_of(classified: DataFrame) -> DataFrame:
    """The valid rows of requests that :func:`classify_requests` has decoded."""
    return classified.where(F.col("reason").isNull()).select("key", "seq", "ts", "car_model", "date_time", "user_name", "required_action")


def valid_listing_rows(raw: DataFrame) -> DataFrame:
    """Valid catalogue rows (upserts and tombstones), copies not yet removed."""
    return classify_listings(raw).where(F.col("reason").isNull()).select(
        "key", "seq", "ts", "is_tombstone", "car_model", "is_reserved", "renter_name", "value"
    )


def valid_requests(raw: DataFrame) -> DataFrame:
    """Distinct request records the decision flow can use."""
    return distinct_records(valid_request_rows(raw))


def request_quarantine(raw: DataFrame) -> DataFrame:
    """Distinct request records the flow cannot use, each with its reason; raw columns kept as given."""
    return distinct_records(
        classify_requests(raw).where(F.col("reason").isNotNull()).select("key", "seq", "ts", "value", "reason")
    )


def catalog_quarantine(raw: DataFrame) -> DataFrame:
    """Distinct catalogue records the listing table cannot use, each with its reason."""
    return distinct_records(
        classify_listings(raw).where(F.col("reason").isNotNull()).select("key", "seq", "ts", "value", "reason")
    )


# Reference SQL (DuckDB, tables registered under their names) for the request
# validation, used to test the Spark plans above.
_REQUEST_FIELDS_SQL = """
    CASE WHEN is_object AND json_type(value, '$.carModel') NOT IN ('NULL', 'OBJECT', 'ARRAY')
         THEN json_extract_string(value, '$.carModel') END AS car_model,
    CASE WHEN is_object AND json_type(value, '$.userName') NOT IN ('NULL', 'OBJECT', 'ARRAY')
         THEN json_extract_string(value, '$.userName') END AS user_name,
    CASE WHEN is_object AND json_type(value, '$.requiredAction') NOT IN ('NULL', 'OBJECT', 'ARRAY')
         THEN json_extract_string(value, '$.requiredAction') END AS required_action,
    CASE WHEN is_object AND json_type(value, '$.dateTime') = 'VARCHAR'
         THEN json_extract_string(value, '$.dateTime') END AS date_time_text
"""

CLASSIFIED_REQUESTS_SQL = f"""
WITH distinct_records AS (SELECT DISTINCT seq, key, value, ts FROM car_requests),
checked AS (
    SELECT *, coalesce(json_valid(value), false) AS one_document FROM distinct_records
),
shaped AS (
    SELECT *, one_document AND CASE WHEN one_document THEN json_type(value) = 'OBJECT' ELSE false END AS is_object FROM checked
),
decoded AS (
    SELECT seq, key, value, ts, one_document, is_object, {_REQUEST_FIELDS_SQL} FROM shaped
),
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(date_time_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             THEN try_strptime(date_time_text, '%Y-%m-%dT%H:%M:%S') END AS date_time
    FROM decoded
)
SELECT *,
    CASE WHEN key IS NULL THEN 'null_key'
         WHEN value IS NULL THEN 'null_value'
         WHEN NOT one_document THEN 'bad_json'
         WHEN date_time_text IS NULL THEN 'no_date_time'
         WHEN date_time IS NULL THEN 'bad_date_time' END AS reason
FROM timed
"""

VALID_REQUESTS_SQL = f"""
SELECT key, seq, ts, car_model, date_time, user_name, required_action
FROM ({CLASSIFIED_REQUESTS_SQL}) WHERE reason IS NULL
"""

REQUEST_QUARANTINE_SQL = f"""
SELECT key, seq, ts, value, reason FROM ({CLASSIFIED_REQUESTS_SQL}) WHERE reason IS NOT NULL
"""

CLASSIFIED_LISTINGS_SQL = """
WITH distinct_records AS (SELECT DISTINCT seq, key, value, ts FROM car_listings)
SELECT *,
    value IS NULL AS is_tombstone,
    CASE WHEN key IS NULL THEN 'null_key'
         WHEN value IS NULL THEN NULL
         WHEN NOT coalesce(json_valid(value), false) THEN 'bad_json'
         WHEN json_type(value) <> 'OBJECT' THEN 'bad_json' END AS reason,
    CASE WHEN value IS NOT NULL AND coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT'
              AND json_type(value, '$.carModel') NOT IN ('NULL', 'OBJECT', 'ARRAY')
         THEN json_extract_string(value, '$.carModel') END AS car_model,
    CASE WHEN value IS NOT NULL AND coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT'
              AND json_type(value, '$.isReserved') = 'BOOLEAN'
         THEN CAST(json_extract_string(value, '$.isReserved') AS BOOLEAN) END AS is_reserved,
    CASE WHEN value IS NOT NULL AND coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT'
              AND json_type(value, '$.renterName') NOT IN ('NULL', 'OBJECT', 'ARRAY')
         THEN json_extract_string(value, '$.renterName') END AS renter_name
FROM distinct_records
"""

CATALOG_QUARANTINE_SQL = f"""
SELECT key, seq, ts, value, reason FROM ({CLASSIFIED_LISTINGS_SQL}) WHERE reason IS NOT NULL
"""

REQUEST_SOURCE_SQL = """
WITH distinct_records AS (SELECT DISTINCT seq, key, value, ts FROM car_requests),
shaped AS (
    SELECT *, CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'OBJECT' ELSE false END AS parsed
    FROM distinct_records
)
SELECT key, seq, ts, parsed,
    CASE WHEN parsed AND json_type(value, '$.carModel') NOT IN ('NULL', 'OBJECT', 'ARRAY')
         THEN json_extract_string(value, '$.carModel') END AS car_model,
    CASE WHEN parsed AND json_type(value, '$.dateTime') NOT IN ('NULL', 'OBJECT', 'ARRAY')
         THEN json_extract_string(value, '$.dateTime') END AS date_time_text,
    CASE WHEN parsed AND json_type(value, '$.userName') NOT IN ('NULL', 'OBJECT', 'ARRAY')
         THEN json_extract_string(value, '$.userName') END AS user_name,
    CASE WHEN parsed AND json_type(value, '$.requiredAction') NOT IN ('NULL', 'OBJECT', 'ARRAY')
         THEN json_extract_string(value, '$.requiredAction') END AS required_action
FROM shaped
"""

CATALOG_SOURCE_SQL = f"""
SELECT key, seq, ts, is_tombstone,
    CASE WHEN value IS NOT NULL AND coalesce(json_valid(value), false)
         THEN json_type(value) = 'OBJECT' ELSE false END AS parsed,
    car_model, is_reserved, renter_name
FROM ({CLASSIFIED_LISTINGS_SQL})
"""
