"""Parse raw responses from the annual GDP API: ``[{paging}, [{"date": "2023", "value": 41250.5}, ...]]``."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelcast.functions.barrier import with_pushdown_barrier
from panelcast.operators.latest import get_latest_records
from panelcast.session import repartition_if_few_splits

log = logging.getLogger(__name__)

RECORDS_DDL = "records array<struct<year: int, amount: double>>"
_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# Spark's JSON parser ignores trailing content after a complete value. To detect it, wrap the body in an array with
# its hash as the second element: the hash is only parsed in that position if the body is exactly one JSON value.
_PARSED_BODY_EXPR = "try_parse_json(concat('[', body, ',', xxhash64(body), ']'))"
_IS_ARRAY_OF_TWO = """try_variant_get(parsed, '$[1]', 'bigint') <=> xxhash64(body)
    AND try_variant_get(parsed, '$[0][1]') IS NOT NULL"""

# Variants preserve JSON types, so a quoted number stays a string and an explicit null (VOID) differs from a missing field.
_RECORDS_EXPR = r"""transform(
    try_variant_get(parsed, '$[0][1]', 'array<struct<date: variant, value: variant>>'),
    record -> CASE
        WHEN schema_of_variant(record.date) IN ('STRING', 'BIGINT')
         AND string(record.date) RLIKE r'\A[1-9]\d{3}\z'
         AND substring_index(schema_of_variant(record.value), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE', 'VOID')
        THEN named_struct('year', try_cast(record.date AS int), 'amount', try_cast(record.value AS double))
    END)"""

_VERDICT_EXPR = f"""CASE
    WHEN NOT http_status <=> 200 THEN 'http_error'
    WHEN NOT ({_IS_ARRAY_OF_TWO}) THEN 'bad_body'
    WHEN coalesce(array_size(records), 0) = 0 THEN 'no_records'
    WHEN exists(records, record -> record IS NULL) THEN 'bad_record'
    ELSE 'ok'
END"""


def validate_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's ``body`` with a ``verdict`` and, if it is ``ok``, the parsed year and amount ``records``.

    Every record needs a four-digit year and a numeric or explicitly null value; one invalid record rejects the whole
    response. Malformed bodies never fail the job. For duplicate JSON keys, the last value is used.
    """
    # Spark's parser rejects duplicate keys by default, and this can only be changed through the session config.
    if (conf := responses.sparkSession.conf).get(
        _ALLOW_DUPLICATE_KEYS_SETTING
    ) != "true":
        log.info(
            "Setting %s for this session, as responses may repeat a key.",
            _ALLOW_DUPLICATE_KEYS_SETTING,
        )
        conf.set(_ALLOW_DUPLICATE_KEYS_SETTING, "true")
    passthrough_cols = [
        name for name in responses.columns if name not in ("body", "http_status")
    ]
    return (
        responses.selectExpr(
            "*", f"CASE WHEN http_status = 200 THEN {_PARSED_BODY_EXPR} END AS parsed"
        )
        .selectExpr("*", f"{_RECORDS_EXPR} AS records")
        .select(
            *passthrough_cols,
            with_pushdown_barrier(expr(_VERDICT_EXPR).alias("verdict"), "records"),
        )
        .selectExpr(
            *passthrough_cols,
            "verdict",
            "CASE WHEN verdict = 'ok' THEN records END AS records",
        )
    )


def newest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each indicator code."""
    return get_latest_records(
        responses, ["indicator_code"], ["fetched_at", "response_id"]
    )


def explode_year_end_values(validated: DataFrame) -> DataFrame:
    """Explode valid responses into one row per record, dated 31 December and numbered in response order."""
    return validated.selectExpr(
        "indicator_code", "response_id", "posexplode(records) AS (position, record)"
    ).selectExpr(
        "indicator_code",
        "position + 1 AS record_no",
        "response_id",
        "make_date(record.year, 12, 31) AS year_end",
        "record.amount",
    )


def decode_indicators(responses: DataFrame) -> DataFrame:
    """Return the year-end values from each code's latest response, with no fallback to older ones if it is invalid."""
    latest_responses = repartition_if_few_splits(newest_responses(responses), responses)
    return explode_year_end_values(validate_responses(latest_responses)).drop(
        "response_id"
    )
