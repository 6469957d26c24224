"""Validate raw access-log lines and parse them into hits and typed requests.

The parsers take a batch or streaming DataFrame with a ``raw_line`` column and pass its other
columns through. Malformed lines never fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import log_fields as fields
from footfall.functions.log_fields import PARSE_OK, FieldIndex


def _evaluate_once(expr: Column) -> Column:
    # A generator blocks predicate pushdown, so filters cannot re-evaluate the wrapped expression.
    return F.explode(F.array(expr))


def _passthrough_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != "raw_line"]


def check_lines(lines: DataFrame) -> DataFrame:
    """Keep every line and add ``tokens``, ``ts``, ``verdict``, ``client`` and ``uri``.

    ``ts``, ``client`` and ``uri`` are valid only where the parse status, ``verdict``, is ``ok``.
    """
    tokens = F.col("tokens")
    return (
        lines.withColumn(
            "tokens", _evaluate_once(fields.tokenize_line(F.col("raw_line")))
        )
        .withColumn("ts", _evaluate_once(fields.parse_timestamp(tokens)))
        .withColumns(
            {
                "verdict": fields.get_parse_status(tokens, F.col("ts")),
                "client": fields.extract_client_address(tokens),
                "uri": FieldIndex.URI.of(tokens),
            }
        )
    )


def is_hit() -> Column:
    """Check whether a row from :func:`check_lines` parsed successfully."""
    return F.col("verdict") == PARSE_OK


def classify_lines(lines: DataFrame) -> DataFrame:
    """Run :func:`check_lines`, then drop ``tokens`` and the text of valid lines to save storage."""
    rejected_text = F.when(~is_hit(), F.col("raw_line"))
    return check_lines(lines).drop("tokens").withColumn("raw_line", rejected_text)


def get_rejected_lines(checked_df: DataFrame, *cols: str) -> DataFrame:
    """Return ``cols``, the raw line and the reason for malformed rows from :func:`check_lines`."""
    return checked_df.filter(~is_hit()).select(
        *cols, "raw_line", F.col("verdict").alias("reason")
    )


def parse_hits(lines: DataFrame, **extra: Column) -> DataFrame:
    """Parse each valid line into a hit (``client``, ``ts``, ``uri``), keeping duplicates.

    ``extra`` defines additional columns computed from the line's ``tokens`` and ``quoted_parts``.
    """
    extra_cols = [expr.alias(name) for name, expr in extra.items()]
    return (
        check_lines(lines)
        .filter(is_hit())
        .withColumn("quoted_parts", fields.split_on_quotes(F.col("raw_line")))
        .select(*_passthrough_columns(lines), "client", "ts", "uri", *extra_cols)
    )


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse hits with all remaining log fields as typed columns. Unparseable fields are null."""
    quoted_parts = F.col("quoted_parts")
    request_cols = {
        "balancer": FieldIndex.BALANCER.of(),
        "backend": fields.null_if_dash(FieldIndex.BACKEND.of()),
        "request_s": fields.parse_seconds(FieldIndex.REQUEST_SECONDS.of()),
        "backend_s": fields.parse_seconds(FieldIndex.BACKEND_SECONDS.of()),
        "response_s": fields.parse_seconds(FieldIndex.RESPONSE_SECONDS.of()),
        "status": fields.parse_count(FieldIndex.STATUS.of()),
        "backend_status": fields.parse_count(FieldIndex.BACKEND_STATUS.of()),
        "received_bytes": fields.parse_count(FieldIndex.RECEIVED_BYTES.of()),
        "sent_bytes": fields.parse_count(FieldIndex.SENT_BYTES.of()),
        "http_method": fields.extract_http_method(F.col("tokens")),
        "user_agent": fields.extract_user_agent(quoted_parts),
        "tls_cipher": fields.null_if_dash(
            fields.extract_trailing_token(quoted_parts, 0)
        ),
        "tls_protocol": fields.null_if_dash(
            fields.extract_trailing_token(quoted_parts, 1)
        ),
    }
    requests = parse_hits(lines, **request_cols)
    return requests.select(
        *_passthrough_columns(lines), "ts", "client", "uri", *request_cols
    )
