"""Reports on two common message types: web requests and logins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from logflow.errors import require_positive
from logflow.functions.text import null_to_empty
from logflow.functions.times import HOUR, period_start
from logflow.operators.ordering import (
    ARRIVAL_ORDER,
    OrderedScan,
    last_non_null,
    previous_non_null,
    row_index,
)
from logflow.patterns.parser import extract_fields
from logflow.storage.workspace import materialize

ACCESS_PATTERNS = {
    "WORD": "[^ ]+",
    "METHOD": "[A-Z]+",
    "PATH": "[^ ?]+",
    "QUERY": "[^ ]*",
    "STATUS": "[0-9]{3}",
    "SIZE": "[0-9]{1,12}",
    "DURATION": "[0-9]{1,9}",
    "OUTCOME": "ok|failed",
}
WEB_REQUEST_PATTERN = (
    r'^%{WORD:client} "%{METHOD:method} %{PATH:path}(?:\?%{QUERY:query})? HTTP/1\.[01]"'
    r" %{STATUS:status} (?:%{SIZE:bytes}|-) %{DURATION:ms}ms"
)
WEB_REQUEST_TYPES = {"status": "int", "bytes": "bigint", "ms": "int"}
LOGIN_PATTERN = "^login %{OUTCOME:outcome} for (?:stranger )?%{WORD:user_name} from %{WORD:client} port [0-9]"


def parse_web_requests(messages: DataFrame, *, matched_only: bool = False) -> DataFrame:
    """Parse web access log lines into typed columns."""
    return extract_fields(
        messages,
        WEB_REQUEST_PATTERN,
        ACCESS_PATTERNS,
        types=WEB_REQUEST_TYPES,
        matched_only=matched_only,
    )


def aggregate_hourly_web_traffic(messages: DataFrame) -> DataFrame:
    """Aggregate requests, distinct clients, server errors, bytes and response times per host and hour."""
    return (
        parse_web_requests(messages, matched_only=True)
        .groupBy(
            null_to_empty("host").alias("host"),
            period_start("recvd", HOUR).alias("hour_start"),
        )
        .agg(
            count("*").alias("requests"),
            count_distinct("client").alias("clients"),
            count_if(col("status") >= 500).alias("faults"),
            coalesce(F.sum("bytes"), lit(0)).alias("bytes"),
            avg("ms").alias("mean_ms"),
            F.max("ms").alias("max_ms"),
        )
    )


def detect_failed_login_streaks(messages: DataFrame, every: int = 5) -> DataFrame:
    """Emit an alert on each ``every``-th consecutive failed login per client. A success resets the count."""
    require_positive(every=every)
    failed = col("failed")
    logins = extract_fields(
        messages, LOGIN_PATTERN, ACCESS_PATTERNS, matched_only=True
    ).select(
        *ARRIVAL_ORDER,
        "client",
        "user_name",
        (col("outcome") == "failed").alias("failed")
    )
    is_streak_start = failed & ~coalesce("failed_before", lit(False))
    streaks = (
        OrderedScan(materialize(logins), ["client"])
        .add(login_no=row_index(), failed_before=previous_non_null(failed))
        .add(start=last_non_null(when(is_streak_start, struct("login_no", "recvd"))))
        .rows.withColumn("failures", col("login_no") - col("start.login_no") + 1)
    )
    alerts = streaks.filter(failed & (col("failures") % every == 0))
    return alerts.select(
        "msg_id",
        "client",
        "user_name",
        "failures",
        col("start.recvd").alias("since"),
        "recvd",
    )
