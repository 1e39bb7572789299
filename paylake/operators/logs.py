"""Reports over request log lines.

Input frames carry ``file_name string, line_no bigint, line string``, one row
per raw line, possibly with exact copies of a row. :func:`log_records`
decodes each line once (see :mod:`paylake.functions.json_lines`), keeps the
usable ones and drops copies after projecting the few typed fields, so the
de-duplication shuffle moves small rows rather than raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.json_lines import decode_lines, select_where
from paylake.functions.parse import floor_hour, parse_log_timestamp, safe_share, to_day
from paylake.operators.transactions import flag_series
from paylake.sources.tables import LINE_KEY, distinct_lines

RECORD_COLUMNS = (
    "file_name",
    "line_no",
    "timestamp",
    "endpoint",
    "method",
    "status_code",
    "size_bytes",
    "response_time_ms",
    "request_id",
    "client",
)


def _decoded(lines: DataFrame, with_keys: bool = False) -> DataFrame:
    return decode_lines(lines.select("file_name", "line_no", "line"), with_keys=with_keys)


def log_records(lines: DataFrame, columns: tuple[str, ...] = RECORD_COLUMNS) -> DataFrame:
    """Typed columns of every usable line, one row per ``(file_name, line_no)``.

    ``columns`` names the record columns a caller needs (the line key is
    always kept); copies are dropped after that projection, so the
    de-duplication shuffle carries only those columns.
    """
    d = F.col("_d")
    fields = {
        "timestamp": parse_log_timestamp(d["timestamp_text"]),
        **{c: d[c] for c in RECORD_COLUMNS if c not in ("file_name", "line_no", "timestamp")},
    }
    wanted = [c for c in RECORD_COLUMNS if c in columns and c in fields]
    typed = select_where(
        _decoded(lines), d["ok"], F.col("file_name"), F.col("line_no"), *[fields[c].alias(c) for c in wanted]
    )
    return distinct_lines(typed)


# Record columns the hourly server-error rollup reads.
ROLLUP_COLUMNS = ("timestamp", "endpoint", "status_code", "size_bytes", "response_time_ms")


def triage_lines(lines: DataFrame) -> DataFrame:
    """Every raw line decoded once, ready to be stored and split into records and rejects.

    Output: ``file_name, line_no, _ok, reason``, the typed fields of
    :data:`RECORD_COLUMNS`, and ``line``, the raw text, kept only for
    unusable lines. Store it (for example with ``persist``) before taking
    :func:`records_of` and :func:`rejects_of` from it, so that two outputs
    cost one decode.
    """
    d = F.col("_d")
    return _decoded(lines).select(
        "file_name",
        "line_no",
        d["ok"].alias("_ok"),
        d["reason"].alias("reason"),
        parse_log_timestamp(d["timestamp_text"]).alias("timestamp"),
        *[d[c].alias(c) for c in RECORD_COLUMNS if c not in ("file_name", "line_no", "timestamp")],
        F.when(~d["ok"], F.col("line")).alias("line"),
    )


def records_of(triaged: DataFrame, columns: tuple[str, ...] = RECORD_COLUMNS) -> DataFrame:
    """The usable lines of :func:`triage_lines` output, as :func:`log_records` gives them."""
    keep = [c for c in RECORD_COLUMNS if c in ("file_name", "line_no") or c in columns]
    return distinct_lines(triaged.filter(F.col("_ok")).select(*keep))


def rejects_of(triaged: DataFrame) -> DataFrame:
    """The unusable lines of :func:`triage_lines` output, as :func:`malformed_log_lines` gives them."""
    return distinct_lines(triaged.filter(~F.col("_ok")).select("file_name", "line_no", "line", "reason"))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Decode usable lines into typed columns."""
    return log_records(lines).select(*RECORD_COLUMNS)


def malformed_log_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be used, with their raw text and a short reason."""
    d = F.col("_d")
    bad = select_where(
        _decoded(lines), ~d["ok"], F.col("file_name"), F.col("line_no"), F.col("line"), d["reason"].alias("reason")
    )
    return distinct_lines(bad)


def server_error(min_status: int = 500) -> Column:
    """Status code at or above ``min_status``; an absent code counts as 0."""
    return F.coalesce(F.col("status_code"), F.lit(0.0)) >= min_status


def hourly_error_metrics(records: DataFrame, min_status: int = 500) -> DataFrame:
    """Count and mean size and latency of server errors per hour and endpoint.

    Unparseable times form the NULL hour and absent endpoints the NULL
    endpoint; means skip NULL measures while the count does not.
    """
    return (
        records.filter(server_error(min_status))
        .groupBy(floor_hour("timestamp").alias("timestamp"), "endpoint")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("size_bytes").alias("avg_size_bytes"),
            F.avg("response_time_ms").alias("avg_response_time_ms"),
        )
    )


def first_line_per_request(records: DataFrame) -> DataFrame:
    """Keep the first line of each non-NULL request id in (file, line) order.

    Lines without a request id all stay: each is a group of its own, named by
    its position. The earliest line of a group is a ``min`` over a struct led
    by its position, a combinable aggregate, so the records are read once.
    """
    fields = [c for c in records.columns if c not in (*LINE_KEY, "request_id")]
    loose = F.when(F.col("request_id").isNull(), F.struct(*LINE_KEY))
    firsts = records.groupBy("request_id", loose.alias("_loose")).agg(F.min(F.struct(*LINE_KEY, *fields)).alias("_f"))
    return firsts.select("_f.*", "request_id").select(*records.columns)


def hourly_error_metrics_by_request(records: DataFrame, min_status: int = 500) -> DataFrame:
    """Hourly server-error metrics counting each logged request once."""
    return hourly_error_metrics(first_line_per_request(records), min_status)


def hourly_status_class_counts(records: DataFrame) -> DataFrame:
    """Requests per hour and endpoint split by status class."""
    sc = F.col("status_code")

    def between(lo: int, hi: int) -> Column:
        return F.count_if((sc >= lo) & (sc < hi))

    return records.groupBy(floor_hour("timestamp").alias("hour"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        between(200, 300).alias("s2xx"),
        between(300, 400).alias("s3xx"),
        between(400, 500).alias("s4xx"),
        between(500, 600).alias("s5xx"),
        F.count_if(sc.isNull()).alias("no_status"),
        F.count_if(sc.isNotNull() & ((sc < 200) | (sc >= 600))).alias("other"),
    )


def hourly_error_rate(records: DataFrame, min_status: int = 500) -> DataFrame:
    """Share of requests answered with a server error, per hour and endpoint."""
    out = records.groupBy(floor_hour("timestamp").alias("hour"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(server_error(min_status)).alias("server_errors"),
    )
    return out.withColumn("error_rate", safe_share(F.col("server_errors"), F.col("requests")))


def endpoint_daily_summary(records: DataFrame, min_status: int = 500) -> DataFrame:
    """Daily traffic, errors, latency and bytes per endpoint."""
    return records.groupBy(to_day("timestamp").alias("day"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(server_error(min_status)).alias("server_errors"),
        F.avg("response_time_ms").alias("avg_response_time_ms"),
        F.max("response_time_ms").alias("max_response_time_ms"),
        F.sum("size_bytes").alias("total_size_bytes"),
    )


def daily_server_errors(records: DataFrame, min_status: int = 500) -> DataFrame:
    """Server errors per day and endpoint, over lines with a valid time."""
    return (
        records.filter(server_error(min_status) & F.col("timestamp").isNotNull())
        .groupBy(to_day("timestamp").alias("day"), "endpoint")
        .agg(F.count(F.lit(1)).alias("server_errors"))
    )


def top_error_endpoints_daily(records: DataFrame, k: int = 5, min_status: int = 500) -> DataFrame:
    """Each day's ``k`` endpoints with the most server errors (ties by name)."""
    counts = daily_server_errors(records.filter(F.col("endpoint").isNotNull()), min_status)
    w = Window.partitionBy("day").orderBy(F.col("server_errors").desc(), F.col("endpoint").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("day", "rank", "endpoint", "server_errors")


def daily_error_anomalies(records: DataFrame, window: int = 7, min_status: int = 500) -> DataFrame:
    """Flag each endpoint's daily server-error count against earlier rows and its moving mean."""
    counts = daily_server_errors(records, min_status).withColumnRenamed("server_errors", "daily_errors")
    names = ("prev_count", "week_ago_count", "avg_7_days", "pct_change", "pct_deviation", "flag")
    return flag_series(counts, "endpoint", "day", "daily_errors", window, names=names)


def slowest_server_errors(records: DataFrame, k: int = 100, min_status: int = 500) -> DataFrame:
    """The ``k`` slowest server-error requests, ties by file and line.

    A top-k sort: every task keeps its own best ``k`` before one small merge.
    """
    order = [F.col("response_time_ms").desc(), F.col("file_name").asc(), F.col("line_no").asc()]
    best = (
        records.filter(server_error(min_status) & F.col("response_time_ms").isNotNull())
        .select("file_name", "line_no", "endpoint", "status_code", "response_time_ms")
        .orderBy(*order)
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(rank.alias("rank"), "file_name", "line_no", "endpoint", "status_code", "response_time_ms")


def late_log_lines(records: DataFrame, max_delay_seconds: int = 3600, block_lines: int = 1 << 16) -> DataFrame:
    """Lines whose time is over ``max_delay_seconds`` before the latest earlier time of their file.

    A file is cut into blocks of ``block_lines`` line numbers so that one
    huge file is sorted by many tasks. The latest time before each block
    comes from a small per-block summary; inside a block a running maximum
    finishes the job. ``records`` is read for both, so store it first if it
    still has to be decoded.
    """
    timed = records.filter(F.col("timestamp").isNotNull()).select(
        "file_name", "line_no", "timestamp", F.floor(F.col("line_no") / block_lines).alias("_block")
    )
    blocks = timed.groupBy("file_name", "_block").agg(F.max("timestamp").alias("_block_max"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("file_name", "_block", F.max("_block_max").over(before).alias("_carry"))
    inside = Window.partitionBy("file_name", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    local = timed.withColumn("_local", F.max("timestamp").over(inside))
    joined = local.join(carried, ["file_name", "_block"], "left")
    prior = F.greatest(F.col("_local"), F.col("_carry"))
    late_by = F.unix_timestamp(prior) - F.unix_timestamp(F.col("timestamp"))
    return (
        joined.select("file_name", "line_no", "timestamp", prior.alias("prior_max"), late_by.cast("bigint").alias("late_by_seconds"))
        .filter(F.col("late_by_seconds") > max_delay_seconds)
    )


def duplicate_log_requests(records: DataFrame) -> DataFrame:
    """Request ids on two or more distinct lines, with the first place each was seen."""
    return (
        records.filter(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.min(F.struct("file_name", "line_no")).alias("_first"))
        .filter(F.col("lines") >= 2)
        .select("request_id", "lines", F.col("_first.file_name").alias("first_file"), F.col("_first.line_no").alias("first_line_no"))
    )


def error_metrics_by_host(records: DataFrame, min_status: int = 500) -> DataFrame:
    """Hourly requests and server errors per logging host (second path segment)."""
    host = F.element_at(F.split(F.col("file_name"), "/"), 2)
    return records.groupBy(host.alias("host"), floor_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(server_error(min_status)).alias("server_errors"),
    )


def client_sessions(records: DataFrame, gap_seconds: int = 1800, block_seconds: int = 3600, min_status: int = 500) -> DataFrame:
    """Split each client's requests into sessions broken by gaps over ``gap_seconds``.

    A gap of exactly ``gap_seconds`` stays in the session. Requests are cut
    into time blocks per client, so a very busy client is sorted by many
    tasks rather than one. Inside a block a lag finds the gaps and a running
    count numbers the pieces of sessions the block holds; each piece is then
    aggregated to one row (first and last time, requests, errors). With
    blocks no longer than two gaps a block holds at most a few pieces, so a
    client has a few rows per active block. A second, small window over a
    client's pieces in time order joins a piece to the one before it unless
    the gap between them is too long, and a final aggregate sums the pieces
    of each session. The plan is a single chain of shuffles with no join.
    """
    secs = F.unix_timestamp("timestamp")
    ev = records.filter(F.col("client").isNotNull() & F.col("timestamp").isNotNull()).select(
        "client",
        "timestamp",
        server_error(min_status).alias("_err"),
        F.floor(secs / block_seconds).alias("_block"),
    )
    in_block = Window.partitionBy("client", "_block").orderBy("timestamp")
    prev = F.lag(secs).over(in_block)
    ev = ev.withColumn("_cut", (prev.isNotNull() & (secs - prev > gap_seconds)).cast("long"))
    # Only the first of several equal times can follow a gap; it sorts first among them.
    pieces_order = Window.partitionBy("client", "_block").orderBy("timestamp", F.col("_cut").desc())
    ev = ev.withColumn("_piece", F.sum("_cut").over(pieces_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = ev.groupBy("client", "_block", "_piece").agg(
        F.min("timestamp").alias("_start"),
        F.max("timestamp").alias("_end"),
        F.count(F.lit(1)).alias("_requests"),
        F.count_if("_err").alias("_errors"),
    )
    by_time = Window.partitionBy("client").orderBy("_block", "_piece")
    last_end = F.lag(F.unix_timestamp("_end")).over(by_time)
    pieces = pieces.withColumn(
        "_new", (last_end.isNull() | (F.unix_timestamp("_start") - last_end > gap_seconds)).cast("long")
    )
    pieces = pieces.withColumn("_session", F.sum("_new").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return pieces.groupBy("client", "_session").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_requests").alias("requests"),
        F.sum("_errors").alias("server_errors"),
    ).select("client", "session_start", "session_end", "requests", "server_errors")


def approx_endpoint_latency_percentiles(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per day and endpoint, with exact request counts.

    The quantile summaries merge across tasks; their rank error is at most
    ``n / accuracy`` (a tenth of a percent of the group by default).
    """
    q = F.percentile_approx("response_time_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        records.filter(F.col("response_time_ms").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(to_day("timestamp").alias("day"), "endpoint")
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
        .select(
            "day",
            "endpoint",
            "requests",
            F.col("_q")[0].alias("p50_ms"),
            F.col("_q")[1].alias("p95_ms"),
            F.col("_q")[2].alias("p99_ms"),
        )
    )


def approx_distinct_clients_per_endpoint(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct clients per day and endpoint from mergeable HLL sketches.

    With ``lg_k = 14`` the relative standard error is about 0.8% and a full
    sketch takes 8 KiB; small groups are kept as exact lists of hashes, so
    a handful of clients is counted exactly.
    """
    return (
        records.filter(F.col("client").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(to_day("timestamp").alias("day"), "endpoint")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("client", lg_k)).alias("approx_clients"))
    )


def _object_lines(lines: DataFrame) -> DataFrame:
    d = F.col("_d")
    return select_where(
        _decoded(lines, with_keys=True), d["is_object"], F.col("file_name"), F.col("line_no"), d["keys"].alias("keys")
    )


def detect_log_columns(lines: DataFrame, sample_size: int = 100) -> DataFrame:
    """Per file, the distinct top-level keys of its first ``sample_size + 1`` object lines.

    Copies share a line number, so a dense rank keeps them together; the
    per-file limit is applied before the shuffle (window group limit), so
    no more than the sample of a file travels.
    """
    objs = select_where(_decoded(lines), F.col("_d")["is_object"], F.col("file_name"), F.col("line_no"), F.col("line"))
    w = Window.partitionBy("file_name").orderBy("line_no")
    head = objs.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= sample_size + 1)
    keys = decode_lines(head, with_keys=True).select("file_name", F.explode(F.map_keys(F.col("_d")["keys"])).alias("column_name"))
    return keys.distinct()


def log_key_inventory(lines: DataFrame) -> DataFrame:
    """Each top-level key over all object lines, with how often it appears and is null.

    Every line of a file has a bit of its own: 64 neighbouring lines share one
    row per key, with a bit set for each line that holds the key. Copies set
    the same bit, so counting bits counts distinct lines, while a task holds a
    few rows per 64 lines rather than one for every key of every line.
    """
    line_no = F.col("line_no").cast("bigint")
    place = F.coalesce(line_no.bitwiseAND(F.lit(63)), F.lit(0)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
    pairs = _object_lines(lines).select(
        "file_name", F.shiftright(line_no, 6).alias("_block"), bit.alias("_bit"), F.explode("keys").alias("column_name", "_v")
    )
    blocks = pairs.groupBy("file_name", "_block", "column_name").agg(
        F.bit_or("_bit").alias("_lines"), F.bit_or(F.when(F.is_variant_null("_v"), F.col("_bit"))).alias("_nulls")
    )
    return blocks.groupBy("column_name").agg(
        F.sum(F.bit_count("_lines")).alias("lines"), F.coalesce(F.sum(F.bit_count("_nulls")), F.lit(0)).alias("null_lines")
    )


def object_lines(lines: DataFrame) -> DataFrame:
    """Every line that is one strict JSON object, with its top-level keys and values as ``keys``."""
    return distinct_lines(_object_lines(lines), LINE_KEY)


def conform_log_records(objects: DataFrame, sample_size: int = 100) -> DataFrame:
    """Project each line of :func:`object_lines` onto the keys found in its file's first ``sample_size + 1``.

    Output: ``file_name, line_no, record``, where ``record`` maps every
    detected key to the value's JSON text (NULL when the key is absent or
    null); keys that were not detected are dropped. The detected key list
    per file is tiny, so the join back is a broadcast once its size is known.
    ``objects`` is read for the keys and for the records, so store it first.
    """
    place = F.row_number().over(Window.partitionBy("file_name").orderBy("line_no"))
    head = objects.select("file_name", "line_no", F.map_keys("keys").alias("_names")).withColumn("_place", place)
    names = head.filter(F.col("_place") <= sample_size + 1).select("file_name", F.explode("_names").alias("_name"))
    detected = names.groupBy("file_name").agg(F.sort_array(F.collect_set("_name")).alias("_cols"))
    joined = objects.join(detected, "file_name", "left")
    value = F.transform(
        F.coalesce(F.col("_cols"), F.array().cast("array<string>")),
        lambda k: F.struct(k.alias("key"), F.when(~F.is_variant_null(F.col("keys")[k]), F.to_json(F.col("keys")[k])).alias("value")),
    )
    return joined.select("file_name", "line_no", F.map_from_entries(value).alias("record"))


def endpoint_error_streaks(records: DataFrame) -> DataFrame:
    """Unbroken runs of clock hours in which an endpoint answers with server errors.

    Lines are counted per endpoint and hour first, so the window over an
    endpoint sees one row an hour however busy it is.
    """
    errors = records.filter(server_error() & F.col("timestamp").isNotNull())
    hourly = errors.groupBy("endpoint", floor_hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("lines"))
    place = F.row_number().over(Window.partitionBy("endpoint").orderBy("hour"))
    # Within a run, the hour and its place grow together, so their difference names the run.
    run = F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("hour")) - place
    return (
        hourly.withColumn("_run", run)
        .groupBy("endpoint", "_run")
        .agg(
            F.min("hour").alias("streak_start"),
            F.max("hour").alias("streak_end"),
            F.count(F.lit(1)).alias("hours"),
            F.sum("lines").alias("server_errors"),
        )
        .drop("_run")
    )


def hourly_failures_and_errors(transactions: DataFrame, records: DataFrame) -> DataFrame:
    """Failed transactions beside server errors, per clock hour found on either side."""

    def per_hour(rows: DataFrame, time: str, bad: Column, total: str, part: str) -> DataFrame:
        timed = rows.filter(F.col(time).isNotNull())
        return timed.groupBy(floor_hour(time).alias("hour")).agg(F.count(F.lit(1)).alias(total), F.count_if(bad).alias(part))

    paid = per_hour(transactions, "ts", F.col("status") == "failed", "transactions", "failed")
    asked = per_hour(records, "timestamp", server_error(), "requests", "server_errors")
    counts = ("transactions", "failed", "requests", "server_errors")
    both = paid.unionByName(asked, allowMissingColumns=True).groupBy("hour")
    both = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    return both.select(
        "hour",
        "transactions",
        "failed",
        F.try_divide("failed", "transactions").alias("failed_share"),
        "requests",
        "server_errors",
        F.try_divide("server_errors", "requests").alias("error_share"),
    )
