"""Checks on queued lines and on what the store holds: line grammar,
reconciliation of the outbox with the store, price anomalies and forecasts.

Line protocol is parsed with built-in regular expressions: a line is
``measurement[,tag=value...] field=value[,field=value...] [time_ns]`` where
backslash escapes ``,``, ``=`` and space in names and tag values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemetrics.functions.columns import floor_div, is_finite, ns_to_timestamp
from pagemetrics.plans.store import NS_PER_DAY, STORED, replay_tasks, stored_points
from pagemetrics.session import job_dir, sized_broadcast
from pagemetrics.sources.tables import read_table

_NAME = r"(?:[^,=\s\\]++|\\.)++"
_MEASUREMENT = r"(?:[^,\s\\]++|\\.)++"
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_VALUE = rf"(?:{_NUMBER}|[+-]?[0-9]+[iu]|\"(?:[^\"\\]++|\\.)*+\"|t|T|true|True|TRUE|f|F|false|False|FALSE)"
LINE_GRAMMAR = rf"^{_MEASUREMENT}(?:,{_NAME}={_NAME})* {_NAME}={_VALUE}(?:,{_NAME}={_VALUE})*(?: -?[0-9]+)?$"
UNESCAPED_SPACE = r"(?<!\\) "
UNESCAPED_COMMA = r"(?<!\\),"


def line_problem(line) -> F.Column:
    """Why the store would refuse a line, or null when it is well formed."""
    line = F.col(line) if isinstance(line, str) else line
    head = F.split(line, UNESCAPED_SPACE)
    return (
        F.when(line.isNull() | (line == ""), F.lit("empty line"))
        .when(line.rlike(r"[\r\n]"), F.lit("line break"))
        .when(F.size(head) < 2, F.lit("no field"))
        .when(head[1].rlike(r"=[+-]?(NaN|Inf|Infinity|nan|inf)(,|$)"), F.lit("non-finite value"))
        .when(head[0].rlike(r"(?<!\\)=(,|$)"), F.lit("empty tag value"))
        .when(~line.rlike(LINE_GRAMMAR), F.lit("malformed"))
    )


def validate_outbox_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check each queued line against the line grammar; refused lines are
    written to a quarantine table with the reason."""
    outbox = read_table(spark, tables_dir, "line_outbox", "line_id", "db_name", "line")
    checked = outbox.withColumn("reason", line_problem("line")).withColumn("valid", F.col("reason").isNull())
    path = out_dir or job_dir(spark, "validate_outbox_lines")
    checked.write.mode("overwrite").parquet(f"{path}/checked")
    checked = spark.read.parquet(f"{path}/checked")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(f"{path}/quarantine")
    return checked.select("line_id", "db_name", "line", "valid", "reason")


def _unescape(c) -> F.Column:
    return F.regexp_replace(c, r"\\([,= \\])", "$1")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines as (measurement, tag entries, field, value, time_ns),
    one row per field."""
    ok = lines.where(line_problem("line").isNull())
    parts = F.split("line", UNESCAPED_SPACE)
    head = F.split(parts[0], UNESCAPED_COMMA)
    tags = F.transform(
        F.slice(head, F.lit(2), F.size(head)),
        lambda t: F.named_struct(
            F.lit("key"),
            _unescape(F.regexp_extract(t, r"^((?:[^=\\]++|\\.)*+)=", 1)),
            F.lit("value"),
            F.regexp_extract(t, r"^(?:[^=\\]++|\\.)*+=(.*)$", 1),
        ),
    )
    fields = F.split(parts[1], UNESCAPED_COMMA)
    parsed = ok.select(
        "*",
        _unescape(head[0]).alias("measurement"),
        F.array_sort(tags).alias("tag_entries"),
        F.when(F.size(parts) > 2, parts[2].cast("long")).alias("time_ns"),
        F.explode(fields).alias("_f"),
    )
    return parsed.select(
        *[c for c in parsed.columns if c != "_f"],
        _unescape(F.regexp_extract("_f", r"^((?:[^=\\]++|\\.)*+)=", 1)).alias("field"),
        F.regexp_extract("_f", r"^(?:[^=\\]|\\.)*=([+-]?[0-9.eE+-]+)[iu]?$", 1).try_cast("double").alias("value"),
    )


def reconcile_outbox_with_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of every well-formed, timestamped queued line, compared with
    the store: 'missing' when the store holds no value for that series, time
    and field under the database's default policy, 'differs' when it holds
    another value. Matching points are not listed."""
    outbox = read_table(spark, tables_dir, "line_outbox", "line_id", "db_name", "line")
    parsed = parse_lines(outbox).where(F.col("time_ns").isNotNull() & F.col("value").isNotNull())
    dbs = sized_broadcast(read_table(spark, tables_dir, "ts_databases", "db_name", "default_policy"))
    pairs = F.transform("tag_entries", lambda e: F.concat(F.lit(","), e["key"], F.lit("="), e["value"]))
    queued = parsed.join(dbs, "db_name", "left").select(
        "line_id",
        "db_name",
        F.col("default_policy").alias("retention_policy"),
        F.concat("measurement", F.array_join(pairs, "")).alias("series_key"),
        "time_ns",
        "field",
        F.col("value").alias("queued_value"),
    )
    # Both sides are dealt the same way, over as many tasks as the write log needs.
    stored = stored_points(spark, tables_dir, together=STORED).select(*STORED, F.col("value").alias("stored_value"))
    both = queued.repartition(replay_tasks(spark, tables_dir), *STORED).join(stored, STORED, "left")
    status = F.when(F.col("stored_value").isNull(), F.lit("missing")).when(
        ~F.col("stored_value").eqNullSafe(F.col("queued_value")), F.lit("differs")
    )
    return both.withColumn("status", status).where(F.col("status").isNotNull())


def _price_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_points(spark, tables_dir, where=F.col("measurement") == "ticket_price").where(
        (F.col("field") == "price") & is_finite("value")
    )


SERIES = ["db_name", "retention_policy", "series_key"]


def price_anomaly_flags(
    spark: SparkSession, tables_dir: str, threshold: float = 3.5, min_points: int = 8
) -> DataFrame:
    """Price points far from their series' usual level, with the status 'anomaly':
    the robust z-score 0.6745 * (price - median) / MAD above ``threshold``. Where
    more than half of the prices are the same, the MAD is 0, and the mean absolute
    deviation (times 1.2533, its ratio to a standard deviation) takes its place.
    Medians are mergeable approximate percentiles, so a busy series costs no more
    than others. Series with fewer than ``min_points`` points can't be judged: all
    their points are returned without a score, as 'too little history'."""
    pts = _price_points(spark, tables_dir)
    med = pts.groupBy(*SERIES).agg(
        F.percentile_approx("value", 0.5, 10_000).alias("median"), F.count(F.lit(1)).alias("n")
    )
    with_med = pts.join(sized_broadcast(med), SERIES)
    off = F.col("value") - F.col("median")
    mad = with_med.groupBy(*SERIES).agg(
        F.percentile_approx(F.abs(off), 0.5, 10_000).alias("mad"), F.avg(F.abs(off)).alias("mean_deviation")
    )
    short = F.col("n") < min_points
    score = F.when(F.col("mad") > 0, F.lit(0.6745) * off / F.col("mad")).when(
        F.col("mean_deviation") > 0, off / (F.lit(1.2533) * F.col("mean_deviation"))
    )
    scored = with_med.join(sized_broadcast(mad), SERIES).withColumn("score", F.when(~short, score))
    return scored.where(short | (F.abs("score") > threshold)).select(
        *SERIES,
        "time_ns",
        ns_to_timestamp("time_ns").alias("time"),
        F.col("value").alias("price"),
        "median",
        "mad",
        "mean_deviation",
        "score",
        F.when(short, F.lit("too little history")).otherwise(F.lit("anomaly")).alias("status"),
    )


def price_forecast(spark: SparkSession, tables_dir: str, horizon_days: int = 7) -> DataFrame:
    """Forecast each price series for the ``horizon_days`` after its last day:
    a least-squares line through its daily mean prices (the mean itself when
    the series has a single day)."""
    pts = _price_points(spark, tables_dir).withColumn("day_index", floor_div(F.col("time_ns"), NS_PER_DAY))
    daily = pts.groupBy(*SERIES, "day_index").agg(F.avg("value").alias("daily_mean"))
    model = daily.groupBy(*SERIES).agg(
        F.regr_slope("daily_mean", "day_index").alias("slope"),
        F.regr_intercept("daily_mean", "day_index").alias("intercept"),
        F.avg("daily_mean").alias("mean"),
        F.max("day_index").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
    )
    ahead = model.select(
        "*", F.explode(F.sequence(F.col("last_day") + 1, F.col("last_day") + horizon_days)).alias("day_index")
    )
    forecast = F.when(F.col("slope").isNotNull(), F.col("intercept") + F.col("slope") * F.col("day_index")).otherwise(
        F.col("mean")
    )
    return ahead.select(
        *SERIES,
        F.date_from_unix_date(F.col("day_index").cast("int")).alias("forecast_day"),
        forecast.alias("forecast_price"),
        "days",
    )
