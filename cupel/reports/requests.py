"""Process a table of report requests in bulk, without scanning the facts once per request.

A request has ``request_id``, ``query_type`` and the parameters ``top_n``, ``metric``, ``period``,
``start_date`` and ``end_date``, each null if omitted. String values must match exactly.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.layers import gold
from cupel.reports import bi
from cupel.storage.scratch import materialize

DATE_RANGE = "date_range"

# Metric names as sent by dashboard tools, such as Total_Revenue.
_REQUESTED_METRICS = [metric.title() for metric in bi.ENTITY_METRICS]

_DAYS_PER_BUCKET = 8


def process_report_requests(requests_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return the results of named-report requests, with one row per request and rank.

    Each ranked list is computed once, up to the largest requested length, and then joined to the
    requests and truncated to each request's limit.
    """
    parsed_df = requests_df.select(
        "request_id", "query_type", _requested_list_name(), _requested_list_length()
    )
    max_top_n = parsed_df.agg(F.greatest(F.max("length"), F.lit(0))).first()[0]
    return (
        parsed_df.join(_build_ranked_lists(facts_df, max_top_n), "list")
        .filter("length IS NULL OR rank <= length")
        .selectExpr(
            "request_id",
            "rank",
            "query_type",
            "label",
            "revenue",
            "item_count",
            "revenue / item_count AS average_value",
        )
    )


def find_rejected_requests(requests_df: DataFrame) -> DataFrame:
    """Return requests skipped by :func:`process_report_requests`, with a ``refusal`` reason."""
    has_known_type = F.col("query_type").isin(*bi.REPORTS)
    reason = F.when(has_known_type, "unknown metric").otherwise("not a named report")
    return requests_df.filter(_requested_list_name().isNull()).withColumn(
        "refusal", reason
    )


def date_range_totals(requests_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Compute totals and exact distinct entity counts for each ``date_range`` request.

    Ranges may overlap. An entity is counted on its first active day in a range, identified by
    having no previous active day within it. This reduces the facts to one row per (day, previous
    day) pair, so the table's size is bounded by the date span. Requests are range-joined to that
    table using day buckets.
    """
    day_totals_df = materialize(_build_entity_day_totals(facts_df), "day-steps")
    min_day, max_day = day_totals_df.agg(
        F.expr("nvl(min(day), 0)"), F.expr("nvl(max(day), 0)")
    ).first()
    # Assign undated facts to a sentinel day that only unbounded requests include.
    sentinel_day = min_day - 1
    day_totals_df = day_totals_df.fillna(sentinel_day, ["day", "previous_day"])
    is_unbounded = "start_date IS NULL AND end_date IS NULL"
    ranges_df = requests_df.filter(F.col("query_type") == DATE_RANGE).selectExpr(
        "request_id",
        f"if({is_unbounded}, {sentinel_day}, greatest(unix_date(start_date), {min_day})) AS low",
        f"least(unix_date(end_date), {max_day}) AS high",
    )
    buckets = f"sequence(low DIV {_DAYS_PER_BUCKET}, high DIV {_DAYS_PER_BUCKET})"
    join_condition = F.expr(
        f"bucket = day DIV {_DAYS_PER_BUCKET} AND day BETWEEN low AND high"
    )
    is_first_in_range = "is_first OR previous_day < low"
    return (
        ranges_df.selectExpr(
            "*", f"explode_outer(if(low <= high, {buckets}, NULL)) AS bucket"
        )
        .join(day_totals_df, join_condition, "left")
        .groupBy("request_id")
        .agg(
            F.expr("nvl(sum(transactions), 0) AS transaction_count"),
            F.expr("nvl(sum(valid), 0) AS valid_records"),
            F.expr(
                f"nvl(sum(entities) FILTER (WHERE {is_first_in_range}), 0) AS active_entities"
            ),
            F.expr("nvl(sum(revenue), 0) AS total_revenue"),
        )
    )


def _build_entity_day_totals(facts_df: DataFrame) -> DataFrame:
    entity_window = Window.partitionBy("entity_id").orderBy("day")
    return (
        facts_df.groupBy("entity_id", F.expr("unix_date(transaction_date) AS day"))
        .agg(*gold.total_aggregates())
        .withColumns(
            {
                "previous_day": F.lag("day").over(entity_window),
                "is_first": F.row_number().over(entity_window) == 1,
            }
        )
        .groupBy("day", "previous_day", "is_first")
        .agg(F.count("*").alias("entities"), *gold.rollup_aggregates())
    )


def _requested_list_name() -> Column:
    """Map a request to a list from :func:`_build_ranked_lists`, or to null if none matches."""
    query_type = F.col("query_type")
    metric = F.coalesce("metric", F.lit("Total_Revenue"))
    period = F.coalesce("period", F.lit("month"))
    grain = F.when(period.isin("month", "quarter"), period).otherwise("year")
    return (
        F.when(query_type == bi.TOP_SALES, "total_revenue")
        .when(
            (query_type == bi.TOP_CUSTOMERS) & metric.isin(_REQUESTED_METRICS),
            F.lower(metric),
        )
        .when(query_type == bi.SALES_BY_PERIOD, grain)
        .when(query_type == bi.SOURCE_BREAKDOWN, "sources")
        .alias("list")
    )


def _requested_list_length() -> Column:
    """Return a request's top-N limit, or null if the report has no limit."""
    is_top_n_query = F.col("query_type").isin(bi.TOP_SALES, bi.TOP_CUSTOMERS)
    return F.when(is_top_n_query, F.coalesce("top_n", F.lit(bi.DEFAULT_TOP_N))).alias(
        "length"
    )


def _build_ranked_lists(facts_df: DataFrame, max_top_n: int) -> DataFrame:
    summary_df = materialize(gold.summarize_facts(facts_df), "summary")
    top_entity_dfs = [
        bi.top_by_metric(summary_df, metric, max_top_n).selectExpr(
            f"'{metric}'", "rank", "entity_id", "total_revenue", "transaction_count"
        )
        for metric in bi.ENTITY_METRICS
    ]
    periods_df = bi.cohort_summaries(summary_df).selectExpr(
        "grain",
        "row_number() OVER (PARTITION BY grain ORDER BY period)",
        "period",
        "total_revenue",
        "customer_count",
    )
    sources_df = bi.source_breakdown(facts_df).selectExpr(
        "'sources'", "rank", "product", "total_sales", "transaction_count"
    )
    ranked_lists_df = reduce(DataFrame.union, [*top_entity_dfs, periods_df, sources_df])
    return ranked_lists_df.toDF("list", "rank", "label", "revenue", "item_count")
