"""Bronze to Silver: turn landed rows of each source into typed Silver rows.

One output row per input row (per listed item for API pages): nothing is
dropped or deduplicated here. Text is trimmed, empty text becomes NULL, and a
value that breaks its rule becomes NULL instead of failing the job. These are
plain DataFrame transforms, so batch and streaming ingestion share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.json_fields import (
    integral_from,
    parse_object,
    text_from,
    value_kind,
    value_text,
)
from trendlake.functions.parsing import (
    digits_as,
    empty_as_null,
    is_blank,
    iso_date,
    parse_digits,
    parse_iso_date,
    parse_utc,
    parse_utc_millis,
    region_key,
    strip_ws,
    utc_millis_timestamp,
)
from trendlake.schemas import (
    DATED_SILVER_COLUMNS,
    JSON_BIGINT_FIELDS,
    JSON_BODY_SCHEMA,
    JSON_INT_FIELDS,
    JSON_TEXT_FIELDS,
)

# Every transform below runs in two projections: the first trims (or
# extracts) each field once, the second parses those values. Spark keeps the
# two apart because the second reads the first's values several times, so no
# field is trimmed or extracted more than once per row.


def _silver_order(df: DataFrame) -> DataFrame:
    return df.select(*DATED_SILVER_COLUMNS)


def _trimmed(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    return df.select(*[strip_ws(src).alias(name) for name, src in fields.items()])


# Value rules a generic mapping can name, each applied to already-trimmed text.
VALUE_RULES = {
    "text": empty_as_null,
    "int": lambda t: parse_digits(t, "int"),
    "bigint": lambda t: parse_digits(t, "bigint"),
    "date": parse_iso_date,
    "timestamp_millis_utc": parse_utc_millis,
    "timestamp_utc": parse_utc,
    "region": F.lower,
}


def standardize(raw: DataFrame, mapping: dict[str, tuple[str, str]]) -> DataFrame:
    """Rename and type raw text fields: ``mapping`` is ``{output: (source column, rule)}``.

    Rules are the keys of :data:`VALUE_RULES`. Every value is trimmed once,
    then parsed; a value that breaks its rule becomes NULL. A source of ``None``
    gives a NULL text column.
    """
    present = {out: src for out, (src, _) in mapping.items() if src is not None}
    t = raw.select(*[strip_ws(src).alias(out) for out, src in present.items()])
    cols = []
    for out, (src, rule) in mapping.items():
        if src is None:
            cols.append(F.lit(None).cast("string").alias(out))
        else:
            cols.append(VALUE_RULES[rule](F.col(out)).alias(out))
    return t.select(*cols)


def csv_rows_to_silver(raw: DataFrame) -> DataFrame:
    """Landed CSV rows (all text) as Silver csv rows; ``duration`` is NULL, the source has none."""
    t = _trimmed(raw, {"video_id": "video_id", "title": "title", "channel_title": "channel_title",
                       "category_id": "category_id", "views": "views", "likes": "likes",
                       "comment_count": "comment_count", "publish_time": "publish_time", "region": "region",
                       "trending_date": "trending_date"})
    c = F.col
    return _silver_order(t.select(
        empty_as_null(c("video_id")).alias("video_id"),
        empty_as_null(c("title")).alias("title"),
        empty_as_null(c("channel_title")).alias("channel_title"),
        parse_digits(c("category_id"), "int").alias("category_id"),
        parse_digits(c("views"), "bigint").alias("view_count"),
        parse_digits(c("likes"), "bigint").alias("like_count"),
        parse_digits(c("comment_count"), "bigint").alias("comment_count"),
        parse_utc_millis(c("publish_time")).alias("published_at"),
        F.lit(None).cast("string").alias("duration"),
        F.lower(c("region")).alias("region"),
        F.lit("csv").alias("source_format"),
        parse_iso_date(c("trending_date")).alias("trending_date"),
    ))


def with_json_object(raw: DataFrame) -> DataFrame:
    """Adds ``_obj``: the fields of the body when it is exactly one JSON object, else NULL.

    The parse is produced by a one-element ``explode``, so its result is an
    attribute of the plan: the validity filter and the field extractions that
    follow all read it, instead of Spark copying the parse into the filter
    and parsing every body twice.
    """
    return raw.select("*", F.explode(F.array(parse_object("body"))).alias("_obj"))


def json_lines_to_silver(parsed: DataFrame) -> DataFrame:
    """Valid landed JSON lines (with ``_obj``) as Silver json rows.

    Each field's JSON kind and text are taken once, and the typing rules run on those.
    """
    declared = parsed.where(F.col("_obj").isNotNull()).select(
        strip_ws("region").alias("_region"), F.col("_obj").alias("_b"))
    names = JSON_BODY_SCHEMA.fieldNames()
    fields = declared.select(
        "_region",
        *[value_kind(F.col(f"_b.{n}")).alias(f"{n}__kind") for n in names],
        *[value_text(F.col(f"_b.{n}")).alias(f"{n}__txt") for n in names],
    )

    def kind(n):
        return F.col(f"{n}__kind")

    def txt(n):
        return F.col(f"{n}__txt")

    cols = {n: text_from(kind(n), txt(n)) for n in JSON_TEXT_FIELDS}
    cols.update({n: integral_from(kind(n), txt(n), "int") for n in JSON_INT_FIELDS})
    cols.update({n: integral_from(kind(n), txt(n), "bigint") for n in JSON_BIGINT_FIELDS})
    cols["published_at"] = parse_utc(text_from(kind("published_at"), txt("published_at")))
    cols["trending_date"] = parse_iso_date(text_from(kind("trending_date"), txt("trending_date")))
    cols["region"] = F.lower(F.col("_region"))
    cols["source_format"] = F.lit("json")
    return fields.select(*[cols[c].alias(c) for c in DATED_SILVER_COLUMNS])


def malformed_json_lines(parsed: DataFrame) -> DataFrame:
    """Landed JSON lines that are not one JSON object, with their landing columns, for quarantine."""
    return parsed.where(F.col("_obj").isNull()).select("source_file", "line_no", "region", "landed_at", "body")


def api_pages_to_silver(pages: DataFrame) -> DataFrame:
    """One Silver api row per listed item of every stored page; empty pages give no row.

    A page stored twice gives its items twice. The trending day is the fetch day.
    """
    items = pages.select(
        region_key("region").alias("_region"),
        F.to_date("fetched_at").alias("_day"),
        F.explode("items").alias("it"),
    )
    t = items.select(
        "_region", "_day",
        *[strip_ws(f"it.{path}").alias(name) for name, path in {
            "video_id": "id", "title": "info.title", "channel_title": "info.channel_title",
            "category_id": "info.category_id", "views": "counts.views", "likes": "counts.likes",
            "comments": "counts.comments", "published_at": "info.published_at", "duration": "info.duration",
        }.items()],
    )
    c = F.col
    return _silver_order(t.select(
        empty_as_null(c("video_id")).alias("video_id"),
        empty_as_null(c("title")).alias("title"),
        empty_as_null(c("channel_title")).alias("channel_title"),
        parse_digits(c("category_id"), "int").alias("category_id"),
        parse_digits(c("views"), "bigint").alias("view_count"),
        parse_digits(c("likes"), "bigint").alias("like_count"),
        parse_digits(c("comments"), "bigint").alias("comment_count"),
        parse_utc(c("published_at")).alias("published_at"),
        empty_as_null(c("duration")).alias("duration"),
        c("_region").alias("region"),
        F.lit("api").alias("source_format"),
        c("_day").alias("trending_date"),
    ))


# Typed fields of landed CSV rows and the rule each must follow.
CSV_TYPED_FIELDS = {
    "category_id": lambda c: digits_as(c, "int"),
    "views": lambda c: digits_as(c, "bigint"),
    "likes": lambda c: digits_as(c, "bigint"),
    "dislikes": lambda c: digits_as(c, "bigint"),
    "comment_count": lambda c: digits_as(c, "bigint"),
    "publish_time": utc_millis_timestamp,
    "trending_date": iso_date,
}


def csv_unparseable_values(raw: DataFrame) -> DataFrame:
    """Per typed CSV field: rows empty after trimming, rows present but unparseable, all rows.

    One aggregation computes every field's counts; the result is then
    unpivoted into one row per field.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for name, rule in CSV_TYPED_FIELDS.items():
        blank = is_blank(name)
        aggs.append(F.count_if(blank).alias(f"{name}__empty"))
        aggs.append(F.count_if(~blank & rule(name).isNull()).alias(f"{name}__bad"))
    counts = raw.agg(*aggs)
    per_field = F.array(*[
        F.struct(F.lit(n).alias("field"), F.col(f"{n}__empty").alias("empty_rows"),
                 F.col(f"{n}__bad").alias("bad_rows"))
        for n in CSV_TYPED_FIELDS
    ])
    return counts.select("total_rows", F.inline(per_field)).select("field", "empty_rows", "bad_rows", "total_rows")


def api_empty_responses(pages: DataFrame) -> DataFrame:
    """Stored pages that list no videos, one row per response with how often it was stored."""
    empty = pages.where(F.col("items").isNull() | (F.size("items") == 0))
    return empty.groupBy("response_id").agg(
        F.min(region_key("region")).alias("region"),
        F.min("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("copies"),
    )


# Arrivals later than this after the observation are reported as late.
LATE_AFTER_HOURS = 48
_MICROS_PER_HOUR = 3_600_000_000


def late_landed_rows(raw_csv: DataFrame, raw_api: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Late arrivals per source and region, with the largest delay in whole hours.

    A CSV row is late when it landed more than ``late_after_hours`` after the
    midnight of its (valid) trending date; an API page when it was stored that
    long after it was fetched.
    """
    limit = late_after_hours * _MICROS_PER_HOUR
    csv_delay = F.timestamp_diff("MICROSECOND", iso_date("trending_date").cast("timestamp_ntz"), F.col("landed_at"))
    api_delay = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("stored_at"))
    delays = raw_csv.select(F.lit("csv").alias("source"), region_key("region").alias("region"),
                            csv_delay.alias("_delay")).unionByName(
        raw_api.select(F.lit("api").alias("source"), region_key("region").alias("region"), api_delay.alias("_delay")))
    late = F.col("_delay") > limit
    return delays.groupBy("source", "region").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.floor(F.col("_delay") / _MICROS_PER_HOUR))).cast("bigint").alias("max_delay_hours"),
    )


def json_quarantine_summary(raw: DataFrame) -> DataFrame:
    """Per landed file with at least one bad line: its lines by failure kind.

    ``empty``: blank lines. ``invalid_json``: text that is not JSON, is cut
    short, or trails text after an object. ``not_object``: valid JSON that is
    not an object (an array, a string, a number). Points at broken landing jobs.
    """
    body = strip_ws("body")
    kind = (F.when(is_blank("body"), "empty")
            .when(body.startswith("{") | F.try_parse_json("body").isNull(), "invalid_json")
            .otherwise("not_object"))
    # A landed file sits in one region folder, so (file, region) is the file's
    # key; grouping on both keeps the aggregation hash-based (no sort of lines).
    parsed = with_json_object(raw).withColumn("_kind", F.when(F.col("_obj").isNull(), kind))
    per_file = parsed.groupBy("source_file", region_key("region").alias("region")).agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("_kind") == "empty").alias("empty_lines"),
        F.count_if(F.col("_kind") == "invalid_json").alias("invalid_json_lines"),
        F.count_if(F.col("_kind") == "not_object").alias("not_object_lines"),
    )
    bad = F.col("empty_lines") + F.col("invalid_json_lines") + F.col("not_object_lines")
    return per_file.where(bad > 0).select(
        "source_file", "region", "total_lines", "empty_lines", "invalid_json_lines", "not_object_lines",
        bad.alias("bad_lines"),
    )
