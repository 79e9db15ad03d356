"""The instrument snapshot: active instruments, latest inspection, clean text,
and one JSON array per instrument type.

Plan shape: the register is filtered and de-duplicated, the inspection history
is reduced to one row per instrument by a partial (map-side) aggregate, and the
two one-row-per-instrument sides are joined. Adaptive execution broadcasts the
smaller side at run time when its measured size allows, and falls back to a
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piezoflow.functions.text import clean_text, status_equals

DEFAULT_STATUS = "A"
DEFAULT_COMPANY = 18
DEFAULT_TYPE = "OUTROS"
TOPIC_BASE = "obra/saida/piezometro"

REGISTER_COLUMNS = ["instrument_id", "tag", "name", "type", "status", "company_id"]
TEXT_COLUMNS = ["tag", "name", "type", "status"]


def collapse_copies(instruments: DataFrame) -> DataFrame:
    """One row per instrument_id. Rows sharing an instrument_id are copies of
    each other in the register, so de-duplicating on the key alone is exact
    and hashes a bigint instead of every byte column."""
    return instruments.dropDuplicates(["instrument_id"])


def active_instruments(instruments: DataFrame, status: str = DEFAULT_STATUS,
                       company: int | None = DEFAULT_COMPANY) -> DataFrame:
    """Keep the active instruments of one company (or of every non-null company
    when ``company`` is None), raw bytes unchanged, copies collapsed.

    The company test is a plain comparison, so it is pushed into the Parquet
    scan; the status test is applied to the bytes with trailing spaces removed.
    """
    cond = status_equals(F.col("status"), status)
    if company is None:
        cond = cond & F.col("company_id").isNotNull()
    else:
        cond = cond & (F.col("company_id") == F.lit(company))
    return collapse_copies(instruments.select(*REGISTER_COLUMNS).where(cond))


def latest_inspection_date(inspections: DataFrame) -> DataFrame:
    """Greatest non-null inspected_at per instrument (sentinels count as dates)."""
    return (inspections.where(F.col("inspected_at").isNotNull())
            .groupBy("instrument_id")
            .agg(F.max("inspected_at").alias("latest_at")))


def latest_reading(inspections: DataFrame) -> DataFrame:
    """Per instrument, its latest inspection instant and the largest non-null
    reading at exactly that instant (null when all of them are null).

    ``max(struct(inspected_at, reading))`` orders by date first and by reading
    second, with null readings lowest, so one partial aggregate answers both;
    repeated rows cannot change a maximum. A hot instrument is pre-aggregated
    on every map task before the shuffle.
    """
    best = F.max(F.struct(F.col("inspected_at"), F.col("reading"))).alias("best")
    return (inspections.where(F.col("inspected_at").isNotNull())
            .groupBy("instrument_id").agg(best)
            .select("instrument_id", F.col("best.inspected_at").alias("inspected_at"),
                    F.col("best.reading").alias("reading")))


def active_latest_reading(instruments: DataFrame, inspections: DataFrame,
                          status: str = DEFAULT_STATUS,
                          company: int | None = DEFAULT_COMPANY) -> DataFrame:
    """Active instruments left-joined to their latest reading, raw text kept.

    Both sides are one row per instrument by the time they meet, so the join
    never multiplies rows.
    """
    active = active_instruments(instruments, status, company)
    latest = latest_reading(inspections)
    return active.join(latest, on="instrument_id", how="left")


def decode_register(instruments: DataFrame) -> DataFrame:
    """The whole register with its text columns decoded and trimmed."""
    return collapse_copies(instruments.select(*REGISTER_COLUMNS)).select(
        "instrument_id", *[clean_text(F.col(c)).alias(c) for c in TEXT_COLUMNS], "company_id")


def group_type(type_col: Column, default_type: str = DEFAULT_TYPE) -> Column:
    """Publication group: the decoded type, or the fallback when null or ''."""
    return F.coalesce(F.nullif(type_col, F.lit("")), F.lit(default_type))


def snapshot_items(instruments: DataFrame, inspections: DataFrame,
                   status: str = DEFAULT_STATUS, company: int | None = DEFAULT_COMPANY,
                   default_type: str = DEFAULT_TYPE) -> DataFrame:
    """One cleaned row per active instrument with its latest inspection and group."""
    joined = active_latest_reading(instruments, inspections, status, company)
    cleaned = joined.select(
        "instrument_id",
        *[clean_text(F.col(c)).alias(c) for c in TEXT_COLUMNS],
        "company_id", "inspected_at", "reading")
    return cleaned.withColumn("group_type", group_type(F.col("type"), default_type)).select(
        "instrument_id", "tag", "name", "type", "status", "company_id",
        "inspected_at", "reading", "group_type")


def all_companies_snapshot(instruments: DataFrame, inspections: DataFrame,
                           status: str = DEFAULT_STATUS,
                           default_type: str = DEFAULT_TYPE) -> DataFrame:
    """Snapshot items of every company in one pass (null companies excluded)."""
    return snapshot_items(instruments, inspections, status, None, default_type).select(
        "company_id", "instrument_id", "tag", "name", "type", "status",
        "inspected_at", "reading", "group_type")


def snapshot_groups(items: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """Per publication group: member count, ascending member ids and how many
    members have no type of their own.

    Ids are sorted per (group, range of ids) by many tasks; the group's list is
    then the concatenation of its pre-sorted ranges.
    """
    no_type = F.col("type").isNull() | (F.col("type") == "")
    bucket = F.shiftright(F.col("instrument_id"), bucket_bits)
    parts = items.groupBy("group_type", bucket.alias("bucket")).agg(
        F.count("*").alias("n"),
        F.sort_array(F.collect_list("instrument_id")).alias("ids"),
        F.count(F.when(no_type, 1)).alias("no_type"))
    return parts.groupBy("group_type").agg(
        F.sum("n").cast("long").alias("item_count"),
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("bucket", "ids"))),
                              lambda x: x["ids"])).alias("instrument_ids"),
        F.sum("no_type").cast("long").alias("null_type_count"))


# Keys of one published snapshot item, in wire order, with their sources.
ITEM_FIELDS = [
    ("CD_PIEZOMETRO", "instrument_id"),
    ("ID_PIEZOMETRO", "tag"),
    ("NM_PIEZOMETRO", "name"),
    ("TP_PIEZOMETRO", "type"),
    ("CD_EMPRESA", "company_id"),
    ("FG_SITUACAO", "status"),
    ("DT_INSPECAO", "inspected_at"),
    ("QT_LEITURA", "reading"),
]

# Null fields are written as null; timestamps as ISO-8601 UTC with milliseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
}


def item_json(items: DataFrame) -> Column:
    """One snapshot item rendered as a JSON object."""
    return F.to_json(F.struct(*[F.col(src).alias(key) for key, src in ITEM_FIELDS]), JSON_OPTIONS)


def instrument_snapshot(items: DataFrame, topic_base: str = TOPIC_BASE,
                        bucket_bits: int = 16) -> DataFrame:
    """One row per group present: topic, group, item count and the JSON array
    of its items ordered by instrument code.

    Items are rendered on the executors that hold them. Ordered fragments are
    first built per (group, range of instrument codes) and only then joined per
    group, so a large group is sorted by many tasks and the last step
    concatenates pre-sorted text. The payload of one group is still one value:
    that is the shape of a retained broker message.
    """
    rendered = items.select("group_type", "instrument_id", item_json(items).alias("item"))
    bucket = F.shiftright(F.col("instrument_id"), bucket_bits)
    fragments = (rendered.groupBy("group_type", bucket.alias("bucket"))
                 .agg(F.count("*").alias("n"),
                      F.array_join(F.transform(
                          F.sort_array(F.collect_list(F.struct("instrument_id", "item"))),
                          lambda s: s["item"]), ",").alias("fragment")))
    grouped = (fragments.groupBy("group_type")
               .agg(F.sum("n").alias("item_count"),
                    F.array_join(F.transform(
                        F.sort_array(F.collect_list(F.struct("bucket", "fragment"))),
                        lambda s: s["fragment"]), ",").alias("body")))
    return grouped.select(
        F.concat(F.lit(topic_base + "/"), F.col("group_type")).alias("topic"),
        "group_type",
        F.col("item_count").cast("long").alias("item_count"),
        F.concat(F.lit("["), F.col("body"), F.lit("]")).alias("payload"))


def orphan_inspections(instruments: DataFrame, inspections: DataFrame) -> DataFrame:
    """Inspections whose instrument code is not in the register.

    The history is aggregated per code first (partial aggregation, so a hot
    code costs one row per map task), then anti-joined with the register keys.
    """
    per_code = inspections.groupBy("instrument_id").agg(
        F.count("*").alias("rows"),
        F.min("inspected_at").alias("first_at"),
        F.max("inspected_at").alias("last_at"))
    register_ids = instruments.select("instrument_id").distinct()
    return per_code.join(register_ids, on="instrument_id", how="left_anti")
