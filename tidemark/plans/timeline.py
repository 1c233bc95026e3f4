"""Jobs that relate changes by their time: dimension histories and lost changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ordering import POSITION_COLUMNS, newest_order
from tidemark.operators.changes import change_rows, valid_events
from tidemark.operators.timeline import look_up_over_time, newest_before, state_intervals
from tidemark.plans.common import load_changes, load_events
from tidemark.session import cut_lineage
from tidemark.sources.config import key_columns_of, load_specs

#: Lookup source -> (column of ``site`` with its code, column with its description).
SITE_LOOKUPS = {
    "store_fmt": ("STORE_FMT_CD", "FMT_DESC"),
    "sales_area": ("SALES_AREA_ID", "AREA_NM"),
    "site_status": ("SITE_STAT_CD", "STAT_DESC"),
}
SITE_KEY = ("SITE_TYP_CD", "SITE_NBR")


def site_dimension_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites with their format, area and status descriptions, for every interval in which these stay the same.

    A fact is joined to the attributes of its time with ``valid_from <= t`` and
    ``t < valid_to``.  Deleted sites have no interval while they are deleted.
    """
    codes = [code for code, _ in SITE_LOOKUPS.values()]
    wanted = {"site": ["SITE_NM", *codes]} | {source: [text] for source, (_, text) in SITE_LOOKUPS.items()}
    rows = load_changes(spark, base_dir, sources=list(wanted)).rows.where("op_ts IS NOT NULL")
    columns = F.create_map(*(x for s, c in wanted.items() for x in (F.lit(s), F.array(*map(F.lit, c)))))
    state = F.when(F.col("op_type") != "D", F.transform(columns[F.col("source_name")], lambda c: F.col("row")[c]))
    versions = rows.select("*", state.alias("state")).groupBy("source_name", "key", F.col("op_ts").alias("valid_from")).agg(
        F.max_by(F.struct("state"), newest_order()).alias("newest")
    )
    by_key = ["source_name", "key"]
    stays = cut_lineage(state_intervals(cut_lineage(versions.select(*by_key, "valid_from", "newest.state")), by_key))

    # Deleted sites stay in until the end, so that equal intervals around a gap aren't merged.
    sites = stays.where("source_name = 'site'").select(
        "key", "valid_from", "valid_to", F.col("state").isNotNull().alias("live"),
        *(F.col("state")[i].alias(c) for i, c in enumerate(wanted["site"])),
    )
    for source, (code, text) in SITE_LOOKUPS.items():
        history = stays.where(F.col("source_name") == source).select(
            F.col("key")[0].alias("code"), "valid_from", "valid_to", F.col("state")[0].alias(text)
        )
        sites = look_up_over_time(sites, code, history.where("code IS NOT NULL"), text)
    shown = F.when(F.col("live"), F.struct("SITE_NM", *(text for _, text in SITE_LOOKUPS.values())))
    merged = state_intervals(cut_lineage(sites.select("key", "valid_from", shown.alias("state"))), ["key"])
    return merged.where("state IS NOT NULL").select(
        *(F.col("key")[i].alias(c) for i, c in enumerate(SITE_KEY)), "valid_from", "valid_to", "state.*"
    )


def lost_change_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Updates and deletes whose before image contradicts the key's previous change row.

    Such an event shows that a change before it was lost or misplaced.  Of
    identical records of a source only the first counts.
    """
    specs = load_specs(spark, base_dir)
    events = load_events(spark, base_dir, keep_record=True).where("op_ts IS NOT NULL")
    valid = valid_events(events, specs)
    kept = [c for c in events.columns if c not in ("source_prefix", "record")]
    once = valid.groupBy("source_prefix", F.sha2("record", 256).alias("digest")).agg(
        F.min_by(F.struct(*kept), F.struct(*POSITION_COLUMNS)).alias("first")
    )
    once = cut_lineage(once.select("source_prefix", "first.*"))

    stretch = F.substring("op_ts", 1, 16).alias("stretch")
    by = ["source_name", "key"]
    rows = change_rows(once, specs).select(
        *by, newest_order().alias("at"), stretch, F.struct("op_type", "op_ts", "row").alias("found")
    )
    keys = key_columns_of(F.col("source_name"), specs)
    checked = valid_events(once, specs).where(F.col("op_type").isin("U", "D") & F.col("before").isNotNull()).where(
        F.forall(keys, lambda k: F.map_contains_key("before", k))
    )
    asks = checked.select(
        "source_name", F.transform(keys, lambda k: F.col("before")[k]).alias("key"), newest_order().alias("at"), stretch,
        F.struct(*POSITION_COLUMNS, "op_ts", "before").alias("ask"),
    )
    before, row = F.col("ask.before"), F.col("found.row")
    differing = F.filter(F.map_keys(before), lambda c: F.map_contains_key(row, c) & ~before[c].eqNullSafe(row[c]))
    compared = newest_before(asks, rows, by).where("found IS NOT NULL").select(
        "source_name", *(f"ask.{p}" for p in POSITION_COLUMNS), "key", "ask.op_ts", F.col("found.op_ts").alias("prev_op_ts"),
        (F.col("found.op_type") == "D").alias("after_delete"), F.array_sort(differing).alias("differing"),
    )
    return compared.where("after_delete OR size(differing) > 0")
