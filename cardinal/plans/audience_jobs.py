"""Scheduled runs of the weekly campaign and its review reports, as ``job(spark, root)``.

Jobs that write (the campaign itself, restarts, the weekly series) keep their ledgers and lists
under a fresh folder of the shared folder per run; the source header table is never modified.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardinal.plans import audience as A
from cardinal.plans import run_sheet
from cardinal.plans.campaign_results import first_purchase
from cardinal.session import materialize, new_run_dir
from cardinal.sources.params import as_int, as_timestamp, check_parameters
from cardinal.sources.tables import Tables

REQUIRED_PARAMS = ("WEEK", "MONTH", "as_of")


def params_from(values: Mapping[str, object]) -> A.AudienceParams:
    """Checked, typed parameters of a weekly run (fails before any scan if some are missing)."""
    check_parameters(values, REQUIRED_PARAMS)
    return A.AudienceParams(week=as_int(values["WEEK"]), month=as_int(values["MONTH"]),
                            as_of=as_timestamp(values["as_of"]))


def _week() -> A.AudienceParams:
    return params_from(run_sheet.CAMPAIGN_AUDIENCE)


def _segments(t: Tables, p: A.AudienceParams) -> DataFrame:
    return A.audience_segments(t["store_preference"], t["credit_cards"], p.week, p.month, p.card_status,
                               p.segment_labels)


def _audience(t: Tables, p: A.AudienceParams) -> DataFrame:
    return A.audience_consent(_segments(t, p), t["contact_consent"])


def _contactable(t: Tables, p: A.AudienceParams, audience: DataFrame | None = None) -> DataFrame:
    return A.audience_contactability(audience or _audience(t, p), t["contact_profile"], t["do_not_contact"],
                                     p.eligible_statuses, p.excluded_card_prefix)


def _header(t: Tables, p: A.AudienceParams):
    return A.campaign_header(t["campaign_headers"], p.as_of, None, p.business, p.name_prefix).first()


def _tracking(t: Tables, p: A.AudienceParams, audience: DataFrame | None = None) -> DataFrame:
    h = _header(t, p)
    return A.campaign_tracking(_contactable(t, p, audience), t["contact_profile"], t["do_not_contact"], h.month_key,
                               h.campaign_id, p.undefined_gender)


def _bases(t: Tables, p: A.AudienceParams) -> DataFrame:
    audience = materialize(_audience(t, p), "audience")
    return A.channel_bases(_tracking(t, p, audience), audience)


def run_audience_segments(spark: SparkSession, root: str) -> DataFrame:
    return _segments(Tables(spark, root), _week())


def run_audience_consent(spark: SparkSession, root: str) -> DataFrame:
    return _audience(Tables(spark, root), _week())


def run_campaign_header(spark: SparkSession, root: str) -> DataFrame:
    p = _week()
    return A.campaign_header(Tables(spark, root)["campaign_headers"], p.as_of, None, p.business, p.name_prefix)


def run_audience_contactability(spark: SparkSession, root: str) -> DataFrame:
    return _contactable(Tables(spark, root), _week())


def run_campaign_tracking(spark: SparkSession, root: str) -> DataFrame:
    return _tracking(Tables(spark, root), _week())


def run_suppression_audit(spark: SparkSession, root: str) -> DataFrame:
    t, p = Tables(spark, root), _week()
    h = _header(t, p)
    return A.suppression_audit(_contactable(t, p), t["contact_profile"], t["do_not_contact"], h.month_key,
                               h.campaign_id, p.undefined_gender)


def run_channel_bases(spark: SparkSession, root: str) -> DataFrame:
    return _bases(Tables(spark, root), _week())


def run_campaign_lists(spark: SparkSession, root: str) -> DataFrame:
    return A.campaign_lists(_bases(Tables(spark, root), _week()))


def run_customer_consent(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.customer_consent(t["contact_profile"], t["contact_consent"])


def run_dnc_matches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.dnc_matches(t["contact_profile"], t["do_not_contact"])


def run_contactable_base(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.contactable_base(t["contact_profile"], t["do_not_contact"])


def run_next_campaign_ids(spark: SparkSession, root: str) -> DataFrame:
    return A.next_campaign_ids(Tables(spark, root)["campaign_headers"])


def run_duplicate_campaign_registrations(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicate_campaign_registrations(Tables(spark, root)["campaign_headers"])


def run_audience_all_weeks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    segs = A.audience_segments(t["store_preference"], t["credit_cards"], None, None)
    return A.audience_consent(segs, t["contact_consent"])


def run_campaign_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Tracked customers of the new campaign, their control group and first purchase in its dates."""
    t, p = Tables(spark, root), _week()
    h = _header(t, p)
    tracking = A.campaign_tracking(_contactable(t, p), t["contact_profile"], t["do_not_contact"], h.month_key,
                                   h.campaign_id, p.undefined_gender)
    tracked = tracking.groupBy("customer_id").agg(F.max("control_group").alias("control_group"))
    first = first_purchase(t["card_movements"], int(h.start_day), int(h.end_day))
    return tracked.join(first, "customer_id", "left").select("customer_id", "control_group", "purchase_day", "amount")


def conversion_by_group(conversion: DataFrame) -> DataFrame:
    """Control group against contacted customers: how many bought during the campaign dates."""
    bought = F.col("purchase_day").isNotNull()
    return conversion.groupBy("control_group").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(bought).alias("buyers"),
        (F.count_if(bought) / F.count(F.lit(1))).alias("conversion_rate"),
        F.sum("amount").alias("first_purchase_amount"))


def run_campaign_conversion_by_group(spark: SparkSession, root: str) -> DataFrame:
    return conversion_by_group(run_campaign_conversion(spark, root))


def run_campaign_audience(spark: SparkSession, root: str, values: Mapping[str, object] | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """The weekly campaign end to end; returns the seven labelled lists.

    Appends the header and the tracking rows to the run's ledger, writes each list as CSV and
    keeps the manifest under ``out_dir``.
    """
    p = params_from(dict(run_sheet.CAMPAIGN_AUDIENCE if values is None else values))
    t = Tables(spark, root)
    out = out_dir or new_run_dir(spark, "campaign_audience")
    ledger = A.CampaignLedger(spark, t["campaign_headers"], f"{out}/ledger")
    run = A.run_campaign(t, p, ledger, lists_dir=f"{out}/lists")
    run.manifest.write.mode("overwrite").parquet(f"{out}/manifest")
    return run.lists.select(*A.LIST_COLUMNS)


def run_campaign_audience_restart(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """A run stops right after appending its header; the rerun reuses its campaign id.

    Returns the tracking ledger rows of that campaign after the rerun.
    """
    p = _week()
    t = Tables(spark, root)
    out = out_dir or new_run_dir(spark, "campaign_audience_restart")
    ledger = A.CampaignLedger(spark, t["campaign_headers"], f"{out}/ledger")
    first = A.run_campaign(t, p, ledger, stop_after_header=True)
    A.run_campaign(t, p, ledger, lists_dir=f"{out}/lists", campaign_id=first.header.campaign_id)
    return ledger.tracking(first.header.campaign_id)


def run_weekly_audience_series(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each Monday of the month in order; each run appends its header before the next starts.

    The consent, profile and do-not-contact tables are the same for every week, so the executors
    keep them between runs instead of reading them five times.
    """
    base = Tables(spark, root)
    kept = {name: base[name].persist(StorageLevel.MEMORY_AND_DISK)
            for name in ("contact_consent", "contact_profile", "do_not_contact")}
    t = base.with_tables(**kept)
    out = out_dir or new_run_dir(spark, "weekly_audience_series")
    ledger = A.CampaignLedger(spark, t["campaign_headers"], f"{out}/ledger")
    rows = []
    for week in run_sheet.MARCH_2025_MONDAYS:
        day = dt.datetime.strptime(str(week), "%Y%m%d").replace(hour=10)
        p = A.AudienceParams(week=week, month=int(day.strftime("%Y%m")), as_of=day)
        run = A.run_campaign(t, p, ledger, lists_dir=f"{out}/lists/week_key={week}")
        h = run.header
        rows.append((week, h.month_key, h.campaign_id, h.campaign_name, h.start_day, h.end_day))
    for df in kept.values():
        df.unpersist()
    return spark.createDataFrame(rows, "week_key int, month_key int, campaign_id string, campaign_name string, "
                                       "start_day string, end_day string")


CAMPAIGN_CONVERSION_BY_GROUP_SQL = f"""
WITH c AS ({A.CAMPAIGN_CONVERSION_SQL})
SELECT control_group, count(*) AS customers, count(*) FILTER (WHERE purchase_day IS NOT NULL) AS buyers,
       count(*) FILTER (WHERE purchase_day IS NOT NULL) / count(*) AS conversion_rate,
       sum(amount) AS first_purchase_amount
FROM c GROUP BY control_group
"""
