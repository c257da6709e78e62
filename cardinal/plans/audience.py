"""Weekly store-recommendation campaign: who may be contacted, on which channel, after consent
and do-not-contact rules; the campaign header and tracking ledger; the seven contact lists.

Steps, each a DataFrame function:

1. ``audience_segments``      loyalty customers of the week's model with an active card this month
2. ``audience_consent``       keep rows whose e-mail consent, looked up by document suffix, is yes
3. ``campaign_header``        next campaign id of the month and the one header row
4. ``audience_contactability``contact details, channel flags, rule-based control group
5. ``campaign_tracking``      26 tracking columns, distinct, cleared of do-not-contact customers
6. ``channel_bases``          distinct e-mail and SMS recipients with their recommendation
7. ``campaign_lists``         six e-mail lists by segment and store plus one SMS list, in one pass

Opt-out and data-use flags are carried into tracking for the record but never filter anyone.
The control group is a rule (customers with no usable channel or on a do-not-contact register),
not a random holdout.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardinal.functions.columns import add_days, code_in, code_is, is_blank, key_part, next_campaign_id
from cardinal.operators.relational import flag_matching, lookup_by_document, split_segments
from cardinal.operators.sinks import align_to, read_or_empty, write_table
from cardinal.session import materialize
from cardinal.sources.tables import SCHEMAS

# Segment labels by card use (uses_card 0 / 1).
SEGMENT_LABELS = {0: "STORE_NO_CARD", 1: "STORE_CARD"}
# Contact statuses whose profiles may receive the campaign.
ELIGIBLE_STATUSES = ("8. MAIN BASE SEND", "1. NO ACTIVE CARD", "4. MITIGATED / LINE <= 300")
# Card number prefix of the product excluded from the campaign.
EXCLUDED_CARD_PREFIX = "480199"
# Gender value blanked in tracking.
UNDEFINED_GENDER = "NOT DEFINED"
# Store formats that get an e-mail list each.
EMAIL_STORES = ("HYPERMARKET", "SUPERMARKET", "CASH AND CARRY")

TRACKING_COLUMNS = [
    "month_key", "campaign_id", "segment", "customer_id", "name", "card_state", "loyalty", "store_format",
    "monthly_spend", "age", "region", "province", "district", "gender", "credit_line", "risk_profile",
    "phone", "email", "blocklist_flag", "opt_out_flag", "control_group", "send_email", "send_sms",
    "no_data_use_flag", "send_social", "send_call",
]
TRACKING_SCHEMA = T.StructType([
    T.StructField(c, {"month_key": T.IntegerType(), "age": T.IntegerType(), "credit_line": T.DecimalType(12, 2),
                      "blocklist_flag": T.IntegerType(), "opt_out_flag": T.IntegerType(),
                      "control_group": T.IntegerType(), "send_email": T.IntegerType(), "send_sms": T.IntegerType(),
                      "no_data_use_flag": T.IntegerType(), "send_social": T.IntegerType(),
                      "send_call": T.IntegerType()}.get(c, T.StringType()), True)
    for c in TRACKING_COLUMNS
])
HEADER_SCHEMA = SCHEMAS["campaign_headers"]
LIST_COLUMNS = ["label", "email", "phone", "name", "segment", "recommendation"]


@dataclass(frozen=True)
class AudienceParams:
    week: int
    month: int
    as_of: dt.datetime
    card_status: str = "ACTIVE"
    segment_labels: Mapping[int, str] = field(default_factory=lambda: dict(SEGMENT_LABELS))
    eligible_statuses: Sequence[str] = ELIGIBLE_STATUSES
    excluded_card_prefix: str = EXCLUDED_CARD_PREFIX
    undefined_gender: str = UNDEFINED_GENDER
    email_stores: Sequence[str] = EMAIL_STORES
    business: str = "RTL"
    name_prefix: str = "STORE_RECOMMEND_"


# ----------------------------------------------------------------------------------------------
# 1-2. Audience

def audience_segments(prefs: DataFrame, cards: DataFrame, week: int | None, month: int | None,
                      card_status: str = "ACTIVE", labels: Mapping[int, str] | None = None) -> DataFrame:
    """Loyalty customers of the week's preferences joined to the month's active cards.

    ``week=None`` takes every week and joins each to the cards of its Monday's month (adds ``week_key``).
    Two cards or two preference rows give several rows.
    """
    labels = dict(labels or SEGMENT_LABELS)
    seg = None
    for flag, name in labels.items():
        seg = (F.when(F.col("uses_card") == flag, F.lit(name)) if seg is None
               else seg.when(F.col("uses_card") == flag, F.lit(name)))
    p = prefs.where(F.col("has_loyalty") == 1).withColumn("segment", seg).where(F.col("segment").isNotNull())
    c = cards.where(code_is("card_status", card_status))
    if week is not None:
        p = p.where(F.col("week_key") == week)
        c = c.where(F.col("month_key") == month)
        joined = p.select("segment", "customer_id", "recommendation").join(c.select("customer_id"), "customer_id")
        return joined.select("segment", "customer_id", "recommendation")
    p = p.withColumn("month_key", F.floor(F.col("week_key") / 100).cast("int"))
    joined = p.select("week_key", "month_key", "segment", "customer_id", "recommendation").join(
        c.select("customer_id", "month_key"), ["customer_id", "month_key"])
    return joined.select("week_key", "segment", "customer_id", "recommendation")


def consent_lookup(df: DataFrame, consent: DataFrame, id_col: str = "customer_id", matched_as: str | None = None) -> DataFrame:
    """Add ``consented``: whether the flag of the customer's document says ``y`` (case, trailing spaces ignored).

    Type-1 documents match the id's last 8 characters, type-2 documents the last 9, and these count where both match. Of
    several flags for one document any other than ``y`` wins.
    """
    says_yes = F.coalesce(code_is("consent_flag", "y"), F.lit(False))
    looked = lookup_by_document(df, consent, id_col, [(1, 8), (2, 9)], says_yes, "consented", matched_as)
    return looked.withColumn("consented", F.coalesce("consented", F.lit(False)))


def audience_consent(segments: DataFrame, consent: DataFrame) -> DataFrame:
    """Keep segmented rows of customers who consent."""
    return consent_lookup(segments, consent).where("consented").select(*segments.columns)


def customer_consent(profile: DataFrame, consent: DataFrame) -> DataFrame:
    """E-mail consent of every profiled customer, looked up as the campaign does."""
    ids = profile.select("customer_id").distinct()
    return consent_lookup(ids, consent, matched_as="matched").select("customer_id", "matched", "consented")


# ----------------------------------------------------------------------------------------------
# 3. Header

def campaign_header(headers: DataFrame, as_of: dt.datetime, campaign_id: str | None = None,
                    business: str = "RTL", name_prefix: str = "STORE_RECOMMEND_") -> DataFrame:
    """The one header row of a new run.

    Month is the run day's month; the id follows the greatest id of that month in ``headers``
    (``001`` if none; the job fails past ``999``) unless ``campaign_id`` is given, as on a rerun.
    Start and end days are the run day plus one and sixteen calendar days.
    """
    spark = headers.sparkSession
    run_day = int(as_of.strftime("%Y%m%d"))
    month = run_day // 100
    if campaign_id is None:
        agg = headers.where((F.col("month_key") == month) & F.col("campaign_id").isNotNull()).agg(
            F.max("campaign_id").alias("_max"))
        id_col = next_campaign_id(F.col("_max"), F.lit(month))
    else:
        agg = spark.range(1)
        id_col = F.lit(campaign_id)
    return agg.select(
        F.lit(month).cast("int").alias("month_key"),
        id_col.cast("string").alias("campaign_id"),
        F.lit(business).alias("business"),
        F.lit(f"{name_prefix}{run_day}").alias("campaign_name"),
        add_days(F.lit(run_day), 1).cast("string").alias("start_day"),
        add_days(F.lit(run_day), 16).cast("string").alias("end_day"),
        F.lit("").alias("objective"),
        F.lit(1).alias("is_open"),
        F.lit(0).alias("is_specific_group"),
        F.lit("").alias("mechanic"),
        F.lit("").alias("incentive"),
        F.lit(as_of).cast("timestamp_ntz").alias("updated_at"),
    )


def next_campaign_ids(headers: DataFrame) -> DataFrame:
    """The id the next run would take in each month of the ledger (null once 999 is used)."""
    per_month = headers.groupBy("month_key").agg(F.max("campaign_id").alias("_max"))
    return per_month.select("month_key", next_campaign_id("_max", "month_key", on_overflow="null")
                            .alias("next_campaign_id"))


def duplicate_campaign_registrations(headers: DataFrame) -> DataFrame:
    """Every row of a campaign registered more than once (same month, business, name and dates),
    numbered by registration time: copy 1 is the original.

    The header ledger holds tens of rows per month, so a window per campaign is bounded.
    """
    from pyspark.sql import Window

    keys = ["month_key", "business", "campaign_name", "start_day", "end_day"]
    # Window partitioning puts null keys in one group: null equals null here.
    w = Window.partitionBy(*keys)
    numbered = headers.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn(
        "copy", F.row_number().over(w.orderBy(F.col("updated_at").asc_nulls_first(),
                                              F.col("campaign_id").asc_nulls_first())))
    return numbered.where(F.col("_n") >= 2).select("month_key", "campaign_id", "campaign_name", "updated_at",
                                                   F.col("copy").cast("int"))


# ----------------------------------------------------------------------------------------------
# 4. Contactability

def eligible_condition(statuses: Sequence[str] = ELIGIBLE_STATUSES,
                       excluded_prefix: str = EXCLUDED_CARD_PREFIX) -> F.Column:
    """Profile may receive the campaign: an eligible status and a card outside the excluded product."""
    return (F.coalesce(code_in("contact_status", statuses), F.lit(False))
            & F.col("card_number").isNotNull()
            & ~F.col("card_number").startswith(excluded_prefix))


def apply_contact_rules(df: DataFrame, dnc: DataFrame) -> DataFrame:
    """Channel and control-group rules, in order, over blank-defaulted contacts and 0/1 flags:

    no e-mail clears the e-mail flag; no phone clears the SMS flag; both clear means control
    group; a do-not-contact document ending in the id's last 8 characters means control group;
    the control group gets no channel at all.
    """
    ruled = df.withColumns({
        "email_flag": F.when(is_blank("email"), F.lit(0)).otherwise(F.col("email_flag")),
        "sms_flag": F.when(is_blank("phone"), F.lit(0)).otherwise(F.col("sms_flag")),
    }).withColumn(
        "control_group", F.when((F.col("email_flag") == 0) & (F.col("sms_flag") == 0), F.lit(1)).otherwise(F.lit(0))
    )
    ruled = flag_matching(ruled, key_part("customer_id", 8), dnc, key_part("doc_number", 8), "control_group", 1)
    control = F.col("control_group") == 1
    return ruled.withColumns({
        "email_flag": F.when(control, F.lit(0)).otherwise(F.col("email_flag")),
        "sms_flag": F.when(control, F.lit(0)).otherwise(F.col("sms_flag")),
        "social_flag": F.when(control, F.lit(0)).otherwise(F.col("social_flag")),
    })


def _contact_defaults() -> dict[str, F.Column]:
    return {
        "email": F.coalesce(F.col("email"), F.lit("")),
        "phone": F.coalesce(F.col("phone"), F.lit("")),
        "name": F.coalesce(F.col("name"), F.lit("")),
        "email_flag": F.coalesce(F.col("email_flag"), F.lit(0)),
        "sms_flag": F.coalesce(F.col("sms_flag"), F.lit(0)),
        "social_flag": F.coalesce(F.col("social_flag"), F.lit(0)),
    }


def audience_contactability(audience: DataFrame, profile: DataFrame, dnc: DataFrame,
                            statuses: Sequence[str] = ELIGIBLE_STATUSES,
                            excluded_prefix: str = EXCLUDED_CARD_PREFIX) -> DataFrame:
    """Audience rows with contact details, channel flags and control group.

    Left join to eligible profiles only (several eligible profiles give several rows).
    """
    eligible = profile.where(eligible_condition(statuses, excluded_prefix)).select(
        "customer_id", "email", "phone", "name", "email_flag", "sms_flag", "social_flag")
    joined = audience.select("segment", "customer_id").join(eligible, "customer_id", "left")
    ruled = apply_contact_rules(joined.withColumns(_contact_defaults()), dnc)
    return ruled.select("segment", "customer_id", "email", "phone", "name", "email_flag", "sms_flag",
                        "social_flag", "control_group")


def contactable_base(profile: DataFrame, dnc: DataFrame, statuses: Sequence[str] = ELIGIBLE_STATUSES,
                     excluded_prefix: str = EXCLUDED_CARD_PREFIX) -> DataFrame:
    """Channel flags and control group of every profile row, independent of any audience.

    An ineligible row is treated as no profile: blank contacts and zero flags.
    """
    elig = F.coalesce(eligible_condition(statuses, excluded_prefix), F.lit(False))
    base = profile.select(
        "customer_id", elig.cast("int").alias("eligible"),
        *[F.when(elig, F.col(c)).alias(c) for c in ("email", "phone", "name", "email_flag", "sms_flag", "social_flag")],
    )
    ruled = apply_contact_rules(base.withColumns(_contact_defaults()), dnc)
    return ruled.select("customer_id", "eligible", "email_flag", "sms_flag", "social_flag", "control_group")


def dnc_keys(dnc: DataFrame) -> DataFrame:
    """Each 8-character id ending on a do-not-contact register once, with the rules that reach it:
    ``by_doc`` for the end of a document number, ``by_alt`` for an alternate value."""
    keys = F.array(F.struct(key_part("doc_number", 8).alias("dnc_key"), F.lit(True).alias("doc")),
                   F.struct(F.col("alt_value").alias("dnc_key"), F.lit(False).alias("doc")))
    return dnc.select(F.inline(keys)).where(F.col("dnc_key").isNotNull()).groupBy("dnc_key").agg(
        F.bool_or("doc").alias("by_doc"), F.bool_or(~F.col("doc")).alias("by_alt"))


def dnc_matches(profile: DataFrame, dnc: DataFrame) -> DataFrame:
    """Profiled customers reached by a do-not-contact register: by document suffix or alternate value."""
    ids = profile.select("customer_id").distinct()
    return ids.join(dnc_keys(dnc), key_part("customer_id", 8) == F.col("dnc_key")).select("customer_id", "by_doc", "by_alt")


# ----------------------------------------------------------------------------------------------
# 5. Tracking

def tracking_rows(contactable: DataFrame, profile: DataFrame, month_key: int, campaign_id: str,
                  undefined_gender: str = UNDEFINED_GENDER) -> DataFrame:
    """Contactable rows with demographics from every profile row, made distinct, before suppression.

    Both sides lose their copies before the join: the result is made distinct anyway, and a
    customer with many equal profile rows must not multiply rows inside the join.
    """
    p = profile.select(
        "customer_id", F.col("card_state").alias("_card_state"), F.col("loyalty").alias("_loyalty"),
        F.col("store_format").alias("_store_format"), F.col("age").alias("_age"), F.col("region").alias("_region"),
        F.col("province").alias("_province"), F.col("district").alias("_district"), F.col("gender").alias("_gender"),
        F.col("credit_line").alias("_credit_line"), F.col("blocklist_flag").alias("_blocklist_flag"),
        F.col("opt_out_flag").alias("_opt_out_flag"), F.col("no_data_use_flag").alias("_no_data_use_flag"),
    ).distinct()
    j = contactable.distinct().join(p, "customer_id", "left")

    def text(c: str) -> F.Column:
        return F.coalesce(F.col(f"_{c}"), F.lit("")).alias(c)

    rows = j.select(
        F.lit(month_key).cast("int").alias("month_key"), F.lit(campaign_id).alias("campaign_id"),
        "segment", "customer_id", "name", text("card_state"), text("loyalty"), text("store_format"),
        F.lit("0").alias("monthly_spend"), F.coalesce(F.col("_age"), F.lit(0)).alias("age"),
        text("region"), text("province"), text("district"), text("gender"),
        F.coalesce(F.col("_credit_line"), F.lit(0).cast("decimal(12,2)")).alias("credit_line"),
        F.lit("").alias("risk_profile"), "phone", "email",
        F.coalesce(F.col("_blocklist_flag"), F.lit(0)).alias("blocklist_flag"),
        F.coalesce(F.col("_opt_out_flag"), F.lit(0)).alias("opt_out_flag"),
        "control_group", F.col("email_flag").alias("send_email"), F.col("sms_flag").alias("send_sms"),
        F.col("_no_data_use_flag").alias("no_data_use_flag"), F.col("social_flag").alias("send_social"),
        F.lit(0).alias("send_call"),
    ).distinct()
    return rows.withColumn("gender", F.when(code_is("gender", undefined_gender), F.lit("")).otherwise(F.col("gender")))


def suppress_dnc(df: DataFrame, dnc: DataFrame) -> DataFrame:
    """Remove rows whose id's last 8 characters equal a register's document suffix or alternate value."""
    return df.join(dnc_keys(dnc), key_part("customer_id", 8) == F.col("dnc_key"), "left_anti")


def campaign_tracking(contactable: DataFrame, profile: DataFrame, dnc: DataFrame, month_key: int,
                      campaign_id: str, undefined_gender: str = UNDEFINED_GENDER) -> DataFrame:
    """The 26 tracking columns, distinct and cleared of do-not-contact customers."""
    rows = tracking_rows(contactable, profile, month_key, campaign_id, undefined_gender)
    return suppress_dnc(rows, dnc).select(*TRACKING_COLUMNS)


def suppression_audit(contactable: DataFrame, profile: DataFrame, dnc: DataFrame, month_key: int,
                      campaign_id: str, undefined_gender: str = UNDEFINED_GENDER) -> DataFrame:
    """Customers the do-not-contact deletion removes from tracking, one row for each removed row, with the
    rule that removed it: ``doc_suffix`` if a register's document number matches, else ``alt_value``."""
    rows = tracking_rows(contactable, profile, month_key, campaign_id, undefined_gender)
    rule = F.when(F.col("by_doc"), "doc_suffix").otherwise("alt_value")
    return rows.join(dnc_keys(dnc), key_part("customer_id", 8) == F.col("dnc_key")).select(
        "customer_id", "segment", "control_group", rule.alias("rule"))


# ----------------------------------------------------------------------------------------------
# 6-7. Channel bases and lists

def channel_bases(tracking: DataFrame, audience: DataFrame) -> DataFrame:
    """Distinct recipients per channel: non-control tracking rows with the channel flag set,
    joined to the audience on customer only (every segment and recommendation pairing)."""
    t = tracking.where(F.col("control_group") == 0)
    channels = F.array(
        F.when(F.col("send_email") == 1, F.struct(F.lit("email").alias("channel"), F.col("email").alias("contact"))),
        F.when(F.col("send_sms") == 1, F.struct(F.lit("sms").alias("channel"), F.col("phone").alias("contact"))),
    )
    per_channel = t.select(F.explode(F.filter(channels, lambda x: x.isNotNull())).alias("_c"),
                           "name", "segment", "customer_id").select("_c.channel", "_c.contact", "name", "segment",
                                                                     "customer_id")
    # Copies on either side cannot change a distinct result; drop them before the join.
    rec = audience.select("customer_id", "recommendation").distinct()
    return per_channel.distinct().join(rec, "customer_id").select(
        "channel", "contact", "name", "segment", "customer_id", "recommendation").distinct()


def list_label(segment: str, store: str) -> str:
    return f"EMAIL_{segment}_{store}".replace(" ", "_")


def list_labels(segments: Sequence[str] = ("STORE_CARD", "STORE_NO_CARD"),
                stores: Sequence[str] = EMAIL_STORES) -> list[str]:
    return [list_label(s, r) for s in segments for r in stores] + ["SMS_ALL"]


def list_columns(label: str) -> tuple[str, ...]:
    """The columns of a list in its files."""
    return ("phone", "name", "segment", "recommendation") if label == "SMS_ALL" else ("email", "name")


def campaign_lists(bases: DataFrame, segments: Sequence[str] = ("STORE_CARD", "STORE_NO_CARD"),
                   stores: Sequence[str] = EMAIL_STORES) -> DataFrame:
    """Six e-mail lists (segment x store) and one SMS list, labelled, from one pass over the bases.

    No further distinct: two customers sharing e-mail and name give two equal rows.
    """
    email = F.col("channel") == "email"
    rules = [(list_label(s, r), email & (F.col("segment") == s) & F.coalesce(code_is("recommendation", r), F.lit(False)))
             for s in segments for r in stores]
    rules.append(("SMS_ALL", F.col("channel") == "sms"))
    split = split_segments(bases, rules)
    sms = F.col("label") == "SMS_ALL"
    return split.select(
        "label",
        F.when(~sms, F.col("contact")).alias("email"),
        F.when(sms, F.col("contact")).alias("phone"),
        "name",
        F.when(sms, F.col("segment")).alias("segment"),
        F.when(sms, F.col("recommendation")).alias("recommendation"),
    )


# ----------------------------------------------------------------------------------------------
# Ledger and the end-to-end run

class CampaignLedger:
    """Campaign header and tracking ledgers.

    Headers are the source header table plus rows appended under ``folder/headers``. Tracking rows
    live under ``folder/tracking``, one partition per campaign id, so storing a campaign's rows again
    replaces them instead of adding a second copy.
    """

    def __init__(self, spark: SparkSession, base_headers: DataFrame, folder: str):
        self.spark = spark
        self.base_headers = base_headers
        self.folder = folder.rstrip("/")

    @property
    def headers_path(self) -> str:
        return f"{self.folder}/headers"

    @property
    def tracking_path(self) -> str:
        return f"{self.folder}/tracking"

    def headers(self) -> DataFrame:
        appended = read_or_empty(self.spark, self.headers_path, HEADER_SCHEMA)
        return align_to(self.base_headers, HEADER_SCHEMA).unionByName(appended)

    def has_header(self, campaign_id: str) -> bool:
        return self.headers().where(F.col("campaign_id") == campaign_id).limit(1).count() > 0

    def append_header(self, header: DataFrame, campaign_id: str) -> bool:
        """Append the header unless its campaign id is already registered. Returns True if appended."""
        if self.has_header(campaign_id):
            return False
        header.coalesce(1).write.mode("append").parquet(self.headers_path)
        return True

    def store_tracking(self, tracking: DataFrame) -> int:
        """Write (or rewrite) the campaign's tracking partition."""
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        return write_table(tracking, self.tracking_path, mode="overwrite", partition_by=["campaign_id"])

    def tracking(self, campaign_id: str | None = None) -> DataFrame:
        t = read_or_empty(self.spark, self.tracking_path, TRACKING_SCHEMA)
        if campaign_id is not None:
            t = t.where(F.col("campaign_id") == campaign_id)
        return t.select(*TRACKING_COLUMNS)


@dataclass
class CampaignRun:
    header: Row
    tracking: DataFrame | None = None
    lists: DataFrame | None = None
    manifest: DataFrame | None = None
    audience: DataFrame | None = None


def run_campaign(tables: Mapping[str, DataFrame], p: AudienceParams, ledger: CampaignLedger,
                 lists_dir: str | None = None, campaign_id: str | None = None,
                 stop_after_header: bool = False) -> CampaignRun:
    """The weekly campaign end to end.

    The header is frozen by value (its one row is taken before anything is appended), so the id
    cannot move when the ledger grows. A rerun passes the allocated ``campaign_id``: its header is
    not registered again and its tracking partition is replaced, never duplicated. The audience
    and the lists, each read several times, are written to the shared folder.
    """
    spark = ledger.spark
    header = campaign_header(ledger.headers(), p.as_of, campaign_id, p.business, p.name_prefix).first()
    header_df = spark.createDataFrame([tuple(header)], HEADER_SCHEMA)
    ledger.append_header(header_df, header.campaign_id)
    run = CampaignRun(header=header)
    if stop_after_header:
        return run
    segments = audience_segments(tables["store_preference"], tables["credit_cards"], p.week, p.month,
                                 p.card_status, p.segment_labels)
    audience = materialize(audience_consent(segments, tables["contact_consent"]), "audience")
    contactable = audience_contactability(audience, tables["contact_profile"], tables["do_not_contact"],
                                          p.eligible_statuses, p.excluded_card_prefix)
    tracking = campaign_tracking(contactable, tables["contact_profile"], tables["do_not_contact"],
                                 header.month_key, header.campaign_id, p.undefined_gender)
    ledger.store_tracking(tracking)
    stored = ledger.tracking(header.campaign_id)
    labels = list(p.segment_labels.values())
    segs = [s for s in ("STORE_CARD", "STORE_NO_CARD") if s in labels] or labels
    lists = materialize(campaign_lists(channel_bases(stored, audience), segs, p.email_stores), "lists")
    run.tracking, run.lists, run.audience = stored, lists, audience
    if lists_dir is not None:
        from cardinal.operators.export import export_lists
        run.manifest = export_lists(lists, lists_dir, {label: list_columns(label) for label in list_labels(segs, p.email_stores)})
    return run


# ----------------------------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), for the week of 2025-03-03 run; the tests compare the plans with it.

AUDIENCE_SEGMENTS_SQL = """
SELECT CASE p.uses_card WHEN 0 THEN 'STORE_NO_CARD' ELSE 'STORE_CARD' END AS segment,
       p.customer_id, p.recommendation
FROM store_preference p JOIN credit_cards c ON p.customer_id = c.customer_id
WHERE p.week_key = 20250303 AND p.has_loyalty = 1 AND p.uses_card IN (0, 1)
  AND c.month_key = 202503 AND lower(rtrim(c.card_status)) = 'active'
"""

CONSENT_BY_DOCUMENT_SQL = """
SELECT doc_type, doc_number,
       min(CASE WHEN lower(rtrim(consent_flag)) = 'y' THEN 1 ELSE 0 END) AS all_y
FROM contact_consent WHERE doc_type IN (1, 2) GROUP BY doc_type, doc_number
"""

AUDIENCE_CONSENT_SQL = f"""
WITH seg AS ({AUDIENCE_SEGMENTS_SQL}), agg AS ({CONSENT_BY_DOCUMENT_SQL})
SELECT s.segment, s.customer_id, s.recommendation FROM seg s
LEFT JOIN agg a1 ON a1.doc_type = 1 AND a1.doc_number = right(s.customer_id, 8)
LEFT JOIN agg a2 ON a2.doc_type = 2 AND a2.doc_number = right(s.customer_id, 9)
WHERE coalesce(a2.all_y, a1.all_y) = 1
"""

CAMPAIGN_HEADER_SQL = """
SELECT CAST(202503 AS INTEGER) AS month_key,
  'CM2503' || lpad(CAST(coalesce(CAST(right(max(campaign_id), 3) AS INTEGER), 0) + 1 AS VARCHAR), 3, '0')
    AS campaign_id,
  'RTL' AS business, 'STORE_RECOMMEND_20250303' AS campaign_name, '20250304' AS start_day,
  '20250319' AS end_day, '' AS objective, 1 AS is_open, 0 AS is_specific_group, '' AS mechanic,
  '' AS incentive, TIMESTAMP '2025-03-03 10:00:00' AS updated_at
FROM campaign_headers WHERE month_key = 202503 AND campaign_id IS NOT NULL
"""

DNC_DOC_SUFFIXES_SQL = "SELECT right(doc_number, 8) FROM do_not_contact WHERE doc_number IS NOT NULL"

AUDIENCE_CONTACTABILITY_SQL = f"""
WITH aud AS ({AUDIENCE_CONSENT_SQL}), prof AS (
  SELECT customer_id, email, phone, name, email_flag, sms_flag, social_flag FROM contact_profile
  WHERE lower(rtrim(contact_status)) IN ('8. main base send', '1. no active card', '4. mitigated / line <= 300')
    AND card_number IS NOT NULL AND NOT starts_with(card_number, '480199')
), j AS (
  SELECT a.segment, a.customer_id, coalesce(p.email, '') AS email, coalesce(p.phone, '') AS phone,
         coalesce(p.name, '') AS name, coalesce(p.email_flag, 0) AS ef, coalesce(p.sms_flag, 0) AS sf,
         coalesce(p.social_flag, 0) AS so
  FROM aud a LEFT JOIN prof p ON a.customer_id = p.customer_id
), r1 AS (
  SELECT *, CASE WHEN trim(email) = '' THEN 0 ELSE ef END AS ef2,
            CASE WHEN trim(phone) = '' THEN 0 ELSE sf END AS sf2 FROM j
), r2 AS (
  SELECT *, CASE WHEN (ef2 = 0 AND sf2 = 0) OR right(customer_id, 8) IN ({DNC_DOC_SUFFIXES_SQL})
                 THEN 1 ELSE 0 END AS cg FROM r1
)
SELECT segment, customer_id, email, phone, name,
       CASE WHEN cg = 1 THEN 0 ELSE ef2 END AS email_flag, CASE WHEN cg = 1 THEN 0 ELSE sf2 END AS sms_flag,
       CASE WHEN cg = 1 THEN 0 ELSE so END AS social_flag, cg AS control_group
FROM r2
"""

TRACKING_ROWS_SQL = f"""
WITH c AS ({AUDIENCE_CONTACTABILITY_SQL}), h AS ({CAMPAIGN_HEADER_SQL}), t AS (
  SELECT DISTINCT h.month_key, h.campaign_id, c.segment, c.customer_id, c.name,
    coalesce(p.card_state, '') AS card_state, coalesce(p.loyalty, '') AS loyalty,
    coalesce(p.store_format, '') AS store_format, '0' AS monthly_spend, coalesce(p.age, 0) AS age,
    coalesce(p.region, '') AS region, coalesce(p.province, '') AS province,
    coalesce(p.district, '') AS district, coalesce(p.gender, '') AS gender,
    CAST(coalesce(p.credit_line, 0) AS DECIMAL(12,2)) AS credit_line, '' AS risk_profile, c.phone, c.email,
    coalesce(p.blocklist_flag, 0) AS blocklist_flag, coalesce(p.opt_out_flag, 0) AS opt_out_flag,
    c.control_group, c.email_flag AS send_email, c.sms_flag AS send_sms, p.no_data_use_flag,
    c.social_flag AS send_social, 0 AS send_call
  FROM c LEFT JOIN contact_profile p ON c.customer_id = p.customer_id CROSS JOIN h
)
SELECT month_key, campaign_id, segment, customer_id, name, card_state, loyalty, store_format, monthly_spend,
  age, region, province, district,
  CASE WHEN lower(rtrim(gender)) = 'not defined' THEN '' ELSE gender END AS gender,
  credit_line, risk_profile, phone, email, blocklist_flag, opt_out_flag, control_group, send_email, send_sms,
  no_data_use_flag, send_social, send_call
FROM t
"""

CAMPAIGN_TRACKING_SQL = f"""
SELECT * FROM ({TRACKING_ROWS_SQL})
WHERE right(customer_id, 8) NOT IN ({DNC_DOC_SUFFIXES_SQL})
  AND right(customer_id, 8) NOT IN (SELECT alt_value FROM do_not_contact WHERE alt_value IS NOT NULL)
"""

SUPPRESSION_AUDIT_SQL = f"""
WITH r AS (
  SELECT *, right(customer_id, 8) IN ({DNC_DOC_SUFFIXES_SQL}) AS d,
         right(customer_id, 8) IN (SELECT alt_value FROM do_not_contact WHERE alt_value IS NOT NULL) AS a
  FROM ({TRACKING_ROWS_SQL}))
SELECT customer_id, segment, control_group, CASE WHEN d THEN 'doc_suffix' ELSE 'alt_value' END AS rule
FROM r WHERE d OR a
"""

CHANNEL_BASES_SQL = f"""
WITH t AS ({CAMPAIGN_TRACKING_SQL}), a AS ({AUDIENCE_CONSENT_SQL})
SELECT DISTINCT 'email' AS channel, t.email AS contact, t.name, t.segment, t.customer_id, a.recommendation
FROM t JOIN a ON t.customer_id = a.customer_id WHERE t.control_group = 0 AND t.send_email = 1
UNION ALL
SELECT DISTINCT 'sms' AS channel, t.phone AS contact, t.name, t.segment, t.customer_id, a.recommendation
FROM t JOIN a ON t.customer_id = a.customer_id WHERE t.control_group = 0 AND t.send_sms = 1
"""

CAMPAIGN_LISTS_SQL = f"""
WITH b AS ({CHANNEL_BASES_SQL})
SELECT 'EMAIL_' || segment || '_' || replace(upper(rtrim(recommendation)), ' ', '_') AS label,
       contact AS email, CAST(NULL AS VARCHAR) AS phone, name, CAST(NULL AS VARCHAR) AS segment,
       CAST(NULL AS VARCHAR) AS recommendation
FROM b WHERE channel = 'email' AND segment IN ('STORE_CARD', 'STORE_NO_CARD')
  AND lower(rtrim(recommendation)) IN ('hypermarket', 'supermarket', 'cash and carry')
UNION ALL
SELECT 'SMS_ALL', NULL, contact, name, segment, recommendation FROM b WHERE channel = 'sms'
"""

CUSTOMER_CONSENT_SQL = f"""
WITH ids AS (SELECT DISTINCT customer_id FROM contact_profile), agg AS ({CONSENT_BY_DOCUMENT_SQL})
SELECT i.customer_id, (a1.all_y IS NOT NULL OR a2.all_y IS NOT NULL) AS matched,
       coalesce(coalesce(a2.all_y, a1.all_y) = 1, false) AS consented
FROM ids i
LEFT JOIN agg a1 ON a1.doc_type = 1 AND a1.doc_number = right(i.customer_id, 8)
LEFT JOIN agg a2 ON a2.doc_type = 2 AND a2.doc_number = right(i.customer_id, 9)
"""

DNC_MATCHES_SQL = f"""
WITH ids AS (SELECT DISTINCT customer_id FROM contact_profile), m AS (
  SELECT customer_id, right(customer_id, 8) IN ({DNC_DOC_SUFFIXES_SQL}) AS by_doc,
         right(customer_id, 8) IN (SELECT alt_value FROM do_not_contact WHERE alt_value IS NOT NULL) AS by_alt
  FROM ids)
SELECT customer_id, by_doc, by_alt FROM m WHERE by_doc OR by_alt
"""

CONTACTABLE_BASE_SQL = f"""
WITH e AS (
  SELECT customer_id, CASE WHEN lower(rtrim(contact_status)) IN ('8. main base send', '1. no active card',
      '4. mitigated / line <= 300') AND card_number IS NOT NULL AND NOT starts_with(card_number, '480199')
      THEN 1 ELSE 0 END AS eligible, email, phone, email_flag, sms_flag, social_flag
  FROM contact_profile
), j AS (
  SELECT customer_id, eligible,
    CASE WHEN eligible = 1 THEN coalesce(email, '') ELSE '' END AS email,
    CASE WHEN eligible = 1 THEN coalesce(phone, '') ELSE '' END AS phone,
    CASE WHEN eligible = 1 THEN coalesce(email_flag, 0) ELSE 0 END AS ef,
    CASE WHEN eligible = 1 THEN coalesce(sms_flag, 0) ELSE 0 END AS sf,
    CASE WHEN eligible = 1 THEN coalesce(social_flag, 0) ELSE 0 END AS so
  FROM e
), r1 AS (
  SELECT *, CASE WHEN trim(email) = '' THEN 0 ELSE ef END AS ef2,
            CASE WHEN trim(phone) = '' THEN 0 ELSE sf END AS sf2 FROM j
), r2 AS (
  SELECT *, CASE WHEN (ef2 = 0 AND sf2 = 0) OR right(customer_id, 8) IN ({DNC_DOC_SUFFIXES_SQL})
                 THEN 1 ELSE 0 END AS cg FROM r1
)
SELECT customer_id, eligible, CASE WHEN cg = 1 THEN 0 ELSE ef2 END AS email_flag,
       CASE WHEN cg = 1 THEN 0 ELSE sf2 END AS sms_flag, CASE WHEN cg = 1 THEN 0 ELSE so END AS social_flag,
       cg AS control_group
FROM r2
"""

NEXT_CAMPAIGN_IDS_SQL = """
SELECT month_key, CASE WHEN n > 999 THEN NULL
  ELSE 'CM' || right(CAST(month_key AS VARCHAR), 4) || lpad(CAST(n AS VARCHAR), 3, '0') END AS next_campaign_id
FROM (SELECT month_key, coalesce(CAST(right(max(campaign_id), 3) AS INTEGER), 0) + 1 AS n
      FROM campaign_headers GROUP BY month_key)
"""

DUPLICATE_CAMPAIGN_REGISTRATIONS_SQL = """
SELECT month_key, campaign_id, campaign_name, updated_at, CAST(copy AS INTEGER) AS copy FROM (
  SELECT *, count(*) OVER g AS n,
         row_number() OVER (g ORDER BY updated_at NULLS FIRST, campaign_id NULLS FIRST) AS copy
  FROM campaign_headers
  WINDOW g AS (PARTITION BY month_key, business, campaign_name, start_day, end_day)
) WHERE n >= 2
"""

AUDIENCE_ALL_WEEKS_SQL = f"""
WITH seg AS (
  SELECT p.week_key, CASE p.uses_card WHEN 0 THEN 'STORE_NO_CARD' ELSE 'STORE_CARD' END AS segment,
         p.customer_id, p.recommendation
  FROM store_preference p JOIN credit_cards c
    ON p.customer_id = c.customer_id AND c.month_key = p.week_key // 100
  WHERE p.has_loyalty = 1 AND p.uses_card IN (0, 1) AND lower(rtrim(c.card_status)) = 'active'
), agg AS ({CONSENT_BY_DOCUMENT_SQL})
SELECT s.week_key, s.segment, s.customer_id, s.recommendation FROM seg s
LEFT JOIN agg a1 ON a1.doc_type = 1 AND a1.doc_number = right(s.customer_id, 8)
LEFT JOIN agg a2 ON a2.doc_type = 2 AND a2.doc_number = right(s.customer_id, 9)
WHERE coalesce(a2.all_y, a1.all_y) = 1
"""

CAMPAIGN_CONVERSION_SQL = f"""
WITH t AS ({CAMPAIGN_TRACKING_SQL}), c AS (
  SELECT customer_id, max(control_group) AS control_group FROM t GROUP BY customer_id
), f AS (
  SELECT * FROM (SELECT customer_id, day_key, amount,
    row_number() OVER (PARTITION BY customer_id ORDER BY day_key, amount) AS rn FROM card_movements
    WHERE day_key BETWEEN 20250304 AND 20250319 AND category = 1
      AND rtrim(business) IN ('1', '2', '4') AND amount > 0) WHERE rn = 1
)
SELECT c.customer_id, c.control_group, f.day_key AS purchase_day, f.amount
FROM c LEFT JOIN f ON c.customer_id = f.customer_id
"""

WEEKLY_AUDIENCE_SERIES_SQL = """
WITH m AS (
  SELECT coalesce(CAST(right(max(campaign_id), 3) AS INTEGER), 0) AS n
  FROM campaign_headers WHERE month_key = 202503 AND campaign_id IS NOT NULL
), w AS (SELECT * FROM (VALUES (20250303, 1), (20250310, 2), (20250317, 3), (20250324, 4), (20250331, 5))
         AS t(week_key, i))
SELECT w.week_key, 202503 AS month_key, 'CM2503' || lpad(CAST(m.n + w.i AS VARCHAR), 3, '0') AS campaign_id,
       'STORE_RECOMMEND_' || CAST(w.week_key AS VARCHAR) AS campaign_name,
       strftime(strptime(CAST(w.week_key AS VARCHAR), '%Y%m%d') + INTERVAL 1 DAY, '%Y%m%d') AS start_day,
       strftime(strptime(CAST(w.week_key AS VARCHAR), '%Y%m%d') + INTERVAL 16 DAY, '%Y%m%d') AS end_day
FROM w CROSS JOIN m
"""
