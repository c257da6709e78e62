"""Who to call, whom one contact reaches, and which calls bring sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardinal.functions.columns import is_blank
from cardinal.operators.graph import connected_components
from cardinal.operators.relational import first_per_key
from cardinal.operators.sinks import replace_partitions
from cardinal.plans import run_sheet
from cardinal.plans.audience import suppress_dnc
from cardinal.plans.campaign_results import known_calls, params_from, qualifying_purchases, targeted_base
from cardinal.session import new_run_dir
from cardinal.sources.tables import Tables

# A purchase is credited to a call for this many days.
CREDIT_DAYS = 16


def call_center_lists(base: DataFrame, profile: DataFrame, dnc: DataFrame, month: int, exclusion: str) -> DataFrame:
    """Callable inactive customers of the month for each call centre, with every name and phone on file.

    Rows are distinct; customers without a phone or on a do-not-contact register are left out.
    """
    targets = targeted_base(base, month, exclusion, None).where(F.col("call_center").isNotNull()).select(
        F.upper(F.rtrim("call_center")).alias("call_center"), "customer_id", "segment", "months_inactive").distinct()
    phones = profile.where(~is_blank("phone")).select("customer_id", "name", "phone").distinct()
    return suppress_dnc(targets, dnc).join(phones, "customer_id").select(
        "call_center", "customer_id", "name", "phone", "segment", "months_inactive")


def shared_contact_groups(profile: DataFrame) -> DataFrame:
    """Customers who share an e-mail address or phone, directly or through others.

    Returns ``customer_id, group_id, group_size`` for every customer; the group's id is its smallest
    customer id. Each customer is linked to its contacts, never to the other customers of a contact, so
    a phone that very many share costs one link for each. Case and surrounding spaces of e-mails do not
    count, and texts without ``@`` are no e-mail.
    """
    # Customers sort before contacts, so the smallest node of a component is a customer.
    email, phone = F.lower(F.trim("email")), F.trim("phone")
    contacts = F.array(F.when(email.contains("@"), F.concat(F.lit("1e"), email)),
                       F.when(phone != "", F.concat(F.lit("1p"), phone)))
    links = profile.select(F.concat(F.lit("0"), "customer_id").alias("customer"), F.explode(contacts).alias("contact"))
    found = connected_components(links, "customer", "contact").where(F.col("node").startswith("0")).select(
        F.substr("node", F.lit(2)).alias("customer_id"), F.substr("component", F.lit(2)).alias("group_id"))
    groups = profile.select("customer_id").distinct().join(found, "customer_id", "left").withColumn(
        "group_id", F.coalesce("group_id", "customer_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


def purchases_after_calls(calls: DataFrame, codes: DataFrame, movements: DataFrame,
                          days: int = CREDIT_DAYS) -> DataFrame:
    """Each qualifying purchase with the customer's latest call at or before it, at most ``days`` days earlier.

    Of calls at one moment the greatest ``call_id`` counts. Purchases meet the calls of their own day and the
    last call of each earlier day, so a window holds one day of a customer, never its whole history.
    """
    credit = ["call_id", "called_at", "provider", "campaign_kind", "feedback_code"]
    made = known_calls(calls, codes).select(
        "customer_id", F.to_date("called_at").alias("_day"), F.struct(*credit).alias("_call"))
    last = first_per_key(made, ["customer_id", "_day"], [F.desc("_call.called_at"), F.desc("_call.call_id")])
    carried = last.withColumn("_day", F.explode(F.sequence(F.date_add("_day", 1), F.date_add("_day", days))))
    purchase = ["movement_id", "posted_at", "amount"]
    bought = qualifying_purchases(movements).select("customer_id", *purchase).distinct().select(
        "customer_id", F.to_date("posted_at").alias("_day"), F.struct(*purchase).alias("_buy"))
    events = made.unionByName(carried).unionByName(bought, allowMissingColumns=True)
    # At one moment calls come before purchases.
    order = [F.coalesce("_call.called_at", "_buy.posted_at"), F.col("_buy").isNotNull(), F.col("_call.call_id")]
    before = Window.partitionBy("customer_id", "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    met = events.withColumn("_call", F.last("_call", ignorenulls=True).over(before)).where(F.col("_buy").isNotNull())
    recent = F.col("_buy.posted_at") <= F.col("_call.called_at") + F.make_dt_interval(F.lit(days))
    return met.where(recent).select("_buy.movement_id", "customer_id", "_buy.posted_at", "_buy.amount", "_call.*")


def run_call_center_lists(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each call centre's list to a folder of its own and return all lists."""
    t, p = Tables(spark, root), params_from(run_sheet.CAMPAIGN_RESULTS)
    out = out_dir or new_run_dir(spark, "call_center_lists")
    lists = call_center_lists(t["inactive_base"], t["contact_profile"], t["do_not_contact"], p.month, p.exclusion)
    replace_partitions(lists.withColumn("center", F.col("call_center")), out, ["center"], ["center="])
    return spark.read.schema(lists.schema).parquet(out).select(*lists.columns)


def run_shared_contact_groups(spark: SparkSession, root: str) -> DataFrame:
    return shared_contact_groups(Tables(spark, root)["contact_profile"])


def run_purchases_after_calls(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return purchases_after_calls(t["call_feedback"], t["feedback_codes"], t["card_movements"])


# ----------------------------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect); the tests compare the plans with it.

CALL_CENTER_LISTS_SQL = """
SELECT DISTINCT upper(rtrim(b.call_center)) AS call_center, b.customer_id, p.name, p.phone, b.segment, b.months_inactive
FROM inactive_base b JOIN contact_profile p ON b.customer_id = p.customer_id
WHERE b.month_key = 202503 AND lower(rtrim(b.exclusion_type)) = '07. workable base' AND b.call_center IS NOT NULL
  AND trim(p.phone) <> ''
  AND NOT EXISTS (SELECT 1 FROM do_not_contact d WHERE right(d.doc_number, 8) = right(b.customer_id, 8))
  AND NOT EXISTS (SELECT 1 FROM do_not_contact d WHERE d.alt_value = right(b.customer_id, 8))
"""

PURCHASES_AFTER_CALLS_SQL = """
WITH buys AS (
  SELECT DISTINCT movement_id, customer_id, posted_at, amount FROM card_movements
  WHERE category = 1 AND rtrim(business) IN ('1', '2', '4') AND amount > 0
), calls AS (SELECT DISTINCT ON (call_id) * FROM call_feedback WHERE feedback_code IN (SELECT code FROM feedback_codes))
SELECT movement_id, customer_id, posted_at, amount, call_id, called_at, provider, campaign_kind, feedback_code FROM (
  SELECT b.*, c.call_id, c.called_at, c.provider, c.campaign_kind, c.feedback_code,
         row_number() OVER (PARTITION BY b.movement_id ORDER BY c.called_at DESC, c.call_id DESC) AS rn
  FROM buys b JOIN calls c ON b.customer_id = c.customer_id AND c.called_at <= b.posted_at
   AND c.called_at >= b.posted_at - INTERVAL 384 HOUR) WHERE rn = 1
"""
