"""Parameter sets of the scheduled runs, as text, the way the run form stores them.

Each job function of the form ``job(spark, root)`` runs its process with the set below; the
plans themselves take every business value as an argument.
"""

from __future__ import annotations

import os

# Folder of the reports that users write as SQL scripts.
REPORTS = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "reports")

# Active and inactive customers of a month.
CUSTOMER_ACTIVITY = {"MONTH": "202503", "DAYS": "30", "AS_OF": "2025-04-15"}

# Month-end campaign results (March 2025 close): the inactive-customer call campaign.
CAMPAIGN_RESULTS = {
    "MONTH": "202503", "START_DAY": "2025-03-10", "END_DAY": "2025-03-25",
    "PROVIDER": "VOXANDINA", "CALL_CENTER": "VOXANDINA",
    "EXCLUSION": "07. WORKABLE BASE", "KIND": "INACTIVE",
}

# Purchase chances of the customers to call in June 2025.
PURCHASE_PROPENSITY = {"MONTH": "202506", "START_DAY": "2025-06-01", "END_DAY": "2025-06-16",
                       "EXCLUSION": "07. WORKABLE BASE"}

# Weekly store-recommendation campaign (week of Monday 2025-03-03).
CAMPAIGN_AUDIENCE = {"WEEK": "20250303", "MONTH": "202503", "as_of": "2025-03-03 10:00:00"}

# The Mondays of March 2025, run in order by the weekly series.
MARCH_2025_MONDAYS = (20250303, 20250310, 20250317, 20250324, 20250331)

# Risk snapshot month.
RISK_SNAPSHOT = {"MONTH": "202503"}

# Inactive customers: last movement of the month more than DAYS days before the run date.
INACTIVE_CUSTOMERS = {"MONTH": "202503", "DAYS": "30", "as_of": "2025-04-15 00:00:00"}

# Day of the following month on which a month's inactive customers are listed.
INACTIVE_RUN_DAY = 15

# Months covered by the month-end backfill.
BACKFILL_MONTHS = (202501, 202502, 202503, 202504, 202505, 202506)

# Month-end workflow step overrides (step number -> parameter overrides).
MONTHLY_CLOSE_OVERRIDES = {2: {"PROVIDER": "VOXANDINA"}}

# Sources of the distribution extracts: label -> source table.
DISTRIBUTION_MAPPING = {"CARDS": "credit_cards", "SCORES": "risk_scores", "CONSENT": "contact_consent"}

# Source tables of the month-end workflow.
MONTH_END_SOURCES = ("credit_cards", "risk_scores", "contact_consent", "inactive_base", "call_feedback",
                     "feedback_codes", "card_movements")

# Preview settings.
SEARCH_TEXT = "Buzón"
RESULT_PAGE = 3
RESULT_PAGE_SIZE = 500
LARGEST_MOVEMENTS = 1000
PREVIEW_FRACTION = 0.01
PREVIEW_SEED = 20250303

# Export routing of the weekly campaign lists.
ROUTE_DEFAULTS = {"format": "csv", "account_id": 11, "folder": "outbound", "send": True}
ROUTE_TABLE_SETTINGS = {
    "SMS_ALL": {"format": "excel", "account_id": 12},
    "EMAIL_STORE_CARD_HYPERMARKET": {"folder": "up\\priority"},
}
ROUTE_RUN_OVERRIDES = {"EMAIL_STORE_NO_CARD_CASH_AND_CARRY": {"send": False}}

# Export file names of the weekly campaign lists.
FILE_NAME_PARAMS = {"WEEK": "2025-03-03", "MONTH": "202503"}
FILE_NAME_TEMPLATE = "{label}_{WEEK}_{CHANNEL}"
FILE_NAME_OVERRIDES = {"SMS_ALL": "sms: all?"}
