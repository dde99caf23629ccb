"""Business constants.

Every value here is a fixed rule of the lodging business the engine serves;
operators take them as defaults so that a deployment can override them.
"""

from __future__ import annotations

# Booking statuses that earn revenue ("realised"), compared exactly as stored.
REALISED_STATUSES = ("confirmed", "checked_out")

# Channel commission rates, looked up after trimming and lower-casing the source.
OTA_RATE_15 = ("booking.com", "expedia", "airbnb", "airbnb (api)", "agoda")
OTA_RATE_8 = ("vrbo",)

# Agencies counted in the month-to-date commission leakage (flat 15%, vrbo excluded).
LEAKAGE_OTAS = ("booking.com", "expedia", "airbnb", "airbnb (api)", "agoda")
LEAKAGE_RATE = 0.15

# Channels treated as direct by the direct-share alert.
ALERT_DIRECT_CHANNELS = ("direct", "walk-in")
# Channels treated as direct by the channel summary.
SUMMARY_DIRECT_CHANNELS = ("direct", "walk-in", "phone", "email")
# Channels that are not agencies for the repeat-guest list; all others pay 15%.
REPEAT_GUEST_NON_OTA = ("direct", "walk-in")
REPEAT_GUEST_FEE_RATE = 0.15
# Commission assumed when estimating the saving from a higher direct share.
SAVING_COMMISSION_RATE = 0.15

# Allowed manual expense categories, in statement order.
EXPENSE_CATEGORIES = ("cleaning", "linen", "maintenance", "utilities", "other")

# Currency symbols used in formatted money; other currencies print no symbol.
CURRENCY_SYMBOLS = {"GBP": "£", "USD": "$", "EUR": "€"}

# Months of capacity kept behind as_of's month (plus the current and next one).
CAPACITY_MONTHS_BACK = 36

# Pricing tiers, first match wins: (bucket, adjustment, suggestion).
TIER_RAISE_95 = ("raise", 0.20, "↑ +15–25% (very full)")
TIER_RAISE_85 = ("raise", 0.12, "↑ +10–15% (filling fast)")
TIER_RAISE_70 = ("raise", 0.07, "↑ +5–10%")
TIER_DROP_EMPTY = ("drop", -0.17, "↓ −15–20% (empty close-in)")
TIER_DROP_15 = ("drop", -0.12, "↓ −10–15%")
TIER_DROP_30 = ("drop", -0.07, "↓ −5–10%")
TIER_STEADY = ("steady", 0.0, "Hold")
PRICING_BUCKETS = ("raise", "drop", "steady")

# Lead-time buckets on check_in - booked date, in days: (bucket, label).
LEAD_TIME_BUCKETS = (
    (0, "Same day"),
    (1, "1-7 days"),
    (2, "8-30 days"),
    (3, "31-90 days"),
    (4, "90+ days"),
)

# Unsold-night alert thresholds (percent of the week's capacity).
UNSOLD_RED_PCT = 60
UNSOLD_YELLOW_PCT = 40
# Direct-share alert threshold (percent of recent revenue).
DIRECT_SHARE_MIN_PCT = 5

# Longest error message kept in the run log.
ERROR_MESSAGE_MAX_CHARS = 500
