"""Sentinels, code lists and labels used across the library.

These values define the published data model: downstream reports and
dashboards rely on them, so they are constants here and parameters on the
operators that use them.
"""

from __future__ import annotations

import datetime as _dt

# Value written for a customer that cannot be identified.
ANONYMOUS_CUSTOMER = -1
# Value written for a missing country or description.
UNKNOWN_TEXT = "Unknown"
# Value written for an invoice time that cannot be recovered.
UNKNOWN_TIME = _dt.datetime(2227, 1, 1, 0, 0, 0)
# Value written for a missing unit price.
UNKNOWN_PRICE = 0.0
# Value written for an invoice number that cannot be recovered.
UNKNOWN_INVOICE = "2727272727"

# Stock codes that are not merchandise: carriage (DOT), postage (POST), discount (D).
SPECIAL_STOCK_CODES = ("DOT", "POST", "D")

# Description text marking a line whose stock code was keyed wrongly; its
# description is cleared so that it is refilled from its corrected code.
CAME_CODED_AS = "came coded as"

# Money is summed after rounding each amount half-up to this many decimals,
# as an exact decimal, so totals do not depend on summation order.
MONEY_SCALE = 4

# RFM score -> segment label. Every score not listed is OTHER_SEGMENT.
RFM_SEGMENTS = {
    "Best Customers": ("444",),
    "High Spending New Customers": ("441", "442"),
    "Low-Spending Active Loyal Customer": ("424", "433", "434", "443"),
    "Churned Best Customers": ("123", "124", "134", "144"),
}
OTHER_SEGMENT = "Others"

# Quantile levels that cut RFM metrics into four tiers.
RFM_QUANTILES = (0.25, 0.5, 0.75)

# Country values accepted by the default accepted-values check.
ACCEPTED_COUNTRIES = ("United Kingdom", "Germany", "France", "Unknown")
