"""Business constants of the support model, kept in one place.

Reports take these as default arguments so that a caller can change a month,
window, budget or concurrency without touching report code.
"""

from __future__ import annotations

import datetime

# Month analysed by the single-month reports (first day of the month).
DEFAULT_MONTH = datetime.date(2024, 12, 1)

# A resolving contact counts as recontacted when the same merchant comes back on
# the same product within this many days.
RECONTACT_WINDOW_DAYS = 7

# Day thresholds of the cumulative "came back within N days" curve.
CURVE_THRESHOLDS = (1, 3, 7, 10, 14, 30)

# Merchant contact-count tiers used by the repeat-contact distributions.
REPEAT_TIERS = (2, 5, 10)

# Monthly support budget in euros, split over channels or providers.
MONTHLY_BUDGET_EUR = 500_000.0

# Handling times are winsorised at this quantile of their channel.
CAP_QUANTILE = 0.95

# Contacts an agent handles at once, per channel; channels not listed handle one.
CHANNEL_CONCURRENCY = {"chat": 3.0}

# Concurrency values tried for one channel by the cost sensitivity report.
CONCURRENCY_RANGE = (1.0, 2.0, 3.0, 4.0, 5.0)

# First-response target in seconds.
RESPONSE_TARGET_SECONDS = 120.0

# Documented value domains of the contact table (exact spellings).
DOCUMENTED_CHANNELS = ("email", "call", "chat")
DOCUMENTED_COUNTRIES = ("BE", "CH", "IE", "NL")
DOCUMENTED_COMPANIES = ("COMPANY_1", "COMPANY_2", "COMPANY_3")

# A month-channel group with at least this many contacts but no more than this
# many distinct merchant codes points at collapsed (shared) merchant ids.
COLLAPSE_MIN_ROWS = 30
COLLAPSE_MAX_MERCHANTS = 5

# Largest null share a month may have in a key field to count as usable.
MAX_USABLE_NULL_SHARE = 0.10

# Threshold of daily gain below which the recontact curve counts as flat.
MIN_DAILY_GAIN = 0.02

# Demand share from which a channel or provider may be favoured.
MIN_DEMAND_SHARE = 0.10

# Survey scores of dissatisfied and of other merchants; anything else is no score.
LOW_SCORES = (1, 2)
OTHER_SCORES = (3, 4, 5)

# Days after a month's end at which its figures are looked at again.
RESTATEMENT_DAYS = (0, 7, 14, 30, 60)
