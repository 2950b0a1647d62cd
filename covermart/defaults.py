"""Default report parameters.

Reports are parameterised with local dates at the fixed offset -07:00; the
defaults below are those dates as epoch milliseconds, so a report run
without arguments covers the standard reporting instant and windows.
"""

# Zone offset reports format dates and months in.
REPORT_OFFSET = "-07:00"

# 2022-11-22 00:00 at -07:00: default as-of instant (on-risk, unearned
# premium, claims and status reports) and start of the default one-month window.
AS_OF = 1669100400000
# 2022-12-22 00:00 at -07:00: end of the default one-month window.
WINDOW_END = 1671692400000
WINDOW_START = AS_OF

# 2022-01-01 and 2022-07-01 at -07:00: default half-year window and as-of
# instant of the issued-written-premium report; 2022-01-01 is also the
# default invoice listing cut-off.
H1_START = 1641020400000
H1_END = 1656658800000

# 2023-01-01 at -07:00: end of calendar year 2022, for yearly ratios.
YEAR_END = 1672556400000

# Payments up to the end of this year go into estimates of final claim cost.
VALUATION_YEAR = 2024

# Default window of the report pack: 2022-08-01 04:00 UTC to 2029-01-31 23:33:20 UTC.
PACK_START = 1659326400000
PACK_END = 1864596800000

# Default product and payment schedule.
PRODUCT = "personal-auto"
SCHEDULE = "monthly"

# Months reported by the monthly portfolio series: 2021-01 through 2025-12.
FIRST_MONTH = "2021-01"
MONTH_COUNT = 60

DAY_MS = 86_400_000
