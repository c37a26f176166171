"""Default reporting dates for the named queries."""

from datetime import date

YEAR_END = date(2024, 12, 31)
# Previous month-end close, which separates historical data from the latest load.
LAST_CLOSE = date(2024, 11, 30)
# Model training cutoff, which leaves a six-month holdout period for evaluation.
HALF_YEAR_END = date(2024, 6, 30)
