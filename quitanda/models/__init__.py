"""Risk, cost, segmentation, recommendation and forecasting models fitted on marketplace history."""

from datetime import date

# Predictive models train on data before this date and score the rest.
DEFAULT_SPLIT = date(2018, 5, 1)
