"""Column names for the daily metrics: four key columns and seventeen count measures."""

# The header of a metrics CSV file. Order and case are part of the exchange format.
FILE_HEADER = (
    "reporting_date",
    "destination_city",
    "seller_type",
    "payment_type",
    "PHin",
    "conv_num",
    "zero_attempt_num",
    "fm_created",
    "fm_picked",
    "fm_d0_picked",
    "DHin",
    "D0_OFD",
    "First_attempt_delivered",
    "fac_deno",
    "total_delivered_attempts",
    "total_attempts",
    "rfr_num",
    "rfr_deno",
    "Breach_Num",
    "Breach_Den",
    "breach_plus1_num",
)

# DataFrames and Parquet tables use the same column names in lowercase.
METRIC_COLUMNS = tuple(name.lower() for name in FILE_HEADER)
KEY_COLUMNS = METRIC_COLUMNS[:4]
MEASURES = METRIC_COLUMNS[4:]
CONVERSION_MEASURES = MEASURES[:3]
ATTEMPT_MEASURES = MEASURES[8:14]

# A lane is one seller's shipments to one destination city.
LANE_KEYS = ("seller_type", "destination_city")
