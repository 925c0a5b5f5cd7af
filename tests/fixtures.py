"""Hand-sized tables with known answers.

All rows are made up for the tests: three campaigns (two overlapping), eight
orders covering every bracket edge, and exposures with a zero-impression and
a zero-variance variant.
"""

import datetime as dt
from decimal import Decimal

from promolens.schema import CAMPAIGNS, EXPOSURES, PURCHASES


def d(text):
    return dt.date.fromisoformat(text)


CAMPAIGN_ROWS = [
    (1, "Festival", d("2024-03-01"), d("2024-03-10"), "1-Festival-Mar2024"),
    (2, "Payday", d("2024-03-08"), d("2024-03-15"), None),
    (3, "Referral", d("2024-06-01"), d("2024-06-08"), "3-Referral-Jun2024"),
]

ORDER_ROWS = [
    (1, 10, 100, d("2024-02-29"), "Beauty", Decimal("100.00"), 0, Decimal("100.00"), None),
    (2, 11, 101, d("2024-03-01"), "Beauty", Decimal("200.00"), 10, Decimal("180.00"), 1),
    (3, 12, 102, d("2024-03-08"), "Grocery", Decimal("100.00"), 11, Decimal("89.00"), 2),
    (4, 13, 103, d("2024-03-10"), "Beauty", Decimal("300.00"), 20, Decimal("240.00"), 1),
    (5, 14, 104, d("2024-03-15"), "Grocery", Decimal("100.00"), 21, Decimal("79.00"), 2),
    (6, 15, 105, d("2024-03-16"), "Grocery", Decimal("200.00"), 30, Decimal("140.00"), None),
    (7, 16, 106, d("2024-03-20"), None, Decimal("100.00"), 31, Decimal("69.00"), None),
    (8, 17, 107, d("2024-03-31"), "Beauty", Decimal("400.00"), 50, Decimal("200.00"), None),
]

EXPOSURE_ROWS = [
    (1, "Festival", "0%", 600, 60, None, None),
    (2, "Payday", "0%", 400, 40, None, None),
    (1, "Festival", "1-10%", 1000, 110, None, None),
    (1, "Festival", "11-20%", 1000, 130, None, None),
    (2, "Payday", "21-30%", 0, 0, None, None),
    (2, "Payday", "31-50%", 500, 0, None, None),
]


def tables(spark):
    return (spark.createDataFrame(ORDER_ROWS, PURCHASES),
            spark.createDataFrame(CAMPAIGN_ROWS, CAMPAIGNS),
            spark.createDataFrame(EXPOSURE_ROWS, EXPOSURES))
