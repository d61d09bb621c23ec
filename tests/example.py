"""Fourteen synthetic sales whose expected results can be computed by hand."""

from tests.support import parse_date
from tillbook.operators.validation import Limits

LIMITS = Limits(run_date=parse_date("2026-03-10"))
PIPE = 'Pipe 3" wide'

STORES = [
    ("s1", "North One", "Alton", "North"),
    ("s2", "North Two", "Alton", "North"),
    ("s3", "South One", "Brook", "South"),
    ("s4", "West One", "Cliff", "West"),
    (None, "Unassigned", "Dale", "East"),
]

PRODUCTS = [
    ("p1", PIPE, "Hardware", 10),
    ("p2", "Tea, loose", "Grocery", 0.125),
    ("p3", PIPE, "Garden", 4),
    ("p4", "Sample", "Grocery", 0),
]

SALES = [
    ("t1", "s1", "p1", 2, "2026-03-01", 20),
    ("t1", "s1", "p1", 2, "2026-03-01", 20),  # exact duplicate
    ("t1", "s1", "p1", 3, "2026-03-01", 30),  # same sale_id, but not a duplicate
    ("t2", "s2", "p1", -1, "2026-03-01", 5),
    ("t2", "s2", "p1", -2, "2026-03-01", 5),  # duplicate once both rows are cleaned
    ("t3", "s2", "p3", None, "2026-03-02", 5),
    (
        "t3",
        "s2",
        "p3",
        0,
        "2026-03-02",
        5,
    ),  # not a duplicate: nulls are filled after deduplication
    ("t4", "s3", "p1", -4, "2026-03-02", None),  # triggers a warning, then is dropped
    (
        "t5",
        "s3",
        "p3",
        2.75,
        "2026-03-02",
        500_000,
    ),  # amount exactly at the upper limit
    ("t6", "s3", "p2", 1, "junk", 500_000.01),
    ("t7", "s3", "p4", 10_001, "2026-03-10", 1),
    ("t8", "s9", "p1", 1, "2026-03-11", 10),  # unknown store and future date
    ("t9", "s4", "p9", 7, "2026-03-03", 10),  # unknown product
    ("t10", None, "p3", 1, "2026-03-03", 4),  # joins to the store with a null store_id
]
