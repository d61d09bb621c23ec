"""Test that each delivered sales file gets one load run. Files are synthetic, some deliberately invalid."""

from tests import example
from tests.support import (
    assert_same_rows,
    create_df,
    parse_timestamp,
    rows,
    run_with_restarts,
)
from tillbook import schemas
from tillbook.jobs.delivery_runs import DeliveryRuns

SALES, PRODUCTS, STORES = (
    ",".join(schema.names) + "\n" for schema in schemas.SOURCES.values()
)
SALE = "t1,s1,p1,2,2026-01-01,20\n"
DIRTY_SALES = "t2,s1,p1,-1,junk,600000\nt3,s1,p1,1,,\nt4,s1,p1,many,,1\n"

# Each entry is (source, file name, delivery day in January, content). The list index is the file ID.
FILES = [
    ("sales", "a/early.csv", 1, SALES + SALE),
    ("products", "a/p.csv", 2, PRODUCTS + "p1,Pipe,Hardware,10\n"),
    ("stores", "a/s.csv", 2, STORES + "s1,One,Alton,North\n"),
    ("sales", "a/first.csv", 2, SALES + SALE * 4 + DIRTY_SALES),
    ("products", "a/p.csv", 3, ""),
    ("sales", "a/unlucky.csv", 3, SALES + SALE),
    ("products", "a/p.csv", 4, None),
    ("products", "a/p.csv", 4, PRODUCTS + "p1,Pipe,Hardware,15\np2,Gift,,0\n"),
    ("sales", "a/first.csv", 5, SALES + SALE),
    ("sales", "a/cut.csv", 5, 'sale_id,"store'),
    ("sales", "a/quiet.csv", 5, SALES),
    ("sales", "elsewhere.csv", 5, SALES + SALE),
]


def test_each_run_uses_point_in_time_dimensions_and_is_logged_once(spark, tmp_path):
    delivery_rows = [
        (file_id, source, file_name, parse_timestamp(f"2026-01-0{day}"), content)
        for file_id, (source, file_name, day, content) in enumerate(FILES)
    ]
    runs = DeliveryRuns(spark, str(tmp_path))
    deliveries_df = create_df(spark, delivery_rows, schemas.DELIVERIES)
    runs.run_waiting(deliveries_df.filter("file_id < 4"), example.LIMITS)
    assert (
        run_with_restarts(
            lambda: runs.run_waiting(deliveries_df, example.LIMITS), tmp_path
        )
        >= 3
    )

    failures = [
        (0, "products", "absent"),
        (5, "products", "empty"),
        (9, "sales", "malformed"),
    ]
    failures.append((11, "products", "absent"))
    success_metrics = [
        (3, 6, 1, 3, 1, 2, 20.0),
        (8, 1, 0, 0, 0, 1, 30.0),
        (10, 0, 0, 0, 0, 0, None),
    ]
    assert_same_rows(
        runs.read(),
        [
            (run_id, "FAILED", *error_details, *[None] * 6)
            for run_id, *error_details in failures
        ]
        + [
            (run_id, "SUCCESS", None, None, *metrics)
            for run_id, *metrics in success_metrics
        ],
    )

    def read_output(table_name, *columns):
        return sorted(rows(runs.read(table_name).select("run_id", *columns)))

    assert read_output("retail_sales", "sale_id") == [(3, "t1"), (3, "t2"), (8, "t1")]
    assert read_output("rejected_records", "reason") == [(3, "bad_number")]
    assert read_output("amount_outliers", "sale_id") == [(3, "t2")]
    violations = [
        (3, "amount_outlier"),
        (3, "negative_quantity"),
        (8, "nonpositive_price"),
    ]
    assert read_output("validation_warnings", "rule") == [
        *violations,
        (10, "nonpositive_price"),
    ]
    previewed_tables = [
        table_name
        for run_id, table_name in read_output("previews", "table_name")
        if run_id == 3
    ]
    assert previewed_tables == [
        "products",
        *["retail_sales"] * 2,
        *["sales"] * 5,
        "stores",
    ]
