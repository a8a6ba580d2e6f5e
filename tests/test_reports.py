"""Reports on built rows: how events are named, and what repeated landings change."""

from datetime import datetime

from rillet.plans import reports

EVENTS = "log_id long, guid long, session_id int, event_id string, time_stamp long, source string"
PAYMENTS = "pay_id long, guid long, session_id int, status string, time_stamp long"


def test_funnel_counts_steps_however_their_names_are_written(spark):
    events = spark.createDataFrame([(1, 7, 1, "addCart", 5, "ios"), (2, 7, 1, " ADDCART\t", 6, "ios"), (3, 7, 1, "SubmitOrder\r\n", 7, "ios"), (4, 7, 1, "pageView", 8, "ios")], EVENTS)
    payments = spark.createDataFrame([(1, 7, 1, "success", 9), (2, 7, 1, "failed", 9)], PAYMENTS)
    assert [tuple(r)[1:] for r in reports.payment_funnel(events, payments).collect()] == [("ios", 2, 1, 1)]


def test_unpaid_orders_are_found_however_their_names_are_written(spark):
    events = spark.createDataFrame([(1, 7, 1, "submitOrder", 0, "ios"), (2, 8, None, "\tSUBMITORDER ", 0, "ios"), (3, 9, 1, "addCart", 0, "ios")], EVENTS)
    payments = spark.createDataFrame([(1, 7, 1, "success", 900_000), (2, 8, 1, "success", 900_001)], PAYMENTS)
    assert [tuple(r) for r in reports.orders_without_payment(events, payments).select("log_id", "guid", "session_id").collect()] == [(2, 8, None)]


def test_funnel_counts_repeated_landings_once_and_payments_where_their_session_began(spark):
    rows = [(2, 7, 1, "addCart", 5, "web"), (1, 7, 1, "pageView", 6, "ios"), (3, 8, None, "addCart", 5, "web")]
    paid = [(1, 7, 1, "success", 3_600_000), (2, 8, None, "success", 3_600_000)]
    got = reports.payment_funnel(spark.createDataFrame(rows * 2, EVENTS), spark.createDataFrame(paid * 2, PAYMENTS))
    hours = [datetime(1970, 1, 1, hour) for hour in (0, 1)]
    want = {(hours[0], "web", 2, 0, 0), (hours[1], "ios", 0, 0, 1), (hours[1], None, 0, 0, 1)}
    assert {tuple(r) for r in got.collect()} == want and got.count() == 3


def test_orders_are_unpaid_once_and_only_without_a_success_in_time(spark):
    events = [(i, i, 1, "submitOrder", 1_000_000, "ios") for i in range(1, 6)]
    paid = [(1, 1, 1, "success", 1_000_000), (2, 2, 1, "success", 999_999), (3, 3, 1, "Success", 1_000_001), (4, 4, 2, "success", 1_900_000)]
    got = reports.orders_without_payment(spark.createDataFrame(events * 2, EVENTS), spark.createDataFrame(paid * 2, PAYMENTS))
    assert sorted(r.log_id for r in got.collect()) == [2, 3, 5]
