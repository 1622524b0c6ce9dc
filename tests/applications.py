"""Small made-up loan histories with ties, nulls and dirty text, worked out by hand in the tests."""

import datetime
import decimal

START = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def at(days):
    return START + datetime.timedelta(days=days)


APPS = ("application_id long, user_id long, merchant_id long, started_at timestamp, amount_requested decimal(12,2), downpayment_amount decimal(12,2), "
        "loan_amount decimal(12,2), term_months int, stated_annual_income decimal(14,2), fico_score int, product_type string, email string, "
        "billing_city string, billing_region string")


def app(i, user, merchant, day, amount=None, fico=None, product=None, email=None):
    money = None if amount is None else decimal.Decimal(amount)
    return (i, user, merchant, at(day), money, None, None, None, None, fico, product, email, None, None)


def loan_tables(spark):
    """Applications, loan events, borrowers, merchants and item dictionary of two made-up borrowers."""
    apps = [app(1, 7, 100, 0, "10", 700, "Pay In_4", "A@X.Example"), app(2, 7, 101, 10, "-5", 9999), app(3, 7, 100, 10, "30", 800, " zero  apr "),
            app(4, 7, 102, 20), app(5, 7, 999, 400), app(6, 8, 100, 5)]
    events = [(1, 1, "Captured ", at(15)), (2, 2, "captured", at(20)), (3, 4, "voided", at(21)), (4, 3, "captured", at(1))]
    borrowers = [(7, datetime.date(2000, 1, 1), at(-10), at(-5)), (7, datetime.date(2000, 1, 2), at(-10), at(300))]
    return (spark.createDataFrame(apps, APPS), spark.createDataFrame(events, "event_id long, application_id long, event_type string, event_at timestamp"),
            spark.createDataFrame(borrowers, "user_id long, date_of_birth date, account_created_at timestamp, updated_at timestamp"),
            spark.createDataFrame([(100, "Home  Goods"), (101, None)], "merchant_id long, industry string"),
            spark.createDataFrame([(0, 100), (1, 101), (2, 102)], "merchant_idx long, merchant_id long"))
