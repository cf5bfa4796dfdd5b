"""Bar rows made up for the tests."""

from datetime import date

BAR_SCHEMA = ("date date, open double, high double, low double, close double, "
              "volume bigint, ticker string")


def d(text):
    return date.fromisoformat(text)


# Made-up bars: three tickers with distinct prices, one mean of 50.625.
CLEAN_ROWS = [
    (d("2023-12-28"), 10.00, 12.00, 9.00, 11.00, 100, "AAA"),
    (d("2023-12-29"), 11.00, 13.00, 10.00, 12.00, 200, "AAA"),
    (d("2024-01-02"), 12.00, 15.00, 11.00, 14.00, 300, "AAA"),
    (d("2024-01-03"), 14.00, 16.00, 13.00, 13.00, 100, "AAA"),
    (d("2023-12-29"), 20.00, 22.00, 19.00, 21.00, 100, "BBB"),
    (d("2024-01-02"), 21.00, 24.00, 20.00, 23.00, 200, "BBB"),
    (d("2024-01-03"), 23.00, 25.00, 22.00, 24.00, 100, "BBB"),
    (d("2024-01-02"), 50.50, 52.00, 49.00, 51.00, 80, "CCC"),
    (d("2024-01-03"), 51.00, 53.00, 50.00, 52.00, 50, "CCC"),
]

# Made-up bars of one ticker with a missing open, close and volume.
NULL_ROWS = [
    (d("2024-01-02"), 10.0, 10.0, 10.0, 10.0, 1000, "DDD"),
    (d("2024-01-03"), None, 20.0, 20.0, 20.0, 1000, "DDD"),
    (d("2024-01-04"), 30.0, 30.0, 30.0, 30.0, 1000, "DDD"),
    (d("2024-01-05"), 40.0, 40.0, 40.0, None, 1000, "DDD"),
    (d("2024-01-08"), 50.0, 50.0, 50.0, 50.0, 1000, "DDD"),
    (d("2024-01-09"), 60.0, 60.0, 60.0, 60.0, None, "DDD"),
]
