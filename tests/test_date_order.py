"""Each file's unambiguous dates decide how its ambiguous ones are read."""

import datetime as dt

from tillcast.operators.ledger import dates_by_file


def test_order_is_decided_per_file(spark):
    texts = {
        "day.txt": ["25/03/2024", "04/03/2024", "n/a", "03/25/2024", "26/03/2024"],
        "month.txt": ["03/25/2024", "03/04/2024", "13/13/2024", None],
        "tie.txt": ["25/03/2024", "03/25/2024", "04/03/2024"],
        "unclear.txt": ["04/03/2024", "2024-03-25"],
    }
    ledger = spark.createDataFrame([(p, i, t) for p, ts in texts.items() for i, t in enumerate(ts)], "path string, line_no int, date_raw string")
    found = {}
    for r in dates_by_file(ledger.repartition(3)).orderBy("path", "line_no").collect():
        found.setdefault((r.path, r.date_order), []).append(r.ds)
    d = lambda day, month=3: dt.date(2024, month, day)
    assert found == {
        ("day.txt", "day_first"): [d(25), d(4), None, None, d(26)],
        ("month.txt", "month_first"): [d(25), d(4), None, None],
        ("tie.txt", "day_first"): [d(25), None, d(4)],
        ("unclear.txt", "day_first"): [d(4), None],
    }
