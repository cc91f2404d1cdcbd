"""Product pairs, origins of cancellations and high spenders against plain
versions, on small made-up rows."""

import datetime
import itertools
import random
from collections import Counter

import pytest

from tillroll.operators.baskets import bought_together
from tillroll.operators.returns import cancellation_origins

DAY = datetime.datetime(2011, 3, 1)


def test_products_bought_together(spark):
    rng = random.Random(2)
    rows = [(str(i), f"P{rng.randint(1, 12)}") for i in range(150) for _ in range(rng.randint(1, 5))]
    rows += [("big", f"P{i}") for i in range(1, 400)] * 2 + [("C1", "P1"), ("c1", "P2"), (None, "P1"), ("7", None), ("7", ""), ("x", "")]
    held = {}
    for invoice, code in rows:
        if invoice and invoice[0] not in "Cc" and code:
            held.setdefault(invoice, set()).add(code)
    alone = Counter(p for b in held.values() for p in b)
    together = Counter(pair for b in held.values() for pair in itertools.combinations(sorted(b), 2))
    want = {(*p, n): n * len(held) / (alone[p[0]] * alone[p[1]]) for p, n in together.items() if n * 100 >= 3 * len(held)}
    table = spark.createDataFrame(rows, "InvoiceNo string, StockCode string").repartition(3)
    got = {(r.product_a, r.product_b, r.invoices): r for r in bought_together(table, 3).collect()}
    assert {k: r.lift for k, r in got.items()} == pytest.approx(want) and want
    assert all(r.share_of_a == n / alone[a] and r.share_of_b == n / alone[b] for (a, b, n), r in got.items())
    assert bought_together(table.limit(0)).isEmpty()


def test_cancellation_origins(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["C1", "c2", "11", "10", "12", None]), rng.choice(["a", "b", None]), rng.choice([-1, 0, 1, 2, None]),
         rng.choice([None, *[DAY + datetime.timedelta(hours=9 * h) for h in range(12)]]), rng.choice(["1", "2", None]))
        for _ in range(400)
    ]

    def origin(code, date, customer):
        if None in (code, date, customer):
            return None, None, None
        found = [
            (d, n) for n, c, q, d, u in rows if n and n[0] not in "Cc" and (q or 0) > 0 and c == code and u == customer and d and d <= date
        ]
        if not found:
            return None, None, None
        last = max(d for d, _ in found)
        return min(n for d, n in found if d == last), last, (date - last).days

    want = Counter((n, c, q, d, u, *origin(c, d, u)) for n, c, q, d, u in rows if n and n[0] in "Cc")
    table = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Quantity int, InvoiceDate timestamp_ntz, CustomerID string")
    assert Counter(map(tuple, cancellation_origins(table).collect())) == want
    assert cancellation_origins(table.limit(0)).isEmpty()
