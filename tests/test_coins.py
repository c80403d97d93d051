"""Change outputs and unspent value on ledgers worked out by hand."""

import datetime as dt

from helpers import bag, ledger_of
from ledgerlens.operators import coins as co


def test_change_goes_to_the_only_fresh_address(spark):
    outputs = [
        (1, 0, 10, 5), (1, 1, 11, 5),  # no inputs
        (2, 0, 10, 3), (2, 1, 12, None), (2, 1, 12, None),  # 12 is fresh; its row is repeated
        (3, 0, 13, 1), (3, 1, 14, 1),  # two fresh addresses
        (4, 0, 15, 1), (4, 1, 15, 1), (4, 2, 10, 1),  # one fresh address, paid twice
        (5, 0, 16, 1), (5, 1, 11, 1),  # pays back an address that it spends from
        (6, 0, 17, 1), (6, 1, None, 1),  # an output without address
        (7, 0, 18, 1),  # one output
        (8, 0, 19, 4), (8, 1, -1, 1),  # the unknown address is neither fresh nor paid back
    ]
    spenders = [(2, 11), (3, 10), (4, 10), (5, 11), (6, 10), (7, 10), (8, -1), (8, None)]
    inputs = [(tx, seq, 1, 0, address, 1) for seq, (tx, address) in enumerate(spenders)]
    book = ledger_of(spark, tx_outputs=outputs, tx_inputs=inputs)
    found = co.change_outputs(book.tx_inputs, book.tx_outputs)
    assert bag(found.collect()) == bag([(2, 1, 12, None), (8, 0, 19, 4)])


def test_value_counts_until_the_month_before_it_is_spent(spark):
    def day(month: int) -> dt.datetime:
        return dt.datetime(2020, month, 15, tzinfo=dt.timezone.utc)

    book = ledger_of(
        spark,
        blocks=[(m, "0" * 64, day(m), 1) for m in (1, 3, 4)],
        tx_headers=[(1, 1, 0, 4), (2, 3, 1, 1), (3, 4, 1, 0)],
        tx_outputs=[(1, 0, 7, 10), (1, 1, 7, 20), (1, 2, 7, None), (1, 3, 7, 40), (2, 0, 8, 5), (9, 0, 8, 1)],
        # Output 0 is spent in March and again in April, output 3 by a transaction without a block.
        tx_inputs=[(2, 0, 1, 0, 7, 10), (3, 0, 1, 0, 7, 10), (9, 0, 1, 3, 7, 40)],
    )
    found = co.unspent_value_by_age(book.tx_outputs, book.tx_inputs, book.tx_headers, book.blocks)
    first = dt.date(2020, 1, 1)
    assert bag(found.collect()) == bag(
        [
            (first, first, 3, 30),
            (dt.date(2020, 2, 1), first, 3, 30),
            (dt.date(2020, 3, 1), first, 2, 20),
            (dt.date(2020, 4, 1), first, 2, 20),
            (dt.date(2020, 3, 1), dt.date(2020, 3, 1), 1, 5),
            (dt.date(2020, 4, 1), dt.date(2020, 3, 1), 1, 5),
        ]
    )
