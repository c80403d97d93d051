"""Library jobs against DuckDB statements on the smallest and the odd tables."""

import os

import pytest

from helpers import bag
from ledgerlens.operators import blocks as bl
from ledgerlens.operators import coins as co
from ledgerlens.operators import flows as fl
from ledgerlens.operators import ownership as ow
from ledgerlens.operators import quality as qa
from ledgerlens.operators import transactions as tr
from ledgerlens.operators import users as us
from ledgerlens.plans import address_stats, clustering, quality_jobs, transaction_stats, user_stats

CASES = [
    (address_stats.address_balances, fl.ADDRESS_BALANCES_SQL),
    (address_stats.address_balance_summary, fl.ADDRESS_BALANCE_SUMMARY_SQL),
    (address_stats.richest_known_address, fl.RICHEST_KNOWN_ADDRESS_SQL),
    (address_stats.top_richest_addresses, fl.TOP_RICHEST_ADDRESSES_SQL),
    (address_stats.address_activity, fl.ADDRESS_ACTIVITY_SQL),
    (address_stats.address_tx_counts, fl.ADDRESS_TX_COUNTS_SQL),
    (address_stats.address_reuse, fl.ADDRESS_REUSE_SQL),
    (transaction_stats.change_outputs, co.CHANGE_OUTPUTS_SQL),
    (transaction_stats.unspent_value_by_age, co.UNSPENT_VALUE_BY_AGE_SQL),
    (address_stats.address_first_last_seen, bl.ADDRESS_FIRST_LAST_SEEN_SQL),
    (address_stats.address_balance_history, bl.ADDRESS_BALANCE_HISTORY_SQL),
    (address_stats.balance_histogram, address_stats.BALANCE_HISTOGRAM_SQL),
    (address_stats.balance_concentration, address_stats.BALANCE_CONCENTRATION_SQL),
    (address_stats.address_report, address_stats.ADDRESS_REPORT_SQL),
    (address_stats.write_report_lines, address_stats.WRITE_REPORT_SQL),
    (transaction_stats.total_output_value, tr.TOTAL_OUTPUT_VALUE_SQL),
    (transaction_stats.ledger_ratios, tr.LEDGER_RATIOS_SQL),
    (transaction_stats.last_record_id, tr.LAST_RECORD_ID_SQL),
    (transaction_stats.block_statistics, bl.BLOCK_STATISTICS_SQL),
    (transaction_stats.block_intervals, bl.BLOCK_INTERVALS_SQL),
    (transaction_stats.daily_activity, bl.DAILY_ACTIVITY_SQL),
    (transaction_stats.transaction_report, transaction_stats.TRANSACTION_REPORT_SQL),
    (clustering.ownership_edges, ow.OWNERSHIP_EDGES_SQL),
    (clustering.known_edges, ow.KNOWN_EDGES_SQL),
    (clustering.ownership_edge_build, ow.DISTINCT_EDGES_SQL),
    (clustering.connected_components, us.CONNECTED_COMPONENTS_SQL),
    (clustering.cluster_addresses, us.CLUSTER_ADDRESSES_SQL),
    (user_stats.user_balances, us.USER_BALANCES_SQL),
    (user_stats.user_activity, us.USER_ACTIVITY_SQL),
    (user_stats.user_flows, us.USER_FLOWS_SQL),
    (user_stats.user_report, us.USER_REPORT_SQL),
    (user_stats.top_senders_by_value, us.TOP_SENDERS_BY_VALUE_SQL),
    (user_stats.user_first_last_seen, us.USER_FIRST_LAST_SEEN_SQL),
    (transaction_stats.coinbase_payouts, tr.COINBASE_PAYOUTS_SQL),
    (quality_jobs.clean_tx_inputs, qa.CLEAN_TX_INPUTS_SQL),
    (quality_jobs.dangling_inputs, qa.DANGLING_INPUTS_SQL),
    (quality_jobs.double_spent_outputs, qa.DOUBLE_SPENT_OUTPUTS_SQL),
    (quality_jobs.unspent_outputs, qa.UNSPENT_OUTPUTS_SQL),
    (quality_jobs.transaction_fees, qa.TRANSACTION_FEES_SQL),
    (quality_jobs.header_count_mismatches, qa.HEADER_COUNT_MISMATCHES_SQL),
    (quality_jobs.duplicate_tx_hashes, qa.DUPLICATE_TX_HASHES_SQL),
    (quality_jobs.orphan_transactions, qa.ORPHAN_TRANSACTIONS_SQL),
    (quality_jobs.validate_ledger, qa.VALIDATE_LEDGER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_oracle(spark, duck, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    assert bag(job(spark, folder).collect()) == bag(duck(folder).execute(sql).fetchall())


def test_days_are_utc_whatever_the_session_zone(spark, duck, data_root):
    folder = os.path.join(data_root, "sf0.001")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        daily = bag(transaction_stats.daily_activity(spark, folder).collect())
        history = address_stats.address_balance_history(spark, folder)
        months = bag(history.select("addr_id", "month", "balance_end").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert daily == bag(duck(folder).execute(bl.DAILY_ACTIVITY_SQL).fetchall())
    want = duck(folder).execute(f"SELECT addr_id, month, balance_end FROM ({bl.ADDRESS_BALANCE_HISTORY_SQL})")
    assert months == bag(want.fetchall())
