"""Arrow batch operators run even where Python workers cannot import this package."""

import os
import subprocess
import sys
import textwrap
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def test_statistics_need_no_package_on_workers(scratch):
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {str(ROOT)!r})
        from ledgerlens import build_session
        from ledgerlens.model import TX_OUTPUTS
        from ledgerlens.operators import distribution as di, merges as me, sketches as sk
        spark = build_session("local[2]", shuffle_partitions=2, conf={{"spark.ui.showConsoleProgress": "false"}})
        spark.sparkContext.setLogLevel("ERROR")
        rows = [(i, 0, 1 if i % 3 else i, 10) for i in range(300)]
        outputs = spark.createDataFrame(rows, TX_OUTPUTS)
        top = {{r.addr_id for r in sk.approx_top_receivers(outputs).collect()}}
        balances = spark.createDataFrame([(i, i) for i in range(1, 50)], "addr_id bigint, balance bigint")
        row = di.balance_concentration(balances).first()
        members = spark.createDataFrame([(1, 5), (1, 6), (2, 7), (2, 6)], "tx_id bigint, addr_id bigint")
        merges = sorted(map(tuple, me.user_merges(members, {scratch!r} + "/merges").collect()))
        print("RESULT", sorted(top)[:1], row.n_positive, merges)
        spark.stop()
        """
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", script], cwd=scratch, env=env, capture_output=True, text=True, timeout=600
    )
    assert "RESULT [1] 49 [(1, 2, 1, 2), (2, 2, 2, 3)]" in done.stdout, done.stderr[-2000:]
