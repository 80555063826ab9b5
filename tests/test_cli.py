"""The command line: load delivered files into a store, then compute and store the reports."""

from __future__ import annotations

import os

from rewardlens.__main__ import main
from rewardlens.sources.store import TableStore, read_report


def write(path: str, text: str) -> str:
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_load_then_reports(spark, scratch_dir):
    # Made-up delivered files.
    d = scratch_dir
    args = ["load", "--store", os.path.join(d, "store"),
            "--campaign", write(os.path.join(d, "c.csv"), "id,name,status\n1,Alpha,active\n"),
            "--reward-campaign", write(os.path.join(d, "rc.csv"),
                                       "id,reward_name,updated_at,campaign_id\n10,Coffee,2019-07-01 00:00:00,1\n"),
            "--reward-transaction", write(os.path.join(d, "rt.csv"),
                                          "id,status,updated_at,reward_campaign_id\n"
                                          "1,redeemed,2019-08-12 01:00:00,10\n2,redeemed,2019-08-19 01:00:00,10\n"),
            "--http-log", write(os.path.join(d, "log.txt"),
                                "2019-08-26T10:00:00 GET /campaigns/1 9\n2019-08-26T10:01:00 POST /rewards/10 9\n"),
            "--mapping", write(os.path.join(d, "m.csv"), "campaign_id,reward_id\n1,10\n")]
    assert main(args) == 0
    assert main(["reports", "--store", os.path.join(d, "store")]) == 0
    store = TableStore(spark, os.path.join(d, "store"))
    sessions = read_report(store, "http_log_analyze_task_result").collect()
    assert [(r["campaigns"], r["rewards_issued"], r["reward_driven_by_campaign_view"]) for r in sessions] == [
        ("[1]", "[10]", True)]
    weekly = read_report(store, "sql_task_b_result").collect()
    assert [tuple(r)[:3] for r in weekly] == [("Coffee", 1, 0.0), ("Coffee", 1, 0.0)]


def test_rejected_load_returns_an_error_code(spark, scratch_dir):
    d = scratch_dir
    args = ["load", "--store", os.path.join(d, "store"),
            "--campaign", write(os.path.join(d, "c.csv"), "id,name,status\n1,Alpha,active\n1,Again,active\n"),
            "--reward-campaign", write(os.path.join(d, "rc.csv"), "id,reward_name,updated_at,campaign_id\n"),
            "--reward-transaction", write(os.path.join(d, "rt.csv"), "id,status,updated_at,reward_campaign_id\n"),
            "--http-log", write(os.path.join(d, "log.txt"), "\n"),
            "--mapping", write(os.path.join(d, "m.csv"), "campaign_id,reward_id\n")]
    assert main(args) == 2
    assert not TableStore(spark, os.path.join(d, "store")).exists("campaign")
