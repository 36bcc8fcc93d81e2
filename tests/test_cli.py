"""The command line runs a day end to end and writes reports."""

from swaplake.__main__ import main
from swaplake.plans.silver import read_gold, read_silver
from tests.landing_files import golden_tree


def test_day_end_to_end(spark, scratch, capsys):
    root = golden_tree(scratch)
    main(["ingest", "--landing", root, "--bronze", f"{scratch}/bronze", "--day", "2023-10-28"])
    assert '"2023-10-28": 8' in capsys.readouterr().out
    args = ["refresh-silver", "--bronze", f"{scratch}/bronze", "--silver", f"{scratch}/silver",
            "--staging", f"{scratch}/staging", "--quarantine", f"{scratch}/quarantine", "--gold", f"{scratch}/gold"]
    main(args)
    assert read_silver(spark, f"{scratch}/silver").count() == 8
    main(args)
    gold = {r.customer_id: r.transaction_count for r in read_gold(spark, f"{scratch}/gold").collect()}
    assert gold == {10: 3, 20: 2, 30: 2, 40: 1}


def test_report_command(spark, sf001, scratch):
    main(["report", "execution_plan_mix", "--tables", sf001, "--out", f"{scratch}/mix"])
    assert spark.read.parquet(f"{scratch}/mix").count() > 0


def test_stream_commands_process_what_has_landed(spark, scratch):
    root = golden_tree(scratch)
    main(["stream-bronze", "--landing", root, "--bronze", f"{scratch}/sb", "--checkpoint", f"{scratch}/ck1",
          "--available-now"])
    assert spark.read.parquet(f"{scratch}/sb").count() == 8
    main(["stream-silver", "--landing", root, "--checkpoint", f"{scratch}/ck2", "--silver", f"{scratch}/silver",
          "--versions", f"{scratch}/versions", "--staging", f"{scratch}/staging",
          "--quarantine", f"{scratch}/quarantine", "--gold", f"{scratch}/gold", "--available-now"])
    assert read_silver(spark, f"{scratch}/silver").count() == 8
    gold = {r.customer_id: r.transaction_count for r in read_gold(spark, f"{scratch}/gold").collect()}
    assert gold == {10: 3, 20: 2, 30: 2, 40: 1}
