"""The command-line entry reports failures through its exit status."""
import os

from boardkiln import cli


def test_commands_report_failure(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    assert cli.main(["refresh", "--tables", tables, "--out", f"{scratch}/x"]) == 0
    # the table set holds boards that fail (empty sources, a template without marker)
    assert cli.main(["build", "--tables", tables, "--out", f"{scratch}/site", "--build-id", "20260101-000000"]) == 1
    assert cli.main(["check", "--tables", tables]) == 1


def test_refresh_runs_given_queries(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    with open(f"{scratch}/q.sql", "w") as f:
        f.write("select service, count(*) as n from current_orders where paid_won >= cast(:least as bigint) group by 1")
    args = ["refresh", "--tables", tables, "--out", f"{scratch}/x", "--extract", f"lines={scratch}/q.sql", "--param", "least=0"]
    assert cli.main([*args, "--min-rows", "2"]) == 0
    assert os.listdir(f"{scratch}/x") and open(f"{scratch}/x/lines.csv", encoding="utf-8-sig").readline() == "service,n\n"


def test_check_reads_a_built_site(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    cli.main(["build", "--tables", tables, "--out", f"{scratch}/site", "--build-id", "20260101-000000"])
    # boards that failed the build have no page, so the check of this site fails too
    assert cli.main(["check", "--tables", tables, "--out", f"{scratch}/site"]) == 1


def test_regular_run_then_rollback_and_own_jobs(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    site = ["--tables", tables, "--out", f"{scratch}/site"]
    assert cli.main(["publish", *site, "--build-id", "20260101-000000"]) == 0
    assert cli.main(["rollback", *site]) == 0  # nothing is broken, so nothing is published
    assert os.listdir(f"{scratch}/site/manifest") == ["build_id=20260101-000000"]
    with open(f"{scratch}/jobs.json", "w") as f:
        f.write('[{"name": "a", "sql": "select 1 as x", "min_rows": 1}, {"name": "b", "sql": "select nothing"}]')
    assert cli.main(["refresh", "--tables", tables, "--out", f"{scratch}/x", "--jobs", f"{scratch}/jobs.json"]) == 1
    assert os.path.exists(f"{scratch}/x/a.csv")
