"""The command-line entry lists the jobs and writes one job's result."""

from wattline.__main__ import available, main


def test_list_and_run(spark, small, scratch, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "monthly_by_plant" in listed and set(listed) == set(available())
    assert main(["monthly_total", small, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
    assert main(["no_such_job", small, f"{scratch}/x"]) == 2
