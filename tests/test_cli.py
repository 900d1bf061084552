from dunlin.__main__ import JOBS, main
from dunlin.plans import sql_checks


def test_job_catalog_lists_every_checked_job(capsys):
    main(["--list"])
    listed = set(capsys.readouterr().out.split())
    assert listed == set(JOBS)
    assert set(sql_checks.JOBS) <= set(JOBS)
