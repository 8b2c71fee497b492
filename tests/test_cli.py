"""The command line lists every job."""

from uptake.__main__ import jobs, main
from tests.jobs import all_jobs


def test_lists_all_jobs(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert set(all_jobs()) <= listed
    assert "cross_attach_report" in jobs()
