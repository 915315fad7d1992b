"""The command line runs the pipeline steps and reports failures by exit status."""

from metroframe.__main__ import main
from metroframe.sources.tables import TableStore, table_path


def test_cli_steps(spark, sf001, tmp_path):
    raw, marts, publish, state = (str(tmp_path / n) for n in ("raw", "marts", "publish", "state"))
    assert main(["bootstrap", "--raw", raw], spark) == 0
    landed = table_path(sf001, "landed_rows")
    assert main(["ingest", "--raw", raw, "--landed", landed], spark) == 0
    store = TableStore(spark, raw)
    loaded = store.read("terminal_otp").count()
    assert loaded > 0
    assert main(["ingest", "--raw", raw, "--landed", landed], spark) == 0
    assert store.read("terminal_otp").count() == loaded
    # Landed records alone are too few for the row-count checks, so the gate fails and blocks the marts.
    assert main(["daily", "--raw", raw, "--landed", landed, "--marts", marts], spark) == 1
    assert not TableStore(spark, marts).exists("mart_line_reliability")
    assert main(["merge", "--raw", raw, "--state", state, "--feed", "terminal_otp"], spark) == 0
    assert main(["studies", "--raw", sf001, "--publish", publish], spark) == 0
