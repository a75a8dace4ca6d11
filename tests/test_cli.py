"""The command line runs the monthly job and single jobs on the given tables."""

from tierwise.__main__ import find_job, main
from tierwise.schemas import TIERS
from tierwise.sources.datasets import scan_dataset_month


def test_run_and_job_commands(spark, sf_small, workdir):
    main(["run", "--tables", sf_small, "--store", f"{workdir}/store", "--month", "202505"])
    stored = scan_dataset_month(spark, f"{workdir}/store/tiers", "202505", TIERS, missing_ok=True)
    assert stored.columns == TIERS.fieldNames()
    main(["job", "label_reach", "--tables", sf_small, "--out", f"{workdir}/label_reach"])
    assert spark.read.parquet(f"{workdir}/label_reach").count() > 0


def test_unknown_job_is_refused():
    try:
        find_job("no_such_job")
    except SystemExit as err:
        assert "no_such_job" in str(err)
    else:
        raise AssertionError("an unknown job name must be refused")
