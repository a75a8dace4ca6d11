"""Inclusive sizing limits, traffic month choice and de-duplicated traffic rows."""

from tierwise.operators.sizing import size_domains, sizing_drop_reasons
from tierwise.schemas import BACKTEST, DOMAIN_TRAFFIC

M, T = "202402", "202401"


def _bt(name, lead10k=5.0, cvr=0.1):
    row = {c: None for c in BACKTEST.fieldNames()}
    row.update(domainname=name, segment="s", filledform_all_prod=1, lead10k_all_prod=lead10k, cvr_all_prod=cvr, month=M)
    return tuple(row[c] for c in BACKTEST.fieldNames())


def test_limits(spark):
    backtest = spark.createDataFrame(
        [
            _bt("low_drop"), _bt("low_keep"), _bt("high_keep"), _bt("high_drop"),
            _bt("zero"), _bt("null_hits"), _bt("no_row"), _bt("run_month_only"),
            _bt("lead_keep", lead10k=10.0), _bt("lead_drop", lead10k=10.01),
            _bt("cvr_keep", cvr=0.2), _bt("cvr_drop", cvr=0.21), _bt("cvr_null", cvr=None),
            _bt("dup"), _bt("two"),
        ],
        BACKTEST,
    )
    ok = 1_000_000
    traffic = spark.createDataFrame(
        [
            ("low_drop", 51_839, T), ("low_keep", 51_840, T), ("high_keep", 71_280_000, T),
            ("high_drop", 71_280_001, T), ("zero", 0, T), ("null_hits", None, T), ("run_month_only", ok, M),
            ("lead_keep", ok, T), ("lead_drop", ok, T), ("cvr_keep", ok, T), ("cvr_drop", ok, T), ("cvr_null", ok, T),
            ("dup", ok, T), ("dup", ok, T), ("two", ok, T), ("two", 2 * ok, T),
        ],
        DOMAIN_TRAFFIC,
    )
    sized = size_domains(backtest, traffic, M, T).collect()
    kept = sorted(r["domainname"] for r in sized)
    assert kept == sorted(["low_keep", "high_keep", "lead_keep", "cvr_keep", "dup", "two", "two"])
    tps = {r["domainname"]: r["tps"] for r in sized}
    assert tps["low_keep"] == 51_840 / 30 / 12 / 60 / 60
    reasons = {r["reason"]: r["pairs"] for r in sizing_drop_reasons(backtest, traffic, M, T).collect()}
    assert reasons == {"tps_low": 1, "tps_high": 1, "no_traffic": 4, "lead10k_high": 1, "cvr_high": 2, "kept": 7}
