"""Hourly rate spikes on built hourly counts."""

from datetime import datetime, timedelta

from keyflow.operators.reports import rate_spikes

T0 = datetime(2024, 3, 1)


def test_spike_is_flagged_against_the_other_hours(spark):
    rows = [("api", T0 + timedelta(hours=h), 100, 2, 0) for h in range(48)]
    rows.append(("api", T0 + timedelta(hours=48), 100, 30, 0))
    rows.append(("api", T0 + timedelta(hours=49), 2, 2, 0))
    rows.append(("quiet", T0, 50, 0, 0))
    df = spark.createDataFrame(rows, "source string, hour timestamp, requests bigint, "
                                     "rejects bigint, timeouts bigint")
    out = {(r.source, r.metric, r.hour): r for r in rate_spikes(df).collect()}
    spike = out[("api", "reject_rate", T0 + timedelta(hours=48))]
    assert spike.flagged and spike.baseline_rate < 0.03
    assert not out[("api", "reject_rate", T0)].flagged
    # Too few bad outcomes to call, however high the rate.
    assert not out[("api", "reject_rate", T0 + timedelta(hours=49))].flagged
    # A source with a single hour has no baseline.
    assert out[("quiet", "reject_rate", T0)].baseline_rate is None
    assert not out[("quiet", "reject_rate", T0)].flagged
