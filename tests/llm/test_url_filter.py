"""Registered domains under suffixes of several labels."""

from claimflow.llm.url_filter import host_reputation


def test_new_hosts_are_judged_by_their_site_under_long_suffixes(spark):
    rows = [(f"{h}.bad.co.uk", "block") for h in "abcd" for _ in range(20)]
    rows += [(f"{h}.good{i}.co.uk", "allow") for i in range(10) for h in "ab" for _ in range(20)]
    rows += [("new.bad.co.uk", None), ("new.good1.co.uk", None), ("co.uk", None)]
    share = {r.host: r.blocked_share for r in host_reputation(spark.createDataFrame(rows, "host string, verdict string")).collect()}
    assert share["new.bad.co.uk"] > 0.8 and share["new.good1.co.uk"] < 0.2
