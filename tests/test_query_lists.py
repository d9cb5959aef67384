"""Query lists per care unit against the discrepancy log and the stays."""

import os
from collections import defaultdict

from wardwatch.plans import results
from wardwatch.sources.tables import read_table


def test_every_log_entry_stands_in_the_list_of_its_unit(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    log = {r["record_id"]: r for r in results.discrepancy_log(spark, tables).collect()}
    results.unit_query_lists(spark, tables)
    rows = results.unit_query_lists(spark, tables).collect()
    assert len(rows) == len(log) and {r["record_id"] for r in rows} == log.keys()
    stays, latest = {}, {}
    for s in read_table(spark, tables, "icustays").collect():
        stays[s["stay_id"]] = s["first_careunit"]
        latest[s["hadm_id"]] = max(latest.get(s["hadm_id"], (s["intime"], s["stay_id"])), (s["intime"], s["stay_id"]))
    numbers = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["record_id"]):
        entry = log[r["record_id"]]
        for name in ("subject_id", "hadm_id", "check_type", "variable", "severity"):
            assert r[name] == entry[name]
        if r["check_type"] == "Completeness":
            assert r["stay_id"] == latest.get(r["hadm_id"], (None, None))[1]
        assert r["care_unit"] == stays.get(r["stay_id"]) and r["request"]
        numbers[r["care_unit"]].append(r["query_no"])
    assert all(n == list(range(1, len(n) + 1)) for n in numbers.values())
