"""Streaming jobs over hand-made release files, with a restart in between."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import Counter


from waitlens.operators.cleaning import clean_fact
from waitlens.plans import views as V
from waitlens.plans.quality import bad_rows
from waitlens.sources.store import SnapshotTable, VersionedFolder
from waitlens.streaming import releases as S

from .builders import raw_rows

T0 = dt.datetime(2025, 1, 1, 12, 0)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _files(spark):
    rows = [
        ("r1.xlsx", "final", T0),
        ("r2_draft.xlsx", "draft", T0 + dt.timedelta(days=1)),
        ("r3.xlsx", "final", T0 + dt.timedelta(days=2)),
        ("r0_old.xlsx", "final", T0 - dt.timedelta(days=30)),
    ]
    return spark.createDataFrame(rows, "file_name string, status string, published_at timestamp")


def _release(spark, name):
    anomaly = {"PERCENTILE_COMP_50TH": None, "COMPLETED": "7"}
    if name == "r1.xlsx":
        rows = [{}, {"HOSPITAL_NAME": "A", **anomaly}, {"HOSPITAL_NAME": "All Facilities"}]
    elif name == "r2_draft.xlsx":
        rows = [{"QUARTER": "Q5"}, {"WAITING": "2.5"}, {}]
    elif name == "r3.xlsx":
        rows = [{"WAITING": "11"}, {"HOSPITAL_NAME": "A", **anomaly}, {"HOSPITAL_NAME": "B", **anomaly},
                {"HOSPITAL_NAME": "B", **anomaly}, {"FISCAL_YEAR": "2018/19"}]
    else:
        rows = [{"WAITING": "1"}]
    return raw_rows(spark, rows, source_file=name)


def _publish(spark, landing, staging, name, when):
    out = f"{staging}/{name}"
    _release(spark, name).coalesce(1).write.parquet(out)
    part = sorted(glob.glob(f"{out}/part-*.parquet"))[0]
    target = f"{landing}/{name}.parquet"
    os.replace(part, target)
    os.utime(target, (when.timestamp(), when.timestamp()))


def _two_rounds(spark, run):
    """Publish r1 and the draft, run; publish r3 and a late old file, run again."""
    base = tempfile.mkdtemp(prefix="waitlens-stream-")
    landing, staging, ckpt = f"{base}/landing", f"{base}/staging", f"{base}/ckpt"
    os.makedirs(landing)
    _publish(spark, landing, staging, "r1.xlsx", T0)
    _publish(spark, landing, staging, "r2_draft.xlsx", T0 + dt.timedelta(days=1))
    run(S.release_stream(spark, landing), ckpt, base)
    _publish(spark, landing, staging, "r3.xlsx", T0 + dt.timedelta(days=2))
    _publish(spark, landing, staging, "r0_old.xlsx", T0 + dt.timedelta(days=3))
    run(S.release_stream(spark, landing), ckpt, base)
    return base


def test_ingest_applies_newest_final_release_once(spark):
    files = _files(spark)
    stores = {}

    def run(stream, ckpt, base):
        stores["s"] = stores.get("s") or SnapshotTable(spark, f"{base}/fact")
        S.ingest_releases(spark, stream, files, stores["s"], ckpt)

    _two_rounds(spark, run)
    store = stores["s"]
    assert _bag(store.read()) == _bag(clean_fact(_release(spark, "r3.xlsx")))
    assert [m for m in (store.meta()["source_file"],)] == ["r3.xlsx"]
    assert len(store.versions()) == 2


def test_recovery_view_follows_applied_release(spark):
    files = _files(spark)
    state = {}

    def run(stream, ckpt, base):
        state.setdefault("store", SnapshotTable(spark, f"{base}/fact"))
        state.setdefault("results", VersionedFolder(spark, f"{base}/recovery"))
        S.recovery_view(spark, stream, files, state["store"], state["results"], ckpt)

    _two_rounds(spark, run)
    expected = V.covid_recovery(clean_fact(_release(spark, "r3.xlsx")))
    assert _bag(S.latest_recovery(spark, state["results"])) == _bag(expected)


def test_anomaly_alerts_are_multiset_additions(spark):
    files = _files(spark)
    state = {}

    def run(stream, ckpt, base):
        state.setdefault("state", VersionedFolder(spark, f"{base}/state"))
        state.setdefault("alerts", VersionedFolder(spark, f"{base}/alerts"))
        S.anomaly_alerts(spark, stream, files, state["state"], state["alerts"], ckpt)

    _two_rounds(spark, run)
    alerts = S.read_alerts(spark, state["alerts"]).collect()
    assert [(r["source_file"], r["hospital_name"]) for r in alerts] == [("r3.xlsx", "B"), ("r3.xlsx", "B")]


def test_quarantine_stream_is_exactly_once(spark):
    sinks = {}

    def run(stream, ckpt, base):
        sinks["path"] = f"{base}/quarantine"
        S.quarantine_stream(spark, stream, sinks["path"], ckpt)

    _two_rounds(spark, run)
    got = _bag(S.read_quarantine(spark, sinks["path"]).select("source_file", "QUARTER", "WAITING", "reason"))
    allrows = _release(spark, "r2_draft.xlsx")
    assert got == _bag(bad_rows(allrows).select("source_file", "QUARTER", "WAITING", "reason"))
    assert sum(got.values()) == 2


def test_profile_stream_counts_each_row_once(spark):
    state = {}

    def run(stream, ckpt, base):
        state.setdefault("results", VersionedFolder(spark, f"{base}/profile"))
        S.release_profile_stream(spark, stream, state["results"], ckpt)

    _two_rounds(spark, run)
    prof = {r["source_file"]: r for r in S.latest_profile(spark, state["results"]).collect()}
    assert {k: v["rows"] for k, v in prof.items()} == {"r1.xlsx": 3, "r2_draft.xlsx": 3, "r3.xlsx": 5, "r0_old.xlsx": 1}
    assert prof["r1.xlsx"]["rollup_rows"] == 1 and prof["r2_draft.xlsx"]["bad_label_rows"] == 1
    assert prof["r3.xlsx"]["null_p50"] == 3


def test_release_in_several_files_and_listed_late_is_complete(spark):
    base = tempfile.mkdtemp(prefix="waitlens-stream-")
    landing, register = f"{base}/landing", f"{base}/register"
    store = SnapshotTable(spark, f"{base}/fact")
    schema = "file_name string, status string, published_at timestamp"
    spark.createDataFrame([("r1.xlsx", "final", T0)], schema).write.parquet(register)
    land = lambda name, hospital: raw_rows(spark, [{"HOSPITAL_NAME": hospital}], source_file=name).coalesce(1).write.mode("append").parquet(landing)
    run = lambda: S.ingest_releases(spark, S.release_stream(spark, landing), spark.read.schema(schema).parquet(register), store, f"{base}/ckpt")
    held = lambda: sorted(r["hospital_name"] for r in store.read().collect())
    land("r1.xlsx", "A"), land("r1.xlsx", "B"), land("r2.xlsx", "C")
    run()
    assert held() == ["A", "B"]  # r2 is not listed yet
    spark.createDataFrame([("r2.xlsx", "final", T0 + dt.timedelta(days=1))], schema).write.mode("append").parquet(register)
    land("r2.xlsx", "D")
    run()
    assert held() == ["C", "D"]


def test_alerts_of_a_release_in_several_files_or_listed_late(spark):
    base = tempfile.mkdtemp(prefix="waitlens-stream-")
    landing, register = f"{base}/landing", f"{base}/register"
    state, alerts = VersionedFolder(spark, f"{base}/state"), VersionedFolder(spark, f"{base}/alerts")
    schema = "file_name string, status string, published_at timestamp"

    def enlist(name, days):
        row = (name, "final", T0 + dt.timedelta(days=days))
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(register)

    def land(name, *hospitals):
        rows = [{"HOSPITAL_NAME": h, "PERCENTILE_COMP_50TH": None} for h in hospitals]
        raw_rows(spark, rows, source_file=name).coalesce(1).write.mode("append").parquet(landing)

    def alerted():
        S.anomaly_alerts(spark, S.release_stream(spark, landing), spark.read.schema(schema).parquet(register), state, alerts, f"{base}/ckpt")
        return sorted((r["source_file"], r["hospital_name"]) for r in S.read_alerts(spark, alerts).collect())

    enlist("r1.xlsx", 0), enlist("r2.xlsx", 1)
    land("r1.xlsx", "A"), land("r2.xlsx", "A", "B"), land("r2.xlsx", "B", "C")
    assert alerted() == [("r2.xlsx", h) for h in "BBC"]
    land("r3.xlsx", "C", "D")
    assert alerted() == [("r2.xlsx", h) for h in "BBC"]  # r3 is not listed yet
    enlist("r3.xlsx", 2)
    land("r3.xlsx", "E")
    expected = [("r2.xlsx", h) for h in "BBC"] + [("r3.xlsx", h) for h in "DE"]
    assert alerted() == expected
    assert alerted() == expected  # nothing new has arrived


def test_restart_after_a_killed_write(spark):
    base = tempfile.mkdtemp(prefix="waitlens-stream-")
    results = VersionedFolder(spark, f"{base}/profile")
    raw_rows(spark, [{}, {}], source_file="r1.xlsx").write.parquet(f"{base}/landing")
    os.makedirs(results.new_path("000000000000"))  # as a stopped attempt leaves it
    S.release_profile_stream(spark, S.release_stream(spark, f"{base}/landing", 100), results, f"{base}/ckpt")
    assert [r["rows"] for r in S.latest_profile(spark, results).collect()] == [2]
