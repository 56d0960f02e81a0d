"""Streams and stores: folder tables, odd feeds, replays and compaction."""

import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from edgestat import schemas
from edgestat.operators import b2b_layouts, normalize, ott_layouts
from edgestat.plans import logs, reports
from edgestat.queries import streams, traffic
from edgestat.sinks.files import publish_report
from edgestat.sources.tables import read_records, read_table
from edgestat.streaming import hourly
from edgestat.streaming.feed import Feed
from tests.helpers import envelope, records
from tests.test_layouts import FH_B2B, FH_HDP, FH_HLS, HW_ACC, ZTE_ACC, ZTE_B2B

TABLES = ["b2b_log_records", "ott_log_records", "cpu_metric_records"]
STATES = ["b2b_kpi_state", "ott_kpi_state"]
ENDLESS = "9" * 20


def same(a, b) -> bool:
    return Counter(map(str, a.collect())) == Counter(map(str, b.select(*a.columns).collect()))


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def folders(spark, small, tmp_path_factory):
    """The small tables with each record table as a folder of three part files."""
    root = tmp_path_factory.mktemp("folders")
    for table in TABLES:
        read_records(spark, small, table).repartition(3).write.parquet(f"{root}/{table}.parquet")
    for table in STATES:
        shutil.copy(f"{small}/{table}.parquet", root)
    return str(root)


def rounded(df):
    doubles = {f.name: F.round(f.name, 3).alias(f.name) for f in df.schema if f.dataType.simpleString() == "double"}
    return df.select(*[doubles.get(c, c) for c in df.columns])


@pytest.mark.parametrize("job", [
    streams.b2b_kpi_stream, streams.ott_kpi_stream, streams.b2b_landing_stream, streams.ott_landing_stream, streams.ott_fh_quarantine_stream, streams.cpu_metrics_index,
])
def test_streams_read_files_and_folders_alike(spark, small, folders, job):
    whole, parts = rounded(job(spark, small)), rounded(job(spark, folders))
    assert whole.count() > 0 and same(whole, parts)


def feed(spark, tmp_path, b2b, ott):
    root = str(tmp_path / "tables")
    records(spark, b2b).write.parquet(f"{root}/b2b_log_records.parquet")
    records(spark, ott).write.parquet(f"{root}/ott_log_records.parquet")
    return root


@pytest.mark.parametrize("good,bad", [(2, 0), (0, 2), (0, 0)])
def test_feeds_without_good_or_bad_lines(spark, tmp_path, good, bad):
    web = [(b2b_layouts.FH_TOPIC, envelope(FH_B2B))] * good + [(b2b_layouts.FH_TOPIC, "not json")] * bad
    video = [(ott_layouts.FH_HDP_TOPIC, envelope(FH_HDP))] * good + [(ott_layouts.FH_HDP_TOPIC, envelope("a|b"))] * bad
    root = feed(spark, tmp_path, web, video)
    assert traffic.line_quarantine(spark, root).count() == 2 * bad
    for job, schema in ((streams.b2b_landing_stream, schemas.B2B_FACT), (streams.ott_landing_stream, schemas.OTT_FACT)):
        landed = job(spark, root)
        assert landed.count() == good
        assert {f.name: f.dataType for f in schema}.items() <= {f.name: f.dataType for f in landed.schema}.items()


@pytest.mark.parametrize("layout,line", [
    (b2b_layouts.zte_requests(), ZTE_B2B.replace("540.000", ENDLESS)), (b2b_layouts.zte_facts(), ZTE_B2B.replace("540.000", ENDLESS)),
    (ott_layouts.hw_facts(), HW_ACC.replace("540000", ENDLESS)), (ott_layouts.zte_facts(), ZTE_ACC.replace("540000", ENDLESS)),
    (ott_layouts.fh_hdp_facts(), FH_HDP.replace("|540|", f"|{ENDLESS}|")), (ott_layouts.fh_hls_facts(), FH_HLS.replace("|540|", f"|{ENDLESS}|")),
])
def test_endless_durations_are_rejected(spark, layout, line):
    row = normalize.parse(records(spark, [(layout.topic, envelope(line))]), [layout]).first()
    assert row["reason"] == normalize.BAD_DURATION


def kpis(spark, total):
    row = {f.name: total if f.name == "total" else "k" if f.dataType.simpleString() == "string" else 0 for f in schemas.B2B_KPI}
    return spark.createDataFrame([row], "total long, " + ", ".join(f"{k} {'string' if v == 'k' else 'long'}" for k, v in row.items() if k != "total")).select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.B2B_KPI]
    )


def test_history_keeps_every_run(spark, tmp_path):
    for n in (1, 2):
        assert publish_report(spark, spark.range(n), f"{tmp_path}/history", f"{tmp_path}/latest").count() == n
    assert spark.read.parquet(f"{tmp_path}/history").count() == 3 and spark.read.parquet(f"{tmp_path}/latest").count() == 2


def test_hourly_runs_end_like_the_stream(spark, small):
    runs = sorted(streams.b2b_kpi_hourly_runs(spark, small).collect(), key=lambda r: r["arrival_hour"])
    seed = read_table(spark, small, "b2b_kpi_state").count()
    store = streams.b2b_kpi_stream(spark, small).agg(F.count("*"), F.sum("total"), F.sum("sum_filesize")).first()
    assert (runs[-1]["store_keys"], runs[-1]["store_total"]) == (store[0], store[1]) and runs[-1]["store_bytes"] == pytest.approx(store[2])
    assert [r["store_keys"] - r["new_keys"] for r in runs] == [seed, *(r["store_keys"] for r in runs[:-1])]
    assert sum(r["records"] for r in runs) == read_records(spark, small, "b2b_log_records").count()


def test_backfill_from_text_lands_the_same_facts(spark, small):
    facts = streams.b2b_archive_backfill(spark, small)
    landed = streams.b2b_landing_stream(spark, small).drop("topic", "partition", "offset")
    assert facts.count() > 0 and same(facts, landed)


def test_each_run_reports_what_had_arrived(spark, sf01, tmp_path):
    records = read_records(spark, sf01, "b2b_log_records")
    domains, servers = read_table(spark, sf01, "busi_domain"), read_table(spark, sf01, "busi_server")
    runs = [1_709_514_000_000, 1_709_517_600_000, 1_709_524_800_000]
    history = hourly.land_and_report(spark, records, domains, servers, runs, str(tmp_path))
    wanted = [reports.b2b_snapshot_report(logs.b2b_facts(records.where(F.unix_millis("timestamp") <= now)), domains, servers, now) for now in runs]
    assert all(not w.isEmpty() for w in wanted[1:])
    assert same(rounded(history), rounded(wanted[0].union(wanted[1]).union(wanted[2])))


def test_many_tasks_can_share_a_part_of_a_feed(spark, tmp_path):
    text = F.concat(*[F.sha2(F.concat("id", F.lit(f"/{i}")), 256) for i in range(8)])  # made-up lines that don't compress
    Feed(spark.range(30_000).select("id", text.alias("value")).coalesce(1), F.lit("a"), str(tmp_path))
    groups = [pq.ParquetFile(f).metadata.num_row_groups for f in tmp_path.glob("held/part=a/*.parquet")]
    assert sum(groups) >= 3
