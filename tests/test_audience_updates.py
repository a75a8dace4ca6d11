"""Updated audiences equal fresh builds, whatever changed, and leave old visit files alone."""

import os

import pytest
from pyspark.sql import functions as F

from tierwise.operators.audience import AudienceSources
from tierwise.plans.monthly import build_audience
from tierwise.plans.updates import audience_changes, update_audience
from tierwise.schemas import AUDIENCE, RAW_TABLES
from tierwise.sources import StageStore, TableFrames
from tierwise.testing import diff, spark_rows

M = "202505"
RULES = [("gws", "sport", "s"), ("kw", "shop", "s"), ("ws", "news.test", "t"), ("sh", "www.x.test", "t")]
VISITS = {
    "labelled_visits": [("a", "news/sport", ["x.test"], M), (None, "sport", None, M), ("z", "sport", ["old.test"], "202504")],
    "domain_visits": [("b", "shop.test", None, M), ("c", "news.test", None, M), ("c", "news.test", None, M)],
    "host_visits": [("h", "www.x.test", None, M), (None, "www.x.test", None, M)],
    "domain_catalog": [("shop.test", M), ("news.test", M)],
}


class Landing:
    """Made-up raw tables as folders that files are added to."""

    def __init__(self, spark, root):
        self.spark, self.root, self.rules = spark, root, list(RULES)
        for name, rows in VISITS.items():
            self.add(name, *rows)

    def add(self, name, *rows):
        self.spark.createDataFrame(rows, RAW_TABLES[name]).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def tables(self):
        frames = {name: self.spark.read.schema(RAW_TABLES[name]).parquet(f"{self.root}/{name}") for name in VISITS}
        frames["segment_rules"] = self.spark.createDataFrame([(*r, M) for r in self.rules], RAW_TABLES["segment_rules"])
        return TableFrames(self.spark, frames)

    def fresh(self):
        tables = self.tables()
        return spark_rows(build_audience(AudienceSources.from_tables(tables), tables.table("segment_rules"), M))


@pytest.fixture()
def landing(spark, workdir):
    return Landing(spark, f"{workdir}/raw")


def test_updates_equal_fresh_builds(spark, landing, workdir):
    store = StageStore(f"{workdir}/store")
    other = spark.createDataFrame([("x", "s", "x.test", "202504")], AUDIENCE)
    other.drop("month").write.parquet(f"{store.audience}/month=202504")

    def late_visits():
        landing.add("domain_visits", ("late", "shop.test", None, M), ("b", "shop.test", None, M), ("n", "other.test", None, M))

    changes = [
        lambda: None,
        lambda: None,
        late_visits,
        lambda: landing.rules.append(("ws", "shop.test", "s")),  # supports rows that "shop" selects too
        lambda: landing.rules.remove(("kw", "shop", "s")),
        lambda: landing.rules.append(("kw", "other", "s")),
        lambda: landing.add("domain_catalog", ("other.test", M)),
        lambda: landing.add("host_visits", ("i", "www.x.test", None, M)),
        landing.rules.clear,
        lambda: landing.rules.extend(RULES),
    ]
    for change in changes:
        change()
        assert diff(spark_rows(update_audience(landing.tables(), M, store)), landing.fresh()) is None
        assert store.read(spark, "audience", "202504").collect() == other.collect()


def test_unchanged_visit_files_are_not_read(spark, landing, workdir):
    store = StageStore(f"{workdir}/store")
    update_audience(landing.tables(), M, store)
    old = landing.tables().table("domain_visits").inputFiles()
    landing.add("domain_visits", ("late", "shop.test", None, M), ("late", "news.test", None, M))
    expected = landing.fresh()
    for file in (f.removeprefix("file://") for f in old):
        # Damage the pages of the old file, but neither its footer, its size nor its time.
        stat = os.stat(file)
        with open(file, "r+b") as f:
            f.seek(4)
            f.write(b"\0" * 40)
        crc = os.path.join(os.path.dirname(file), f".{os.path.basename(file)}.crc")
        os.remove(crc)
        os.utime(file, ns=(stat.st_atime_ns, stat.st_mtime_ns))
    with pytest.raises(Exception):
        landing.fresh()
    assert diff(spark_rows(update_audience(landing.tables(), M, store)), expected) is None


def test_replaced_files_void_what_they_supported(spark, landing, workdir):
    store = StageStore(f"{workdir}/store")
    update_audience(landing.tables(), M, store)
    spark.createDataFrame([("new", "news.test", None, M)], RAW_TABLES["domain_visits"]).write.mode("overwrite").parquet(f"{landing.root}/domain_visits")
    assert diff(spark_rows(update_audience(landing.tables(), M, store)), landing.fresh()) is None


def test_changes_between_audiences(spark):
    before = spark.createDataFrame([("a", "s", None, M), ("b", "s", "x", M), ("b", "s", "x", M)], AUDIENCE)
    after = spark.createDataFrame([("a", "s", None, M), (None, "s", "x", M)], AUDIENCE)
    assert sorted(map(tuple, audience_changes(before, after).collect()), key=str) == [("b", "s", "x", M, "removed"), (None, "s", "x", M, "added")]
    assert audience_changes(before, before.where(F.lit(True))).count() == 0
