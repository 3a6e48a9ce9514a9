"""Jobs that follow one another on a lasting catalog store, and comparing its versions."""

import json

from harvestry.functions.tagging import Taxonomy
from harvestry.operators.catalog import TableChange
from harvestry.plans import jobs
from harvestry.sources.store import CatalogStore
from tests.conftest import data_dir


def test_cycles_follow_one_another_on_one_store(spark, tmp_path):
    root, store_root = data_dir("sf0.001"), str(tmp_path / "store")
    stored = spark.read.parquet(f"{root}/vacancies.parquet").count()
    jobs.discovery_cycle(spark, root, store_root=store_root)
    results = jobs.ingest_cycle(spark, root, store_root=store_root)
    inserted = results.where("outcome = 'inserted'").count()
    jobs.refresh_cycle(spark, root, store_root=store_root)
    store = CatalogStore(spark, store_root)
    assert [m["version"] for m in store.markers()] == [0, 1, 2, 3]
    assert store.read("vacancies").count() == stored + inserted
    changes = jobs.catalog_snapshot_diff(spark, root, store_root, older=1, newer=2)
    assert changes.where("table_name = 'vacancies' AND change = 'inserted'").count() == inserted


def test_added_rows_are_written_beside_the_table(spark, tmp_path):
    store = CatalogStore(spark, str(tmp_path))
    row = lambda i: spark.createDataFrame([(i, f"e{i}")], "id long, title string")
    store.publish({"employers": row(1)}, "a")
    (tmp_path / "_published" / "v000002-left" / "_temporary").mkdir(parents=True)
    for i in range(2, 20):
        CatalogStore(spark, str(tmp_path)).publish({}, i, {"employers": TableChange(added=row(i))})
    store = CatalogStore(spark, str(tmp_path))
    assert sorted(r.id for r in store.read("employers").collect()) == list(range(1, 20))
    assert store.read("employers", version=3).count() == 3


def test_dictionary_file(spark, tmp_path):
    (tmp_path / "skills.json").write_text(json.dumps({"general": {"Dev": ["dev", "coder"]}}, indent=1))
    rows = Taxonomy.from_file(spark, str(tmp_path / "skills.json")).rows.collect()
    assert sorted(r.pattern for r in rows) == ["coder", "dev"]
