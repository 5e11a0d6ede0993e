import json
import uuid
from pathlib import Path

import pytest

from simrec.sources.kv_writer import client_source


def file_client(folder, refused=None):
    """Makes clients that stand in for a key-value server: one file for each batch."""

    class FileClient:
        def set_many(self, batch):
            if refused in batch:
                raise OSError("made-up network fault")
            (Path(folder) / uuid.uuid4().hex).write_text(json.dumps(batch))

        def close(self):
            (Path(folder) / f"closed-{uuid.uuid4().hex}").touch()

    return FileClient


def stored(folder):
    batches = [json.loads(f.read_text()) for f in folder.iterdir() if not f.name.startswith("closed")]
    return batches, {k: v for batch in batches for k, v in batch.items()}


def records(spark, n, tasks):
    return spark.range(0, n, 1, tasks).selectExpr("concat('k', id) as key", "if(id = 3, '', concat('v', id)) as value")


def test_every_record_is_written_in_bounded_batches(spark, tmp_path):
    store, report = tmp_path / "store", tmp_path / "report.json"
    store.mkdir()
    spark.dataSource.register(client_source(file_client(str(store))))
    records(spark, 50, 4).write.format("key_values").mode("append").option("batch_size", 7).option("report", str(report)).save()
    batches, found = stored(store)
    assert found == {f"k{i}": "" if i == 3 else f"v{i}" for i in range(50)}
    assert max(map(len, batches)) == 7
    assert len(list(store.glob("closed-*"))) == 4
    assert json.loads(report.read_text()) == {"finished": True, "tasks": 4, "tasks_done": 4, "records": 50}


def test_a_failed_job_reports_what_was_written(spark, tmp_path):
    store, report = tmp_path / "store", tmp_path / "report.json"
    store.mkdir()
    spark.dataSource.register(client_source(file_client(str(store), refused="k39"), "failing_key_values"))
    rows = records(spark, 40, 8)
    with pytest.raises(Exception, match="the task had written 4 records when its client failed: made-up network fault"):
        rows.write.format("failing_key_values").mode("append").option("batch_size", 2).option("report", str(report)).save()
    told = json.loads(report.read_text())
    assert not told["finished"] and told["tasks"] == 8 and told["tasks_done"] < 8
    assert told["records"] == 5 * told["tasks_done"]
    assert len(stored(store)[1]) >= told["records"]


def test_writes_that_cannot_be_meant_are_refused(spark, tmp_path):
    spark.dataSource.register(client_source(file_client(str(tmp_path))))
    with pytest.raises(Exception, match="only added to"):
        records(spark, 1, 1).write.format("key_values").mode("overwrite").save()
    with pytest.raises(Exception, match="expected the columns key and value"):
        spark.range(1).write.format("key_values").mode("append").save()
    records(spark, 0, 1).write.format("key_values").mode("append").save()
    assert not stored(tmp_path)[1]
