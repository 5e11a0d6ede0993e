"""`df.write` into a key-value store through its client.

    spark.dataSource.register(client_source(lambda: RedisClient(host="kv1")))
    records.write.format("key_values").mode("append").save()

Every task makes a client and SETs its rows in bounded batches. SETs can be
repeated, so a retried task does no harm. They cannot be taken back either:
when the job fails, what finished tasks wrote stays in the store. The option
`report` names a file that tells how far a job came, finished or not:

    {"finished": false, "tasks": 8, "tasks_done": 5, "records": 61200}

`records` counts the rows of finished tasks. A task that fails says in its
error how many it had written.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

FORMAT = "key_values"
BATCH_SIZE = 500


@dataclass
class TaskDone(WriterCommitMessage):
    records: int


class ClientWriter(DataSourceArrowWriter):
    def __init__(self, client_factory: Callable[[], object], batch_size: int, report: str | None):
        self.client_factory, self.batch_size, self.report = client_factory, batch_size, report

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskDone:
        client, done = self.client_factory(), 0
        try:
            for rows in iterator:
                for start in range(0, rows.num_rows, self.batch_size):
                    part = rows.slice(start, self.batch_size)
                    client.set_many(dict(zip(part.column("key").to_pylist(), part.column("value").to_pylist())))
                    done += part.num_rows
        except Exception as error:
            raise RuntimeError(f"the task had written {done} records when its client failed: {error}") from error
        finally:
            if hasattr(client, "close"):
                client.close()
        return TaskDone(done)

    def commit(self, messages: list[TaskDone | None]) -> None:
        self._tell(messages, True)

    def abort(self, messages: list[TaskDone | None]) -> None:
        self._tell(messages, False)

    def _tell(self, messages: list[TaskDone | None], finished: bool) -> None:
        if not self.report:
            return
        done = [m.records for m in messages if m]
        facts = {"finished": finished, "tasks": len(messages), "tasks_done": len(done), "records": sum(done)}
        files, path = fs.FileSystem.from_uri(self.report if ":/" in self.report else f"file://{self.report}")
        with files.open_output_stream(path) as out:
            out.write(json.dumps(facts).encode())


def client_source(client_factory: Callable[[], object], format_name: str = FORMAT) -> type[DataSource]:
    """A write-only data source for rows of (key, value), to register with the session.

    `client_factory` makes a client with `set_many(dict)` and, if it needs one,
    `close()`. Options of a write: `batch_size` and `report`.
    """

    class KeyValues(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def writer(self, schema, overwrite: bool) -> ClientWriter:
            if overwrite:
                raise ValueError("a key-value store is only added to: write with mode('append')")
            if set(schema.names) != {"key", "value"}:
                raise ValueError(f"expected the columns key and value, not {schema.names}")
            return ClientWriter(client_factory, int(self.options.get("batch_size", BATCH_SIZE)), self.options.get("report"))

    return KeyValues
