"""Keeping the progress record of every trigger of a streaming query.

Spark reports one ``StreamingQueryProgress`` per trigger to listeners on the
driver and keeps only the most recent ones on the query object. The recorder
listens for all of them; ``save_progress`` appends them as JSON lines to a
table that ``quarry.operators.progress.read_progress_json`` reads back for
the delay reports.
"""

from __future__ import annotations

import json
import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


class ProgressRecorder(StreamingQueryListener):
    """Buffers the progress JSON of every trigger of every query on the session."""

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._records: dict[tuple[str, int, str], str] = {}

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._add(event.progress.json)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def _add(self, record: str) -> None:
        parsed = json.loads(record)
        key = (parsed.get("runId", ""), parsed.get("batchId", -1), parsed.get("timestamp", ""))
        with self._lock:
            self._records.setdefault(key, record)

    def take(self, query: StreamingQuery | None = None) -> list[str]:
        """Remove and return the buffered records (of one query, when given).

        Records the query object still holds are merged in, so none is lost
        to the listener bus delivering late.
        """
        if query is not None:
            for p in query.recentProgress:
                self._add(p.json)
        with self._lock:
            wanted = [k for k, v in self._records.items() if query is None or json.loads(v).get("id") == query.id]
            return [self._records.pop(k) for k in sorted(wanted, key=lambda k: (k[2], k[1]))]


def save_progress(spark: SparkSession, records: list[str], path: str) -> None:
    """Append progress JSON records to the table at ``path`` (one line each)."""
    if records:
        spark.createDataFrame([(r.replace("\n", " "),) for r in records], "value string").coalesce(1).write.mode(
            "append"
        ).text(path)
