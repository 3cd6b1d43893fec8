"""Stored event tables that only ever gain rows, batch by batch.

Every append writes its rows below ``<root>/<table>/batch=<id>`` and, when all of
them are stored, replaces the file ``<root>/BATCHES``, which lists the batches that
count. Cursors belong to a batch as well, so rows and cursors take effect in one
step: after a stop in between, the unlisted rows are as if they had never been
written, the old cursors still hold, and the next run stores the same logs again.

Logs whose identity is stored already are left out, so replaying any input adds
nothing. Only the stored logs from the batch's lowest block on are looked at for
that. One writer at a time may append.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.operators import facts, ingest
from vaultflow.session import WorkFolder, read_text, replace_text
from vaultflow.sources.logs import LOG_KEY

HEADERS, REJECTED, CURSORS, WAITING = "ingest_vault_logs", "rejected_logs", "indexer_state", "waiting_logs"
STATE_TABLES = (CURSORS, WAITING)  # the last batch holds them whole


def event_tables(decoded: DataFrame) -> dict[str, DataFrame]:
    """Event headers and the typed facts of decoded logs, by table name."""
    return {
        HEADERS: ingest.ingest_vault_logs(decoded),
        "deposit_request_facts": facts.deposit_request_facts(decoded),
        "redeem_request_facts": facts.redeem_request_facts(decoded),
        "settlement_facts": facts.settlement_facts(decoded),
        "transfer_facts": facts.transfer_facts(decoded),
        "return_facts": facts.return_facts(decoded),
        "vault_change_facts": facts.vault_change_facts(decoded),
        "request_signal_facts": facts.request_signal_facts(decoded),
    }


class EventStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def batches(self) -> list[str]:
        """Ids of the batches that count, oldest first."""
        return (read_text(self.spark, f"{self.root}/BATCHES") or "").split()

    def read(self, name: str) -> DataFrame | None:
        """A stored table, or None before the first append.

        Rejected logs that a later batch could store are no longer among the rejected.
        """
        stored = self._read(name)
        if name == REJECTED and stored is not None:
            return stored.join(self._read(HEADERS).select(*LOG_KEY), list(LOG_KEY), "left_anti")
        return stored

    def _read(self, name: str) -> DataFrame | None:
        batches = self.batches()[-1:] if name in STATE_TABLES else self.batches()
        if not batches:
            return None
        base = f"{self.root}/{name}"
        paths = [f"{base}/batch={b}" for b in batches]
        return self.spark.read.option("basePath", base).option("mergeSchema", False).parquet(*paths).drop("batch")

    def append(self, decoded: DataFrame, cursors: DataFrame, waiting: DataFrame | None = None) -> str:
        """Store the decoded logs that are new, with the cursors that hold from now on; returns the batch's id.

        ``decoded`` has one row for each log, accepted or rejected. ``waiting`` are raw
        logs that a later batch must look at again.
        """
        work = WorkFolder(self.spark, "append")
        rejected = ingest.rejected_logs(decoded)
        if self.batches():
            lowest = decoded.agg(F.min("block_number")).first()[0]
            known, refused = (self._read(name).filter(F.col("block_number") >= F.lit(lowest)) for name in (HEADERS, REJECTED))
            decoded = ingest.append_events(known, ingest.accepted(decoded))
            rejected = ingest.append_events(refused, rejected)
        # files that each cover a range of one chain's blocks let readers skip most of them
        fresh = work.keep(ingest.accepted(decoded).repartitionByRange("chain_id", "block_number")
                          .sortWithinPartitions("chain_id", "block_number"), "fresh")
        tables = event_tables(fresh) | {REJECTED: rejected, CURSORS: cursors}
        if waiting is not None:
            tables[WAITING] = waiting
        batch = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        for name, rows in tables.items():
            # a file for each table, also if it has no rows, keeps the columns readable
            rows.write.mode("errorifexists").parquet(f"{self.root}/{name}/batch={batch}")
        self._commit([*self.batches(), batch])
        return batch

    def _commit(self, batches: list[str]) -> None:
        replace_text(self.spark, f"{self.root}/BATCHES", "\n".join(batches))
