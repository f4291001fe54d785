"""Document-store sinks for the exported documents (``feed``, ``doc_id``, ``body``).

``bulk_upsert`` sends each partition's documents in batches through a client made by
an injected factory, keyed by ``doc_id``: a retried partition or micro-batch sends
the same ids again and an upserting store keeps one copy.  The client interface is a
single method, ``upsert(index, [(doc_id, body), ...])``, which adapters for a real
store implement; no client for a live service ships here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame


class DocumentClient:
    """Interface of a document-store client used by ``bulk_upsert``."""

    def upsert(self, index: str, docs: list[tuple[str, str]]) -> None:
        raise NotImplementedError


def bulk_upsert(
    docs: DataFrame,
    client_factory: Callable[[], DocumentClient],
    index_for: Callable[[str], str] = lambda feed: feed,
    batch_size: int = 500,
) -> None:
    """Upsert documents in batches per partition; the factory runs on the executors."""

    def send(rows: Iterable) -> None:
        client = client_factory()
        pending: dict[str, list[tuple[str, str]]] = {}
        for r in rows:
            batch = pending.setdefault(index_for(r["feed"]), [])
            batch.append((r["doc_id"], r["body"]))
            if len(batch) >= batch_size:
                client.upsert(index_for(r["feed"]), batch)
                pending[index_for(r["feed"])] = []
        for index, batch in pending.items():
            if batch:
                client.upsert(index, batch)

    docs.select("feed", "doc_id", "body").foreachPartition(send)


def export_jsonl(docs: DataFrame, path: str) -> None:
    """Write each feed's document bodies as JSON lines under ``path/feed=<feed>/``, replacing earlier output."""
    docs.select("feed", "body").write.mode("overwrite").partitionBy("feed").text(path)


def upsert_batches(client_factory: Callable[[], DocumentClient], **options) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function upserting each micro-batch of exported documents."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        bulk_upsert(batch, client_factory, **options)

    return sink
