"""Erases clients from every stored table, on request."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.session import run_dir
from riskloom.sources.store import TableStore

log = logging.getLogger(__name__)


def erase_clients(store: TableStore, requests: DataFrame, tables: list[str]) -> DataFrame:
    """Rewrites ``tables`` of ``store`` without the clients in ``requests`` (column SK_ID_CURR).

    Bureau months have no client: those of a requested client's bureau loans go, months of
    loans that the bureau table does not know stay. All other rows are kept as they are, null
    clients and repeated rows included. Each table is replaced as a whole, then checked for
    requested clients, and then its older versions, which still hold them, are removed. Versions
    that another process wrote are only named in a warning, because the library removes nothing
    but its own files.

    The months are rewritten before the loans that lead to them. After a stop at any point, the
    same call therefore completes the job, and calling it again changes nothing.

    Returns table, rows_before, rows_removed and rows_left."""
    spark, folder = store.spark, run_dir(store.spark, "erase-clients")
    # Stored, so that Spark knows the size of the list when it picks each join.
    requests.select(P.CLIENT_ID).where(F.col(P.CLIENT_ID).isNotNull()).distinct().write.parquet(f"{folder}/clients")
    clients = spark.read.parquet(f"{folder}/clients")
    report = []
    for name in sorted(tables, key=lambda t: t != P.BUREAU_BALANCE):
        before, gone = store.read(name), clients
        if name == P.BUREAU_BALANCE:
            store.read(P.BUREAU).join(clients, P.CLIENT_ID, "left_semi").select(P.BUREAU_ID).distinct().write.parquet(f"{folder}/loans")
            gone = spark.read.parquet(f"{folder}/loans")
        n_before = before.count()
        after = store.replace(before.join(gone, gone.columns, "left_anti").select(*before.columns), name)
        if not after.join(gone, gone.columns, "left_semi").isEmpty():
            raise RuntimeError(f"table {name!r} still holds requested clients")
        for other in store.remove_older(name):
            log.warning("an older version of %s holds erased clients and belongs to another process: %s", name, other)
        n_after = after.count()
        report.append((name, n_before, n_before - n_after, n_after))
    return spark.createDataFrame(report, "table string, rows_before bigint, rows_removed bigint, rows_left bigint")
