"""Keeping the feature table current as history rows arrive in batches.

State, committed together per batch in a :class:`SnapshotStore`:

* ``partial_<table>``: per-client partial aggregates of the five client-keyed
  history tables (counts, sums with their non-null counts, maxima); merging a
  batch adds its partials, so nothing is recomputed from old history rows;
* ``loan_months``: per-loan month counts of ``bureau_balance``; ``links_by_loan``
  and ``links_by_client``: the bureau's (client, loan) rows, indexed both ways; a
  client's month features are recomputed from its links whenever one of its loans
  gets months or it gets a new loan;
* ``features``: the feature table, with every application column.

A batch only changes the features of the tables it brings rows for, so the others are
taken over from the stored feature table.

Every table is stored in hash buckets of its key, and a batch rewrites only the
buckets holding keys it touches; every other bucket keeps its committed files. The
bucket count is fixed when the fact is stored, at about ``rows_per_bucket``
applications per bucket. A batch id that is already committed is skipped, so
rerunning a batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.functions import fill_zero
from riskloom.operators import features as feat
from riskloom.sources.store import SnapshotStore

KEY = P.CLIENT_ID
LOAN = P.BUREAU_ID
BUCKET = "_bucket"
_LOAN_COUNTS = ["loan_months", "loan_closed", "loan_overdue"]


def _partial_name(table: str) -> str:
    return f"partial_{table}"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _feature_type(src: str) -> str:
    return "double" if src.startswith("avg") or src.endswith("ratio") else "bigint"


class FeatureTableMaintainer:
    """Maintains the feature table of a fixed application fact under history batches."""

    def __init__(self, spark: SparkSession, root: str, rows_per_bucket: int = 1_000_000):
        self.spark = spark
        self.store = SnapshotStore(spark, root)
        self.rows_per_bucket = rows_per_bucket

    @property
    def buckets(self) -> int:
        return int(self.store.state().get("settings", {}).get("buckets", 1))

    # --- bucket helpers -----------------------------------------------------------

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(F.col(key)), F.lit(self.buckets)).cast("int")

    def _buckets_of(self, keys: DataFrame, key: str) -> list[int]:
        """Bucket numbers holding the given keys (at most ``buckets`` small numbers)."""
        if self.buckets == 1:
            return [0]
        return sorted(r[0] for r in keys.select(self._bucket(key).alias(BUCKET)).distinct().collect())

    def _rows_for(self, name: str, keys: DataFrame, key: str, written: dict) -> DataFrame:
        """Rows of ``name`` (as this batch left it) whose key is in ``keys``, reading
        only their buckets."""
        part = self.store.read_buckets(name, self._buckets_of(keys, key), written.get(name))
        return part.join(keys.select(key), key, "left_semi")

    def _add(self, name: str, new: DataFrame, merge_cols: list[Column], key: str) -> dict:
        """Adds ``new`` to the stored rows of the buckets it touches; other buckets are kept.
        With ``merge_cols``, rows of one key become one row."""
        buckets = self._buckets_of(new, key)
        current = self.store.read_buckets(name, buckets)
        if not buckets and current is not None:
            return self.store.bucket_entry(name)
        rows = new if current is None else current.unionByName(new)
        if merge_cols:
            rows = rows.groupBy(key).agg(*merge_cols)
        return self.store.write_buckets(rows.withColumn(BUCKET, self._bucket(key)), name, BUCKET)

    # --- jobs ----------------------------------------------------------------------

    def initialize(self, fact: DataFrame, batch_id: str = "init") -> None:
        """Stores the application fact and a feature table with no history yet."""
        if self.store.applied(batch_id):
            return
        base = fact.drop(P.DATASET)
        buckets = max(1, -(-base.count() // self.rows_per_bucket))
        self.store.commit(f"{batch_id}-layout", {}, {"buckets": buckets})
        none = base.select("*", *[F.lit(0).cast(_feature_type(src)).alias(name) for src, name in P.MASTER_FEATURES])
        written = self.store.write_buckets(none.withColumn(BUCKET, self._bucket(KEY)), "features", BUCKET)
        self.store.commit(batch_id, {"features": written})

    def features(self) -> DataFrame:
        return self.store.read("features")

    def refresh(self, batch_id: str, batch: dict[str, DataFrame]) -> bool:
        """Applies one batch of new history rows (table name -> rows). Returns False when
        the batch was already applied."""
        if self.store.applied(batch_id):
            return False
        written: dict[str, dict] = {}
        changes: list[DataFrame] = []
        held: list[DataFrame] = []

        def once(rows: DataFrame) -> DataFrame:
            """Keeps what several steps read, so that it is worked out once."""
            held.append(rows.persist())
            return held[-1]

        try:
            for table, rows in batch.items():
                if table in feat.CLIENT_BLOCK_SPECS:
                    spec, name = feat.CLIENT_BLOCK_SPECS[table][1](), _partial_name(table)
                    partials = once(rows.groupBy(KEY).agg(*feat.partial_columns(spec)))
                    written[name] = self._add(name, partials, feat.merge_columns(spec), KEY)
                    changes.append(self._rows_for(name, partials, KEY, written).select(KEY, *feat.final_columns(spec)))
            months = self._refresh_months(batch, written, once)
            if months is not None:
                changes.append(months)
            if changes:
                written["features"] = self._refresh_features(changes, once)
            self.store.commit(batch_id, written)
        finally:
            for rows in held:
                rows.unpersist()
        return True

    def _refresh_months(self, batch: dict[str, DataFrame], written: dict, once: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
        """Month features of the clients that got a loan or months of one; None if there are none."""
        affected = []
        if P.BUREAU in batch:
            links = once(batch[P.BUREAU].select(KEY, LOAN))
            written["links_by_loan"] = self._add("links_by_loan", links, [], LOAN)
            written["links_by_client"] = self._add("links_by_client", links, [], KEY)
            affected.append(links.select(KEY))
        if P.BUREAU_BALANCE in batch:
            months = once(feat.bureau_balance_per_loan(batch[P.BUREAU_BALANCE]))
            written["loan_months"] = self._add("loan_months", months, [F.sum(c).alias(c) for c in _LOAN_COUNTS], LOAN)
            if "links_by_loan" in written or self.store.has("links_by_loan"):
                affected.append(self._rows_for("links_by_loan", months, LOAN, written).select(KEY))
        if not affected or not ("loan_months" in written or self.store.has("loan_months")):
            return None
        # Only the buckets of the affected clients (and of their loans) are read.
        clients = once(_union(affected).distinct())
        their_links = once(self._rows_for("links_by_client", clients, KEY, written))
        loans = self.store.read_buckets("loan_months", self._buckets_of(their_links, LOAN), written.get("loan_months"))
        return feat.bureau_balance_from_loan_counts(their_links, loans, KEY, LOAN)

    def _refresh_features(self, changes: list[DataFrame], once: Callable[[DataFrame], DataFrame]) -> dict:
        """Puts the new features of changed clients, one frame for each history table, into
        the stored feature table."""
        names = dict(P.MASTER_FEATURES)
        parts = [part.select(KEY, *[fill_zero(c).alias(names[c]) for c in part.columns if c in names]) for part in changes]
        every = parts[0]
        for part in parts[1:]:
            every = every.unionByName(part, allowMissingColumns=True)
        new = [c for c in every.columns if c != KEY]
        changed = once(every.groupBy(KEY).agg(*[F.max(c).alias(f"_new_{c}") for c in new]))
        buckets = self._buckets_of(changed, KEY)
        if not buckets:
            return self.store.bucket_entry("features")
        stored = self.store.read_buckets("features", buckets)
        rows = stored.join(changed, KEY, "left").select(
            *[F.coalesce(f"_new_{c}", c).alias(c) if c in new else F.col(c) for c in stored.columns]
        )
        return self.store.write_buckets(rows.withColumn(BUCKET, self._bucket(KEY)), "features", BUCKET)
