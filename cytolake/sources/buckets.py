"""A static table partitioned for repeated lookups of small sets of cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.runtime import collect_bounded, new_scratch_path
from cytolake.sources.files import literal_path

ROWS_PER_BUCKET = 4_000_000
# Low bits of the cell ID to ignore when hashing. Adjacent cells tend to be queried together, so they share a bucket.
NEIGHBOR_BITS = 6


class CellBuckets:
    """A copy of a table in shared scratch storage, partitioned by ``cell_id`` into buckets of roughly equal size."""

    def __init__(self, rows: DataFrame):
        self.n_buckets = rows.count() // ROWS_PER_BUCKET + 1
        self._bucket = F.pmod(
            F.xxhash64(F.shiftright("cell_id", NEIGHBOR_BITS)), F.lit(self.n_buckets)
        ).alias("bucket")
        bucketed_df = rows.select("*", self._bucket)
        path = new_scratch_path(rows.sparkSession, "buckets")
        bucketed_df.hint("rebalance", "bucket").write.parquet(
            path, partitionBy="bucket"
        )
        self._stored = rows.sparkSession.read.schema(bucketed_df.schema).parquet(
            literal_path(path)
        )

    def around(self, cells: DataFrame) -> DataFrame:
        """Return all rows in the buckets that contain ``cells``, pruning the other partitions."""
        bucket_ids = collect_bounded(
            cells.select(self._bucket).distinct(), self.n_buckets, "buckets"
        )
        bucket_ids_sql = ", ".join(map(str, bucket_ids["bucket"].to_pylist())) or "NULL"
        return self._stored.filter(f"bucket IN ({bucket_ids_sql})").drop("bucket")

    def rows_of(self, cells: DataFrame) -> DataFrame:
        return self.around(cells).join(cells, "cell_id", "left_semi")
