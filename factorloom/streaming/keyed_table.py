"""A Parquet table for streaming upserts that reads and writes only the buckets of the keys a batch changes."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import LongType, StructField, StructType

from factorloom.functions.draws import uniform_int
from factorloom.plans.sizing import get_parallelism
from factorloom.sources.folders import (
    VersionManager,
    find_latest_version,
    list_names,
    read_text,
    write_text,
)

BUCKETS_SETTING = "spark.factorloom.streamTableBuckets"
MAX_PARTS = 10
_BATCH = "_batch"
_BUCKET = "key_bucket"
_BATCH_FOLDER = re.compile(r"batch-(\d+)")


class KeyedTable:
    """A merge-on-read table: each batch writes the rows of its changed keys, and reads use each key's latest batch.

    Rows are bucketed by a hash of `bucket_keys`, which defaults to all keys. A bucket with too many parts is compacted
    into one part. Each batch writes a summary of the active parts and any metadata supplied by the caller. Parts
    written by this instance are deleted once neither the table nor a retry of the last batch needs them.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: StructType,
        keys: Sequence[str],
        bucket_keys: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = table_dir
        self._schema = schema
        self._keys = keys
        self._bucket_keys = bucket_keys or keys
        self._own = VersionManager(spark)

    def summary(self, before: float = math.inf) -> dict:
        """Return the number of `buckets`, their `parts` and caller metadata as of the last batch ID below `before`."""
        for name in reversed(list_names(self._spark, self._folder)):
            match = _BATCH_FOLDER.fullmatch(name)
            if (
                match
                and int(match[1]) < before
                and (path := find_latest_version(self._spark, f"{self._folder}/{name}"))
            ):
                return json.loads(read_text(self._spark, f"{path}/summary.json"))
        return {
            "buckets": int(
                self._spark.conf.get(BUCKETS_SETTING, str(get_parallelism(self._spark)))
            ),
            "parts": {},
        }

    def _bucket(self, summary: dict) -> Column:
        return uniform_int(summary["buckets"], "bucket", *self._bucket_keys)

    def _stored(self, parts: Iterable[str]) -> DataFrame:
        reader = self._spark.read.schema(
            StructType([*self._schema, StructField(_BATCH, LongType())])
        )
        return reader.parquet(
            *(f"{self._folder}/{part}" for part in parts), recursiveFileLookup=True
        )

    def _latest(self, bucket_parts: Sequence[Sequence[str]]) -> DataFrame:
        df = self._stored(chain(*bucket_parts))
        if all(len(parts) <= 1 for parts in bucket_parts):
            return df
        batch_rank = rank().over(Window.partitionBy(*self._keys).orderBy(desc(_BATCH)))
        return df.withColumn("_age", batch_rank).filter(col("_age") == 1).drop("_age")

    def read(
        self, before: float = math.inf, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the snapshot preceding batch `before`, even if that batch has been retried.

        If `near` is given, read only the buckets that its keys hash to.
        """
        summary = self.summary(before)
        bucket_ids = summary["parts"]
        if near is not None and bucket_ids:
            bucket_ids = [
                str(bucket)
                for (bucket,) in near.select(self._bucket(summary)).distinct().collect()
            ]
        return self._latest(
            [summary["parts"].get(bucket, []) for bucket in bucket_ids]
        ).drop(_BATCH)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows changed by `batch_id`, which must be the latest batch."""
        return self._stored(self.summary(batch_id + 1)["changed"]).drop(_BATCH)

    def _write(self, df: DataFrame, summary: dict, path: str) -> dict[str, str]:
        return self._write_bucketed(
            df.withColumn(_BUCKET, self._bucket(summary)).hint("rebalance", _BUCKET),
            path,
        )

    def _write_bucketed(self, bucketed_df: DataFrame, path: str) -> dict[str, str]:
        """Write rows partitioned by bucket, and return the relative part path of each non-empty bucket."""
        bucketed_df.write.partitionBy(_BUCKET).parquet(path)
        names = (
            name for name in list_names(self._spark, path) if name.startswith(_BUCKET)
        )
        return {
            name.partition("=")[2]: f"{path}/{name}".removeprefix(f"{self._folder}/")
            for name in names
        }

    def upsert(self, updates_df: DataFrame, batch_id: int, **metadata: object) -> None:
        """Replace the rows of the keys in `updates_df`. Retrying a batch is idempotent."""
        summary = self.summary(batch_id)
        previous_parts = summary["parts"]
        batch_df = updates_df.select(
            *self._schema.names, lit(batch_id).cast("bigint").alias(_BATCH)
        )
        with self._own.new(f"{self._folder}/batch-{batch_id:010d}") as path:
            new_parts = self._write(batch_df, summary, f"{path}/changed")
            parts = previous_parts | {
                bucket: [*previous_parts.get(bucket, []), part]
                for bucket, part in new_parts.items()
            }
            if buckets_to_compact := [
                bucket_parts
                for bucket_parts in parts.values()
                if len(bucket_parts) > MAX_PARTS
            ]:
                compacted_parts = self._write(
                    self._latest(buckets_to_compact), summary, f"{path}/merged"
                )
                parts |= {bucket: [part] for bucket, part in compacted_parts.items()}
            summary |= metadata | {"parts": parts, "changed": list(new_parts.values())}
            write_text(self._spark, f"{path}/summary.json", json.dumps(summary))
        self._discard_unneeded(path, previous_parts)

    def fold_in(
        self,
        incoming_df: DataFrame,
        agg_exprs: Sequence[Column],
        batch_id: int,
        **metadata: object,
    ) -> None:
        """Upsert by aggregating each key's stored row and its rows in `incoming_df` with `agg_exprs`.

        This rewrites every bucket as a single part, so it suits batches that are large relative to the table.
        """
        summary = self.summary(batch_id)
        previous_parts = summary["parts"]
        combined_df = (
            self.read(batch_id)
            .unionByName(incoming_df)
            .withColumn(_BUCKET, self._bucket(summary))
        )
        # A single shuffle both co-locates each key's rows and partitions them for the write.
        tasks_per_bucket = math.ceil(get_parallelism(self._spark) / summary["buckets"])
        task_id = col(_BUCKET) * tasks_per_bucket + uniform_int(
            tasks_per_bucket, "way", *self._keys
        )
        partitioned_df = combined_df.withColumn("_task", task_id).repartitionById(
            summary["buckets"] * tasks_per_bucket, "_task"
        )
        totals_df = partitioned_df.groupBy("_task", _BUCKET, *self._keys).agg(
            *agg_exprs
        )
        totals_df = totals_df.select(
            *self._schema.names, lit(batch_id).cast("bigint").alias(_BATCH), _BUCKET
        )
        with self._own.new(f"{self._folder}/batch-{batch_id:010d}") as path:
            new_parts = self._write_bucketed(totals_df, f"{path}/changed")
            parts = {bucket: [part] for bucket, part in new_parts.items()}
            summary |= metadata | {"parts": parts, "changed": list(new_parts.values())}
            write_text(self._spark, f"{path}/summary.json", json.dumps(summary))
        self._discard_unneeded(path, previous_parts)

    def _discard_unneeded(
        self, path: str, previous_parts: dict[str, list[str]]
    ) -> None:
        referenced_paths = (
            f"{self._folder}/{part.rsplit('/', 2)[0]}"
            for part in chain(*previous_parts.values())
        )
        self._own.discard_except({path, *referenced_paths})
