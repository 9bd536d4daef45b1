"""Exact deduplication with an extendible hash index on shared storage (Fagin et al., 1979).

The leading bits of a text's hash select a directory slot, which points to a bucket: a key range
stored as Parquet files. An oversized bucket splits on its next bit, and the directory doubles when
the bucket's local depth would exceed the global depth. One task processes each bucket. It chains
the texts of each key and compares their bytes, so hash collisions never cause false duplicates.
"""

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, shiftright, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from ticketmart.llm.arrays import splitmix64, offsets, iter_text_chunks, to_utf8_bytes
from ticketmart.llm.inputs import select_id_and_text
from ticketmart.session import create_local_dataframe
from ticketmart.storage import files
from ticketmart.storage.scratch import get_shared_folder, temporary_table

KEY_BITS = 63
ENTRY_OVERHEAD_BYTES = 128
# Caps the directory at 32 MB so that it can be broadcast regardless of the index size.
MAX_DEPTH = 22

# An entry holds a text, the first batch that contained it, its smallest id in that batch, its row
# count across all batches, and its document ids in the current batch. The "lane" column is the salt.
_ENTRY_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "lane": pa.int64(),
        "key": pa.int64(),
        "text": pa.binary(),
        "batch": pa.int64(),
        "keep_id": pa.int64(),
        "copies": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_STORED_ENTRY_SCHEMA = pa.schema(
    [
        *_ENTRY_SCHEMA,
        ("link", pa.int64()),
        ("bytes", pa.int64()),
        ("text_sha256", pa.string()),
    ]
)
_DIRECTORY_SCHEMA = "prefix long, depth long, path string"


def find_exact_duplicate_groups(documents: DataFrame, **options) -> DataFrame:
    """Run :meth:`TextIndex.add` on one table, using a temporary index scoped to the application."""
    spark = documents.sparkSession
    return TextIndex(
        spark, files.create_app_temp_folder(spark, get_shared_folder(spark)), **options
    ).add(documents)


@dataclass(frozen=True)
class Bucket:
    """The range of keys whose first ``depth`` bits equal ``prefix``, and its path within the index."""

    prefix: int
    depth: int
    path: str | None

    def slots(self, depth: int) -> slice:
        """Return the slots that this bucket covers in a directory of the given depth."""
        return slice(
            self.prefix << (depth - self.depth),
            (self.prefix + 1) << (depth - self.depth),
        )


class BucketDirectory:
    """A mapping from each key prefix of ``depth`` bits to its bucket number."""

    def __init__(self, buckets: list[Bucket]):
        self.buckets = buckets
        self.depth = max(bucket.depth for bucket in buckets)
        self.slots = np.empty(1 << self.depth, np.int64)
        for number, bucket in enumerate(buckets):
            self.slots[bucket.slots(self.depth)] = number

    def split(self, number: int) -> None:
        """Split a bucket in two. Both halves point to the original path until they are written."""
        bucket = self.buckets[number]
        if bucket.depth == self.depth:
            self.slots, self.depth = self.slots.repeat(2), self.depth + 1
        lower, upper = (
            Bucket(2 * bucket.prefix + bit, bucket.depth + 1, bucket.path)
            for bit in (0, 1)
        )
        self.slots[upper.slots(self.depth)] = len(self.buckets)
        self.buckets[number] = lower
        self.buckets.append(upper)


class TextIndex:
    """An index of the distinct texts in all batches so far, stored in a folder shared by all executors.

    A bucket splits when its distinct texts exceed ``bucket_bytes``. Keys use ``hash_bits`` bits; fewer
    bits only lengthen the collision chains. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = 16 << 20,
        hash_bits: int = KEY_BITS,
    ):
        self.spark = spark
        self.folder = folder
        self.bucket_bytes = bucket_bytes
        self.hash_bits = hash_bits

    def add(self, documents: DataFrame) -> DataFrame:
        """Upsert a batch into the index and map each row to the canonical document for its text.

        Texts are compared byte for byte after collapsing each run of ASCII whitespace to one space. The
        canonical id is the smallest in the first batch that contained the text. Updated buckets are
        copy-on-write and the directory is committed last, so an interrupted call leaves the index unchanged.

        Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` across all batches,
        ``kept``, and the ``text_sha256`` of the normalized text.

        Null texts are treated as empty, and long texts are not truncated. Repeated rows are all counted,
        and all kept if their id is canonical. Rows with a null id are counted but never kept, and a group
        of only such rows has a null ``keep_id``. Other columns are ignored. Empty input returns no rows.
        """
        batch, directory = self._latest()
        texts = select_id_and_text(documents)
        salt_counts = self._make_room(directory, texts)
        # Both halves of a split bucket share a path, so they must be rewritten together.
        source_paths = {
            directory.buckets[number].path for number in np.flatnonzero(salt_counts)
        } - {None}
        routing = self.spark.sparkContext.broadcast(
            (directory.slots, directory.depth, np.maximum(salt_counts, 1))
        )

        schema = from_arrow_schema(_ENTRY_SCHEMA)
        incoming = texts.mapInArrow(
            partial(_build_new_entries, self.hash_bits, batch, routing), schema
        )
        existing = (
            self._read(source_paths)
            .select(_ENTRY_SCHEMA.names)
            .mapInArrow(partial(_reassign_entries, routing), schema)
        )
        grouped = incoming.union(existing).groupBy("bucket", "lane")
        pages = f"pages/{uuid.uuid4().hex}"
        grouped.applyInArrow(
            _merge_entries, from_arrow_schema(_STORED_ENTRY_SCHEMA)
        ).write.parquet(
            f"{self.folder}/{pages}", partitionBy="bucket", compression="zstd"
        )
        self._commit(batch, directory, pages, source_paths)
        stored = self.spark.read.schema(
            from_arrow_schema(_STORED_ENTRY_SCHEMA)
        ).parquet(f"{self.folder}/{pages}")
        return _explode_members(stored)

    def directory(self) -> BucketDirectory:
        """Return the directory as of the last committed batch."""
        return self._latest()[1]

    def _latest(self) -> tuple[int, BucketDirectory]:
        committed = files.list_names(self.spark, f"{self.folder}/directories")
        if not committed:
            return 0, BucketDirectory([Bucket(0, 0, None)])
        stored = self.spark.read.schema(_DIRECTORY_SCHEMA).parquet(
            f"{self.folder}/directories/{committed[-1]}"
        )
        return int(committed[-1]) + 1, BucketDirectory(
            [Bucket(*row) for row in stored.collect()]
        )

    def _commit(
        self,
        batch: int,
        directory: BucketDirectory,
        pages: str,
        replaced_paths: set[str],
    ) -> None:
        written = set(files.list_names(self.spark, f"{self.folder}/{pages}"))
        buckets = []
        for number, bucket in enumerate(directory.buckets):
            if f"bucket={number}" in written:
                bucket = replace(bucket, path=f"{pages}/bucket={number}")
            buckets.append(
                asdict(
                    replace(bucket, path=None)
                    if bucket.path in replaced_paths
                    else bucket
                )
            )
        staging_path = f"{self.folder}/drafts/{uuid.uuid4().hex}"
        create_local_dataframe(self.spark, buckets, _DIRECTORY_SCHEMA).coalesce(
            1
        ).write.parquet(staging_path)
        files.move(self.spark, staging_path, f"{self.folder}/directories/{batch:08}")

    def _read(self, paths: set[str | None]) -> DataFrame:
        folders = sorted(f"{self.folder}/{path}" for path in paths if path)
        return self.spark.read.schema(from_arrow_schema(_STORED_ENTRY_SCHEMA)).parquet(
            *folders
        )

    def _make_room(self, directory: BucketDirectory, texts: DataFrame) -> np.ndarray:
        """Split the buckets that the texts would overflow, and return each bucket's salt count.

        Splitting cannot separate duplicates of one text or exceed ``MAX_DEPTH``. A bucket that is still
        too large for one task is salted across several. Buckets with no incoming rows get a count of 0.
        """
        incoming = texts.mapInArrow(
            partial(_compute_keys_and_sizes, self.hash_bits), "key long, bytes long"
        )
        existing = self._read({bucket.path for bucket in directory.buckets}).select(
            "key", "bytes", lit(0)
        )
        by_key = (
            incoming.withColumn("arriving", col("bytes")).union(existing).groupBy("key")
        )
        with temporary_table(
            by_key.agg(
                F.max("bytes").alias("bytes"), F.sum("arriving").alias("arriving")
            )
        ) as key_sizes:
            total_bytes = key_sizes.agg(F.sum("bytes")).first()[0] or 0
            max_depth = max(
                directory.depth,
                min((total_bytes // self.bucket_bytes).bit_length() + 1, MAX_DEPTH),
            )
            by_prefix = key_sizes.groupBy(shiftright("key", KEY_BITS - max_depth))
            prefixes, *sums = (
                by_prefix.agg(F.sum("bytes"), F.sum("arriving")).toArrow().columns
            )
        histogram = np.zeros((2, 1 << max_depth), np.int64)
        histogram[:, prefixes.to_numpy()] = [column.to_numpy() for column in sums]
        stored_cumsum, incoming_cumsum = map(offsets, histogram)

        def get_size(bucket: Bucket, cumsum: np.ndarray) -> int:
            return (
                cumsum[bucket.slots(max_depth).stop]
                - cumsum[bucket.slots(max_depth).start]
            )

        number = 0
        while number < len(directory.buckets):
            bucket = directory.buckets[number]
            if get_size(
                bucket, stored_cumsum
            ) > self.bucket_bytes and bucket.depth < min(max_depth, self.hash_bits):
                directory.split(number)
            else:
                number += 1
        sizes = np.array(
            [
                (get_size(bucket, stored_cumsum), get_size(bucket, incoming_cumsum))
                for bucket in directory.buckets
            ]
        )
        salt_counts = np.ceil(sizes.max(axis=1) / (2 * self.bucket_bytes)).astype(
            np.int64
        )
        return np.where(sizes[:, 1] > 0, salt_counts, 0)


def _normalize_and_hash(
    texts: pa.Array, hash_bits: int
) -> tuple[list[bytes], np.ndarray]:
    """Return normalized texts and their hash keys. Sentinel dots prevent trimming whitespace at either end."""
    normalized = [
        b" ".join((b"." + text + b".").split())[1:-1] for text in to_utf8_bytes(texts)
    ]
    keys = [
        xxhash.xxh3_64_intdigest(text) >> (64 - hash_bits) << (KEY_BITS - hash_bits)
        for text in normalized
    ]
    return normalized, np.array(keys, np.int64)


def _compute_keys_and_sizes(
    hash_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        texts, keys = _normalize_and_hash(chunk["text"], hash_bits)
        yield pa.record_batch(
            {"key": keys, "bytes": [len(text) + ENTRY_OVERHEAD_BYTES for text in texts]}
        )


def _assign_partitions(
    routing: Broadcast, keys: np.ndarray, doc_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's bucket and salt. Salts start at 1 in salted buckets; unsalted buckets use 0."""
    slots, depth, salt_counts = routing.value
    buckets = slots[keys >> (KEY_BITS - depth)]
    salts = splitmix64(doc_ids.fill_null(0).to_numpy() ^ keys) % salt_counts[buckets]
    return buckets, salts + (salt_counts[buckets] > 1)


def _build_new_entries(
    hash_bits: int, batch: int, routing: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each chunk into one entry per bucket, salt and text."""
    for chunk in iter_text_chunks(batches):
        texts, keys = _normalize_and_hash(chunk["text"], hash_bits)
        buckets, salts = _assign_partitions(routing, keys, chunk["doc_id"])
        doc_ids_by_entry = defaultdict(list)
        for *entry, doc_id in zip(
            buckets, salts, keys, texts, chunk["doc_id"].to_pylist()
        ):
            doc_ids_by_entry[*entry].append(doc_id)
        rows = [
            (
                *entry,
                batch,
                min(set(doc_ids) - {None}, default=None),
                len(doc_ids),
                doc_ids,
            )
            for entry, doc_ids in doc_ids_by_entry.items()
        ]
        yield pa.record_batch(list(zip(*rows)), _ENTRY_SCHEMA)


def _reassign_entries(
    routing: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partitions = _assign_partitions(
            routing, batch["key"].to_numpy(), batch["keep_id"]
        )
        yield pa.record_batch(
            [*partitions, *batch.columns[2:-1], [[]] * len(batch)], _ENTRY_SCHEMA
        )


def _entry_sort_key(entry: dict) -> tuple:
    return entry["keep_id"] is None, entry["batch"], entry["keep_id"] or 0


def _merge_entries(entries: pa.Table) -> pa.Table:
    """Merge entries with identical text within one bucket and salt, resolving hash collisions by chaining."""
    chains = defaultdict(list)
    for entry in entries.to_pylist():
        chain, text = chains[entry["key"]], entry["text"]
        existing = next(
            (candidate for candidate in chain if candidate["text"] == text), None
        )
        if existing is None:
            digest = hashlib.sha256(text).hexdigest()
            size = len(text) + ENTRY_OVERHEAD_BYTES
            chain.append(
                entry | {"link": len(chain), "bytes": size, "text_sha256": digest}
            )
            continue
        if _entry_sort_key(entry) < _entry_sort_key(existing):
            existing.update(batch=entry["batch"], keep_id=entry["keep_id"])
        existing["copies"] += entry["copies"]
        existing["doc_ids"] += entry["doc_ids"]
    return pa.Table.from_pylist(
        [entry for key in sorted(chains) for entry in chains[key]], _STORED_ENTRY_SCHEMA
    )


def _explode_members(entries: DataFrame) -> DataFrame:
    """Explode entries to one row per document. Totals across salts are computed first, without the id arrays."""
    join_keys = ["key", "lane", "link"]
    text_window = Window.partitionBy("key", "text")
    salted = entries.where("lane > 0")
    canonical = F.min(
        when(col("keep_id").isNotNull(), struct("batch", "keep_id"))
    ).over(text_window)
    totals = salted.select(
        *join_keys,
        canonical["keep_id"].alias("keep_id"),
        F.sum("copies").over(text_window).alias("copies"),
    )
    merged = salted.drop("keep_id", "copies").join(totals, join_keys)
    exploded = (
        entries.where("lane = 0")
        .unionByName(merged)
        .withColumn("doc_id", explode("doc_ids"))
    )
    is_canonical = coalesce(col("doc_id") == col("keep_id"), lit(False))
    return exploded.select(
        "doc_id",
        "keep_id",
        col("copies").alias("group_size"),
        is_canonical.alias("kept"),
        "text_sha256",
    )
