"""A bucket/key object store on any filesystem pyarrow can open (local, HDFS, S3, GCS).

Object ``(bucket, key)`` lives at ``<root>/<bucket>/<hash>/<path(key)>``, where 4,096
hash folders keep any bucket, flat or not, from becoming one huge folder.  Each ``/``
separated part of the key is percent-encoded, so keys with spaces, ``%``,
non-ASCII text, a final newline or a trailing ``/`` (folder markers) all map
to plain file names and back:  an empty part is stored as ``%``, and the parts
``.`` and ``..`` as ``%2E`` and ``%2E%2E``, so no key can reach outside its
bucket.

Listing, reading, writing and deleting run on executors in ``mapInArrow``;
each task opens one filesystem handle.  A filesystem keeps no content types, so
they are appended to the table ``<root>/_object_types``, where the newest entry of an
object counts.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections import deque
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from glint.session import path_status, shared_dir, ship_package

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("written", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)
DELETED_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("replaced", T.BooleanType()),
    ]
)


_HASH_FOLDERS = 4096
# A task that has listed so many entries leaves the folders it hasn't opened to others.
ENTRIES_PER_TASK = 100_000
_TYPES = "_object_types"
# Longest encoded file-name piece; longer key parts continue in a sub-folder.
_MAX_PIECE = 200
# Marks a piece continued by the next one; percent-encoding never yields '%+'.
_CONTINUED = "%+"
# Ends the piece that names the file, so that a key and a longer key below it never share a name.
_FILE = "%="


def _split_piece(enc: str) -> list[str]:
    pieces = []
    while len(enc) > _MAX_PIECE:
        cut = _MAX_PIECE
        while "%" in enc[cut - 2:cut]:
            cut -= 1
        pieces.append(enc[:cut] + _CONTINUED)
        enc = enc[cut:]
    pieces.append(enc)
    return pieces


def encode_key(key: str) -> str:
    """Relative file path of a key (reversible, never escapes its folder).

    Encoded parts are ASCII; a part longer than the file-name limit is cut
    into pieces in nested folders, each but the last ending in ``%+``.  The
    last piece of all ends in ``%=``: ``a`` and ``a/b`` can both be stored.
    """
    parts = []
    for part in key.split("/"):
        if part == "":
            parts.append("%")
        elif part in (".", ".."):
            parts.append(part.replace(".", "%2E"))
        else:
            parts.extend(_split_piece(quote(part, safe=" !$&'()+,;=@~-_")))
    return "/".join(parts) + _FILE


def decode_key(path: str) -> str:
    """Key of a relative file path made by :func:`encode_key`."""
    parts, pending = [], ""
    for piece in path.removesuffix(_FILE).split("/"):
        if piece.endswith(_CONTINUED):
            pending += piece[: -len(_CONTINUED)]
            continue
        piece, pending = pending + piece, ""
        parts.append("" if piece == "%" else unquote(piece))
    return "/".join(parts)


def _object_path(base: str, bucket: str, key: str) -> str:
    folder = zlib.crc32(key.encode("utf-8", "surrogatepass")) % _HASH_FOLDERS
    return f"{base}/{bucket}/{folder:03x}/{encode_key(key)}"


def _filesystem(root: str):
    from pyarrow import fs as pafs

    if root.startswith("file:") and not root.startswith("file://"):
        root = "file://" + root[len("file:"):]
    if "://" not in root:
        return pafs.LocalFileSystem(), root.rstrip("/")
    filesystem, path = pafs.FileSystem.from_uri(root)
    return filesystem, path.rstrip("/")


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch, one at a time: only one object's bytes are copied out of it."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def write_objects(df: DataFrame, root: str, keep: list[str] | None = None) -> DataFrame:
    """Write ``content`` of each (bucket, key) row; returns the manifest (lazy).

    Rows need bucket, key, content and content_type.  A row whose content is
    null is not written (``written`` false, no error); an empty content is an
    empty object.  Each object is written to a temporary name and moved into
    place, so readers never see a partial object and a retried task simply
    overwrites.  Give the manifest to :func:`record_types` to keep the content
    types.  Columns named in ``keep`` are passed through to the manifest.
    """
    keep = [c for c in (keep or []) if c not in MANIFEST_SCHEMA.fieldNames()]
    out_schema = T.StructType(MANIFEST_SCHEMA.fields + [df.schema[c] for c in keep])
    arrow_schema = to_arrow_schema(out_schema)
    ship_package(df.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        filesystem, base = _filesystem(root)
        for batch in batches:
            out = {f: [] for f in out_schema.fieldNames()}
            for r in _rows(batch):
                error, written = None, False
                if r["content"] is not None:
                    try:
                        path = _object_path(base, r["bucket"], r["key"])
                        parent = path.rsplit("/", 1)[0]
                        filesystem.create_dir(parent, recursive=True)
                        tmp = f"{parent}/.glint-tmp-{uuid.uuid4().hex}"
                        with filesystem.open_output_stream(tmp) as f:
                            f.write(r["content"])
                        filesystem.move(tmp, path)
                        written = True
                    except Exception as e:
                        error = type(e).__name__
                out["bucket"].append(r["bucket"])
                out["key"].append(r["key"])
                out["size"].append(None if r["content"] is None else len(r["content"]))
                out["content_type"].append(r["content_type"])
                out["written"].append(written)
                out["error"].append(error)
                for c in keep:
                    out[c].append(r[c])
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return df.select("bucket", "key", "content", "content_type", *keep).mapInArrow(write, out_schema)


def record_types(manifest: DataFrame, root: str) -> None:
    """Append the content types of the written objects of a manifest to the store's own table."""
    rows = manifest.where("written").select("bucket", "key", "content_type", F.current_timestamp().alias("recorded_at"))
    rows.write.mode("append").parquet(f"{root}/{_TYPES}")


def object_types(spark: SparkSession, root: str) -> DataFrame:
    """The content type that each object was last stored with: bucket, key, content_type."""
    schema = "bucket string, key string, content_type string, recorded_at timestamp"
    if path_status(spark, f"{root}/{_TYPES}") is None:
        return spark.createDataFrame([], schema).drop("recorded_at")
    newest = F.max(F.struct("recorded_at", "content_type"))
    rows = spark.read.schema(schema).parquet(f"{root}/{_TYPES}").groupBy("bucket", "key").agg(newest.alias("newest"))
    return rows.select("bucket", "key", "newest.content_type")


def list_objects(spark: SparkSession, root: str, bucket: str) -> DataFrame:
    """Every object of ``bucket``: key, size and write time (a missing bucket lists empty).

    Unlike a ``binaryFile`` scan this lists empty objects, folder markers and
    names starting with ``_`` or ``.``.  The bucket's hash folders are spread over
    the cluster at once and listed in rounds: folders found in one round and not
    yet opened are spread in the next, and each round is written to the shared
    folder.
    """
    ship_package(spark)
    shared_dir(spark)
    _, base = _filesystem(root)
    top = f"{base}/{bucket}"
    schema = T.StructType([*LISTING_SCHEMA.fields, T.StructField("folder", T.StringType())])
    arrow_schema = to_arrow_schema(schema)

    most = ENTRIES_PER_TASK

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        filesystem, _ = _filesystem(root)
        for batch in batches:
            waiting, seen = deque(batch.column(0).to_pylist()), 0
            opened, rows = len(waiting), []  # folders given to this task are always opened
            while waiting and (opened > 0 or seen < most):
                opened -= 1
                for i in filesystem.get_file_info(pafs.FileSelector(waiting.popleft(), allow_not_found=True)):
                    seen += 1
                    if i.type == pafs.FileType.Directory:
                        waiting.append(i.path)
                    elif i.type == pafs.FileType.File and not i.base_name.startswith(".glint-tmp-"):
                        key = decode_key(i.path[len(top) + 5 :])
                        rows.append({"bucket": bucket, "key": key, "size": i.size, "modified_at": _utc(i.mtime)})
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)
                        rows = []
            yield pa.RecordBatch.from_pylist(rows + [{"folder": f} for f in waiting], schema=arrow_schema)

    slots = spark.sparkContext.defaultParallelism
    name = F.lower(F.lpad(F.hex("id"), 3, "0"))
    folders = spark.range(0, _HASH_FOLDERS, 1, min(_HASH_FOLDERS, slots)).select(F.concat(F.lit(f"{top}/"), name).alias("folder"))
    listed = []
    while True:
        found = folders.mapInArrow(walk, schema).checkpoint()
        listed.append(found.where("folder is null").drop("folder"))
        folders = found.where("folder is not null").select("folder")
        left = folders.count()
        if not left:
            return reduce(DataFrame.unionByName, listed)
        folders = folders.repartition(min(left, slots))


def _utc(time: dt.datetime | None) -> dt.datetime | None:
    return time.replace(tzinfo=dt.timezone.utc) if time is not None and time.tzinfo is None else time


def read_objects(refs: DataFrame, root: str) -> DataFrame:
    """``refs`` with the bytes of each (bucket, key) as ``content``, or null and the reason as ``read_error``.

    The reason is ``missing``, or the error's name where an object is there but can't be read.
    """
    schema = T.StructType([*refs.schema.fields, T.StructField("content", T.BinaryType()), T.StructField("read_error", T.StringType())])
    arrow_schema = to_arrow_schema(schema)
    ship_package(refs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _filesystem(root)
        for batch in batches:
            for r in batch.to_pylist():
                r["content"] = r["read_error"] = None
                try:
                    with filesystem.open_input_stream(_object_path(base, r["bucket"], r["key"])) as f:
                        r["content"] = f.read()
                except FileNotFoundError:
                    r["read_error"] = "missing"
                except OSError as e:
                    r["read_error"] = type(e).__name__
                yield pa.RecordBatch.from_pylist([r], schema=arrow_schema)  # one object at a time in memory

    return refs.mapInArrow(read, schema)


def delete_objects(listing: DataFrame, root: str) -> DataFrame:
    """Delete each listed (bucket, key); an already-missing object counts as deleted.

    Where the listing has ``modified_at``, an object written since then stays and
    is reported as ``replaced``.
    """
    arrow_schema = to_arrow_schema(DELETED_SCHEMA)
    ship_package(listing.sparkSession)

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        filesystem, base = _filesystem(root)
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                path = _object_path(base, r["bucket"], r["key"])
                now = filesystem.get_file_info(path)
                there = now.type == pafs.FileType.File
                r["replaced"] = there and r["modified_at"] is not None and _utc(now.mtime) > r["modified_at"]
                if there and not r["replaced"]:
                    try:
                        filesystem.delete_file(path)
                    except OSError:
                        there = filesystem.get_file_info(path).type == pafs.FileType.File
                    else:
                        there = False
                rows.append({**r, "deleted": not there})
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    listed_at = F.col("modified_at") if "modified_at" in listing.columns else F.lit(None)
    return listing.select("bucket", "key", listed_at.cast("timestamp").alias("modified_at")).mapInArrow(delete, DELETED_SCHEMA)


def purge_bucket(
    spark: SparkSession, root: str, bucket: str, manifest_dir: str, dry_run: bool = True, as_of=None
) -> DataFrame:
    """Delete every object of ``bucket`` (or only list them with ``dry_run``) and report each.

    With ``as_of`` only objects written at or before that instant are taken.
    The listing is written to ``manifest_dir`` first, so deletes and the report
    work from one fixed list even if the job is retried.  Objects replaced after
    the listing stay and are reported as not deleted; ``manifest_dir/deleted``
    marks them.  After a real run the bucket is listed again, and nothing that
    was deleted may remain.  Returns key, size, deleted.
    """
    listing = list_objects(spark, root, bucket)
    if as_of is not None:
        listing = listing.filter(F.col("modified_at") <= F.lit(as_of))
    listing.write.mode("overwrite").parquet(f"{manifest_dir}/listing")
    listed = spark.read.parquet(f"{manifest_dir}/listing")
    if dry_run:
        return listed.select("key", "size", F.lit(False).alias("deleted"))
    delete_objects(listed, root).write.mode("overwrite").parquet(f"{manifest_dir}/deleted")
    deleted = spark.read.parquet(f"{manifest_dir}/deleted")
    report = listed.join(deleted, ["bucket", "key"], "left").withColumn("deleted", F.coalesce("deleted", F.lit(False)))
    after = list_objects(spark, root, bucket).select("key", F.col("modified_at").alias("found_at"))
    remaining = after.join(report.where("deleted"), "key").where("found_at <= modified_at").count()
    if remaining:
        raise RuntimeError(f"{remaining} objects still listed in {bucket} after purge")
    return report.select("key", "size", "deleted")
