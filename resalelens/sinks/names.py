"""Lasting names for folders of finished output.

Output goes to a new folder; its name is switched to it only after the write has finished. Each
switch adds a small numbered file beside the folders, and the highest number is current. A number
can be taken once: a writer that read version 7 and finds 8 taken learns that it must merge again.
Readers see the old or the new version, never a partial one, in this session or a later one.
Earlier versions stay until an administrator removes them.
"""

import hashlib
import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from resalelens.session import lasting_dir


class Overtaken(Exception):
    """Another writer switched the name first."""


def folder_of(spark: SparkSession, kind: str, name: str = "", source: str = "") -> str:
    """Where the versions of a name lie; names of different sources never meet."""
    digest = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return lasting_dir(spark, kind, digest, *([name] if name else []))


def _files(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    fs, path = _files(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def current(spark: SparkSession, base: str) -> tuple[int, dict | None]:
    """The number and the entry of the current version, (0, None) if there is none."""
    numbers = [int(n) for n in names_in(spark, f"{base}/versions") if n.isdigit()]
    if not numbers:
        return 0, None
    fs, path = _files(spark, f"{base}/versions/{max(numbers):012d}")
    stream = fs.open(path)
    try:
        return max(numbers), json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def switch(spark: SparkSession, base: str, entry: dict, after: int) -> None:
    """Makes `entry` version `after` + 1; raises Overtaken if that exists."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, draft = _files(spark, f"{base}/drafts/{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(entry).encode()))
    out.close()
    _, place = _files(spark, f"{base}/versions/{after + 1:012d}")
    fs.mkdirs(place.getParent())
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(place), gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
    except Py4JJavaError as e:
        if "FileAlreadyExistsException" in str(e.java_exception):
            raise Overtaken(base) from e
        raise


def replace(spark: SparkSession, base: str, write: Callable[[str], dict]) -> str:
    """Lets `write` fill a new folder and makes it current, whoever else wrote meanwhile; returns the folder."""
    folder = f"{base}/{uuid.uuid4().hex}"
    entry = write(folder) | {"folder": folder.rsplit("/", 1)[1]}
    while True:
        try:
            switch(spark, base, entry, current(spark, base)[0])
            return folder
        except Overtaken:
            continue
