"""Stored tables whose changes become visible all at once.

The rows of a table lie in folders by one text column, its *part*, for example the
month. A change writes the parts that it touches to a new folder; then one small file
names the folder of every part, old and new. Readers follow the newest such file. A
job that dies before it writes the file leaves the table as it was, and readers never
see half a change.

    <root>/rows/<change>/<part>=<value>/part-*.parquet
    <root>/versions/<number>.json

Two jobs that change a table at the same time cannot both write the next number; the
second one fails and can be run again. Old folders stay until someone removes them.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candela.sources.sinks import filesystem, rename_into_place

VERSION = re.compile(r"^(\d{12})\.json$")


class VersionedTable:
    """A table under ``root`` whose rows are kept by the text column ``part``."""

    def __init__(self, spark: SparkSession, root: str, part: str):
        self.spark, self.root, self.part = spark, root.rstrip("/"), part

    def _version(self) -> tuple[int, dict]:
        """Number and content of the newest version; 0 and no parts if there is none."""
        fs, path, _ = filesystem(self.spark, f"{self.root}/versions")
        names = [VERSION.match(s.getPath().getName()) for s in fs.listStatus(path)
                 ] if fs.exists(path) else []
        number = max((int(name[1]) for name in names if name), default=0)
        if not number:
            return 0, {"schema": None, "parts": {}}
        text = self.spark.read.text(f"{self.root}/versions/{number:012d}.json", wholetext=True)
        return number, json.loads(text.first()[0])

    def exists(self) -> bool:
        return self._version()[0] > 0

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """All rows, or those of the given parts, without the part column."""
        _, version = self._version()
        if version["schema"] is None:
            raise FileNotFoundError(f"no table in {self.root}")
        schema = StructType.fromJson(version["schema"])
        held = version["parts"]
        folders = [held[part] for part in (held if parts is None else parts) if part in held]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def write_parts(self, rows: DataFrame) -> dict[str, str]:
        """Write ``rows`` to a new folder that no version names yet.

        Returns the folder of each part. Adaptive execution gathers small parts and
        splits large ones into files.
        """
        folder = f"rows/{uuid.uuid4().hex}"
        rows.hint("rebalance", self.part).write.partitionBy(self.part).parquet(
            f"{self.root}/{folder}")
        fs, path, _ = filesystem(self.spark, f"{self.root}/{folder}")
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        start = f"{self.part}="
        return {name.removeprefix(start): f"{folder}/{name}" for name in names
                if name.startswith(start)}

    def replace_parts(self, rows: DataFrame) -> None:
        """Let ``rows``, which have the part column, take the place of the parts they hold.

        Part values must be usable as folder names as they are, like ``2024-01``.
        """
        number, version = self._version()
        parts = version["parts"] | self.write_parts(rows)
        schema = rows.drop(self.part).schema
        self._commit(number + 1, {"schema": json.loads(schema.json()), "parts": parts})

    def _commit(self, number: int, version: dict) -> None:
        """Write the version file under a temporary name, then give it its own."""
        target = f"{self.root}/versions/{number:012d}.json"
        fs, draft, jvm = filesystem(self.spark, f"{target}.{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(version).encode()))
        out.close()
        try:
            rename_into_place(self.spark, draft, jvm.org.apache.hadoop.fs.Path(target),
                              overwrite=False)
        except Exception as error:
            fs.delete(draft, False)
            raise RuntimeError(
                f"cannot publish version {number} of {self.root}; if another job did, "
                "run this one again") from error
