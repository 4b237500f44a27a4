"""The Bronze layer: envelope records stored as JSON Lines, partitioned by feed and ingest date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from marketlake.functions.dates import parse_date_arg
from marketlake.functions.parsing import with_parsed_json
from marketlake.functions.text import is_not_blank
from marketlake.operators.ranking import clamp_limit, top_per_group
from marketlake.runtime import (
    RECORD_CODEC,
    observed,
    run_concurrently,
    scratch_folder,
    scratch_scope,
)
from marketlake.schemas import ENVELOPE_SCHEMA, FEEDS
from marketlake.sources.filesystem import (
    UNLIMITED_FILE_AGE,
    LISTING_SCHEMA,
    HadoopFileSystem,
    TemporaryFolder,
)

FILE_KEY = ("feed", "ingest_date", "file_name")
PREVIEW_LINES = 25
MAX_PREVIEW_LINES = 500
# Gzip is not splittable (one task reads a whole file), so cap the number of lines per file.
LINES_PER_GZIP_FILE = 250_000

_DAY_PREFIX = "ingest_date="
_FILE_COLUMNS = (
    "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 1) AS feed",
    "try_cast(right(substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1), 10)"
    " AS date) AS ingest_date",
    "_metadata.file_name",
)


@dataclass(frozen=True)
class BronzeStore:
    """Bronze storage under ``root``, partitioned as ``<feed>/<day>/``.

    Hive-style ``<feed>/ingest_date=<day>/`` folders are also read, until a write replaces that
    partition. ``gzip`` compresses written records; compressed and plain files are always readable.
    """

    spark: SparkSession
    root: str
    gzip: bool = False

    def write_day(self, feed: str, day: dt.date, records: DataFrame) -> int:
        """Overwrite one partition with the records' envelope fields and return the row count.

        The partition is overwritten even if ``records`` is empty.
        """
        observation = Observation()
        observed_df = _select_envelope_fields(records).observe(
            observation, F.count("*").alias("records")
        )
        self._writer(observed_df).json(self._folder(feed, day), mode="overwrite")
        return observed(observation).get("records", 0)

    def write(
        self,
        feed: str,
        records: DataFrame,
        days: Collection[dt.date],
        keep_rows: bool = True,
    ) -> tuple[DataFrame | None, set[dt.date], int]:
        """Overwrite the feed's partition for each ``ingest_date`` in ``records``.

        Those dates must be among ``days``. Returns a staged copy of the records with all columns,
        the dates written and the row count. Partitions are overwritten individually from that copy,
        so it is skipped (``None``) if none of ``days`` exists yet and ``keep_rows`` is false.
        """
        if not keep_rows and not self._folders(days, [feed]):
            return None, *self._write_new_days(feed, records)
        staged, partitions = self._split(records, "ingest_date")
        writes = {
            day: partial(self.write_day, feed, day, df)
            for (day,), df in partitions.items()
        }
        counts = run_concurrently(self.spark, writes)
        return staged, set(counts), sum(counts.values())

    @scratch_scope()
    def write_lines(self, lines: DataFrame) -> None:
        """Overwrite each ``feed`` and ``ingest_date`` partition in ``lines`` with its raw lines."""
        feed_lines = lines.filter(col("feed").isin(*FEEDS)).select(
            "feed", "ingest_date", "line"
        )
        writes = {
            key: partial(
                df.select("line").write.mode("overwrite").text, self._folder(*key)
            )
            for key, df in self._split(feed_lines, "feed", "ingest_date")[1].items()
        }
        run_concurrently(self.spark, writes)

    def read_day(self, feed: str, day: dt.date, schema: StructType) -> DataFrame:
        """Read the fields in ``schema`` from a partition written by :meth:`write_day`."""
        return self.spark.read.schema(schema).json(self._folder(feed, day))

    def lines(
        self, days: Collection[dt.date] | None = None, feeds: Sequence[str] = FEEDS
    ) -> DataFrame:
        """Read the raw lines for ``days`` (default: all) in one scan, skipping missing feeds."""
        return self._text(days, feeds).selectExpr(*_FILE_COLUMNS, "value AS line")

    def opening_lines(self, count: int = PREVIEW_LINES) -> DataFrame:
        """Read each file's first ``count`` lines with ``line_no``, from its first split only."""
        lines = (
            self._text(None, FEEDS)
            .filter("_metadata.file_block_start = 0")
            .selectExpr(*_FILE_COLUMNS, "value AS line")
            .withColumn("read_order", monotonically_increasing_id())
        )
        return top_per_group(lines, FILE_KEY, ["read_order"], count, "line_no").drop(
            "read_order"
        )

    def files(self) -> DataFrame:
        """List the non-empty files and their ``length`` without reading their contents."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(self._folders(None, FEEDS)).selectExpr(
            *_FILE_COLUMNS, "length"
        )

    def new_files(self) -> DataFrame:
        """Stream one row per newly discovered file, regardless of age, without opening it."""
        reader = self.spark.readStream.options(
            maxFileAge=UNLIMITED_FILE_AGE, ignoreMissingFiles=True
        )
        return (
            reader.load(
                self.root, "binaryFile", LISTING_SCHEMA, recursiveFileLookup=True
            )
            .selectExpr(*_FILE_COLUMNS)
            .filter(col("feed").isin(*FEEDS) & col("ingest_date").isNotNull())
        )

    def _write_new_days(
        self, feed: str, records: DataFrame
    ) -> tuple[set[dt.date], int]:
        """Write all partitions to a hidden staging folder in one pass and move them into place."""
        observation = Observation()
        staging = TemporaryFolder(self.spark, self.root, "_landing-")
        observed_df = _select_envelope_fields(records, "ingest_date").observe(
            observation,
            collect_set("ingest_date").alias("days"),
            F.count("ingest_date").alias("records"),
        )
        try:
            self._writer(observed_df).partitionBy("ingest_date").json(
                f"{staging.path}/days"
            )
            fs = HadoopFileSystem(self.spark)
            metrics = observed(observation)
            for day in metrics.get("days", ()):
                fs.move(
                    f"{staging.path}/days/{_DAY_PREFIX}{day}", self._folder(feed, day)
                )
        finally:
            staging.remove()
        return set(metrics.get("days", ())), metrics.get("records", 0)

    def _writer(self, records: DataFrame) -> DataFrameWriter:
        if self.gzip:
            return records.write.options(
                compression="gzip", maxRecordsPerFile=LINES_PER_GZIP_FILE
            )
        return records.write

    def _split(
        self, df: DataFrame, *columns: str
    ) -> tuple[DataFrame, dict[tuple, DataFrame]]:
        """Materialize ``df`` as a partitioned scratch table; return it and a scan per partition."""
        observation = Observation()
        path = f"{scratch_folder(self.spark, 'landing')}/rows"
        partition_keys = collect_set(struct(*columns)).alias("places")
        writer = df.observe(observation, partition_keys).write.partitionBy(*columns)
        writer.parquet(path, compression=RECORD_CODEC)
        staged = self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
        return staged, {
            tuple(key): reduce(
                DataFrame.where, (col(c) == key[c] for c in columns), staged
            )
            for key in observed(observation).get("places", ())
        }

    def _text(
        self, days: Collection[dt.date] | None, feeds: Sequence[str]
    ) -> DataFrame:
        folders = self._folders(days, feeds)
        return self.spark.read.text(folders, lineSep="\n", recursiveFileLookup=True)

    def _folder(self, feed: str, day: dt.date) -> str:
        return f"{self.root}/{feed}/{day}"

    def _folders(
        self, days: Collection[dt.date] | None, feeds: Sequence[str]
    ) -> list[str]:
        fs = HadoopFileSystem(self.spark)
        partition_paths = {}
        for feed in feeds:
            # A plain date folder is listed before its Hive-style equivalent and takes precedence.
            for name in fs.children(f"{self.root}/{feed}"):
                day = parse_date_arg(name.removeprefix(_DAY_PREFIX))
                if day and (days is None or day in days):
                    partition_paths.setdefault(
                        (feed, day), f"{self.root}/{feed}/{name}"
                    )
        return list(partition_paths.values())


def bronze_records(lines: DataFrame, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Parse the lines from ``feeds`` into envelope records; see :func:`with_envelope`."""
    feed_lines = lines.filter(col("feed").isin(*feeds)).select(
        "feed", "ingest_date", "line"
    )
    return with_envelope(feed_lines).drop("line")


def with_envelope(lines: DataFrame) -> DataFrame:
    """Drop blank lines, then add the parsed envelope fields and a ``corrupt`` flag.

    A type mismatch in a numeric field nulls only that field. A line that is not exactly one
    complete JSON object is flagged as corrupt, with all envelope fields null.
    """
    line = col("line")
    parsed = with_parsed_json(
        lines.filter(is_not_blank(line)), "record", line, ENVELOPE_SCHEMA.simpleString()
    )
    return parsed.selectExpr(*lines.columns, "record.*", "record IS NULL AS corrupt")


def preview_records(lines: DataFrame, count: int = PREVIEW_LINES) -> DataFrame:
    """Parse the first ``count`` lines of each file, returning corrupt lines in ``raw_line``."""
    first_lines = top_per_group(
        lines, FILE_KEY, ["line_no"], clamp_limit(count, MAX_PREVIEW_LINES)
    )
    return (
        with_envelope(first_lines.select(*FILE_KEY, "line_no", "line"))
        .withColumn("raw_line", expr("IF(corrupt, line, NULL)"))
        .drop("line", "corrupt")
    )


def _select_envelope_fields(records: DataFrame, *extra_columns: str) -> DataFrame:
    return records.select(
        *(name for name in ENVELOPE_SCHEMA.names if name in records.columns),
        *extra_columns,
    )
