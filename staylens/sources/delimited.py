"""Read tab-separated files that each have their own header.

Spark's CSV reader applies one header to all files, keeps headers that are repeated mid-file and
does not report which lines have too few or too many fields. The files are therefore read as plain
text, and each line is joined to the header of its file.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.errors import MalformedInputError
from staylens.functions.parsing import quote_identifier
from staylens.operators.joins import lookup_join
from staylens.operators.ordering import number_rows
from staylens.plans.staging import stage, stage_if_large
from staylens.sources import filesystem

MAX_COLUMNS = 2000

_BROADCAST_HEADER_BYTES = 256 << 20
_IS_MALFORMED_SQL = "kind IN ('short', 'long')"
_LINE_KIND_SQL = """CASE
    WHEN line_text = '' THEN 'empty'
    WHEN line_text = header_text THEN 'header'
    WHEN line_fields < header_fields THEN 'short'
    WHEN line_fields > header_fields THEN 'long'
    ELSE 'data' END"""


class Delivery:
    """A batch of tab-separated files as raw lines. Quotes and backslashes are treated literally.

    ``lines`` has ``line_id``, ``file_name`` and ``line_text``; ``headers`` has ``file_name`` and
    ``header_text``.
    """

    def __init__(self, lines: DataFrame, headers: DataFrame):
        self._lines = lines
        self._headers = headers

    @staticmethod
    def from_lines(lines: DataFrame) -> "Delivery":
        """Build a delivery from lines, using each file's lowest ``line_id`` as its header."""
        headers = lines.groupBy("file_name").agg(
            F.expr("min_by(line_text, line_id) header_text")
        )
        return Delivery(lines, stage_if_large(headers, "headers"))

    @staticmethod
    def from_files(spark: SparkSession, paths: list[str]) -> "Delivery":
        """Build a delivery from text files, read in one parallel scan with any input splits."""
        return _FileDelivery(spark, paths)

    def line_counts(self) -> DataFrame:
        """Count the lines of each kind per file, excluding the initial header."""
        return (
            self._classified(self._lines, self._headers)
            .groupBy("file_name", "header_fields")
            .agg(
                F.expr("count_if(kind = 'data') AS data_lines"),
                F.expr(
                    "count_if(kind = 'header') - int(any(header_text <> '')) AS header_repeats"
                ),
                F.expr(
                    "count_if(kind = 'empty') - int(any(header_text = '')) AS empty_lines"
                ),
                F.expr("count_if(kind = 'short') AS short_lines"),
                F.expr("count_if(kind = 'long') AS long_lines"),
            )
        )

    def malformed(self) -> DataFrame:
        """Return the raw lines that have too few or too many fields, with the ``reason``."""
        return (
            self._classified(
                self._numbered(_IS_MALFORMED_SQL, by_file=True), self._headers
            )
            .filter(_IS_MALFORMED_SQL)
            .selectExpr("file_name", "line_id", "kind AS reason", "line_text")
        )

    def require_well_formed(self) -> None:
        """Raise ``MalformedInputError`` for the first line with too few or too many fields."""
        line = self.malformed().orderBy("line_id", "file_name").first()
        if line:
            raise MalformedInputError(
                f"line {line.line_id}, in {line.file_name}, is too {line.reason}"
            )

    def column_names(self) -> list[str]:
        """Return the distinct column names across all headers, ordered by earliest position."""
        rows = (
            self._headers.selectExpr(
                r"posexplode(split(header_text, '\t')) AS (place, name)"
            )
            .filter("name <> ''")
            .groupBy("name")
            .agg(F.expr("min(place) AS place"))
            .orderBy("place", "name")
            .take(MAX_COLUMNS + 1)
        )
        if len(rows) > MAX_COLUMNS:
            raise MalformedInputError(
                f"the headers name over {MAX_COLUMNS} columns; do all files start with a header?"
            )
        return [row.name for row in rows]

    def records(self, columns: Iterable[str], position: str | None = None) -> DataFrame:
        """Parse the data lines into string columns. Columns missing from a file are empty strings.

        ``position`` names an extra column for the line's position in the whole delivery. It is
        ignored if it is already in ``columns``.
        """
        columns = list(columns)
        lines, select_exprs = self._lines, []
        if position and position not in columns:
            lines = self._numbered("kind = 'data'", by_file=False)
            select_exprs.append(f"line_id AS {position}")
        names = F.split("header_text", "\t")
        headers = self._headers.withColumns(
            {
                f"field_{index}": F.array_position(names, name)
                for index, name in enumerate(columns)
            }
        )
        select_exprs += [
            f"coalesce(get(fields, int(field_{index}) - 1), '') AS {quote_identifier(name)}"
            for index, name in enumerate(_deduplicate_column_names(columns))
        ]
        return (
            self._classified(lines, headers)
            .filter("kind = 'data'")
            .withColumn("fields", F.split("line_text", "\t"))
            .selectExpr(*select_exprs)
        )

    def _classified(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        lines = lines.selectExpr("*", f"{_field_count_sql('line_text')} AS line_fields")
        headers = headers.selectExpr(
            "*", f"{_field_count_sql('header_text')} AS header_fields"
        )
        return self._with_headers(lines, headers).selectExpr(
            "*", f"{_LINE_KIND_SQL} AS kind"
        )

    def _with_headers(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        return lookup_join(lines, headers, ["file_name"])

    def _numbered(self, predicate: str, by_file: bool) -> DataFrame:
        """Return at least the lines matching ``predicate``, each with its ``line_id``."""
        return self._lines


class _FileDelivery(Delivery):
    """A delivery that reads headers from each file's first line and numbers lines on demand."""

    def __init__(self, spark: SparkSession, paths: list[str]):
        patterns = [filesystem.literal(path) for path in paths]
        raw_lines = spark.read.text(patterns, lineSep="\n", recursiveFileLookup=True)
        files = raw_lines.inputFiles()
        first_lines = pa.table(
            [files, filesystem.read_first_lines(spark, files)],
            schema=pa.schema({"path": pa.string(), "line": pa.binary()}),
        )
        self._has_few_files = first_lines.nbytes <= _BROADCAST_HEADER_BYTES
        super().__init__(
            raw_lines.selectExpr(
                _normalize_file_name("_metadata.file_path"),
                "_metadata.file_block_start AS block_start",
                f"{_strip_carriage_return_sql('value')} AS line_text",
            ),
            spark.createDataFrame(first_lines).selectExpr(
                _normalize_file_name("path"),
                f"{_strip_carriage_return_sql('string(line)')} AS header_text",
            ),
        )

    def _with_headers(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        if self._has_few_files:
            joined = lines.join(F.broadcast(headers), "file_name", "left")
        else:
            joined = lookup_join(lines, headers, ["file_name"], "left")
        missing_header_error = F.expr(
            "raise_error('no header was read for ' || file_name)"
        )
        return joined.withColumn(
            "header_text", F.coalesce("header_text", missing_header_error)
        )

    def _numbered(self, predicate: str, by_file: bool) -> DataFrame:
        """Assign 1-based line numbers, either per file or across all files.

        Input splits can differ between scans, so the read order of a single scan is staged.
        """
        scanned = self._lines.withColumn("read_order", F.monotonically_increasing_id())
        block_keys = ["file_name", "block_start"]
        staged = stage(
            self._classified(scanned, self._headers).selectExpr(
                *block_keys,
                "read_order",
                f"if({predicate}, line_text, NULL) AS line_text",
            ),
            "lines",
        )
        blocks = staged.groupBy(block_keys).agg(
            F.expr("min(read_order) AS first_read"), F.expr("count(*) AS lines")
        )
        if by_file:
            running_total = (
                "sum(lines) OVER (PARTITION BY file_name ORDER BY block_start)"
            )
            blocks = stage_if_large(
                blocks.selectExpr("*", f"{running_total} - lines earlier"), "blocks"
            )
        else:
            blocks = number_rows(blocks, block_keys, "earlier", weight="lines")
        return lookup_join(
            staged.filter("line_text IS NOT NULL"), blocks, block_keys
        ).selectExpr(
            "earlier + read_order - first_read + 1 AS line_id", "file_name", "line_text"
        )


def _normalize_file_name(path: str) -> str:
    """Return SQL to normalize a URI with no host, which Spark writes with one or three slashes."""
    return f"replace({path}, ':///', ':/') AS file_name"


def _strip_carriage_return_sql(line: str) -> str:
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def _field_count_sql(line: str) -> str:
    return rf"octet_length({line}) - octet_length(replace({line}, '\t')) + 1"


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Append underscores to later duplicates, comparing names case-insensitively as Spark does."""
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())
