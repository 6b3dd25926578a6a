"""Deduplicate lines across documents using only DataFrame functions.

Previously seen lines are stored LSM-style, as levels of sorted runs of 128-bit line hashes.
Documents are processed in batches of ascending ``doc_id``. Each batch is sort-merge anti-joined
against the runs, and the remaining hashes become a new level-0 run. Once a level has ``fan_in``
runs, they are compacted into one run at the next level, so each batch joins against only a
logarithmic number of runs.
"""

import uuid
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.llm.tables import write_scratch_table, stored, text_or_empty
from clickscore.sources.scratch import ScratchFolder

MIN_KEY_CHARS = 10

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_MAX_DOC_ID = 2**63 - 1


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_KEY_CHARS,
    *,
    batches: int = 3,
    fan_in: int = 2,
) -> DataFrame:
    """Deduplicate lines, keeping each only in the document with the lowest ``doc_id`` (its owner).

    Lines are split on ``\\n`` and compared by a normalized key: ASCII whitespace is trimmed and A-Z
    is lowercased. Lines with keys shorter than ``min_chars`` code points are always kept, as are
    duplicates within the owning document. ``batches`` and ``fan_in`` do not affect the result.

    Returns every input row with deduplicated ``text``, the original line count ``n_lines``, and
    ``n_dropped``, overwriting any columns with those names. Null text stays null and counts as one
    empty line. Rows sharing a ``doc_id`` form one document, and null IDs sort last. There is no
    limit on lines per text. Other columns are passed through. Empty input produces empty output.
    """
    with write_scratch_table(_hash_lines(docs, min_chars), "line-hashes") as lines:
        fractions = [i / batches for i in range(1, batches)] or [1.0]
        quantiles = lines.agg(F.percentile_approx("holder", fractions)).first()[0] or []
        upper_bounds = sorted({*quantiles[: batches - 1], _MAX_DOC_ID})
        with LineIndex(min_chars, fan_in) as index:
            remaining = lines
            for upper_bound in upper_bounds:
                index.claim(remaining.where(F.col("holder") <= upper_bound))
                remaining = lines.where(F.col("holder") > upper_bound)
            return _remove_lines(docs, index.unowned(lines))


class LineIndex:
    """Index from line hash to owning document, for incremental deduplication.

    Used as a context manager, it deletes its runs on exit. Deduplicated results remain valid.
    """

    def __init__(self, min_chars: int = MIN_KEY_CHARS, fan_in: int = 4):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._min_chars = min_chars
        self._fan_in = fan_in
        self._runs: list[_SortedRun] = []

    def __enter__(self) -> "LineIndex":
        return self

    def __exit__(self, *_) -> None:
        while self._runs:
            self._runs.pop().discard()

    @property
    def levels(self) -> list[int]:
        """The level of each run, oldest first."""
        return [run.level for run in self._runs]

    def add(self, docs: DataFrame) -> DataFrame:
        """Index and deduplicate a batch like ``drop_repeated_lines``, favoring earlier batches."""
        with write_scratch_table(
            _hash_lines(docs, self._min_chars), "line-hashes"
        ) as lines:
            self.claim(lines)
            return _remove_lines(docs, self.unowned(lines))

    def claim(self, lines: DataFrame) -> None:
        """Write unseen line hashes to a new run, each with its lowest document ID as the owner."""
        self._compact()
        new_entries = lines.groupBy("line_hash").agg(F.min("holder").alias("holder"))
        for run in self._runs:
            new_entries = new_entries.join(
                run.read().hint("merge"), "line_hash", "left_anti"
            )
        self._runs.append(_SortedRun(new_entries, level=0))

    def unowned(self, lines: DataFrame) -> DataFrame:
        """Return the numbers of the lines owned by another document, grouped by input row."""
        owners = _union_runs(self._runs).hint("merge")
        duplicates = lines.join(owners, ["line_hash", "holder"], "left_anti")
        by_row = duplicates.groupBy("holder", "text_hash").agg(
            F.collect_set("line_no").alias("dropped")
        )
        return stored(by_row, "dropped-lines")

    def _compact(self) -> None:
        while self.levels and self.levels.count(self.levels[-1]) >= self._fan_in:
            to_merge = self._runs[-self._fan_in :]
            self._runs[-self._fan_in :] = [
                _SortedRun(_union_runs(to_merge), to_merge[0].level + 1)
            ]
            for run in to_merge:
                run.discard()


class _SortedRun(ScratchFolder):
    """A table of line hashes and their owners, bucketed and sorted so joins need not shuffle it."""

    def __init__(self, rows: DataFrame, level: int):
        super().__init__(rows.sparkSession, "line-run")
        self.level = level
        self._name = f"line_run_{uuid.uuid4().hex}"
        n_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        writer = rows.repartition(n_buckets, "line_hash").write.bucketBy(
            n_buckets, "line_hash"
        )
        writer.sortBy("line_hash").saveAsTable(
            self._name, format="parquet", path=self.path
        )

    def read(self) -> DataFrame:
        return self._spark.table(self._name)

    def discard(self) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
        super().discard()


def _union_runs(runs: list[_SortedRun]) -> DataFrame:
    return reduce(DataFrame.unionByName, (run.read() for run in runs))


def _row_identity() -> list[Column]:
    """Return the join keys: a non-null document ID and a hash to distinguish texts sharing it."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return [doc_id.alias("holder"), F.xxhash64("text").alias("text_hash")]


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    keyed_docs = docs.select(*_row_identity(), "text")
    exploded = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = keyed_docs.select("holder", "text_hash", exploded)
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE)))
    # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
    key = F.when(F.length("line") == F.octet_length("line"), F.lower("line")).otherwise(
        F.translate("line", ascii_uppercase, ascii_lowercase)
    )
    return trimmed.where(F.length("line") >= min_chars).select(
        "holder", "text_hash", "line_no", F.unhex(F.md5(key)).alias("line_hash")
    )


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    keyed_docs = docs.select(*_row_identity(), F.struct("*").alias("row"))
    joined = keyed_docs.join(
        lines_to_drop.hint("shuffle_hash"), ["holder", "text_hash"], "left"
    )

    def build_output_row(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        text = F.array_join(
            F.transform(keep_indices, lambda line_no: lines[line_no]), "\n"
        )
        return (
            F.col("row")
            .withField("text", F.coalesce(text, "row.text"))
            .withField("n_lines", F.size(lines).cast("long"))
            .withField(
                "n_dropped", F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long")
            )
        )

    # Bind the split text to a lambda argument so it is evaluated once, even with filter pushdown.
    row = F.transform(
        F.array(F.split(text_or_empty("row.text"), "\n")), build_output_row
    )
    return joined.select(F.inline_outer(row))
