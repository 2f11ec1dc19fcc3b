"""Incremental loads that are safe to repeat and to restart.

* :func:`append_sales_batch` keeps the enriched sales table current: each
  batch of fact lines (sale ids above everything loaded so far) is enriched and
  written as its own committed folder. The highest loaded sale id is read from
  the committed folders' names, so a batch applied twice, or re-run after a
  stop, adds nothing twice.
* :func:`upsert_journal_lines` merges newly synced journal lines into one
  current table keyed by line id, keeping the latest posting of each line.
  Each batch is a small committed folder of changes that readers merge, and now
  and then the changes become a new merged table. A stop leaves the table as it
  was, and a re-run reaches the same state.

Commit rule for both: a folder counts once Spark's committer has written its
``_SUCCESS`` marker; anything else is the remains of a stopped write and is
replaced.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicscope.operators import warehouse
from clinicscope.plans.outputs import list_committed, write_once
from clinicscope.schemas import JOURNAL_LINES

_BATCH_PREFIX = "loaded_to="


def loaded_sale_id(spark: SparkSession, target_dir: str) -> int | None:
    """Highest sale id in the committed batches of an enriched sales table."""
    highs = [int(p.rsplit(_BATCH_PREFIX, 1)[1]) for p in list_committed(spark, target_dir)
             if _BATCH_PREFIX in p.rsplit("/", 1)[-1]]
    return max(highs) if highs else None


def append_sales_batch(spark: SparkSession, batch: DataFrame, dims: Mapping[str, DataFrame],
                       target_dir: str) -> int:
    """Enrich and append the lines of ``batch`` not loaded yet; return how many.

    Lines with a sale id at or below the highest loaded one were loaded by an
    earlier batch and are skipped, so applying a batch again changes nothing.
    The batch is written to ``loaded_to=<its highest sale id>``; a stop before
    the commit leaves that folder uncommitted, and the re-run rewrites it.
    """
    done = loaded_sale_id(spark, target_dir)
    new = batch if done is None else batch.where(F.col("sale_id") > F.lit(done))
    # one small aggregate gives the new high mark and the count to report
    stats = new.agg(F.max("sale_id").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        return 0
    enriched = warehouse.enriched_sales({**dims, "f_sales": new})
    write_once(enriched, f"{target_dir.rstrip('/')}/{_BATCH_PREFIX}{stats['hi']}")
    return int(stats["n"])


def read_enriched_target(spark: SparkSession, target_dir: str) -> DataFrame:
    """All committed batches of an incrementally loaded enriched sales table."""
    paths = [p for p in list_committed(spark, target_dir) if _BATCH_PREFIX in p.rsplit("/", 1)[-1]]
    if not paths:
        raise FileNotFoundError(f"no committed batches under {target_dir}")
    return spark.read.option("basePath", target_dir).parquet(*paths).drop("loaded_to")


JOURNAL_COLUMNS = ["journal_line_id", "journal_id", "journal_number", "journal_date", "account_code",
                   "net_amount", "created_date_utc"]


def _journal_folders(spark: SparkSession, target_dir: str) -> tuple[str | None, list[str], int]:
    """The newest merged table, the changes that came after it, and the highest number in use."""
    folders = {tuple(p.rstrip("/").rsplit("/", 1)[-1].split("-")): p for p in list_committed(spark, target_dir)}
    merged = max((number for kind, number in folders if kind == "merged"), default=None)
    changes = sorted(number for kind, number in folders if kind == "changes" and (merged is None or number > merged))
    last = max((int(number) for _, number in folders), default=0)
    return merged and folders["merged", merged], [folders["changes", number] for number in changes], last


def latest_per_line(lines: DataFrame) -> DataFrame:
    """One row per journal line id: the one with the latest posting time
    (a null time is oldest). Rows tied on that time are copies of one line, so
    any of them may win; the choice is still deterministic (largest row)."""
    ranked = lines.select(
        "journal_line_id",
        F.struct(F.col("created_date_utc").isNotNull().alias("_has"), F.col("created_date_utc").alias("_t"),
                 *[F.col(c) for c in JOURNAL_COLUMNS if c not in ("journal_line_id", "created_date_utc")]
                 ).alias("_k"))
    best = ranked.groupBy("journal_line_id").agg(F.max("_k").alias("_k"))
    return best.select("journal_line_id", *[F.col(f"_k.{c}").alias(c) for c in JOURNAL_COLUMNS[1:-1]],
                       F.col("_k._t").alias("created_date_utc"))


def upsert_journal_lines(spark: SparkSession, batch: DataFrame, target_dir: str, merge_after: int = 16) -> str:
    """Add a batch of journal lines to the current table; return the folder of its rows.

    A batch writes only its own lines. Readers merge it with the rest, so the latest posting
    of each line wins whenever it came, and a batch applied again changes nothing. Once
    ``merge_after`` batches have gathered, they are merged into a new table, which costs a
    rewrite for that many batches instead of one for each.
    """
    number = _journal_folders(spark, target_dir)[2] + 1
    path = f"{target_dir.rstrip('/')}/changes-{number:08d}"
    rows = batch.select(*[F.col(c).cast(JOURNAL_LINES[c].dataType) for c in JOURNAL_COLUMNS])
    write_once(latest_per_line(rows), path)
    if len(_journal_folders(spark, target_dir)[1]) >= merge_after:
        write_once(read_journal_target(spark, target_dir), f"{target_dir.rstrip('/')}/merged-{number:08d}")
    return path


def read_journal_target(spark: SparkSession, target_dir: str) -> DataFrame:
    """The current table: one row per journal line."""
    merged, changes, _ = _journal_folders(spark, target_dir)
    if merged is None and not changes:
        raise FileNotFoundError(f"no committed journal lines under {target_dir}")
    if not changes:
        return spark.read.parquet(merged).select(*JOURNAL_COLUMNS)
    return latest_per_line(spark.read.parquet(*([merged] if merged else []), *changes).select(*JOURNAL_COLUMNS))
