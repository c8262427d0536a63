"""Enrolled terms maintained continuously as registration files arrive.

Registrations stream from a landing folder (files are taken in arrival
order, ``max_files`` per micro-batch) and qualify against a static lookup.
Each micro-batch adds the (term, student) keys that the table lacks, so a row
arriving long after its term still counts and a repeated row never yields a
second output row.  The checkpoint records which files were read.  A batch that
was cut off runs again and adds only what is still missing, so a job stopped at
any point resumes where it left off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from cohortkit.config import DEFAULT_CONFIG, CohortConfig
from cohortkit.plans.cohort import qualifying_registrations
from cohortkit.sources.schemas import declared_schema

TABLE_SCHEMA = "term string, student_id bigint"


def stream_path(path: str) -> str:
    """A source path the file stream accepts for a single file or a folder:
    a glob matching exactly ``path``."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


@dataclass(frozen=True)
class EnrolledTermsStream:
    source: str  # registrations file or landing folder
    table: str  # output table folder
    checkpoint: str  # offsets and commit log
    # Files per micro-batch: enough to keep batches large on a busy landing
    # folder, bounded so one batch never takes the whole backlog.
    max_files: int = 1000

    def start(
        self,
        spark: SparkSession,
        code_values: DataFrame,
        cfg: CohortConfig = DEFAULT_CONFIG,
        available_now: bool = True,
    ) -> StreamingQuery:
        registrations = (
            spark.readStream.schema(declared_schema("registrations"))
            .option("maxFilesPerTrigger", self.max_files)
            .option("recursiveFileLookup", True)
            # Files that arrive with an old date count too.
            .option("maxFileAge", "36500d")
            .parquet(stream_path(self.source))
        )
        # A table to compare the first batch with.
        spark.createDataFrame([], TABLE_SCHEMA).write.mode("ignore").parquet(self.table)
        keys = qualifying_registrations(registrations, code_values, cfg).select("term", "student_id")
        writer = keys.writeStream.foreachBatch(self.add_missing).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_available(self, spark: SparkSession, code_values: DataFrame, cfg: CohortConfig = DEFAULT_CONFIG) -> DataFrame:
        """Process every file present now, then return the whole table."""
        self.start(spark, code_values, cfg, available_now=True).awaitTermination()
        return self.read(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TABLE_SCHEMA).parquet(self.table)

    def add_missing(self, batch: DataFrame, _: int) -> None:
        """Repeated rows go before they are shuffled, so a student with very
        many registrations is no burden to one task."""
        known = self.read(batch.sparkSession).alias("known")
        same = F.expr("new.term <=> known.term AND new.student_id <=> known.student_id")
        batch.distinct().alias("new").join(known, same, "left_anti").write.mode("append").parquet(self.table)


FILES_SCHEMA = "generation int, path string, modified timestamp, length long"


def source_generation(spark: SparkSession, source: str, log: str) -> int:
    """How often files that the stream had read were replaced under their old
    name.  The stream would not read them again, so each generation starts a
    new table and checkpoint.  Files seen are recorded under ``log``."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(stream_path(source))
    found = found.select("path", F.col("modificationTime").alias("modified"), "length")
    try:
        seen = spark.read.schema(FILES_SCHEMA).parquet(log)
        generation = seen.agg(F.max("generation")).first()[0] or 0
    except AnalysisException:
        seen, generation = spark.createDataFrame([], FILES_SCHEMA), 0
    last = seen.filter(F.col("generation") == generation).drop("generation").distinct()
    both = last.alias("a").join(found.alias("b"), "path")
    if both.where("a.modified <> b.modified OR a.length <> b.length").limit(1).count():
        generation, last = generation + 1, last.limit(0)
    fresh = found.join(last, "path", "left_anti").select(F.lit(generation).alias("generation"), "path", "modified", "length")
    fresh.write.mode("append").parquet(log)
    return generation
