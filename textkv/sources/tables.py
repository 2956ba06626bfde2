"""Fixed schemas of the workload's tables and a reader that applies them.

Reading with an explicit schema keeps column types stable across files and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    # one row per listed input file object
    "text_files": "file_id bigint, path string, compression string, size_bytes bigint, "
                  "modified_at timestamp",
    # one row per line as the reader delivered it; repeats are exact copies
    "text_lines": "file_id bigint, line_no bigint, line string, read_at timestamp",
    # one row per delivered sale; repeats share record_id and are exact copies
    "sales_records": "record_id bigint, person string, amount double, sold_at timestamp, "
                     "loaded_at timestamp",
    # one row per key/value record to be written out by key
    "routed_records": "entry_id bigint, route_key string, payload string, emitted_at timestamp",
    # one row per keyed-file sink setting
    "sink_specs": "spec_id bigint, base string, extension string, header string, footer string, "
                  "shard_template string, naming string",
    # one row per submitted job run
    "job_runs": "run_id bigint, job_name string, input_pattern string, output string, "
                "staging_location string, spec_id bigint, status string, "
                "submitted_at timestamp, ended_at timestamp",
    # one row per file a keyed write produced; repeats share result_id
    "write_attempts": "result_id bigint, run_id bigint, uid string, attempt int, data_key string, "
                      "temp_path string, final_path string, n_lines bigint, state string, "
                      "written_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_or_empty(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read a stored Parquet table, or no rows if nothing was written to ``path`` yet.

    Any other fault is raised: taking it for an empty table would merge again
    what the table already holds.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # An empty range has no tasks; an empty list would start Python workers on every core.
        return spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` is read from; 0 if there are none."""
    files = [unquote(uri) for uri in df.inputFiles()]
    if not files:
        return 0
    return df.sparkSession.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] or 0
