"""Read-only access to the raw input tables at ``<data_dir>/<name>.parquet``, each a file or a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, substring_index, xxhash64

from tillroll.sources.files import Location
from tillroll.sources.schemas import INPUT_SCHEMAS
from tillroll.validation import ValidationError, require_schema

MAX_BYTES_PER_BATCH = 16 * 2**30


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order lines."""
    return read_input(spark, data_dir, "invoice_lines")


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input as a file stream, processing any backlog in size-limited micro-batches."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    # The file stream source rejects a plain path to a single file, but accepts a glob that matches it.
    return reader.parquet(input_path(data_dir, f"{{{name}}}"))


def check_input_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if the stored and declared schemas differ; a missing column would otherwise be read as nulls."""
    require_schema(
        name, spark.read.parquet(input_path(data_dir, name)).schema, INPUT_SCHEMAS[name]
    )


def input_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint of the names, sizes and modification times of the input's files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    relative_path = substring_index("path", f"/{name}.parquet", -1)
    digest = F.hex(bit_xor(xxhash64(relative_path, "length", "modificationTime")))
    return "-".join(
        map(
            str, reader.load(input_path(data_dir, name)).agg(count("*"), digest).first()
        )
    )


def require_unchanged_history(data_dir: str, location: Location) -> None:
    """Record the raw lines' version in ``location`` on the first run, and raise on later runs if it has changed."""
    version = input_version(location.spark, data_dir, "invoice_lines")
    version_file = location / "_history_version.txt"
    if not version_file.exists():
        version_file.publish_text(version)
    elif version_file.read_text() != version:
        raise ValidationError(
            f"invoice_lines has changed since {location.path} was started; use a new output folder"
        )
