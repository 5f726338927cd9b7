"""Encode, decode and stream the keyed JSON records of the transaction, score and alert topics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fraudloom.functions.codes import standardize_codes
from fraudloom.functions.records import (
    get_json_value,
    json_fields_ddl,
    parse_json,
    cast_json_field,
)
from fraudloom.functions.times import utc_date
from fraudloom.sources import schemas
from fraudloom.sources.filesystem import Folder

ARRIVAL_COLUMNS = ("arrived_at", "topic_partition", "record_offset")
KAFKA_SCHEME = "kafka://"

_KAFKA_SERVERS_OPTION = "kafka.bootstrap.servers"
_RECORD_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}


def record_columns(key_col: str, value_cols: list[str]) -> dict[str, Column]:
    """Build the `record_key` and JSON `record_value` columns, omitting null fields from the JSON."""
    value = F.struct(
        *[F.col(name).alias(schemas.source_name(name)) for name in value_cols]
    )
    return {
        "record_key": F.col(key_col),
        "record_value": F.to_json(value, _RECORD_TIMESTAMP_OPTIONS),
    }


def decode_transactions(records: DataFrame) -> DataFrame:
    """Parse each record's JSON value, append the transaction columns and standardize codes.

    `txn_id` is null for invalid records, i.e. those that are not a JSON object with a string ID.
    """
    source_schema = schemas.to_source_schema(schemas.TRANSACTIONS_SCHEMA)
    json_ddl = f"struct<{json_fields_ddl(source_schema)}>"
    parsed_df = records.withColumn("_parsed", parse_json("record_value", json_ddl))
    body = F.col("_body")
    typed_cols = {
        name: cast_json_field(body[field], source_schema[field])
        for name, field in zip(schemas.TRANSACTIONS_SCHEMA, source_schema)
    }
    typed_cols["txn_id"] = F.when(
        F.schema_of_variant(body["txn_id"]) == "STRING", typed_cols["txn_id"]
    )
    decoded_df = parsed_df.withColumn(
        "_body", get_json_value(F.col("_parsed"))
    ).withColumns(typed_cols)
    return standardize_codes(decoded_df.drop("_parsed", "_body"))


def first_arrival_date(records: DataFrame) -> Column:
    """Return the earliest UTC arrival date as a literal column, or null if there are no records."""
    (min_date,) = records.agg(utc_date(F.min("arrived_at"))).first()
    return F.lit(min_date).cast("date")


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic record schema."""
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert keyed records to the `key` and `value` columns expected by Spark's Kafka sink."""
    return records.select(
        F.col("record_key").alias("key"), F.col("record_value").alias("value")
    )


def kafka_writer(records: DataFrame, servers: str, topic: str) -> DataStreamWriter:
    """Create a stream writer that sends keyed records to a Kafka topic."""
    writer = to_kafka(records).writeStream.format("kafka")
    return writer.option(_KAFKA_SERVERS_OPTION, servers).option("topic", topic)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or growing directory in micro-batches of at most `max_batch_bytes`."""
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so turn the file name into a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    reader = spark.readStream.schema(schemas.to_ddl(schema)).option(
        "recursiveFileLookup", True
    )
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


def stream_topic(spark: SparkSession, source: str) -> DataFrame:
    """Stream topic records from `kafka://<servers>/<topic>` or Parquet files in arrival order.

    Reading from Kafka requires the separate spark-sql-kafka package.
    """
    if not source.startswith(KAFKA_SCHEME):
        return stream_files(spark, source, schemas.TOPIC_RECORDS_SCHEMA)
    servers, _, topic = source.removeprefix(KAFKA_SCHEME).partition("/")
    reader = spark.readStream.format("kafka").option(_KAFKA_SERVERS_OPTION, servers)
    return from_kafka(
        reader.options(subscribe=topic, startingOffsets="earliest").load()
    )
