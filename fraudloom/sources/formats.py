"""Lossless table reads and writes in the data lake's storage formats."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them
# if `nullValue` is non-empty, so use Unicode noncharacters, which should not occur in real text.
_CSV_NULL = "\ufdd0\uffff"


@dataclass(frozen=True)
class StorageFormat:
    """A Spark data source format and the options needed for a lossless round trip."""

    name: str
    write_options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str) -> None:
        df.write.format(self.name).options(**self.write_options).mode("overwrite").save(
            path
        )

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read with the given schema, or infer one at the cost of an extra pass over the data."""
        reader = spark.read.format(self.name).options(**self.read_options)
        reader = (
            reader.schema(schema) if schema else reader.option("inferSchema", "true")
        )
        return reader.load(path)


FORMATS = {
    "csv": StorageFormat(
        "csv",
        {**_CSV_DIALECT, **_LOSSLESS_TIMESTAMP_OPTIONS, "compression": "gzip"},
        {
            **_CSV_DIALECT,
            "timeZone": "UTC",
            "multiLine": "true",
            "nullValue": _CSV_NULL,
        },
    ),
    "json": StorageFormat(
        "json",
        {**_LOSSLESS_TIMESTAMP_OPTIONS, "compression": "gzip"},
        {"timeZone": "UTC"},
    ),
    "parquet": StorageFormat("parquet", read_options={"mergeSchema": "true"}),
    "orc": StorageFormat("orc", read_options={"mergeSchema": "true"}),
    # Requires the external spark-avro package.
    "avro": StorageFormat("avro"),
}
