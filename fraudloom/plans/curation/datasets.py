"""Convert landed files to typed Parquet tables. Source values are preserved; see `cleaning`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.functions.records import has_all_fields
from fraudloom.plans.curation.landing import land_dataset
from fraudloom.sources.datasets import CUSTOMERS, DEVICES, MERCHANTS, REPORTS, Dataset
from fraudloom.sources.filesystem import join_path
from fraudloom.sources.landing import LandingZone, parse_json_objects, parse_csv_records
from fraudloom.sources.scratch import cached, scratch_dir
from fraudloom.sources.tables import overwrite_table


def quarantine_path(curated_dir: str, table_name: str) -> str:
    """Return the quarantine path for rows rejected from the curated table `table_name`."""
    return join_path(curated_dir, "quarantine", table_name)


def curate_csv_files(
    zone: LandingZone, dataset: Dataset, curated_dir: str
) -> DataFrame:
    """Overwrite a CSV dataset's table, quarantining lines with the wrong number of fields."""
    fields = F.col("fields")
    with cached(
        zone.csv_records(dataset).select("file_name", "raw_line", fields)
    ) as records_df:
        malformed_df = (
            records_df.filter(~has_all_fields(fields)).drop("fields").hint("rebalance")
        )
        overwrite_table(malformed_df, quarantine_path(curated_dir, dataset.name))
        parsed_df = parse_csv_records(records_df, dataset).select(*dataset.schema)
        return overwrite_table(
            parsed_df, join_path(curated_dir, dataset.name), dataset.partition_by
        )


def curate_json_files(
    zone: LandingZone, dataset: Dataset, curated_dir: str
) -> DataFrame:
    """Overwrite a JSON dataset's table, quarantining files that are not an array of objects."""
    with cached(
        zone.json_objects(dataset).select("file_name", "object_text")
    ) as objects_df:
        malformed_df = (
            objects_df.filter("object_text IS NULL")
            .select("file_name")
            .hint("rebalance")
        )
        overwrite_table(malformed_df, quarantine_path(curated_dir, dataset.name))
        parsed_df = parse_json_objects(objects_df, dataset).select(*dataset.schema)
        return overwrite_table(
            parsed_df, join_path(curated_dir, dataset.name), dataset.partition_by
        )


def curate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the customer profile files and return their curated table."""
    zone = land_dataset(spark, data_dir, CUSTOMERS)
    return curate_json_files(zone, CUSTOMERS, scratch_dir(spark, "curated"))


def curate_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the merchant directory files and return their curated table."""
    zone = land_dataset(spark, data_dir, MERCHANTS)
    return curate_csv_files(zone, MERCHANTS, scratch_dir(spark, "curated"))


def curate_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the device session files and return their table, partitioned by device type."""
    zone = land_dataset(spark, data_dir, DEVICES)
    return curate_csv_files(zone, DEVICES, scratch_dir(spark, "curated"))


def curate_fraud_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the fraud report files and return their table, partitioned by fraud type."""
    zone = land_dataset(spark, data_dir, REPORTS)
    return curate_json_files(zone, REPORTS, scratch_dir(spark, "curated"))
