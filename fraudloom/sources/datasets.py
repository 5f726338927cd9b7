"""The five source datasets: their directory names, schemas and curated-zone partitioning."""

from dataclasses import dataclass

from fraudloom.sources import schemas


@dataclass(frozen=True)
class Dataset:
    """A source dataset. `name` is its directory name in the landing and curated zones."""

    name: str
    schema: schemas.Schema
    partition_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The primary key column, which is the first column of the schema."""
        return next(iter(self.schema))


TRANSACTIONS = Dataset("transactions", schemas.TRANSACTIONS_SCHEMA, ("txn_date",))
DEVICES = Dataset("device-fingerprints", schemas.SESSIONS_SCHEMA, ("device_type",))
MERCHANTS = Dataset("merchant-directory", schemas.MERCHANTS_SCHEMA)
CUSTOMERS = Dataset("customer-profiles", schemas.PROFILES_SCHEMA)
REPORTS = Dataset("fraud-reports", schemas.REPORTS_SCHEMA, ("fraud_type",))

# CSV files are delivered with a header row; each JSON file contains a single array of objects.
CSV_DATASETS = (TRANSACTIONS, DEVICES, MERCHANTS)
JSON_DATASETS = (CUSTOMERS, REPORTS)

DATASETS_BY_NAME = {dataset.name: dataset for dataset in CSV_DATASETS + JSON_DATASETS}
