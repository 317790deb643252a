"""Input table schemas and the readers that enforce them."""

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from swarmlens.functions.dates import DAY_FIELDS
from swarmlens.sources.files import Location

# Stored types that can be upcast to each declared type without loss.
_NARROWER_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


@dataclass(frozen=True)
class Table:
    """An input table's default name and required columns. Extra columns are ignored."""

    name: str
    schema: str

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def is_dated(self) -> bool:
        return set(DAY_FIELDS) <= set(self.types)

    def path_in(self, base_dir: str) -> str:
        """Return the table's path under the directory containing all input tables."""
        return f"{base_dir}/{self.name}.parquet"

    def check(self, schema: StructType) -> None:
        """Validate ``schema``, raising a :class:`SchemaError` that lists every missing or mistyped column."""
        actual_types = {
            field.name.lower(): field.dataType.simpleString() for field in schema
        }
        errors = [
            (
                f"{name} is {actual_types[name]}, not {expected}"
                if name in actual_types
                else f"{name} is missing"
            )
            for name, expected in self.types.items()
            if actual_types.get(name)
            not in (expected, *_NARROWER_TYPES.get(expected, ()))
            and name not in _get_string_day_fields(schema)
        ]
        if errors:
            raise SchemaError(f"table {self.name}: {'; '.join(errors)}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate the schema of ``df`` and return only the declared columns, cast to the declared types.

        String date-part columns, which are common as Hive partition columns, are cast to integers, or to null if
        they can't be parsed. Filters on them still prune partitions.
        """
        self.check(df.schema)
        return self._typed(df)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet file or directory with the declared schema.

        One file's footer is validated first. Otherwise Spark would fill a missing column with nulls and the jobs
        would silently build empty networks.
        """
        location = Location(spark, path)
        if not location.exists():
            raise FileNotFoundError(f"table {self.name}: {location} doesn't exist")
        read_types = self.types
        if sample_file := location.any_data_file():
            file_schema = _stored_schema(
                spark,
                str(location),
                sample_file,
                Location(spark, sample_file).modified_at(),
            )
            self.check(file_schema)
            read_types |= {
                name: "string"
                for name in _get_string_day_fields(file_schema)
                if name in read_types
            }
        read_schema = ", ".join(f"{name} {dtype}" for name, dtype in read_types.items())
        return self._typed(spark.read.schema(read_schema).parquet(str(location)))

    def read_from(self, spark: SparkSession, base_dir: str) -> DataFrame:
        """Read the table from the directory containing all input tables."""
        return self.read(spark, self.path_in(base_dir))

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the Parquet files arriving under ``path`` as a stream. ``path`` may be a glob."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(str(path))

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"try_cast({name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )


def _get_string_day_fields(schema: StructType) -> set[str]:
    """Return the names of the date-part columns stored as strings."""
    return {
        field.name.lower() for field in schema if isinstance(field.dataType, StringType)
    } & set(DAY_FIELDS)


@lru_cache(maxsize=64)
def _stored_schema(
    spark: SparkSession, table: str, file: str, modified_at: int
) -> StructType:
    """Return one file's schema, including partition columns.

    Reading the schema triggers a Spark job, so the result is cached until the file changes.
    """
    options = {"basePath": table} if Location(spark, table).is_folder() else {}
    return spark.read.options(**options).parquet(file).schema


SIGHTINGS = Table(
    "torrentsperip",
    "infohash string, peeruid string, asnumber int, country string, year int, month int, day int, hour int",
)
SECOND_SIGHTINGS = Table("sighting_log", SIGHTINGS.schema)
ACTIVITY = Table(
    "dailysharedtorrents", "peeruid string, shared bigint, year int, month int, day int"
)
TORRENTS = Table("torrents", "info_hash string, torrent_size float, size_unit string")
REPORTS = Table(
    "intervaltrackerstats",
    "infohash string, seeder bigint, leecher bigint, total bigint, year int, month int, day int",
)
EDGE_LINES = Table("edge_lines", "path string, line string")
MEMBERSHIP_LINES = Table("membership_lines", "line string")
